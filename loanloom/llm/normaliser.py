"""SentencePiece text normalisation, the first transducer in the tokenisation pipeline.

Applies the model's character map, such as NFKC, and then normalises spaces.
"""

import re
from collections.abc import Mapping
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.batches import from_byte_buffer, to_byte_buffer, padded
from loanloom.llm.piece_model import SPACE_MARK, PieceType, PieceModel

# Sentinel output id for a match that must not be rewritten.
_UNCHANGED = -1


class Matches(NamedTuple):
    """Matched byte spans, each with the id of its output."""

    start: np.ndarray
    stop: np.ndarray
    output: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        """Select matches by index array or boolean mask."""
        return Matches(*(column[indexer] for column in self))

    def leftmost(self) -> "Matches":
        """Select non-overlapping matches left to right, keeping the first listed at each start."""
        matches = self.take(np.unique(self.start, return_index=True)[1])
        overlaps = np.flatnonzero(
            matches.start[1:] < np.maximum.accumulate(matches.stop)[:-1]
        )
        keep_mask = np.ones(len(matches.start), bool)
        cursor = 0
        for i in np.union1d(overlaps, overlaps + 1).tolist():
            keep_mask[i] = matches.start[i] >= cursor
            cursor = matches.stop[i] if keep_mask[i] else cursor
        return matches.take(keep_mask)


def _concat_matches(*matches: Matches) -> Matches:
    return Matches(*map(np.concatenate, zip(*matches)))


class ReservedPieces:
    """User-defined pieces, which are never rewritten, split or merged with their neighbours."""

    def __init__(self, outputs: Mapping[str, int]):
        self._outputs = {text.encode(): output for text, output in outputs.items()}
        longest_first = sorted(self._outputs, key=len, reverse=True)
        self._pattern = re.compile(
            b"(?=(%b))" % b"|".join(map(re.escape, longest_first))
        )

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Matches:
        """Find the longest reserved piece at each position of each text, with its output id."""
        matches = [
            (*match.span(1), self._outputs[bytes(match[1])])
            for start, end in pairwise(offsets.tolist() if self._outputs else ())
            for match in self._pattern.finditer(data.data, start, end)
        ]
        return Matches(*np.array(matches, np.int64).reshape(-1, 3).T)


class CharacterMap:
    """A model's precompiled rewrite rules: a double-array byte trie followed by the outputs."""

    def __init__(self, serialised: bytes):
        trie_size = int.from_bytes(serialised[:4], "little")
        units = np.frombuffer(serialised, "<u4", trie_size // 4, 4).astype(np.int64)
        # Unpack each unit's bit fields. The top bit marks a leaf, so its label matches no byte.
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        outputs = serialised[4 + trie_size :].split(b"\0")
        output_offsets = np.cumsum([0, *(len(output) + 1 for output in outputs)])
        self._output = np.searchsorted(output_offsets, units & 0x7FFFFFFF)
        self._outputs = pa.array(outputs, pa.large_binary())

    def _find(self, data: np.ndarray, offsets: np.ndarray) -> Matches:
        """Walk the trie from every character at once. Longer matches are listed first."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        states = np.zeros(len(starts), np.int64)
        matches = []
        for length in count(1):
            next_bytes = data[starts + (length - 1)]
            states = self._children[states] ^ next_bytes
            is_valid = self._label[states] == next_bytes
            terminal = np.flatnonzero(is_valid & self._ends_rule[states])
            outputs = self._output[self._children[states[terminal]]]
            matches.append(
                Matches(starts[terminal], starts[terminal] + length, outputs)
            )
            active = np.flatnonzero(is_valid & (starts + length < text_ends))
            starts = starts[active]
            text_ends = text_ends[active]
            states = states[active]
            if not len(starts):
                return _concat_matches(*reversed(matches))

    def rewrite(self, texts: pa.Array, reserved: ReservedPieces) -> pa.Array:
        """Apply the longest matching rule at each position, leaving `reserved` pieces unchanged."""
        data, offsets = to_byte_buffer(texts)
        matches = _concat_matches(
            reserved.find(data, offsets), self._find(data, offsets)
        ).leftmost()
        matches = matches.take(matches.output != _UNCHANGED)
        splits = np.unique(np.concatenate([offsets, matches.start, matches.stop]))
        indices = np.arange(len(splits) - 1) + len(self._outputs)
        indices[np.searchsorted(splits, matches.start)] = matches.output
        segments = pa.concat_arrays(
            [self._outputs, from_byte_buffer(data, splits)]
        ).take(indices)
        data, segment_offsets = to_byte_buffer(segments)
        return from_byte_buffer(
            data, segment_offsets[np.searchsorted(splits, offsets)]
        ).cast(pa.large_string())


class Normaliser:
    """Normalises texts for the lexicon, representing the space marker as a plain space."""

    def __init__(self, model: PieceModel):
        self._dummy_prefix = model.dummy_prefix
        self._squeeze_spaces = model.squeeze_spaces
        self._map = CharacterMap(model.character_map) if model.character_map else None
        piece_texts = (
            text.replace(" ", SPACE_MARK) for text in model.ids(PieceType.USER_DEFINED)
        )
        self._spared = ReservedPieces(dict.fromkeys(piece_texts, _UNCHANGED))

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts, treating nulls as empty strings."""
        raw_texts = texts.cast(pa.large_string()).fill_null("")
        texts = self._map.rewrite(raw_texts, self._spared) if self._map else raw_texts
        if self._squeeze_spaces:
            trimmed = pc.utf8_rtrim(pc.ascii_ltrim(texts, " "), " " + SPACE_MARK)
            texts = pc.replace_substring_regex(trimmed, "  +", " ")
        is_blank = pc.equal(texts if self._squeeze_spaces else raw_texts, "")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._dummy_prefix:
            return pc.if_else(is_blank, texts, padded(texts, before=" "))
        return texts

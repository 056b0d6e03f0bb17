"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

The normaliser feeds the lexicon, a trie that consumes characters, emits a piece and returns to its
root. An out-of-vocabulary character takes the fallback arc, which emits its bytes.
Composing both with a text gives a lattice with one state per position, and the encoding is its
shortest path.

A unigram piece's weight is its negative log-likelihood. A BPE piece has weight 1 if it may follow
the previous piece and infinite weight otherwise, leaving one finite-cost path to each position. In
both cases only the best arc into each position is needed, and the output matches SentencePiece.
"""

from functools import cache
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.batches import from_byte_buffer, to_byte_buffer, iter_chunk_slices
from loanloom.llm.merge_order import MergeOrder
from loanloom.llm.normaliser import Matches, Normaliser, ReservedPieces
from loanloom.llm.piece_model import PieceType, Piece, PieceModel

_CODE_POINT_BITS = 21
_LATTICE_BYTES = 1 << 17
# The search is vectorised across lattice segments up to this many characters, then sequential.
_VECTORISED_BATCH_SIZE = 96
_ARC_BATCH_SIZE = 1 << 16
_UNKNOWN_SURFACE = " ⁇ "
# In a unigram model, the fallback arc costs this much more than the least likely piece.
_FALLBACK_PENALTY = 10.0


class _Arcs(NamedTuple):
    """Lattice arcs stored as parallel arrays. A state is the number of characters consumed."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray

    def take(self, indices: np.ndarray) -> "_Arcs":
        return _Arcs(*(column[indices] for column in self))


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: _UNKNOWN_SURFACE}
        .get(piece.kind, piece.text)
        .encode()
    )


def _word_offsets(
    data: np.ndarray, offsets: np.ndarray, reserved: Matches
) -> np.ndarray:
    """Return word boundaries that never split a piece: before spaces and around reserved pieces."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    for start, stop in zip(reserved.start.tolist(), reserved.stop.tolist()):
        is_boundary[start:stop] = False
    is_boundary[np.concatenate([offsets, reserved.start, reserved.stop])] = True
    return np.flatnonzero(is_boundary)


class Transducer:
    """Encodes and decodes Arrow text arrays. Its size depends only on the vocabulary."""

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._dummy_prefix = model.dummy_prefix
        self._reserved = ReservedPieces(model.ids(PieceType.USER_DEFINED))
        pieces = model.pieces
        self._fallback = len(pieces)
        surfaces = [*map(_surface_bytes, pieces), _UNKNOWN_SURFACE.encode()]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        id_by_byte = {
            surfaces[piece_id][0]: piece_id
            for piece_id, p in enumerate(pieces)
            if p.kind == PieceType.BYTE
        }
        self._byte_pieces = np.array(
            [id_by_byte[byte] for byte in range(256)], np.int32
        )

        # Trie arc n leads to state n + 1, so a failed lookup (-1) maps to the root.
        vocab = model.ids(PieceType.NORMAL)
        prefixes = sorted(
            {text[:end] for text in vocab for end in range(len(text) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        arc_keys = [
            states[text[:-1]] << _CODE_POINT_BITS | ord(text[-1])
            for text in prefixes[1:]
        ]
        self._trie = pd.Index(arc_keys, np.int64)
        self._written = np.array(
            [vocab.get(prefix, -1) for prefix in prefixes], np.int32
        )

        costs = [-piece.score for piece in pieces]
        fallback_cost = (
            max((costs[piece_id] for piece_id in vocab.values()), default=0.0)
            + _FALLBACK_PENALTY
        )
        self._weights = np.array([*costs, fallback_cost])
        self._order = None
        if model.by_merges:
            ranks = {text: costs[piece_id] for text, piece_id in vocab.items()}
            self._order = MergeOrder(vocab, ranks, len(pieces))
            self._weights = np.where(self._order.reachable, 1.0, np.inf)

    def _compose(self, code_points: np.ndarray, word_ends: np.ndarray) -> _Arcs:
        """Build the lattice by traversing the trie from all positions at once, up to word ends."""
        sources = np.arange(len(code_points), dtype=np.int32)
        states = np.zeros(len(code_points), np.int64)
        arc_batches = []
        for length in count(1):
            arc_keys = states << _CODE_POINT_BITS | code_points[sources + (length - 1)]
            states = self._trie.get_indexer(arc_keys) + 1
            pieces = self._written[states]
            if length == 1:
                pieces[pieces < 0] = self._fallback
            arc_batches.append(
                _Arcs(sources, sources + length, pieces).take(
                    np.flatnonzero(pieces >= 0)
                )
            )
            active = np.flatnonzero(
                (states > 0) & (sources + length < word_ends[sources])
            )
            sources, states = sources[active], states[active]
            if not len(sources):
                return _Arcs(*map(np.concatenate, zip(*arc_batches)))

    def _relax_together(
        self, arcs: _Arcs, costs: np.ndarray, last_pieces: np.ndarray
    ) -> _Arcs:
        """Relax independent arcs in one vectorised step and return the best arcs per target."""
        if self._order:
            arcs = arcs.take(
                np.flatnonzero(self._order.allows(last_pieces[arcs.source], arcs.piece))
            )
        candidate_costs = costs[arcs.source] + self._weights[arcs.piece]
        np.minimum.at(costs, arcs.target, candidate_costs)
        return arcs.take(np.flatnonzero(candidate_costs == costs[arcs.target]))

    def _relax_in_turn(
        self,
        arcs: _Arcs,
        costs: np.ndarray,
        last_pieces: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        is_allowed = cache(self._order.allows_pair) if self._order else lambda *_: True
        target_order = np.argsort(arcs.target, kind="stable")
        for start in range(0, len(target_order), _ARC_BATCH_SIZE):
            batch = arcs.take(target_order[start : start + _ARC_BATCH_SIZE])
            for source, target, piece in zip(*(column.tolist() for column in batch)):
                candidate_cost = costs[source] + self._weights[piece]
                if candidate_cost <= costs[target] and is_allowed(
                    last_pieces.item(source), piece
                ):
                    costs[target], last_pieces[target], backpointers[target] = (
                        candidate_cost,
                        piece,
                        source,
                    )

    def _shortest_path(self, arcs: _Arcs, length: int) -> np.ndarray:
        """Return the id of the shortest-path piece ending at each character, or -1 if none does."""
        # A state that no arc skips is a cut point, which every path must visit. Segments between
        # cut points are searched independently, each as if it started in state 0.
        span_start_counts = np.bincount(arcs.source + 1, minlength=length + 1)
        is_cut = (
            np.cumsum(
                span_start_counts - np.bincount(arcs.target, minlength=length + 1)
            )
            == 0
        )
        cut_points = np.flatnonzero(is_cut)
        depths = (
            arcs.target - np.repeat(cut_points[:-1], np.diff(cut_points))[arcs.source]
        )
        depths = np.minimum(depths, _VECTORISED_BATCH_SIZE).astype(np.uint8)
        arcs = arcs._replace(source=np.where(is_cut[arcs.source], 0, arcs.source))

        costs = np.full(length + 1, np.inf)
        backpointers = np.zeros(length + 1, np.int32)
        costs[0], last_pieces = 0.0, np.full(length + 1, self._fallback, np.int32)
        depth_order = np.argsort(depths, kind="stable")
        bounds = np.cumsum(np.bincount(depths, minlength=_VECTORISED_BATCH_SIZE))[
            :_VECTORISED_BATCH_SIZE
        ]
        for start, stop in pairwise(np.unique(bounds)):
            best = self._relax_together(
                arcs.take(depth_order[start:stop]), costs, last_pieces
            )
            last_pieces[best.target], backpointers[best.target] = (
                best.piece,
                best.source,
            )
        self._relax_in_turn(
            arcs.take(depth_order[bounds[-1] :]), costs, last_pieces, backpointers
        )

        path = np.full(length + 1, -1, np.int32)
        states = cut_points[1:]
        while len(states):
            path[states] = last_pieces[states]
            states = backpointers[states]
            states = states[states > 0]
        return path[1:]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        word_bounds = np.searchsorted(char_offsets, offsets)
        lattice = self._compose(
            code_points, np.repeat(word_bounds[1:], np.diff(word_bounds))
        )
        path = self._shortest_path(lattice, len(code_points))

        piece_ids = np.full(len(data), -1, np.int32)
        piece_ids[char_offsets] = path
        is_fallback = np.repeat(
            path == self._fallback, np.diff(char_offsets, append=len(data))
        )
        piece_ids[is_fallback] = self._byte_pieces[data[is_fallback]]
        positions = np.flatnonzero(piece_ids >= 0)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(positions, offsets), piece_ids[positions]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids, preserving nulls."""
        data, offsets = to_byte_buffer(self._normaliser.apply(texts))
        reserved = self._reserved.find(data, offsets).leftmost()
        word_offsets = _word_offsets(data, offsets, reserved)
        # Deduplicate words so that each distinct word is encoded only once.
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        chunks = iter_chunk_slices(
            pc.binary_length(words.dictionary).to_numpy(), _LATTICE_BYTES
        )
        encoded = [self._encode_words(words.dictionary[chunk]) for chunk in chunks]

        # A reserved piece encodes to a single id, which overrides the word's regular encoding.
        reserved_offsets = np.arange(len(reserved.start) + 1)
        encoded.append(
            pa.LargeListArray.from_arrays(
                reserved_offsets, reserved.output.astype(np.int32)
            )
        )
        encoding_indices = words.indices.to_numpy().copy()
        encoding_indices[np.searchsorted(word_offsets, reserved.start)] = (
            len(words.dictionary) + reserved_offsets[:-1]
        )
        ids_per_word = pa.concat_arrays(encoded).take(encoding_indices)
        text_bounds = ids_per_word.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.LargeListArray.from_arrays(
            text_bounds, ids_per_word.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids back to text, preserving nulls."""
        pieces = ids.flatten().fill_null(-1).to_numpy()
        pieces = np.where(
            (pieces < 0) | (pieces > self._fallback), self._fallback, pieces
        )
        data, offsets = to_byte_buffer(self._surfaces.take(pieces))
        text_bounds = np.cumsum(
            [0, *pc.list_value_length(ids).fill_null(0).to_pylist()]
        )
        prefix = " " if self._dummy_prefix else ""
        raw_texts = from_byte_buffer(data, offsets[text_bounds]).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(prefix) for text in raw_texts
        ]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.large_string()))

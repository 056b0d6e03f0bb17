"""Check which pieces of a byte-pair vocabulary can be adjacent in a valid encoding.

Byte-pair encoding (BPE) repeatedly merges the best-ranked adjacent pair, leftmost first, until no
merge applies. A sequence is a valid encoding if and only if every adjacent pair of pieces is
(Berglund and van der Merwe, 2023). BPE is therefore a finite automaton whose state is the last
piece. Its transition table is quadratic in the vocabulary size, so entries are computed on demand.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd


class MergeOrder:
    """The merge sequence that produces each piece, given `ids` and `ranks` keyed by piece text.

    Ids up to and including `size` that have no text never merge and can be adjacent to any piece.
    """

    def __init__(self, ids: Mapping[str, int], ranks: Mapping[str, float], size: int):
        self._ranks, self._base = ranks, size + 1
        self._texts = {piece_id: text for text, piece_id in ids.items()}
        pair_ranks = {
            ids[text[:split]] * self._base + ids[text[split:]]: rank
            for text, rank in ranks.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._joints = pd.Index(list(pair_ranks), np.int64)
        self._joint_ranks = np.array([*pair_ranks.values(), inf], np.float32)

        # Each piece's stages are stored contiguously as (next merge rank, first part, last part).
        stages = [(inf, size, size)]
        self._first_stage = np.zeros(self._base, np.int32)
        self.reachable = np.ones(self._base, bool)
        for text, piece_id in ids.items():
            self._first_stage[piece_id] = len(stages)
            for rank, parts in self._merges(text):
                stages.append((rank, ids.get(parts[0], size), ids.get(parts[-1], size)))
            self.reachable[piece_id] = len(parts) == 1
        next_ranks, *boundary_ids = zip(*stages)
        self._next_rank = np.array(next_ranks, np.float32)
        self._head, self._tail = np.array(boundary_ids, np.int32)

    def _merges(self, text: str) -> Iterator[tuple[float, list[str]]]:
        """Yield (merge rank, parts) before each merge, then the final parts with infinite rank."""
        parts = list(text)
        while True:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            best_rank = min(ranks, default=inf)
            yield best_rank, parts
            if best_rank == inf:
                return
            i = ranks.index(best_rank)
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]

    def allows_pair(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two pieces encodes back to the same pieces."""
        if left not in self._texts or right not in self._texts:
            return True
        texts = [self._texts[left], self._texts[right]]
        *_, (_, parts) = self._merges("".join(texts))
        return parts == texts

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorised `allows_pair` for reachable pieces: no merge may cross a pair's boundary."""
        codes, pairs = pd.factorize(left.astype(np.int64) * self._base + right)
        allowed = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left_stage, right_stage = (
            self._first_stage[ids] for ids in np.divmod(pairs, self._base)
        )
        while len(pending):
            left_rank = self._next_rank[left_stage]
            right_rank = self._next_rank[right_stage]
            pair_key = (
                self._tail[left_stage].astype(np.int64) * self._base
                + self._head[right_stage]
            )
            boundary_rank = self._joint_ranks[self._joints.get_indexer(pair_key)]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            allowed[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (np.minimum(left_rank, right_rank) < inf)
            advance_left = left_rank <= right_rank
            pending = pending[active]
            left_stage = (left_stage + advance_left)[active]
            right_stage = (right_stage + ~advance_left)[active]
        return allowed[codes]

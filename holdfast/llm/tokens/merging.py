"""Vectorised byte-pair encoding (BPE) that applies merges in rank order across a batch of pre-tokens."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from holdfast.llm.support.ragged import Ragged, lengths_to_bounds

NO_MERGE = 2**22
# Vectorised merging takes one sweep per merge, so its cost is quadratic in sequence length. Sequences longer than
# MAX_SWEEP_SYMBOLS use a heap instead, which gives the same result.
POSITION_BITS = 8
MAX_SWEEP_SYMBOLS = 2**POSITION_BITS


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each pair of symbols into a single integer lookup key."""
    return left.astype(np.int64) * 0x9E3779B1 + right


class MergeTable:
    """BPE merge rules for adjacent symbols. Lower ranks merge first, and ties go to the leftmost pair."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        """`merges` maps each (left, right) symbol pair to its (rank, merged symbol)."""
        self._pairs = np.array(list(merges), np.int32).reshape(-1, 2)
        # Append a sentinel entry for index -1, which lookups return for pairs that are not in the table.
        self._ranks, self._results = np.array(
            [*merges.values(), (NO_MERGE, -1)], np.int32
        ).T.copy()

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(pair_keys(*self._pairs.T))

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return dict(
            zip(
                map(tuple, self._pairs.tolist()),
                zip(self._ranks.tolist(), self._results.tolist()),
            )
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(pair_keys(left, right))

    def merge(self, sequences: Ragged) -> np.ndarray:
        """Apply all merges. Return each final token at the position of its first symbol, and -1 elsewhere."""
        symbols = sequences.values.astype(np.int32)
        lengths = sequences.lengths
        use_sweeps = (lengths > 1) & (lengths <= MAX_SWEEP_SYMBOLS)
        self._merge_in_sweeps(
            symbols, np.flatnonzero(np.repeat(use_sweeps, lengths)), lengths[use_sweeps]
        )
        for index in np.flatnonzero(lengths > MAX_SWEEP_SYMBOLS):
            start, end = sequences.bounds[index : index + 2]
            symbols[start:end] = self._merged_from_heap(symbols[start:end].tolist())
        return symbols

    def _merge_in_sweeps(
        self, symbols: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge each sequence's lowest-ranked pair in place on every sweep, until it has no mergeable pairs left.

        `active` holds the indices into `symbols` of the remaining symbols of unfinished sequences. `entries` holds
        the merge table index of the pair that starts at each of them.
        """
        bounds = lengths_to_bounds(lengths)
        entries = self._find(symbols[active], np.roll(symbols[active], -1))
        entries[bounds[1:] - 1] = -1
        while len(lengths):
            starts = bounds[:-1]
            offsets = np.arange(len(active), dtype=np.int32) - np.repeat(
                starts.astype(np.int32), lengths
            )
            min_keys = np.minimum.reduceat(
                (self._ranks[entries] << POSITION_BITS) | offsets, starts
            )
            has_merge = min_keys < NO_MERGE << POSITION_BITS
            merge_offsets = min_keys[has_merge] & (MAX_SWEEP_SYMBOLS - 1)
            merge_indices = starts[has_merge] + merge_offsets
            symbols[active[merge_indices]], symbols[active[merge_indices + 1]] = (
                self._results[entries[merge_indices]],
                -1,
            )

            retained = np.repeat(has_merge, lengths)
            retained[merge_indices + 1] = False
            retained = np.flatnonzero(retained)
            active = active[retained]
            entries = entries[retained]
            lengths = lengths[has_merge] - 1
            bounds = lengths_to_bounds(lengths)
            merge_indices = bounds[:-1] + merge_offsets
            entries[merge_indices] = -1
            changed = np.concatenate(
                [
                    merge_indices[merge_offsets > 0] - 1,
                    merge_indices[merge_offsets < lengths - 1],
                ]
            )
            entries[changed] = self._find(
                symbols[active[changed]], symbols[active[changed + 1]]
            )

    def _merged_from_heap(self, symbols: list[int]) -> list[int]:
        num_symbols, heap = len(symbols), []
        prev_pos = list(range(-1, num_symbols))
        next_pos = list(range(1, num_symbols + 1))

        def find_merge(pos: int) -> tuple[int, int] | None:
            in_bounds = pos >= 0 and next_pos[pos] < num_symbols
            return (
                self._by_pair.get((symbols[pos], symbols[next_pos[pos]]))
                if in_bounds
                else None
            )

        def push_candidate(pos: int) -> None:
            if merge := find_merge(pos):
                heapq.heappush(heap, merge[0] * num_symbols + pos)

        for pos in range(num_symbols):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), num_symbols)
            if (merge := find_merge(pos)) and merge[0] == rank:
                symbols[pos], symbols[next_pos[pos]] = merge[1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols

"""An FM-index over the word ids of one shard (Ferragina and Manzini, 2000). All queries are vectorized."""

from __future__ import annotations

import numpy as np

from holdfast.llm.support.ragged import run_start_mask

# Suffix array sampling interval. Locating an occurrence takes fewer than this many steps.
SAMPLE_INTERVAL = 16
# Padding value for shorter patterns.
NO_SYMBOL = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique 0 sentinel.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    length = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, length)
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: length - offset] |= symbols[offset:]
    suffixes = np.arange(length)
    ranks = np.empty(length, np.int64)
    tied = np.arange(length)
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied][order]
        is_group_start = run_start_mask(keys[order])
        suffixes[tied], ranks[starts] = starts, np.maximum.accumulate(
            tied * is_group_start
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[suffixes[tied]] * length + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64))
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )


class WaveletTree:
    """Answers rank queries over a symbol sequence. Stored as a wavelet matrix with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: dict[int, RankBitVector] = {}
        for bit in reversed(range(max((alphabet_size - 1).bit_length(), 1))):
            is_set = (symbols & (1 << bit)) != 0
            self._levels[1 << bit] = RankBitVector(is_set)
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    @staticmethod
    def _descend(
        level: RankBitVector, is_set: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_set, level.zeros + ones, positions - ones)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for mask, level in self._levels.items():
            positions = self._descend(level, (symbols & mask) != 0, positions)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for mask, level in self._levels.items():
            is_set = level.at(positions)
            symbols = symbols + mask * is_set
            positions = self._descend(level, is_set, positions)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """Finds all occurrences of patterns in a sequence of positive symbols, without storing the sequence."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        counts = np.bincount(text)
        self._size = len(text)
        self._smaller = np.cumsum(counts) - counts
        self._preceding = WaveletTree(text[suffixes - 1], len(counts))
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each row of `patterns` and return its first suffix array row and match count."""
        ranges = np.tile([[0], [self._size]], len(patterns))
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((ranges[0] < ranges[1]) & (symbols != NO_SYMBOL))
            ranges[:, active] = self._smaller[symbols[active]] + self._preceding.rank(
                symbols[active], ranges[:, active]
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to text positions by following the LF mapping back to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
        return positions

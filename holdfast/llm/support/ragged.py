"""Ragged arrays: variable-length sequences stored as one flat NumPy array plus offsets (*bounds*)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive sequence, followed by the end offset of the last one."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


class Ragged(NamedTuple):
    """A ragged array in which sequence i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def grouped(
        cls, values: np.ndarray, sequence_indices: np.ndarray, num_sequences: int
    ) -> Ragged:
        """Group values into `num_sequences` sequences by `sequence_indices`, which must be sorted ascending."""
        return cls(
            values, np.searchsorted(sequence_indices, np.arange(num_sequences + 1))
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sequence(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the sequence index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select the sequences at the given indices, which may repeat."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_bounds(lengths),
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values within each sequence by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def substituted(self, replacements: Ragged) -> Ragged:
        """Replace each value v with all the values in sequence v of `replacements`."""
        expanded = replacements.take(self.values)
        return Ragged(expanded.values, expanded.bounds[self.bounds])

    def followed_by(self, other: Ragged) -> Ragged:
        """Return these sequences followed by those of `other`."""
        return Ragged(
            np.append(self.values, other.values),
            np.append(self.bounds, other.bounds[1:] + self.bounds[-1]),
        )

    def closed_with(self, value: int) -> Ragged:
        """Return a copy with `value` appended to each sequence."""
        return Ragged(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self.bounds)),
        )

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Return the sum of each sequence, or 0 for an empty one."""
        totals = np.zeros(len(self.bounds) - 1, dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

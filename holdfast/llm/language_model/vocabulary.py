"""Mappings from subword ids to the network's input symbols and output classes.

A softmax over the full vocabulary would cost hundreds of times more than the attention layer, so the network uses a
class-based softmax (Goodman, 2001). Each input symbol represents one frequent subword or many rare ones. The
within-class probability P(subword | class, previous subword) is estimated from corpus bigram counts, in which rare
subwords are not merged. Multiplying the class probability by the within-class probability gives a normalized
distribution over all subwords and the end-of-text token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.language_model.network import NetworkShape
from holdfast.llm.support.ragged import Ragged, concat_ranges

SMOOTHING = 0.1
# Weight, in bigram pseudo-counts, of the within-class unigram prior for each preceding subword.
PRIOR_PAIRS = 10


def _equal_frequency_classes(sorted_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Split descending counts into contiguous classes, each taking an equal share of the remaining total."""
    cumulative = np.cumsum(sorted_counts)
    class_ids = np.full(len(sorted_counts), num_classes - 1)
    start = 0
    for class_id in range(num_classes - 1):
        assigned = cumulative[start] - sorted_counts[start]
        end = max(
            start + 1,
            np.searchsorted(
                cumulative,
                assigned + (cumulative[-1] - assigned) / (num_classes - class_id),
            ),
        )
        class_ids[start:end], start = class_id, end
    return class_ids


class Windows(NamedTuple):
    """Input symbols, target classes and the loss mask, as matrices with one row per window."""

    symbols: np.ndarray
    classes: np.ndarray
    counted: np.ndarray


class Vocabulary(NamedTuple):
    """Lookup arrays indexed by subword id. An extra, final id marks both the start and the end of a text."""

    symbols: np.ndarray
    classes: np.ndarray
    subword_shares: np.ndarray  # unigram probability of each subword within its class
    class_shares: np.ndarray  # fraction of all tokens in each class
    class_counts: (
        np.ndarray
    )  # (previous subword, class) counts, indexed by `class_cells`
    head_pairs: np.ndarray = np.zeros(0, np.int64)
    head_gains: np.ndarray = np.zeros(
        1
    )  # `gains` of the head bigrams, plus a trailing 0 for all other bigrams

    @classmethod
    def of(
        cls, counts: np.ndarray, starts_word: np.ndarray, shape: NetworkShape
    ) -> Vocabulary:
        """Build a vocabulary from unigram counts, breaking frequency ties by the lower id.

        Word-initial and continuation subwords never share a class. The most frequent subwords get dedicated symbols,
        and the rest share one symbol per class. Within-class probabilities are independent of the previous subword
        until `with_pairs` is applied.
        """
        counts = counts + SMOOTHING
        starts_word = np.append(starts_word, True)
        order = np.argsort(-counts, kind="stable")
        classes = np.empty(len(counts), np.int16)
        half = shape.classes // 2
        initial_ids = order[starts_word[order]]
        continuation_ids = order[~starts_word[order]]
        classes[initial_ids] = _equal_frequency_classes(counts[initial_ids], half)
        classes[continuation_ids] = half + _equal_frequency_classes(
            counts[continuation_ids], shape.classes - half
        )
        ranks = np.argsort(order)
        num_dedicated = shape.symbols - shape.classes
        symbols = np.where(
            ranks < num_dedicated, shape.classes + ranks, classes
        ).astype(np.int32)
        class_counts = np.bincount(classes, counts)
        zero_counts = np.zeros(len(counts) * shape.classes, np.uint8)
        return cls(
            symbols,
            classes,
            counts / class_counts[classes],
            class_counts / counts.sum(),
            zero_counts,
        )

    def pairs(self, targets: Ragged) -> np.ndarray:
        """Encode each target id and the preceding id as a single integer bigram key."""
        return (
            np.roll(targets.values, 1).astype(np.int64) * len(self.classes)
            + targets.values
        )

    def pair_counts(self, targets: Ragged) -> pa.RecordBatch:
        """Count the observed bigrams and return them as (pair, count) rows."""
        return pa.record_batch(
            list(np.unique(self.pairs(targets), return_counts=True)), ["pair", "count"]
        )

    def class_cells(self, pairs: np.ndarray) -> np.ndarray:
        """Return the flat (first subword, class of second subword) index of each bigram."""
        previous_ids, ids = np.divmod(pairs, len(self.classes))
        return previous_ids * len(self.class_shares) + self.classes.take(ids)

    def gains(self, pair_counts: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the gain in natural log probability of each (pair, count) row, relative to a count of zero."""
        unigram_probs = self.subword_shares.take(
            pair_counts["pair"].to_numpy() % len(self.classes)
        )
        return np.log1p(pair_counts["count"].to_numpy() / (PRIOR_PAIRS * unigram_probs))

    def with_pairs(
        self, head: pa.RecordBatch | pa.Table, class_counts: np.ndarray | None = None
    ) -> Vocabulary:
        """Condition within-class probabilities on the previous subword, using the corpus `pair_counts`.

        If `head` is only a subset of the bigrams, `class_counts` must cover all of them, and the caller must add the
        `gains` of the rest.
        """
        pairs = head["pair"].to_numpy()
        if class_counts is None:
            class_counts = np.bincount(
                self.class_cells(pairs),
                head["count"].to_numpy(),
                len(self.class_counts),
            )
        gains = np.append(self.gains(head), 0.0)
        return self._replace(
            class_counts=np.float32(class_counts), head_pairs=pairs, head_gains=gains
        )

    def head_places(self, pairs: np.ndarray) -> np.ndarray:
        """Return the index of each bigram in the head, or -1 if it is absent."""
        return pc.index_in(pairs, pa.array(self.head_pairs)).fill_null(-1).to_numpy()

    def log_shares(self, targets: Ragged) -> np.ndarray:
        """Return each target's natural log probability within its class, excluding gains of non-head bigrams."""
        pairs = self.pairs(targets)
        totals = self.class_counts.take(self.class_cells(pairs)) + PRIOR_PAIRS
        unseen_log_probs = np.log(
            PRIOR_PAIRS * self.subword_shares.take(targets.values) / totals
        )
        return unseen_log_probs + self.head_gains.take(self.head_places(pairs))

    def targets(self, ids: Ragged) -> Ragged:
        """Return the prediction targets for each text: its subword ids followed by the end-of-text id."""
        return Ragged(ids.values.astype(np.int32), ids.bounds).closed_with(
            len(self.symbols) - 1
        )

    def windows(self, targets: Ragged, size: int, overlap: int) -> Windows:
        """Split texts into sliding windows that repeat the previous window's last `overlap` tokens as context only.

        In row-major order, the loss mask selects every target exactly once, in its original order. The selected
        positions in a window always belong to a single text.
        """
        stride = size - overlap
        positions = np.arange(size)
        counts = 1 + -(-np.maximum(targets.lengths - size, 0) // stride)
        offsets = concat_ranges(np.zeros_like(counts), counts) * stride
        starts = np.repeat(targets.bounds[:-1], counts) + offsets
        remaining = np.repeat(targets.lengths, counts) - offsets

        def to_windows(values: np.ndarray) -> np.ndarray:
            return np.lib.stride_tricks.sliding_window_view(
                np.pad(values, (0, size)), size
            )[starts]

        # The end-of-text id doubles as the start-of-text id, so shifting all targets by one gives the inputs.
        inputs = np.roll(targets.values, 1)
        loss_mask = (positions < remaining[:, None]) & (
            positions >= np.where(offsets > 0, overlap, 0)[:, None]
        )
        return Windows(
            to_windows(self.symbols.take(inputs)),
            to_windows(self.classes.take(targets.values)),
            loss_mask,
        )

"""Distributed training of the attention model on all training subwords, using local updates and weight averaging.

Documents are assigned to a few phases by hash. In each phase, every task starts from the same weights and runs Adam
on its own partition, and Spark averages the results. The early phases are small so that tasks converge to a common
solution. Together the phases make up one epoch, and a failed task can simply be retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.language_model.network import Network, NetworkShape
from holdfast.llm.language_model.vocabulary import Vocabulary
from holdfast.llm.support.ragged import Ragged
from holdfast.llm.support.sums import sum_over_partitions
from holdfast.llm.support.texts import binary_array, byte_sequences, iter_text_chunks

CHUNK_BYTES = 2 * 2**20
BATCH_TOKENS = 2048
# Start and end of each phase, as cumulative fractions of the documents.
PHASE_BOUNDARIES = (0.0, 0.03, 0.2, 1.0)
# Partitions are coalesced to about this many tokens each, because averaging very short runs makes little progress.
MIN_TASK_TOKENS = 1_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. `overlap` is the minimum context length for scoring a token, if enough tokens precede it."""

    shape: NetworkShape = NetworkShape()
    overlap: int = 8
    learning_rate: float = 0.02
    seed: int = 42


class IdColumn:
    """Codec that stores subword IDs in a binary column, using the smallest dtype that fits the vocabulary size."""

    def __init__(self, vocabulary_size: int):
        self._type = np.min_scalar_type(vocabulary_size).newbyteorder("<")

    def pack(self, ids: Ragged) -> pa.Array:
        return binary_array(
            ids.values.astype(self._type), ids.bounds * self._type.itemsize
        ).cast(pa.binary())

    def unpack(self, column: pa.Array) -> Ragged:
        raw_bytes = byte_sequences(column)
        return Ragged(
            raw_bytes.values.view(self._type), raw_bytes.bounds // self._type.itemsize
        )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with in-place updates and inverse square root learning rate decay."""

    FIRST_DECAY, SECOND_DECAY, STEADY_STEPS = 0.9, 0.99, 200

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._learning_rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # Add an epsilon so that the moments of unused embeddings don't decay into subnormal floats, which are slow.
        gradient = gradient + 1e-15
        self._mean += (1 - self.FIRST_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SECOND_DECAY) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - self.SECOND_DECAY**self._steps) / (
            1 - self.FIRST_DECAY**self._steps
        )
        step_size = (
            self._learning_rate
            * bias_correction
            / math.sqrt(1 + self._steps / self.STEADY_STEPS)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


@dataclass(frozen=True, eq=False)
class AttentionModel:
    """A trained model. Its size depends only on the settings, the tokenizer and the capped set of head pairs."""

    settings: TrainingSettings
    vocabulary: Vocabulary
    weights: np.ndarray

    def token_log_probabilities(self, ids: Ragged) -> Ragged:
        """Return the conditional natural log probability of each token in each text, including end-of-sequence."""
        shape = self.settings.shape
        targets = self.vocabulary.targets(ids)
        symbols, classes, score_mask = self.vocabulary.windows(
            targets, shape.window, self.settings.overlap
        )
        network = Network(shape, self.weights)
        batch_size = max(BATCH_TOKENS // shape.window, 1)
        class_log_probs = np.zeros(classes.shape, self.weights.dtype)
        is_first = score_mask[:, 0]
        for windows, start_pos in (
            (np.flatnonzero(is_first), 0),
            (np.flatnonzero(~is_first), self.settings.overlap),
        ):
            for batch in (
                windows[start : start + batch_size]
                for start in range(0, len(windows), batch_size)
            ):
                class_log_probs[batch, start_pos:] = network.log_probabilities(
                    symbols[batch], classes[batch, start_pos:]
                )
        return Ragged(
            class_log_probs[score_mask] + self.vocabulary.log_shares(targets),
            targets.bounds,
        )

    def trained_on(self, chunks: Iterator[Ragged]) -> tuple[np.ndarray, int]:
        """Train for one pass over `chunks` in shuffled windows and return the new weights and the token count."""
        shape = self.settings.shape
        rng = np.random.default_rng(self.settings.seed)
        n_tokens = 0
        network = Network(shape, self.weights.copy())
        optimiser = Adam(network.weights, self.settings.learning_rate)
        for targets in map(self.vocabulary.targets, chunks):
            symbols, classes, loss_mask = self.vocabulary.windows(
                targets, shape.window, 0
            )
            n_tokens += len(targets.values)
            for batch in np.array_split(
                rng.permutation(len(symbols)), math.ceil(symbols.size / BATCH_TOKENS)
            ):
                optimiser.step(
                    network.gradient(symbols[batch], classes[batch], loss_mask[batch])
                )
        return network.weights, n_tokens


def train(
    encoded: DataFrame, starts_word: np.ndarray, settings: TrainingSettings
) -> AttentionModel:
    """Train the network on all rows of `encoded`, which needs ``ids`` packed by `IdColumn` and a ``draw`` in [0, 1).

    `starts_word` flags the subword IDs that begin a word. With empty input, the model is uniform.
    """
    vocab_size = len(starts_word)
    codec = IdColumn(len(starts_word))

    def unpack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Ragged]:
        return (
            codec.unpack(chunk["ids"])
            for chunk in iter_text_chunks(batches, CHUNK_BYTES, "ids")
        )

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (
                np.bincount(ids.closed_with(vocab_size).values)
                for ids in unpack_ids(batches)
            ),
            np.zeros(vocab_size + 1),
        )

    def train_phase(model: AttentionModel, phase_df: DataFrame) -> AttentionModel:
        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            weights, n_tokens = model.trained_on(unpack_ids(batches))
            return np.append(weights, 1.0) * n_tokens

        sums = sum_over_partitions(phase_df, train_partition, len(model.weights) + 1)
        return (
            AttentionModel(settings, model.vocabulary, np.float32(sums[:-1] / sums[-1]))
            if sums[-1]
            else model
        )

    counts = sum_over_partitions(encoded.select("ids"), count_subwords, vocab_size + 1)
    vocabulary = Vocabulary.of(counts, starts_word, settings.shape)
    model = AttentionModel(
        settings,
        vocabulary,
        settings.shape.initial_weights(vocabulary.class_shares, settings.seed),
    )
    for start, end in pairwise(PHASE_BOUNDARIES):
        phase_df = encoded.where(
            (F.col("draw") >= start) & (F.col("draw") < end)
        ).select("ids")
        model = train_phase(
            model,
            phase_df.coalesce(
                max(round(counts.sum() * (end - start) / MIN_TASK_TOKENS), 1)
            ),
        )
    return model

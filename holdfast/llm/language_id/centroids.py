"""Language centroid training: compute IDF over all examples, then cluster a capped sample of each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.arrays import to_list_array, to_matrix, to_vectors
from holdfast.errors import InvalidDataError
from holdfast.functions.hashing import uniform
from holdfast.llm.language_id.ngrams import (
    CHUNK_BYTES,
    NUM_FEATURES,
    SparseRows,
    count_ngrams,
)
from holdfast.llm.support.ragged import Ragged, lengths_to_bounds
from holdfast.llm.support.sums import sum_over_partitions
from holdfast.llm.support.tables import sanitized_text
from holdfast.llm.support.texts import iter_text_chunks
from holdfast.schema import SEED
from holdfast.session import materialize, releases_scratch

# Size limit for the model sent to tasks. Enough for 1,000 languages with four centroids each.
MAX_MODEL_BYTES = 512 * 2**20
CLUSTERING_STEPS = 8


@dataclass(frozen=True)
class CentroidSettings:
    """Clustering settings. `max_examples` caps the number of labelled documents clustered per language."""

    max_examples: int = 1000
    centroids: int = 4


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """IDF weights, unit-length centroids (one per row) and the language of each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]

    def nearest(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and cosine similarity of each vector's nearest centroid.

        Ties go to the lowest index. An empty vector gets index -1 and similarity 0.
        """
        similarities = vectors.dot(self.centroids)
        indices = similarities.argmax(axis=1) if self.languages else -1
        return np.where(vectors.features.lengths > 0, indices, -1), similarities.max(
            axis=1, initial=0
        ).clip(max=1)


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    bounds = lengths_to_bounds(batch["features"].value_lengths().to_numpy())
    return SparseRows(
        Ragged(batch["features"].flatten().to_numpy(), bounds),
        batch["weights"].flatten().to_numpy(),
    )


def _init_clusters(vectors: SparseRows, n_clusters: int) -> np.ndarray:
    """Sample `n_clusters` seeds weighted by distance (k-means++) and assign each vector to its nearest seed."""
    indices = np.arange(len(vectors.features.lengths))
    rng = np.random.default_rng(SEED)
    similarities = np.zeros((len(indices), 0))
    for _ in range(n_clusters):
        sampling_weights = (1 - similarities.max(axis=1, initial=0)) ** 2 + 1e-12
        seed_index = rng.choice(indices, p=sampling_weights / sampling_weights.sum())
        similarities = np.hstack(
            [similarities, vectors.dot(vectors.total(indices == seed_index)[None])]
        )
    return similarities.argmax(axis=1)


def spherical_k_means(vectors: SparseRows, n_clusters: int) -> np.ndarray:
    """Return up to `n_clusters` centroids, ordered by descending cluster size."""
    labels = _init_clusters(vectors, n_clusters)
    for _ in range(CLUSTERING_STEPS):
        sizes = np.bincount(labels)
        sums = np.array(
            [
                vectors.total(labels == i)
                for i in np.argsort(-sizes, kind="stable")
                if sizes[i]
            ]
        )
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        labels = vectors.dot(centroids).argmax(axis=1)
    return centroids


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        chunks = (
            count_ngrams(chunk["text"]).features.values
            for chunk in iter_text_chunks(batches, CHUNK_BYTES)
        )
        return sum(
            (np.bincount(features, minlength=NUM_FEATURES) for features in chunks),
            np.zeros(NUM_FEATURES),
        )

    doc_frequencies = sum_over_partitions(
        examples.select("text"), count_doc_frequencies, NUM_FEATURES
    )
    return (1 + np.log((1 + examples.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _sample_vectors(
    examples: DataFrame, lang_counts: DataFrame, idf: np.ndarray, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` non-empty TF-IDF vectors per language, numbered in random order."""
    # Downsample first so that all texts of a large language are not shuffled to a single task.
    with_draw = examples.withColumn("draw", uniform("text", "language examples")).join(
        F.broadcast(lang_counts), "lang"
    )
    downsampled = with_draw.where(
        F.col("draw") * F.col("count") < 1.2 * max_examples + 50
    )

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            features, weights = count_ngrams(chunk["text"]).tf_idf(idf)
            flat_arrays = {
                "features": pa.array(features.values, pa.int32()),
                "weights": pa.array(weights),
            }
            columns = {
                name: to_list_array(features.lengths, values)
                for name, values in flat_arrays.items()
            }
            batch = pa.record_batch(
                {"lang": chunk["lang"], "draw": chunk["draw"], **columns}
            )
            yield batch.filter(features.lengths > 0)

    vectors = downsampled.mapInArrow(
        vectorise, "lang string, draw double, features array<int>, weights array<float>"
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = vectors.dropDuplicates(["lang", "draw"]).withColumn("number", row_number)
    return materialize(ranked.where(F.col("number") <= max_examples))


def _drop_noisy_centroids(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Drop centroids where at least half the assigned examples have another language, a sign of label noise.

    The first (largest) cluster of each language is always kept.
    """

    def count_net_votes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        net_votes = np.zeros(len(model.languages))
        for batch in batches:
            indices, _ = model.nearest(_to_sparse_rows(batch))
            is_correct = np.array(model.languages, object)[indices] == batch[
                "lang"
            ].to_numpy(zero_copy_only=False)
            np.add.at(net_votes, indices, np.where(is_correct, 1, -1))
        return net_votes

    keep_mask = sum_over_partitions(sample, count_net_votes, len(model.languages)) > 0
    keep_mask[[model.languages.index(language) for language in model.languages]] = True
    return LanguageModel(
        model.idf,
        model.centroids[keep_mask],
        tuple(np.array(model.languages, object)[keep_mask]),
    )


@releases_scratch
def fit_language_model(
    labelled: DataFrame, settings: CentroidSettings = CentroidSettings()
) -> LanguageModel:
    """Fit language centroids on the ``text`` and ``lang`` columns.

    Rows with a null ``lang`` are ignored. Texts with no letters count towards IDF but are not clustered, and texts are
    deduplicated before clustering. With no examples, the model has no languages.
    """
    examples = labelled.where(F.col("lang").isNotNull()).select(
        "lang", sanitized_text()
    )
    lang_counts = materialize(examples.groupBy("lang").count())
    if (
        lang_counts.count() * settings.centroids * NUM_FEATURES * np.float32().itemsize
        > MAX_MODEL_BYTES
    ):
        raise InvalidDataError(
            "The centroids would not fit into a task. Check the column 'lang', or ask for fewer."
        )
    idf = _inverse_document_frequencies(examples)
    sample = _sample_vectors(examples, lang_counts, idf, settings.max_examples)

    def cluster(group: pa.Table) -> pa.Table:
        (batch,) = group.sort_by("number").combine_chunks().to_batches()
        centroids = to_vectors(
            spherical_k_means(_to_sparse_rows(batch), settings.centroids)
        )
        return pa.table(
            {
                "lang": batch["lang"][: len(centroids)],
                "rank": range(len(centroids)),
                "centroid": centroids,
            }
        )

    clusters = (
        sample.groupBy("lang")
        .applyInArrow(cluster, "lang string, rank long, centroid array<float>")
        .toArrow()
    )
    clusters = clusters.sort_by([("lang", "ascending"), ("rank", "ascending")])
    model = LanguageModel(
        idf,
        to_matrix(clusters["centroid"], NUM_FEATURES),
        tuple(clusters["lang"].to_pylist()),
    )
    return _drop_noisy_centroids(model, sample)

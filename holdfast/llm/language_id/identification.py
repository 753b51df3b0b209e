"""Document language prediction, with rejection of outliers that are far from every trained language."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.language_id.centroids import (
    CentroidSettings,
    LanguageModel,
    fit_language_model,
)
from holdfast.llm.language_id.ngrams import CHUNK_BYTES, count_ngrams
from holdfast.llm.support.tables import sanitized_text
from holdfast.llm.support.texts import iter_text_chunks
from holdfast.session import materialize, releases_scratch

UNDETERMINED = "und"
# Length bands with fewer examples than this fall back to the language-level threshold.
MIN_BAND_EXAMPLES = 20


def predict_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the non-null ``text`` column with the nearest language, its cosine similarity and an n-gram count."""
    languages = [*model.languages, UNDETERMINED]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            vectors = count_ngrams(chunk["text"]).tf_idf(model.idf)
            indices, similarities = model.nearest(vectors)
            predictions = {
                "nearest": [languages[i] for i in indices],
                "score": similarities.astype(float),
            }
            passthrough = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            }
            yield pa.record_batch(
                {**passthrough, **predictions, "n_ngrams": vectors.features.lengths}
            )

    new_types = {"nearest": "string", "score": "double", "n_ngrams": "long"}
    schema = (
        texts.drop("text")
        .withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in new_types.items()}
        )
        .schema
    )
    return texts.mapInArrow(classify, schema)


@releases_scratch
def identify_languages(
    documents: DataFrame,
    held_out: Column,
    settings: CentroidSettings = CentroidSettings(),
    max_deviations: float = 4.0,
) -> DataFrame:
    """Train on the ``text`` and ``lang`` of documents where `held_out` is not true, then classify every document.

    Returns one row per input row: doc_id, held_out, nearest (language of the most similar centroid, ties broken by
    name), score (its cosine similarity), rejected, and language (nearest, or 'und' if rejected). A text is rejected if
    its cosine distance is more than `max_deviations` standard deviations above the mean for correctly classified
    training documents of the same language and similar length, since short texts are further from every centroid.

    Null texts, texts with no letters, and all texts when there are no examples are rejected as 'und' with score 0.
    Duplicate rows and rows with a null ID are classified normally. Other columns are ignored.
    Long texts are not truncated, and empty input returns no rows.
    """
    held_out = held_out.eqNullSafe(True)
    train_label = F.when(~held_out, F.col("lang")).alias("lang")
    texts = documents.select(
        "doc_id", held_out.alias("held_out"), train_label, sanitized_text()
    )
    predictions = materialize(
        predict_languages(texts, fit_language_model(texts, settings))
    )
    predictions = predictions.withColumn("band", F.floor(F.log2(F.col("n_ngrams") + 1)))

    correct = predictions.where("lang = nearest")
    threshold = F.avg("score") - max_deviations * F.stddev("score")
    by_language = correct.groupBy("nearest").agg(threshold.alias("language_limit"))
    by_band = correct.groupBy("nearest", "band").agg(
        F.when(F.count("*") >= MIN_BAND_EXAMPLES, threshold).alias("band_limit")
    )
    rejected = (F.col("score") == 0) | (
        F.col("score") < F.coalesce("band_limit", "language_limit", F.lit(0)) - 1e-6
    )
    # Safe to broadcast: the model size check limits the number of languages, and each has at most 16 bands.
    return (
        predictions.join(F.broadcast(by_language), "nearest", "left")
        .join(F.broadcast(by_band), ["nearest", "band"], "left")
        .select("doc_id", "held_out", "nearest", "score", rejected.alias("rejected"))
        .withColumn(
            "language",
            F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest")),
        )
    )

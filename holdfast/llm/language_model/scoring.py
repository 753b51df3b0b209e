"""Document log probabilities under the attention model and a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.arrays import to_list_array
from holdfast.functions.hashing import uniform
from holdfast.llm.language_model import training
from holdfast.llm.language_model.pair_counts import count_pairs, compute_tail_gains
from holdfast.llm.language_model.training import (
    AttentionModel,
    IdColumn,
    TrainingSettings,
)
from holdfast.llm.language_model.word_counts import CHUNK_BYTES, SMOOTHING, WordCounts
from holdfast.llm.support.ragged import Ragged
from holdfast.llm.support.tables import sanitized_text
from holdfast.llm.support.texts import (
    SMALL_BATCH_CONFIG,
    lookup_word_indices,
    split_words,
    iter_text_chunks,
)
from holdfast.llm.tokens.files import PIECE_MODEL, resolve_tokenizer_path
from holdfast.llm.tokens.pieces import PieceEncoder
from holdfast.operators.skew import salted_join
from holdfast.session import materialize, releases_scratch, session_settings

# Maximum number of frequent words that tasks look up in memory. The rest use a join, which gives the same result.
MAX_HEAD_WORDS = 2**19
# The equivalent limit for subword pairs.
MAX_HEAD_PAIRS = 2**19
HEAD_BLOCK_WORDS = 2**15
ENCODED_SCHEMA = "doc_id long, held_out boolean, n_words long, head_log double, tail_words array<binary>, ids binary"


def _encode(texts: DataFrame, head: pa.Table, encoder: PieceEncoder) -> DataFrame:
    """Return each text's subword IDs, the summed log counts of its `head` words, and a list of its tail words.

    Head words are tokenized once on the driver and reused by all tasks.
    """

    def tokenize(words: pa.Array) -> Ragged:
        return encoder.encode_pre_tokens(pc.binary_replace_slice(words, 0, 0, " "))

    head_words = head["word"].cast(pa.large_binary()).combine_chunks()
    head_log_counts = np.append(np.log10(head["count"].to_numpy() + SMOOTHING), 0.0)
    blocks = (
        head_words[start : start + HEAD_BLOCK_WORDS]
        for start in range(0, len(head) + 1, HEAD_BLOCK_WORDS)
    )
    head_ids = reduce(Ragged.followed_by, map(tokenize, blocks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            words = split_words(chunk["text"])
            head_indices = lookup_word_indices(words.vocabulary, head_words)
            in_tail = head_indices < 0
            tail = words.codes.where(in_tail[words.codes.values])
            combined_ids = head_ids.take(head_indices[~in_tail]).followed_by(
                tokenize(words.vocabulary.filter(in_tail))
            )
            word_ids = combined_ids.take(np.argsort(np.argsort(in_tail, kind="stable")))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_words": words.codes.lengths,
                    "head_log": Ragged(
                        head_log_counts[head_indices][words.codes.values],
                        words.codes.bounds,
                    ).sums(),
                    "tail_words": to_list_array(
                        tail.lengths,
                        words.vocabulary.take(tail.values).cast(pa.binary()),
                    ),
                    "ids": IdColumn(encoder.size).pack(
                        words.codes.substituted(word_ids)
                    ),
                }
            )

    return texts.mapInArrow(encode, ENCODED_SCHEMA)


def _aggregate_tail_words(encoded: DataFrame, tail: DataFrame) -> DataFrame:
    """For each row with tail words, sum their log counts and count those that are out of vocabulary."""
    words = encoded.select("row_no", F.explode("tail_words").alias("word"))
    words_with_counts = salted_join(words, tail, ["word"], "row_no", "left")
    return words_with_counts.groupBy("row_no").agg(
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("tail_log"),
        F.count_if(F.col("count").isNull()).alias("n_unknown"),
    )


def _score_with_model(
    encoded: DataFrame, model: AttentionModel, codec: IdColumn
) -> DataFrame:
    """Replace the ``ids`` column with ``score``, the log10 probability of the token sequence."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, training.CHUNK_BYTES, "ids"):
            scores = model.token_log_probabilities(
                codec.unpack(chunk["ids"])
            ).sums() / math.log(10)
            yield chunk.drop_columns("ids").append_column("score", pa.array(scores))

    return encoded.mapInArrow(
        score,
        encoded.drop("ids").withColumn("score", F.lit(None).cast("double")).schema,
    )


def _build_report(scored: DataFrame, counts: WordCounts) -> DataFrame:
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("head_log")
        + F.coalesce("tail_log", F.lit(0))
        + math.log10(counts.ends + SMOOTHING)
    )
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (
            F.col("n_words") + min(counts.ends, 1) - F.coalesce("n_unknown", F.lit(0))
        ).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * counts.log_total()).alias("base_score"),
        (F.col("score") + F.coalesce("tail_gain", F.lit(0)) / math.log(10)).alias(
            "score"
        ),
    )


@releases_scratch
def score_documents(
    documents: DataFrame,
    held_out: Column,
    tokenizer: str = PIECE_MODEL,
    settings: TrainingSettings = TrainingSettings(),
    max_head_words: int = MAX_HEAD_WORDS,
    max_head_pairs: int = MAX_HEAD_PAIRS,
) -> DataFrame:
    """Train on documents where `held_out` is not true, then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token appended. Returns one
    row per input row: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability under a unigram model with additive smoothing of 0.1) and score (log10 probability of the subwords and
    EOS under the attention model).

    A null or empty text contains only EOS. Duplicate rows and rows with a null ID are trained on and scored normally,
    and other columns are ignored. With no training documents, every token is unknown and the model is uniform.
    Long texts are not truncated, subword frequency ties are broken by ID, and empty input returns no rows.
    Weights are averaged across tasks, so the model's score varies slightly with how the input is split into files.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitized_text(),
    )
    encoder = PieceEncoder(resolve_tokenizer_path(tokenizer))
    helper_columns = {
        "row_no": F.monotonically_increasing_id(),
        "draw": uniform("doc_id", "training phase"),
    }
    with session_settings(documents.sparkSession, SMALL_BATCH_CONFIG):
        counts = WordCounts.of(texts.where("NOT held_out"), max_head_words)
        encoded = materialize(
            _encode(texts, counts.head, encoder).withColumns(helper_columns)
        )
        train_df = encoded.where("NOT held_out")
        codec = IdColumn(encoder.size)
        model = training.train(train_df, encoder.starts_word, settings)
        vocabulary, tail = count_pairs(
            train_df, model.vocabulary, codec, max_head_pairs
        )
        scored = _score_with_model(
            encoded.drop("tail_words", "draw"),
            replace(model, vocabulary=vocabulary),
            codec,
        )
        scored = scored.join(
            compute_tail_gains(encoded, vocabulary, codec, tail), "row_no", "left"
        )
        return materialize(
            _build_report(
                scored.join(
                    _aggregate_tail_words(encoded, counts.tail), "row_no", "left"
                ),
                counts,
            )
        )

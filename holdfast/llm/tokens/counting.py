"""Token counts per document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.tables import sanitized_text
from holdfast.llm.support.texts import byte_lengths, iter_text_chunks
from holdfast.llm.tokens.files import PIECE_MODEL, resolve_tokenizer_path
from holdfast.llm.tokens.pieces import PieceEncoder

CHUNK_BYTES = 4 * 2**20


def count_tokens(
    documents: DataFrame, tokenizer: str = PIECE_MODEL, limit: int = 4096
) -> DataFrame:
    """Count the SentencePiece tokens in each document, in a single scan with no shuffle.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > `limit`) for each input row, including
    duplicates and null ids. Null or empty text has zero bytes and zero tokens. No BOS or EOS token is added,
    strings such as ``<s>`` are treated as plain text, and equally ranked pairs merge left to right. Other columns
    are ignored. Long texts are never truncated, and empty input returns no rows.
    """
    encoder = PieceEncoder(resolve_tokenizer_path(tokenizer))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            sizes = {
                "n_bytes": byte_lengths(chunk["text"]),
                "n_tokens": encoder.count(chunk["text"]),
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **sizes})

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    counts = texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

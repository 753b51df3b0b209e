"""Pack documents into training sequences using first-fit decreasing within independent random groups.

Token ids are stored in binary columns as little-endian uint32, the format that trainers read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.ragged import concat_ranges
from holdfast.llm.support.tables import sanitized_text
from holdfast.llm.support.texts import (
    SMALL_BATCH_CONFIG,
    binary_array,
    iter_text_chunks,
    with_memory_release,
)
from holdfast.llm.tokens.files import WORD_MODEL, resolve_tokenizer_path
from holdfast.llm.tokens.first_fit import TournamentTree
from holdfast.llm.tokens.json_tokenizer import JsonTokenizer
from holdfast.session import materialize, session_settings

CHUNK_BYTES = 4 * 2**20
ID_TYPE = np.dtype("<u4")
LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("start", "ascending"),
]


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. `group_pieces` is the average number of pieces per group; larger groups need less padding."""

    sequence_tokens: int = 2048
    tokenizer: str = WORD_MODEL
    end_id: int = 1
    pad_id: int = 0
    group_pieces: int = 8192
    seed: int = 42


def split_into_pieces(
    documents: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds the sequence length.

    Returns one row per piece: doc_id, start (token offset in the document), length, doc_tokens and ids. Null or
    empty text yields one piece containing only `end_id`. Every row is encoded, including duplicates and rows with
    a null doc_id. Other columns are ignored.
    """
    tokenizer = JsonTokenizer(resolve_tokenizer_path(settings.tokenizer))
    max_length = settings.sequence_tokens

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids = encode(chunk["text"]).closed_with(settings.end_id)
            counts = -(-ids.lengths // max_length)
            doc_indices = np.repeat(np.arange(len(counts)), counts)
            starts = concat_ranges(np.zeros_like(counts), counts) * max_length
            bounds = np.append(ids.bounds[doc_indices] + starts, ids.bounds[-1])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(bounds),
                    "doc_tokens": ids.lengths[doc_indices],
                    "ids": binary_array(
                        ids.values.astype(ID_TYPE), bounds * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        with_memory_release(encode_and_split),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add sequence_id and offset columns to the output of `split_into_pieces`, preserving its other columns.

    Pieces are assigned to groups by a seeded hash, so no source or long document causes skew. Within each group,
    pieces are placed longest first (ties broken by doc_id and start) into the first sequence with enough capacity.
    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.
    """
    with session_settings(pieces.sparkSession, SMALL_BATCH_CONFIG):
        indexed_pieces = materialize(
            pieces.select(
                F.monotonically_increasing_id().alias("no"),
                F.struct("*").alias("piece"),
            )
        )
    num_groups = max(math.ceil(indexed_pieces.count() / settings.group_pieces), 1)
    group_key = F.pmod(
        F.xxhash64("doc_id", "start", "length", F.lit(settings.seed)), F.lit(num_groups)
    )

    def first_fit_decreasing(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table, bins = table.sort_by(LONGEST_FIRST), TournamentTree(
            table.num_rows, settings.sequence_tokens
        )
        bin_indices, offsets = np.array(
            [bins.place(length) for length in table["length"].to_pylist()], np.int64
        ).T
        return pa.table(
            {
                "no": table["no"],
                "sequence_id": bin_indices * num_groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    # Pack on lengths only, then join the token ids back, to avoid serialising them to Python again.
    sizes = indexed_pieces.select("no", "piece.doc_id", "piece.start", "piece.length")
    assignments = sizes.groupBy(group_key).applyInArrow(
        first_fit_decreasing, "no long, sequence_id long, offset long"
    )
    assigned_piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_pieces.join(assignments, "no")
        .select(assigned_piece.alias("piece"))
        .select("piece.*")
    )


def pack_documents(
    documents: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Split documents into tokenized pieces and assign each a sequence and offset. Empty input returns no rows."""
    return assign_pieces_to_sequences(split_into_pieces(documents, settings), settings)


def assemble_sequences(
    packed_pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return one row per sequence: sequence_id, ids padded to full length, and its pieces' doc_ids and lengths."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_bytes = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(settings.pad_id, ID_TYPE).tobytes())
    return packed_pieces.groupBy("sequence_id").agg(
        F.rpad(token_bytes, settings.sequence_tokens * ID_TYPE.itemsize, padding).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )

"""Find and remove overlaps between documents and benchmark items.

Each task indexes its own documents, one shard at a time, and searches the index for every benchmark phrase. The
corpus is never shuffled. A benchmark too large for one broadcast is searched block by block, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.arrays import to_list_array
from holdfast.functions.columns import let
from holdfast.llm.decontamination.fm_index import NO_SYMBOL, FmIndex
from holdfast.llm.decontamination.phrases import Phrases, split_benchmark
from holdfast.llm.support.ragged import Ragged, concat_ranges
from holdfast.llm.support.texts import (
    NOT_ALPHANUMERIC,
    Words,
    as_bytes,
    split_words,
    iter_text_chunks,
    with_memory_release,
    find_word_boundaries,
)
from holdfast.session import materialize, release, releases_scratch

# Terminates each document in a shard's index. Word ids start at the next value.
DOCUMENT_END = 1
SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"


@dataclass(frozen=True)
class SearchSettings:
    """The word n-gram length that counts as contamination, and limits on how much text a task holds in memory."""

    window: int = 10
    shard_bytes: int = 2 * 2**20
    benchmark_block_bytes: int = 4 * 2**20


def _find_occurrences(
    shard: Words, phrases: Phrases
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, starting word offset and phrase index of every phrase match."""
    text = Ragged(
        shard.codes.values + DOCUMENT_END + 1, shard.codes.bounds
    ).closed_with(DOCUMENT_END)
    index = FmIndex(text.values)
    codes = (
        pc.index_in(phrases.vocabulary, value_set=shard.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    patterns = np.append(codes + DOCUMENT_END + 1, NO_SYMBOL)[phrases.words]
    in_vocab_phrases = np.flatnonzero((patterns != DOCUMENT_END).all(axis=1))
    first_rows, counts = index.search(patterns[in_vocab_phrases])
    positions = index.locate(concat_ranges(first_rows, counts))
    doc_indices = np.searchsorted(text.bounds, positions, "right") - 1
    return (
        doc_indices,
        positions - text.bounds[doc_indices],
        np.repeat(in_vocab_phrases, counts),
    )


def _merge_spans(
    texts: pa.Array, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges within each text and add their byte offsets."""
    stride = ends.max(initial=0) + 1
    order = np.argsort(doc_indices * stride + starts)
    doc_indices = doc_indices[order]
    starts = starts[order]
    ends = ends[order]
    running_max_end = np.maximum.accumulate(doc_indices * stride + ends)
    group_starts = np.flatnonzero(
        doc_indices * stride + starts > np.append(-1, running_max_end[:-1])
    )
    spans = np.column_stack(
        [starts[group_starts], np.maximum.reduceat(ends, group_starts)] * 2
    )
    spans_by_doc = Ragged.grouped(spans, doc_indices[group_starts], len(texts))
    matched_docs = np.flatnonzero(spans_by_doc.lengths)
    for i, content in zip(matched_docs, as_bytes(texts.take(matched_docs))):
        doc_spans, (start_bytes, end_bytes) = spans_by_doc.sequence(
            i
        ), find_word_boundaries(content, NOT_ALPHANUMERIC)
        doc_spans[:, 2], doc_spans[:, 3] = (
            start_bytes[doc_spans[:, 0]],
            end_bytes[doc_spans[:, 1] - 1],
        )
    return to_list_array(
        spans_by_doc.lengths, pa.StructArray.from_arrays(list(spans.T), SPAN_FIELDS)
    )


def _matched_item_ids(
    phrases: Phrases, doc_indices: np.ndarray, phrase_indices: np.ndarray, n_docs: int
) -> pa.ListArray:
    """Return the ids of the benchmark items matched in each document."""
    doc_indices, phrase_indices = np.unique(
        np.stack([doc_indices, phrase_indices]), axis=1
    )
    item_indices = phrases.items.take(phrase_indices)
    doc_indices, item_indices = np.unique(
        np.stack([doc_indices[item_indices.owners()], item_indices.values]), axis=1
    )
    return to_list_array(
        np.bincount(doc_indices, minlength=n_docs), phrases.item_ids.take(item_indices)
    )


def _search_shard(
    shard: pa.RecordBatch, phrases: Phrases
) -> dict[str, pa.Array | np.ndarray]:
    words = split_words(shard["text"], NOT_ALPHANUMERIC)
    doc_indices, starts, phrase_indices = _find_occurrences(words, phrases)
    ends = starts + (phrases.words[phrase_indices] != NO_SYMBOL).sum(axis=1)
    previous_spans = (
        pc.list_parent_indices(shard["spans"]),
        *shard["spans"].flatten().flatten()[:2],
    )
    spans = (
        np.append(new, old.to_numpy())
        for new, old in zip((doc_indices, starts, ends), previous_spans)
    )
    return {
        "n_words": words.codes.lengths,
        "spans": _merge_spans(shard["text"], *spans),
        "new_item_ids": _matched_item_ids(
            phrases, doc_indices, phrase_indices, shard.num_rows
        ),
    }


def _search_block(
    rows: DataFrame, phrases: Phrases, shard_bytes: int, carried: list[str]
) -> DataFrame:
    """Add the matches from one benchmark block to each row's spans and item_ids."""
    passthrough_df = rows.select(*carried, "item_ids")
    new_types = {
        "n_words": "long",
        "spans": SPANS_TYPE,
        "new_item_ids": "array<string>",
    }
    schema = passthrough_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in new_types.items()}
    ).schema
    passthrough_cols = passthrough_df.columns

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_text_chunks(batches, shard_bytes):
            yield pa.record_batch(
                {name: shard[name] for name in passthrough_cols}
                | _search_shard(shard, phrases)
            )

    item_ids = F.sort_array(
        F.array_compact(F.array_union("item_ids", "new_item_ids"))
    ).alias("item_ids")
    return rows.mapInArrow(with_memory_release(search_batches), schema).select(
        *carried, "n_words", "spans", item_ids
    )


@releases_scratch
def _search(
    rows: DataFrame, benchmark: DataFrame, settings: SearchSettings, carried: list[str]
) -> DataFrame:
    """Search the text column and return the `carried` passthrough columns plus n_words, spans and item_ids."""
    *earlier_blocks, last_block = split_benchmark(
        benchmark, settings.benchmark_block_bytes
    )

    def add_block_matches(
        df: DataFrame, block: DataFrame, columns: list[str]
    ) -> DataFrame:
        return _search_block(
            df,
            Phrases.of(block.toArrow(), settings.window),
            settings.shard_bytes,
            columns,
        )

    result_df = rows.withColumns(
        {
            "spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block in earlier_blocks:
        previous_df = result_df
        result_df = materialize(add_block_matches(result_df, block, rows.columns))
        release(previous_df)
    return add_block_matches(result_df, last_block, carried)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find every document span that matches `window` consecutive words of a benchmark item, or a whole shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Returns doc_id, n_words,
    spans and item_ids (sorted strings) for every input row, including duplicates and rows with a null id. A span is a
    maximal run of matched words, with zero-based start and exclusive end offsets in both words and UTF-8 bytes.
    Null and empty texts have no words, in both documents and items. An item with a null id still matches but is not
    listed, and a duplicate id is listed once. An empty benchmark matches nothing, and empty input returns no rows.
    A text larger than a shard is indexed on its own without being split. Other columns are ignored.
    """
    return _search(documents.select("doc_id", "text"), benchmark, settings, ["doc_id"])


def _replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in the text with `replacement`."""

    def split_on_spans(content: Column) -> Column:
        starts = F.array_prepend(spans["end_byte"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start_byte"], F.length(content).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.array_join(let(text.cast("binary"), split_on_spans), replacement)


def remove_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
    replacement: str = "\n",
) -> DataFrame:
    """Replace each span from `find_overlaps` with `replacement`, and drop documents whose words all matched.

    Texts are searched only once. Removing a span makes the words around it adjacent, and they are kept even if they
    form a new match. To prevent this, use a replacement with a word that appears in no item, such as " … ".

    If there is an n_chars column, it is updated for modified texts. Everything else is preserved, including null
    and empty texts, duplicate rows and columns of any name.
    """
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    overlaps = _search(
        documents.select("text", row_struct), benchmark, settings, ["text", "row"]
    )
    spans = F.col("spans")
    has_match = F.size("spans") > 0
    is_full_match = F.exists(
        spans, lambda span: span["end_word"] - span["start_word"] == F.col("n_words")
    )
    text = F.when(
        has_match, _replace_spans(F.col("text"), spans, replacement)
    ).otherwise(F.col("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(has_match, length).otherwise(F.col("row.n_chars"))
        )
    return (
        overlaps.where(~is_full_match)
        .withColumn("text", text)
        .select(row.alias("row"))
        .select("row.*")
    )

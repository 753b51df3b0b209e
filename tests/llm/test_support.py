import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.errors import MissingInputError
from holdfast.llm.support.groups import rebatch_by_key
from holdfast.llm.support.tables import in_fold, read_text_table
from holdfast.llm.support.texts import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    code_points,
    split_words,
    iter_text_chunks,
)
from tests.llm.corpus import make_documents, lower_words

PATTERNS = {
    WHITESPACE: r"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aZ9 \t\n\x0b\x00_.É 😀")),
    st.sampled_from(list(PATTERNS)),
)
def test_split_words_matches_reference_regex(texts, separators):
    vocabulary, word_ids = split_words(pa.array(["skipped", *texts])[1:], separators)
    actual = [
        [vocabulary[word_id].as_py().decode() for word_id in word_ids.sequence(i)]
        for i in range(len(texts))
    ]
    assert actual == [lower_words(text, PATTERNS[separators]) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.text()))
def test_code_points_round_trip(texts):
    points = code_points(pa.array(["skipped", *texts])[1:])
    assert ["".join(map(chr, points.sequence(i))) for i in range(len(texts))] == texts


def test_chunking_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", None, "bbb", "c" * 20, "d", "e"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in iter_text_chunks([batch, batch[:0]], 5)
    ]
    assert chunks == [["aa", None, "bbb"], ["c" * 20], ["d", "e"]]


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 3],
        [4],
    ]


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    doc_ids = [*range(-10, 30), None]
    actual = dict(
        make_documents(spark, [(doc_id, "") for doc_id in doc_ids])
        .select("doc_id", in_fold(4, 2))
        .collect()
    )
    assert actual == {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        for doc_id in doc_ids
    }


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="documents"):
        read_text_table(spark, str(tmp_path), "documents")

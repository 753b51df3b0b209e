import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.errors import MissingInputError
from holdfast.llm import jobs
from holdfast.llm.tokens.counting import count_tokens
from holdfast.llm.tokens.files import PIECE_MODEL, resolve_tokenizer_path
from holdfast.llm.tokens.pieces import PieceEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    to_sorted_tuples,
)

FRAGMENTS = (*"aeht .=-*\n\r▁é日", "  ", "the", "ing", "tion", "---", "<s>", " " * 15)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(resolve_tokenizer_path(PIECE_MODEL))


def encode_texts(encoder, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.sequence(i).tolist() for i in range(len(texts))]


def expected_rows(reference_tokenizer, rows):
    counts = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "")),
        )
        for doc_id, text in rows
    ]
    return to_sorted_tuples((*row, row[-1] > 4096) for row in counts)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
    )
)
def test_vectorized_bpe_matches_sentencepiece(library, encoder, texts):
    assert encode_texts(encoder, texts) == [library.encode(text) for text in texts]


def test_encoder_matches_sentencepiece_on_full_vocabulary_and_long_runs(
    library, encoder
):
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    runs = [
        fragment * count
        for fragment in FRAGMENTS
        for count in (85, 255, 256, 257, 5000)
    ]
    texts = [*pieces, "".join(pieces), *runs, *filter(None, EDGE_CASE_TEXTS)]
    assert encode_texts(encoder, texts) == library.encode(texts)


def test_counts_tokens_for_every_edge_case_row(library, odd_documents):
    assert to_sorted_tuples(count_tokens(odd_documents).collect()) == expected_rows(
        library, EDGE_CASE_ROWS
    )


def test_token_limit_is_inclusive(spark):
    counts_df = count_tokens(
        make_documents(spark, [(1, "a b c"), (2, "a b c d")]), limit=3
    )
    assert sorted(counts_df.collect()) == [(1, 5, 3, False), (2, 7, 4, True)]


def test_job_counts_tokens_for_every_document(spark, library, medium_dir):
    rows = zip(
        *pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert to_sorted_tuples(
        jobs.token_counts(spark, medium_dir).collect()
    ) == expected_rows(library, rows)


def test_empty_input_returns_no_counts_and_missing_tokenizer_raises(no_documents):
    assert count_tokens(no_documents).collect() == []
    with pytest.raises(MissingInputError, match="absent.model"):
        count_tokens(no_documents, "absent.model")

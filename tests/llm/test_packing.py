import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import jobs
from holdfast.llm.tokens import memo
from holdfast.llm.tokens.files import WORD_MODEL, resolve_tokenizer_path
from holdfast.llm.tokens.first_fit import TournamentTree
from holdfast.llm.tokens.json_tokenizer import JsonTokenizer
from holdfast.llm.tokens.packing import (
    PackingSettings,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, to_sorted_tuples

FRAGMENTS = (
    *"aB' \t\n\x0b\x0c\r\x01\x1c\x85 .1ΣİJ̌́",
    "'s",
    "<|endoftext|>",
    "<|",
    "|>",
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(WORD_MODEL)))


@pytest.fixture(scope="module")
def encode():
    return JsonTokenizer(resolve_tokenizer_path(WORD_MODEL)).encoder()


def expected_pieces(reference_tokenizer, rows, max_tokens=2048):
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for start in range(0, len(token_ids), max_tokens):
            piece = token_ids[start : start + max_tokens]
            yield doc_id, start, len(piece), len(token_ids), piece.tobytes()


def group_by_sequence(pieces, max_tokens=2048):
    """Group pieces by sequence ID in offset order, asserting that they are contiguous and fit in `max_tokens`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= max_tokens
        sequences[piece.sequence_id].append(piece)
    return sequences


def assert_encodes_like(reference_tokenizer, encode, texts):
    token_ids = encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [token_ids.sequence(i).tolist() for i in range(len(texts))] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10)))
def test_tournament_tree_matches_naive_first_fit(sizes):
    tree = TournamentTree(len(sizes), 10)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 10)
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, encode, texts):
    assert_encodes_like(library, encode, texts)


def test_full_cache_does_not_change_token_ids(library, encode, monkeypatch):
    monkeypatch.setattr(memo, "MAX_MEMO_BYTES", 100)
    for text in filter(None, EDGE_CASE_TEXTS):
        assert_encodes_like(library, encode, [text, "one two"])


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    assert_encodes_like(
        Tokenizer.from_file(str(path)),
        JsonTokenizer(path).encoder(),
        list(EDGE_CASE_TEXTS[1:]),
    )


def test_edge_case_rows_round_trip_through_packing(library, odd_documents):
    packing_settings = PackingSettings(sequence_tokens=256, group_pieces=50, pad_id=7)
    packed_df = pack_documents(odd_documents, packing_settings)
    pieces = packed_df.collect()
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(
        expected_pieces(library, EDGE_CASE_ROWS, 256)
    )
    assert to_sorted_tuples(
        pack_documents(odd_documents.repartition(3), packing_settings).collect()
    ) == to_sorted_tuples(pieces)
    expected = {
        seq_id: (
            (b"".join(piece.ids for piece in seq_pieces) + b"\7\0\0\0" * 256)[:1024],
            [piece.doc_id for piece in seq_pieces],
        )
        for seq_id, seq_pieces in group_by_sequence(pieces, 256).items()
    }
    assert {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in assemble_sequences(packed_df, packing_settings).collect()
    } == expected


def test_job_packs_every_token_once_with_little_padding(spark, library, medium_dir):
    rows = zip(
        *pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (*span, zlib.crc32(token_bytes), num_tokens)
        for *span, num_tokens, token_bytes in expected_pieces(library, rows)
    ]
    pieces = jobs.packing_plan(spark, medium_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        group_by_sequence(pieces)
    )


def test_empty_input_returns_no_sequences(no_documents):
    assert assemble_sequences(pack_documents(no_documents)).collect() == []

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import jobs
from holdfast.llm.dedup import minhash, verification
from holdfast.llm.dedup.components import connected_components
from holdfast.llm.dedup.crowds import DISSIMILAR_SIDE, prune_large_groups
from holdfast.llm.dedup.minhash import drop_near_duplicates, near_duplicate_groups
from holdfast.llm.dedup.sketches import (
    MinHashSettings,
    compute_parity_bitmaps,
    compute_shingle_sets,
    compute_signatures,
    compute_sketches,
)
from holdfast.llm.definitions import NEAR_DUPLICATES_SQL
from holdfast.session import small_frame
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    to_sorted_tuples,
    lower_words,
    run_sql,
    words,
)


def shingles(text, size):
    tokens = lower_words(text)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def min_id_by_component(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(rows, shingle_size):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in min_id_by_component(sets, edges).items()
    )


def apply_random_edits(base_words, seed, num_edits):
    edited = list(base_words)
    for position, word in zip(
        random.Random(seed).sample(range(len(base_words)), num_edits),
        words(seed, num_edits),
    ):
        edited[position] = word
    return edited


def make_adversarial_corpus():
    """Build a synthetic corpus where an LSH bucket's lowest-ID document is often not a near duplicate of the rest."""
    base = words(1, 200)
    chain = words(2, 400)
    passage = words(3, 60)
    texts = [
        *[base] * 100,
        *(apply_random_edits(base, 1000 + i, i % 16) for i in range(150)),
        *(chain[start : start + 100] for start in range(0, 300, 9)),
        *(passage + words(2000 + i, 2 + i % 20) for i in range(150)),
        *(words(3000 + i, 1 + i) for i in range(40)),
        *(words(4, 11), words(4, 9), words(5, 102), words(5, 81)),
    ]
    random.Random(0).shuffle(texts)
    return [(i - 50, " ".join(text)) for i, text in enumerate(texts)]


def test_signatures_estimate_jaccard_and_parity_bitmaps_bound_set_difference():
    texts = [
        " ".join(apply_random_edits(words(1, 300), num_edits, num_edits))
        for num_edits in (0, 3, 15, 60, 300)
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), 2)
    signatures = compute_signatures(shingle_sets, MinHashSettings())
    bitmaps = compute_parity_bitmaps(shingle_sets)
    for i, text in enumerate(texts):
        base = shingles(texts[0], 2)
        edited = shingles(text, 2)
        assert np.mean(signatures[0] == signatures[i]) == pytest.approx(
            len(base & edited) / len(base | edited), abs=0.08
        )
        assert np.bitwise_count(bitmaps[0] ^ bitmaps[i]).sum() <= len(base ^ edited)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((999, leaf) for leaf in range(100, 600)),
        *((rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(70)),
    ]
    edges_df = small_frame(
        spark,
        [(max(edge), min(edge)) for edge in edges * 2],
        "larger long, smaller long",
    )
    min_ids = min_id_by_component({node for edge in edges for node in edge}, edges)
    assert sorted(connected_components(edges_df).collect()) == sorted(
        item for item in min_ids.items() if item[0] != item[1]
    )


@pytest.mark.parametrize(("size", "block_rows"), [(2, 256), (5, 8)])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, size, block_rows):
    monkeypatch.setattr(verification, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(minhash, "CROWD_ROWS", block_rows)
    rows = make_adversarial_corpus()
    groups_df = near_duplicate_groups(
        make_documents(spark, rows), MinHashSettings(shingle_words=size)
    )
    assert sorted(groups_df.collect()) == brute_force_dedup(rows, size)


def test_pruning_large_boilerplate_group_preserves_side_only_for_duplicate_candidates(
    spark,
):
    boilerplate = words(1, 100)
    settings = MinHashSettings()
    suffixes = [
        *(words(100 + i, 15 if i < 300 else 30) for i in range(500)),
        words(100, 14),
    ]
    docs_df = make_documents(
        spark,
        [
            (doc_id, " ".join(boilerplate + suffix))
            for doc_id, suffix in enumerate(suffixes)
        ],
    )
    group_df = docs_df.selectExpr("doc_id", "doc_id AS side", "7 AS group")
    sides = dict(
        prune_large_groups(
            group_df, compute_sketches(docs_df, settings), docs_df, settings
        )
        .drop("group")
        .collect()
    )
    assert sides == dict.fromkeys(range(300), DISSIMILAR_SIDE) | {0: 0, 500: 500}


def test_edge_case_rows_without_words_or_id_are_not_grouped(odd_documents):
    min_ids = {100: -5}
    expected = [
        (
            doc_id,
            len(shingles(text, 5)),
            min_ids.get(doc_id, doc_id),
            doc_id not in min_ids,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        near_duplicate_groups(odd_documents).collect()
    ) == to_sorted_tuples(expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(odd_documents):
    input_df = odd_documents.union(odd_documents.where("doc_id = -5"))
    expected = [row for row in odd_documents.collect() if row.doc_id != 100]
    assert to_sorted_tuples(
        drop_near_duplicates(input_df).collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, medium_dir),
        run_sql(NEAR_DUPLICATES_SQL, medium_dir),
    )

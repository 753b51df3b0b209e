import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.definitions import WORD_COUNT_SCORES_SQL
from holdfast.llm.language_model.network import Network, NetworkShape
from holdfast.llm.language_model.scoring import score_documents
from holdfast.llm.language_model.training import AttentionModel, TrainingSettings
from holdfast.llm.language_model.vocabulary import PRIOR_PAIRS, Vocabulary
from holdfast.llm.support.ragged import Ragged, lengths_to_bounds
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    to_sorted_tuples,
    lower_words,
    generate_text,
    run_sql,
)

SHAPE = NetworkShape(window=8, symbols=16, width=8, hidden=12, classes=12)
SUBWORDS = 11


def to_ragged(sequences):
    return Ragged(
        np.array([token_id for sequence in sequences for token_id in sequence], int),
        lengths_to_bounds(list(map(len, sequences))),
    )


def untrained_model(shape=SHAPE):
    vocabulary = Vocabulary.of(np.ones(SUBWORDS + 1), np.arange(SUBWORDS) < 5, shape)
    return AttentionModel(
        TrainingSettings(shape, 3),
        vocabulary,
        shape.initial_weights(vocabulary.class_shares, 1),
    )


def random_model():
    """Build a model with fewer classes than subwords, randomised so that every weight affects the output."""
    model = untrained_model(
        NetworkShape(window=8, symbols=8, width=4, hidden=5, classes=4)
    )
    rng = np.random.default_rng(2)
    vocabulary = model.vocabulary
    weights = rng.normal(0, 0.5, len(model.weights))
    bigram_counts = vocabulary.pair_counts(
        vocabulary.targets(to_ragged(rng.integers(SUBWORDS, size=(9, 9)).tolist()))
    )
    return AttentionModel(model.settings, vocabulary.with_pairs(bigram_counts), weights)


def test_gradient_matches_finite_differences():
    model = random_model()
    rng = np.random.default_rng(3)
    symbols = rng.integers(8, size=(3, 8))
    classes = rng.integers(4, size=(3, 8))
    loss_mask = rng.random((3, 8)) < 0.8

    def compute_loss(weights):
        return (
            -Network(model.settings.shape, weights)
            .log_probabilities(symbols, classes)[loss_mask]
            .mean()
        )

    steps = 1e-6 * np.eye(len(model.weights))
    numerical_gradient = [
        (compute_loss(model.weights + step) - compute_loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    gradient = Network(model.settings.shape, model.weights).gradient(
        symbols, classes, loss_mask
    )
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)


@pytest.mark.parametrize("length", [0, 1, 7, 8, 9, 13, 30])
def test_next_token_distribution_sums_to_one_and_is_causal(length):
    context = [i * 7 % SUBWORDS for i in range(length)]
    log_probs = random_model().token_log_probabilities(
        to_ragged([context, *([*context, token_id, 3] for token_id in range(SUBWORDS))])
    )
    assert sum(
        math.exp(log_probs.sequence(i)[length]) for i in range(SUBWORDS + 1)
    ) == pytest.approx(1)
    for i in range(SUBWORDS):
        np.testing.assert_allclose(
            log_probs.sequence(i + 1)[:length], log_probs.sequence(0)[:length]
        )


def test_overlapping_windows_share_context_and_score_each_token_once():
    vocabulary = untrained_model().vocabulary
    targets = vocabulary.targets(
        to_ragged([[i % SUBWORDS for i in range(length)] for length in (14, 0, 7)])
    )
    symbols, classes, loss_mask = vocabulary.windows(targets, 8, 3)
    assert [
        "".join("x" if is_scored else "." for is_scored in row) for row in loss_mask
    ] == [
        *("xxxxxxxx", "...xxxxx", "...xx..."),
        *("x.......", "xxxxxxxx"),
    ]
    assert classes[loss_mask].tolist() == vocabulary.classes[targets.values].tolist()
    assert symbols[1, :3].tolist() == symbols[0, -3:].tolist()


def test_within_class_probabilities_depend_on_previous_symbol():
    # Subwords 0 and 1 share a class with the EOS token; subwords 2 and 3 form the other class.
    vocabulary = Vocabulary.of(
        np.ones(5), np.arange(4) < 2, NetworkShape(symbols=7, classes=2)
    )
    bigram_counts = vocabulary.pair_counts(vocabulary.targets(to_ragged([[0, 2]] * 30)))
    log_probs = vocabulary.with_pairs(bigram_counts).log_shares(
        vocabulary.targets(to_ragged([[0, 2], [0, 3], [1, 2]]))
    )
    p_seen, p_unseen = (
        (count + PRIOR_PAIRS / 2) / (30 + PRIOR_PAIRS) for count in (30, 0)
    )
    np.testing.assert_allclose(
        np.exp(log_probs[1::3]), [p_seen, p_unseen, 1 / 2], rtol=1e-6
    )


def test_rare_subwords_sharing_a_symbol_have_separate_bigram_counts():
    vocabulary = Vocabulary.of(
        np.ones(5), np.arange(4) < 2, NetworkShape(symbols=2, classes=2)
    )
    bigram_counts = vocabulary.pair_counts(
        vocabulary.targets(to_ragged([[0, 2], [1, 3]] * 30))
    )
    log_probs = vocabulary.with_pairs(bigram_counts).log_shares(
        vocabulary.targets(to_ragged([[0, 2], [0, 3], [1, 2], [1, 3]]))
    )
    p_seen, p_unseen = (
        (count + PRIOR_PAIRS / 2) / (30 + PRIOR_PAIRS) for count in (30, 0)
    )
    np.testing.assert_allclose(
        np.exp(log_probs[1::3]), [p_seen, p_unseen, p_unseen, p_seen], rtol=1e-6
    )


def test_joined_and_in_memory_bigrams_give_same_scores(spark):
    docs_df = make_documents(
        spark, [(doc_id, generate_text(doc_id % 7, 40)) for doc_id in range(20)]
    ).coalesce(1)
    in_memory_df, joined_df = (
        score_documents(docs_df, F.col("doc_id") % 7 == 0, max_head_pairs=limit)
        for limit in (2**19, 30)
    )
    assert [row.score for row in sorted(joined_df.collect())] == pytest.approx(
        [r.score for r in sorted(in_memory_df.collect())]
    )


def test_network_shape_rejects_fewer_symbols_than_classes():
    with pytest.raises(ValueError, match="fewer symbols"):
        NetworkShape(symbols=4, classes=6)


def test_attention_learns_dependencies_beyond_previous_token():
    rng = random.Random(4)
    sequences = [
        [token_id, 9, 10, token_id] for token_id in rng.choices(range(4), k=30_000)
    ]
    model = untrained_model()
    weights, num_tokens = model.trained_on(iter([to_ragged(sequences)]))
    log_probs = AttentionModel(
        model.settings, model.vocabulary, weights
    ).token_log_probabilities(to_ragged(sequences[:50]))
    assert num_tokens == 150_000
    assert np.exp(log_probs.values[3::5]).min() > 0.9


@pytest.mark.parametrize(
    ("max_head_words", "held_out_below"), [(2**19, 5), (3, 5), (2**19, 1000)]
)
def test_edge_case_baseline_scores_match_unigram_reference(
    odd_documents, max_head_words, held_out_below
):
    rows = [
        (
            doc_id,
            (doc_id or 999) < held_out_below or doc_id == 0,
            [*lower_words(text), " "],
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(base_score, 4) + 0,
        )
        for doc_id, held_out, tokens in rows
        for base_score in [
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            )
        ]
    ]
    held_out = F.coalesce("doc_id", F.lit(999)) < held_out_below
    actual = score_documents(
        odd_documents, held_out, max_head_words=max_head_words
    ).collect()
    assert to_sorted_tuples(
        (*row[:5], round(row.base_score, 4) + 0) for row in actual
    ) == to_sorted_tuples(expected)
    assert all(-math.inf < row.score < 0 for row in actual)
    assert np.ptp([row.score for row in actual if row.doc_id in (100, -5)]) < 1e-3


def test_held_out_texts_score_higher_than_shuffled_copies(spark):
    rng = random.Random(5)
    sentence = "the cat sat on a mat and then it ran off to bed".split()
    texts = [(sentence * 5)[rng.randrange(13) :] for _ in range(2000)]
    rows = [
        *enumerate(texts),
        *((-i, rng.sample(texts[i], len(texts[i]))) for i in range(1, 20)),
    ]
    scores_df = score_documents(
        make_documents(spark, [(doc_id, " ".join(text)) for doc_id, text in rows]),
        F.col("doc_id") < 20,
    )
    rows_by_id = {row.doc_id: row for row in scores_df.where("held_out").collect()}
    for doc_id in range(1, 20):
        assert rows_by_id[doc_id].base_score == pytest.approx(
            rows_by_id[-doc_id].base_score
        )
        assert (
            rows_by_id[-doc_id].score
            < rows_by_id[doc_id].base_score
            < rows_by_id[doc_id].score
        )


def test_model_beats_unigram_baseline_on_held_out_text(spark, large_dir):
    held_out_df = jobs.language_model_scores(spark, large_dir).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score


def test_empty_input_returns_no_scores(no_documents):
    assert score_documents(no_documents, F.lit(False)).collect() == []


def test_job_baseline_matches_reference_sql(spark, medium_dir):
    actual = jobs.language_model_scores(spark, medium_dir).toArrow()
    expected = run_sql(
        WORD_COUNT_SCORES_SQL, medium_dir, folds=actual.select(["doc_id", "held_out"])
    )
    assert_same_rows(actual.drop_columns(["held_out", "score"]), expected)

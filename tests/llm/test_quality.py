import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.llm import jobs
from holdfast.llm.definitions import BASE_QUALITY_SQL
from holdfast.llm.quality.decision_list import (
    DecisionList,
    Examples,
    cover,
    filter_by_rules,
    evaluate_rules,
    learn_decision_list,
)
from holdfast.llm.quality.rule_ensemble import (
    RuleEnsemble,
    filter_by_score,
    fit_rule_ensemble,
    score_quality,
)
from holdfast.llm.quality.rules import Condition, Rule, labelled_statistics
from holdfast.llm.quality.statistics import RATIOS, text_statistics
from holdfast.session import small_frame
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    to_sorted_tuples,
    generate_text,
    run_sql,
)

IS_MOSTLY_UPPERCASE = Rule((Condition("capital_share", True, 0.5),))
IS_LONG = Rule((Condition("n_words", True, 60),))


def labels(spark, rows):
    return small_frame(spark, rows, "doc_id long, quality int")


def labelled_corpus(spark, seeds):
    """Build synthetic documents and labels. Two in every eight are low quality: one uppercase, one symbol-heavy."""
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", " | ")}
    rows = [
        (seed, corruptions.get(seed % 8, str)(generate_text(seed, 20 + seed % 90)))
        for seed in seeds
    ]
    return make_documents(spark, rows), labels(
        spark, [(seed, int(seed % 8 > 1)) for seed in seeds]
    )


def test_base_statistics_match_reference_sql_on_edge_cases(spark, small_dir):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "a\n"], k=count)) for count in range(80)
    ]
    boundary_texts = [
        "a b c d e " * 2 + " ".join(map(str, range(count))) for count in (39, 40)
    ]
    docs_df = make_documents(
        spark, enumerate([*EDGE_CASE_TEXTS[:-1], *repetitive_texts, *boundary_texts])
    )
    stats_df = evaluate_rules(docs_df, DecisionList()).drop("kept", "reason")
    assert_same_rows(
        stats_df, run_sql(BASE_QUALITY_SQL, small_dir, documents=docs_df.toArrow())
    )


def test_counts_match_hand_computed_values(spark):
    text = "a b c d é #\n \na b c d é #\n \nz <z>"
    (row,) = evaluate_rules(
        make_documents(spark, [(1, text)]), DecisionList()
    ).collect()
    assert row == (1, 14, 16, 4, 1, 12, True, False, "too short or too repetitive")


def test_ratios_match_hand_computed_values(spark):
    docs_df = make_documents(spark, [(1, "Él 42! \nÉl 42! \n\nso # so"), (2, None)])
    assert sorted(
        text_statistics(docs_df, docs_df.doc_id).select("carried", *RATIOS).collect()
    ) == [
        (1, 3 / 15, 1 / 7, 2 / 15, 4 / 15, 0, 4 / 7, 1 / 3, 2 / 3, 15 / 7, 7 / 3),
        (2, *[0] * len(RATIOS)),
    ]


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.85) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    rules = cover(Examples(features, true_labels ^ (rng.random(6000) < 0.03)))
    assert len(rules) <= 6
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], axis=0) == true_labels)
        > 0.99
    )


def test_first_matching_rule_applies_and_threshold_is_exclusive(spark):
    rows = enumerate(
        [
            generate_text(1, 60),
            generate_text(1, 61),
            generate_text(1, 61).upper(),
            "TOO SHORT",
        ]
    )
    verdicts_df = evaluate_rules(
        make_documents(spark, rows), DecisionList((IS_MOSTLY_UPPERCASE, IS_LONG))
    )
    assert [row[-2:] for row in sorted(verdicts_df.collect())] == [
        (True, "default"),
        (False, "n_words > 60"),
        (False, "capital_share > 0.5"),
        (False, "too short or too repetitive"),
    ]


def test_both_models_filter_unseen_documents_without_python_udfs(spark, plans_behind):
    train_data, (unseen_df, _) = labelled_corpus(spark, range(400)), labelled_corpus(
        spark, range(1000, 1200)
    )
    decision_list = learn_decision_list(*train_data)
    ensemble = fit_rule_ensemble(*train_data)
    assert len(decision_list.rules) == 2 and 0 < len(ensemble.weights) < 40
    for filtered_df in (
        filter_by_rules(unseen_df, decision_list),
        filter_by_score(unseen_df, ensemble),
    ):
        assert {row.doc_id for row in filtered_df.collect()} == {
            seed for seed in range(1000, 1200) if seed % 8 > 1
        }
        plans = plans_behind(filtered_df)
        assert "Python" not in plans and "Arrow" not in plans


def test_filtering_tokenizes_each_text_once(spark, small_dir, plans_behind):
    filtered_df = filter_by_rules(
        spark.read.parquet(f"{small_dir}/documents.parquet"),
        DecisionList((IS_MOSTLY_UPPERCASE, IS_LONG)),
    )
    assert plans_behind(filtered_df).count(r"[^\x20\x09-\x0D]+, 0)") == 1


def test_training_sample_is_capped_and_excludes_invalid_labels(spark, odd_documents):
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (3, 1),
        (3, 0),
        (100, 1),
        (100, 1),
        (None, 1),
        (555, 1),
    ]
    examples_df = labelled_statistics(
        odd_documents, labels(spark, edge_case_labels), 10
    )
    assert sorted(examples_df.select("n_words", "good").collect()) == [
        (0, False),
        (1, False),
        (60, True),
    ]
    docs_df, labels_df = labelled_corpus(spark, range(400))
    sample = sorted(labelled_statistics(docs_df, labels_df, 25).collect())
    assert len(sample) == 25 and sample == sorted(
        labelled_statistics(docs_df.repartition(3), labels_df, 25).collect()
    )


def test_edge_case_rows_are_evaluated_independently_and_not_modified(odd_documents):
    rows = odd_documents.collect()
    ensemble = RuleEnsemble(2.0, {Rule((Condition("n_words", False, 0),)): -4.0})
    scores = (
        score_quality(odd_documents, ensemble)
        .selectExpr("doc_id", "round(score, 3)", "predicted")
        .collect()
    )
    non_blank_rows = [row for row in rows if (row.text or "").split()]
    expected = [
        (row.doc_id, 0.881, 1) if row in non_blank_rows else (row.doc_id, 0.119, 0)
        for row in rows
    ]
    assert to_sorted_tuples(scores) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        filter_by_score(odd_documents, ensemble).collect()
    ) == to_sorted_tuples(non_blank_rows)
    passing_rows = [
        row for row in non_blank_rows if row.doc_id in (6, 11, 100, -5, None)
    ]
    assert to_sorted_tuples(
        filter_by_rules(odd_documents, DecisionList()).collect()
    ) == to_sorted_tuples(passing_rows)


@pytest.mark.parametrize(
    ("known", "score", "keeps"),
    [([], 1 / 2, True), ([(100, 0)], 1 / 3, False), ([(100, 1), (-5, 0)], 1 / 2, True)],
)
def test_uninformative_labels_produce_constant_models(
    spark, odd_documents, known, score, keeps
):
    assert learn_decision_list(odd_documents, labels(spark, known)) == DecisionList(
        (), keeps
    )
    scores_df = score_quality(
        odd_documents, fit_rule_ensemble(odd_documents, labels(spark, known))
    )
    assert [row.score for row in scores_df.select("score").distinct().collect()] == [
        pytest.approx(score)
    ]


def test_empty_input_returns_no_verdicts_or_scores(spark, no_documents):
    labels_df = labels(spark, [(1, 1), (2, 0)])
    assert (
        evaluate_rules(
            no_documents, learn_decision_list(no_documents, labels_df)
        ).collect()
        == []
    )
    assert (
        score_quality(
            no_documents, fit_rule_ensemble(no_documents, labels_df)
        ).collect()
        == []
    )


def test_rule_job_matches_reference_sql_and_labels(spark, medium_dir):
    verdicts = jobs.quality_rule_verdicts(spark, medium_dir).toArrow()
    assert_same_rows(
        verdicts.drop_columns(["kept", "reason"]), run_sql(BASE_QUALITY_SQL, medium_dir)
    )
    labelled = verdicts.to_pandas().merge(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    )
    assert not labelled.kept[labelled.base_failed].any()
    assert (labelled.kept == (labelled.quality == 1))[
        ~labelled.base_failed
    ].mean() > 0.98


def test_score_job_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path
):
    scores = jobs.quality_scores(spark, medium_dir).toArrow()
    labelled = scores.to_pandas().merge(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    )
    held_out = labelled[labelled.held_out]
    assert (
        brute_force.auc(held_out.quality.to_numpy(), held_out.score.to_numpy()) > 0.97
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.95

    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    labelled.assign(quality=labelled.quality.where(~labelled.held_out, 0)).to_parquet(
        tmp_path / "labels.parquet"
    )
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores)

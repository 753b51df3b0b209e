import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.language_id.centroids import spherical_k_means
from holdfast.llm.language_id.identification import identify_languages
from holdfast.llm.language_id.ngrams import NUM_FEATURES, count_ngrams
from holdfast.session import small_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_sorted_tuples,
    generate_text,
    with_clashing_columns,
)

# Synthetic languages. The last one uses two scripts, so a single centroid cannot represent it.
SCRIPTS = (
    ("aa", SYLLABLES),
    ("bb", ("sch", "ung", "ei", "ver", "keit", "ö", "tz", "au")),
    ("cc", ("пра", "во", "ст", "ли", "же", "ня", "ко", "ду")),
    ("cc", ("pra", "wy", "st", "lj", "že", "nja", "cz", "du")),
)
UNSEEN_SCRIPT = ("αλ", "φα", "βη", "τα", "γα", "μμ", "ka")


def labelled(spark, rows):
    return with_clashing_columns(
        small_frame(spark, rows, "doc_id long, text string, lang string").coalesce(2)
    )


def ngrams(text):
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    counts = Counter(
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    )
    return counts if padded.strip() else Counter()


def test_cosine_similarities_match_reference_ngram_counts():
    texts = ["Abab, ab!", "", "12 ...", "ÉTÉ ab 7été", "b"]
    vectors = count_ngrams(pa.array(texts)).tf_idf(np.ones(NUM_FEATURES, np.float32))
    weights = [
        {gram: 1 + np.log(count) for gram, count in ngrams(text).items()}
        for text in texts
    ]
    norms = [np.linalg.norm(list(doc_weights.values())) or 1 for doc_weights in weights]
    dot_products = [
        sum(value * weights[0].get(gram, 0) for gram, value in doc_weights.items())
        for doc_weights in weights
    ]
    actual = vectors.dot(vectors.total(np.arange(5) == 0)[None])[:, 0]
    np.testing.assert_allclose(
        actual, np.array(dot_products) / norms / norms[0], atol=1e-6
    )


def test_k_means_separates_scripts_of_same_language():
    script_ids = np.random.default_rng(0).integers(2, 4, 30)
    texts = [
        generate_text(seed, 80, SCRIPTS[script_id][1])
        for seed, script_id in enumerate(script_ids)
    ]
    vectors = count_ngrams(pa.array(texts)).tf_idf(np.ones(NUM_FEATURES, np.float32))
    assert (
        len(
            set(
                zip(
                    script_ids,
                    vectors.dot(spherical_k_means(vectors, 2)).argmax(axis=1),
                )
            )
        )
        == 2
    )


def test_classifies_held_out_texts_despite_label_noise_and_rejects_unseen_script(spark):
    def make_row(doc_id, lang=None):
        return (
            doc_id,
            generate_text(abs(doc_id) * 2 + (doc_id < 0), 60, SCRIPTS[doc_id % 4][1]),
            lang or SCRIPTS[doc_id % 4][0],
        )

    train_rows = [make_row(i, "bb" if i % 40 == 0 else None) for i in range(400)]
    test_rows = [
        *(make_row(-i, "zz") for i in range(1, 41)),
        (-100, generate_text(1, 60, UNSEEN_SCRIPT), "aa"),
    ]
    predictions = (
        identify_languages(
            labelled(spark, [*train_rows, *test_rows]), F.col("doc_id") < 0
        )
        .where("held_out")
        .collect()
    )
    expected = {-i: SCRIPTS[-i % 4][0] for i in range(1, 41)} | {-100: "und"}
    assert {row.doc_id: row.language for row in predictions} == expected


@pytest.mark.parametrize("lang", ["aa", None])
def test_edge_case_rows_are_undetermined_without_letters_or_training_labels(
    spark, lang
):
    predictions = identify_languages(
        labelled(spark, [(*row, lang) for row in EDGE_CASE_ROWS]), F.col("doc_id") == 4
    ).collect()
    expected = [
        (doc_id, lang if lang and any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.nearest) for row in predictions
    ) == to_sorted_tuples(expected)
    assert all(
        0 < row.score <= 1 if row.nearest != "und" else row.score == 0 and row.rejected
        for row in predictions
    )


def test_ties_are_broken_by_language_name(spark):
    predictions_df = identify_languages(
        labelled(spark, [(1, generate_text(1), "zz"), (2, generate_text(1), "yy")]),
        F.lit(False),
    )
    assert [row.language for row in predictions_df.collect()] == ["yy", "yy"]


def test_empty_input_returns_no_predictions(spark):
    assert identify_languages(labelled(spark, []), F.lit(False)).collect() == []


def test_job_identifies_languages_of_held_out_documents(spark, medium_dir):
    predictions = jobs.document_languages(spark, medium_dir).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    )
    assert len(held_out) > 200
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.rejected.mean() < 0.05

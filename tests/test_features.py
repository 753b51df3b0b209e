import numpy as np

from holdfast.functions import customer as rules
from holdfast.functions import vectors
from holdfast.plans import preparation
from holdfast.session import small_frame
from tests.compare import assert_same_rows
from tests.tables import make_customer, vector_rows, write_customers


def test_tenure_bucket_upper_bounds_are_inclusive(spark):
    in_range = {
        0: "0-12",
        12: "0-12",
        13: "13-24",
        24: "13-24",
        25: "25-48",
        48: "25-48",
        49: "49+",
        1000: "49+",
    }
    cases = [
        (-1, None, "0-12"),
        *((months, bucket, bucket) for months, bucket in in_range.items()),
        (1001, None, "49+"),
    ]
    df = small_frame(spark, [case[:1] for case in cases], "tenure int")
    assert (
        df.select(
            "tenure", rules.tenure_bucket(), rules.clamped_tenure_bucket()
        ).collect()
        == cases
    )


def test_high_cardinality_column_is_encoded_and_scaled(spark, tmp_path):
    records = [
        make_customer(
            str(i), payment_method=f"Wallet {i % 300}", churn=["No", "Yes"][i % 2]
        )
        for i in range(400)
    ]
    data_dir = write_customers(tmp_path, records)
    train_pdf = (
        preparation.standardize_features(spark, data_dir)
        .where("subset = 'train'")
        .toPandas()
    )
    scaled = np.stack(train_pdf.features)
    assert scaled.shape == (320, 13 + 299)
    np.testing.assert_allclose(scaled.mean(axis=0), 0, atol=1e-12)
    np.testing.assert_allclose(scaled.std(axis=0), scaled.any(axis=0), atol=1e-12)


def test_wide_vector_fallback_matches_unrolled_expressions(spark, monkeypatch):
    rng = np.random.default_rng(1)
    df, (vector_a, vector_b) = (
        vector_rows(spark, rng.normal(size=(5, 7))),
        rng.random((2, 7)) + 1,
    )

    def compute_results():
        elementwise_cols = (
            func("features", vector_a, vector_b)
            for func in (vectors.weighted_differences, vectors.standardized)
        )
        per_row_df = df.select(
            vectors.dot("features", vector_a),
            vectors.magnitude_keys("features", 7, 9),
            *elementwise_cols,
        )
        aggregated_df = df.agg(
            vectors.mean("features", 7), vectors.mean_magnitude("features", 7)
        )
        return per_row_df.toDF(*"abcd"), aggregated_df.toDF(*"ab")

    unrolled_results = compute_results()
    monkeypatch.setattr(vectors, "MAX_WRITTEN_OUT", 3)
    for actual_df, expected_df in zip(compute_results(), unrolled_results):
        assert_same_rows(actual_df, expected_df)

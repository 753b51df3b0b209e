"""Test jobs against small, hand-calculated examples that include ties and nulls.

The synthetic model has baseline churn odds of 1:3 and an odds ratio of 3 for each of its features: senior citizen,
partner and phone service. Every predicted probability is therefore 1/4, 1/2, 3/4 or 9/10.
"""

import json
import math
from datetime import UTC, datetime

import pytest

from holdfast.catalog import JOBS
from holdfast.schema import EXPORT_HEADER, STORE_TABLES
from tests.odd_rows import numbered_lines
from tests.tables import csv_line, make_customer, write_tables

LOG_3 = math.log(3)
FEATURES = ("senior_citizen", "partner", "phone_service")
MODEL = {
    "saved_models": [{"model_name": "logistic", "intercept": -LOG_3}],
    "model_features": [
        {
            "feature": name,
            "feature_no": feature_no,
            "scaler_mean": 0,
            "scaler_std": 2,
            "background": 0,
        }
        | {"coefficient": 2 * LOG_3}
        for feature_no, name in enumerate(FEATURES, 1)
    ],
}
MONTHLY_CONTRACT = "Month-to-month"
CUSTOMERS = [
    make_customer(
        "A", senior_citizen=1, partner="Yes", monthly_charges=100.0, churn="Yes"
    ),  # P(churn) = 9/10
    make_customer("B", senior_citizen=1, monthly_charges=40.0),  # P(churn) = 3/4
    make_customer("C", monthly_charges=60.0, churn=None),  # P(churn) = 1/2
    make_customer(
        "D", partner="Yes", monthly_charges=None, payment_method=None, churn="yes"
    ),  # P(churn) = 3/4
    make_customer(
        "E", phone_service=None, monthly_charges=-20.0, contract=None
    ),  # P(churn) = 1/4
]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, customers=CUSTOMERS, **table_overrides):
        data_dir = write_tables(
            tmp_path, MODEL | dict.fromkeys(STORE_TABLES, customers) | table_overrides
        )
        actual = sorted(map(tuple, JOBS[job_name](spark, data_dir).collect()), key=repr)
        approx_rows = [
            tuple(
                pytest.approx(cell) if isinstance(cell, float) else cell for cell in row
            )
            for row in expected
        ]
        assert actual == [
            row for _, row in sorted(zip(map(repr, expected), approx_rows))
        ]

    return assert_job_output


def to_export_lines(*records):
    return [",".join(EXPORT_HEADER), *map(csv_line, records)]


def make_score_request(request_id, requester_id, day, **payload_fields):
    requested_at = day and datetime(2024, 3, day, 23, 59, tzinfo=UTC)
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "customer_id": requester_id,
        "payload": json.dumps(payload_fields),
    }


def test_churn_causes_break_ties_by_feature_order(check):
    # senior_citizen and partner each have a mean of 2/5, so each contributes 3/5 of its weight. They tie for customer A.
    expected = [
        (MONTHLY_CONTRACT, "senior_citizen", 2, 200 / 3, 0.6 * LOG_3),
        (MONTHLY_CONTRACT, "partner", 1, 100 / 3, 0.6 * LOG_3),
    ]
    check("churn_causes_by_contract", expected)


def test_aggregates_churn_outcomes_by_risk_level(check):
    check(
        "risk_level_outcomes",
        [
            ("logistic", "High", 3, 0.8, 1 / 3, 1.0),
            ("logistic", "Medium", 1, 0.5, 0.0, 0.0),
            ("logistic", "Low", 1, 0.25, 0.0, 0.0),
        ],
    )


def test_backtest_ranks_active_customers_by_stored_risk(check):
    later_snapshot = [
        make_customer(customer_id, churn=churn)
        for customer_id, churn in zip("ABCDE", ("Yes", "Yes", "Yes", None, "yes"))
    ]
    expected = [
        ("logistic", 1, 1, 1, 40.0, 0.5, 2.0),
        ("logistic", 3, 1, 0, 0.0, 0.5, 0.0),
        ("logistic", 6, 1, 1, 60.0, 1.0, 2.0),
        ("logistic", 8, 1, 0, 0.0, 1.0, 0.0),
    ]
    check(
        "backtest_risk_ranking",
        expected,
        export_lines=numbered_lines({"1.csv": to_export_lines(*later_snapshot)}),
    )

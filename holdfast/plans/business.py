"""Business reporting jobs. A customer has churned if ``churn`` is exactly 'Yes'; null keys form their own group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.questions import (
    QUESTIONS,
    Answers,
    answer_question,
    find_question,
)
from holdfast.session import map_concurrently, output_folder, releases_scratch
from holdfast.sources.store import read_store
from holdfast.sources.tables import write_csv
from holdfast.sources.versions import publishing


@releases_scratch
def business_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Answer all thirteen questions, or those in `names`, in a single pass over the store.

    Each answer is published as a separate CSV report. The result combines them in long format, one value per row.
    """
    answers = Answers(
        read_store(spark, data_dir),
        [*map(find_question, dict.fromkeys(names))] if names else QUESTIONS,
    )
    reports = answers.by_name()
    with publishing(spark, output_folder(spark, out_dir)) as folder:
        map_concurrently(
            spark, lambda name: write_csv(reports[name], folder, name), reports
        )
    return answers.long_form()


def _run_question(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return answer_question(read_store(spark, data_dir), find_question(name))


def overall_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of customers who have churned."""
    return _run_question(spark, data_dir, "overall_churn_rate")


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate by contract type, highest rate first."""
    return _run_question(spark, data_dir, "churn_by_contract")


def churn_by_internet_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate by internet service type, highest rate first."""
    return _run_question(spark, data_dir, "churn_by_internet_service")


def tenure_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tenure by churn status."""
    return _run_question(spark, data_dir, "tenure_by_churn")


def monthly_charges_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average monthly charges by churn status."""
    return _run_question(spark, data_dir, "monthly_charges_by_churn")


def top_churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (contract, payment method) segments by churn rate, among those with at least 30 customers."""
    return _run_question(spark, data_dir, "top_churn_segments")


def monthly_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total monthly charges of churned customers."""
    return _run_question(spark, data_dir, "monthly_revenue_at_risk")


def new_unsupported_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and churn rate of the segment with under six months of tenure and no tech support."""
    return _run_question(spark, data_dir, "new_unsupported_churn")


def churn_by_addon_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate by number of add-on services."""
    return _run_question(spark, data_dir, "churn_by_addon_count")


def churn_by_paperless_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate by paperless billing status."""
    return _run_question(spark, data_dir, "churn_by_paperless_billing")


def churn_by_tech_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate by tech support status."""
    return _run_question(spark, data_dir, "churn_by_tech_support")


def churn_by_senior_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate by senior citizen status."""
    return _run_question(spark, data_dir, "churn_by_senior_status")


def churn_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and churn rate by payment method, highest rate first."""
    return _run_question(spark, data_dir, "churn_by_payment_method")

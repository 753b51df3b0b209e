"""Jobs that score the stored customers with the saved models and evaluate the scores against actual outcomes.

The models are read from `model_dir`, which defaults to `data_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import customer, risk
from holdfast.operators import features, ingest, metrics
from holdfast.schema import KEY, LABEL
from holdfast.scoring import backtest, retention
from holdfast.scoring.customers import score_customers
from holdfast.session import output_folder, releases_scratch, repartition_if_small
from holdfast.sources.export_files import read_export
from holdfast.sources.model_files import load_models, load_scaler, write_models
from holdfast.sources.store import read_store
from holdfast.sources.tables import write_report, write_table
from holdfast.sources.versions import publishing


def align_to_saved_columns(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode customers as unscaled vectors with the same features, in the same order, as the saved models use."""
    feature_names = load_scaler(spark, model_dir or data_dir).names
    return features.derive(read_store(spark, data_dir).unlabelled()).select(
        KEY, features.encode(feature_names)
    )


def score_stored_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish every customer's churn probability, predicted class and risk level for each saved model."""
    customers_df = repartition_if_small(read_store(spark, data_dir).unlabelled(), KEY)
    scored_df = score_customers(customers_df, load_models(spark, model_dir or data_dir))
    predictions_df = scored_df.withColumns(
        {"predicted": risk.predicted(), "risk_level": risk.risk_level()}
    )
    with publishing(spark, output_folder(spark, out_dir)) as folder:
        return write_table(predictions_df, folder, "scores")


def _score_labelled_customers(
    spark: SparkSession, data_dir: str, model_dir: str | None, *kept: str
) -> tuple[DataFrame, list[str]]:
    """Score the labelled customers and return the scores along with the model names."""
    bundle = load_models(spark, model_dir or data_dir)
    customers_df = repartition_if_small(read_store(spark, data_dir).labelled(), KEY)
    return score_customers(customers_df, bundle, LABEL, *kept), list(bundle.models)


def confusion_matrices(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the 2x2 confusion matrix of each saved model."""
    return metrics.confusion_matrices(
        *_score_labelled_customers(spark, data_dir, model_dir)
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish a CSV report of each saved model's accuracy, precision, recall, F1 and ROC-AUC, highest F1 first."""
    leaderboard_df = metrics.leaderboard(
        metrics.summary(*_score_labelled_customers(spark, data_dir, model_dir))
    )
    with publishing(spark, output_folder(spark, out_dir)) as folder:
        return write_report(leaderboard_df, folder, "model_comparison")


def publish_best_model(
    spark: SparkSession, data_dir: str, root: str, model_dir: str | None = None
) -> None:
    """Publish only the model with the highest F1, along with its scaler, feature list and background means."""
    leaderboard_df = metrics.leaderboard(
        metrics.summary(*_score_labelled_customers(spark, data_dir, model_dir))
    )
    best_model_name = leaderboard_df.where("f1_rank = 1").first().model_name
    with publishing(spark, root) as folder:
        write_models(
            spark, load_models(spark, model_dir or data_dir, [best_model_name]), folder
        )


def classification_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the per-class and averaged precision, recall and F1 of each saved model."""
    return metrics.classification_report(
        *_score_labelled_customers(spark, data_dir, model_dir)
    )


def roc_curves(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the full ROC curve of each saved model, with one point per distinct probability at 6 decimal places."""
    return metrics.roc_points(*_score_labelled_customers(spark, data_dir, model_dir))


def approx_roc_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Approximate each saved model's ROC-AUC to within 0.001, using a small histogram of all scores."""
    return metrics.approximate_auc(
        *_score_labelled_customers(spark, data_dir, model_dir)
    )


def threshold_tradeoff(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare missed churners and their revenue with unnecessary offers, for each threshold from 0% to 100%."""
    return metrics.threshold_tradeoff(
        *_score_labelled_customers(spark, data_dir, model_dir, "monthly_charges")
    )


def risk_level_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare predicted and observed churn within the High, Medium and Low risk levels."""
    return metrics.outcomes_by_level(
        _score_labelled_customers(spark, data_dir, model_dir)[0]
    )


@releases_scratch
def backtest_risk_ranking(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure how many of the churners in the newer export each model's risk deciles would have captured.

    Scores use only stored values. Labels come from the export, and customers missing from it are excluded.
    """
    store = read_store(spark, data_dir)
    bundle = load_models(spark, model_dir or data_dir)
    outcomes_df = ingest.load(
        read_export(spark, data_dir), attributes=("churn",)
    ).records.select(KEY, customer.churn_label())
    cohort_df = repartition_if_small(
        retention.filter_active_customers(
            store.unlabelled(), store["churn_status"]
        ).join(outcomes_df, KEY),
        KEY,
    )
    return backtest.compute_gains_by_decile(
        score_customers(cohort_df, bundle, LABEL, "monthly_charges")
    )

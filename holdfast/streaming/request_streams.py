"""Streaming jobs that process scoring requests.

Results are independent of arrival order, micro-batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import risk
from holdfast.functions.risk import PROBABILITY_COLUMN, REASON_COUNT
from holdfast.functions.times import utc_hour
from holdfast.operators import requests
from holdfast.operators.requests import ENVELOPE
from holdfast.schema import KEY
from holdfast.scoring.answers import ANSWER_COLUMNS, respond, score_requests
from holdfast.session import output_folder, repartition_if_small
from holdfast.sources.model_files import load_served
from holdfast.sources.responses import read_responses, response_sink
from holdfast.sources.tables import stream_table
from holdfast.streaming.deliveries import deduplicate_deliveries
from holdfast.streaming.runner import TriggerSettings, run
from holdfast.streaming.tables import UpsertTable


def _read_request_stream(
    spark: SparkSession, data_dir: str, pace: TriggerSettings
) -> DataFrame:
    return stream_table(spark, data_dir, "score_requests", pace.files_per_batch)


def _read_deduplicated_requests(
    spark: SparkSession, data_dir: str, pace: TriggerSettings
) -> DataFrame:
    return deduplicate_deliveries(
        _read_request_stream(spark, data_dir, pace), "request_id"
    )


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    reason_count: int = REASON_COUNT,
) -> DataFrame:
    """Respond to each request exactly once as it arrives, and return all responses so far.

    Responses and quarantined requests are appended to ``responses/`` as JSON records, in one commit per batch.
    """
    root = output_folder(spark, out_dir)
    bundle = load_served(spark, model_dir or data_dir, model_name)
    responses = respond(
        requests.parse(_read_deduplicated_requests(spark, data_dir, pace)),
        bundle,
        reason_count,
    )
    run(spark, response_sink(responses, f"{root}/responses"), root, pace)
    return read_responses(spark, f"{root}/responses").select(*ANSWER_COLUMNS)


def latest_risk_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table that `stream_latest_risk` maintains in its output directory."""
    schema = f"{KEY} string, request_id bigint, requested_at timestamp, {PROBABILITY_COLUMN} double, risk_level string"
    return UpsertTable(
        spark, f"{root}/latest_risk", schema, [KEY], ["requested_at", "request_id"]
    )


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    model_name: str | None = None,
) -> DataFrame:
    """Upsert the latest score for each customer and return the table. The streaming query is stateless."""
    root = output_folder(spark, out_dir)
    bundle = load_served(spark, model_dir or data_dir, model_name)
    table = latest_risk_table(spark, root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = requests.parse(repartition_if_small(batch_df)).where(
            requests.is_valid()
        )
        scored_df = score_requests(valid_df, bundle, *ENVELOPE).drop("model_name")
        table.upsert(batch_id, scored_df.withColumns(risk.display_score_columns()))
        table.compact(pace.batches_per_compaction)

    run(
        spark,
        _read_request_stream(spark, data_dir, pace)
        .dropna(subset=KEY)
        .writeStream.foreachBatch(process_batch),
        root,
        pace,
    )
    return table.read()


def hourly_counts_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table that `stream_hourly_risk_counts` maintains. Counts only grow, so the highest is the latest."""
    schema = "hour_start timestamp, outcome string, request_count bigint, mean_probability double"
    return UpsertTable(
        spark,
        f"{root}/hourly_counts",
        schema,
        ["hour_start", "outcome"],
        ["request_count"],
    )


def stream_hourly_risk_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    model_name: str | None = None,
) -> DataFrame:
    """Maintain and return request counts per UTC hour and risk level, including invalid and late requests."""
    root = output_folder(spark, out_dir)
    bundle = load_served(spark, model_dir or data_dir, model_name)
    table = hourly_counts_table(spark, root)
    parsed_df = requests.parse(_read_deduplicated_requests(spark, data_dir, pace))
    is_valid = requests.is_valid()
    outcome = F.when(is_valid, risk.risk_level()).otherwise("Invalid")
    counts = (
        score_requests(parsed_df, bundle, "requested_at", "status")
        .groupBy(utc_hour("requested_at").alias("hour_start"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("request_count"),
            F.avg(F.when(is_valid, F.col(PROBABILITY_COLUMN))).alias(
                "mean_probability"
            ),
        )
    )

    def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, updated_counts)
        table.compact(pace.batches_per_compaction)

    run(
        spark,
        counts.writeStream.outputMode("update").foreachBatch(process_batch),
        root,
        pace,
    )
    return table.read()

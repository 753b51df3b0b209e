"""Streaming jobs that process the customer update feed.

Results are independent of arrival order, micro-batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import customer, risk
from holdfast.functions.risk import PROBABILITY_COLUMN
from holdfast.operators import running_totals, updates
from holdfast.operators.skew import salted_join
from holdfast.operators.store import Store
from holdfast.schema import ATTRIBUTES, KEY, RECORD_COLUMNS, SCHEMAS, typed_columns
from holdfast.scoring.customers import score_customers
from holdfast.session import (
    materialize,
    output_folder,
    releases_scratch,
    run_concurrently,
    repartition_if_small,
)
from holdfast.sources import files
from holdfast.sources.model_files import load_served
from holdfast.sources.store import read_store, write_store
from holdfast.sources.tables import stream_table
from holdfast.sources.versions import get_latest_version, publishing
from holdfast.streaming.deliveries import deduplicate_deliveries
from holdfast.streaming.keyed_state import track_latest_records
from holdfast.streaming.runner import TriggerSettings, run
from holdfast.streaming.tables import REWRITE_SHARE, BatchLog, UpsertTable

# A stream's initial data is published under this version, which precedes the first batch's version.
SEED_VERSION = 0


def _read_update_stream(
    spark: SparkSession, data_dir: str, pace: TriggerSettings
) -> DataFrame:
    return stream_table(spark, data_dir, "customer_updates", pace.files_per_batch)


def _latest_updates_table(spark: SparkSession, root: str) -> UpsertTable:
    schema = f"{KEY} string, exported_at timestamp, update_id bigint, {typed_columns(ATTRIBUTES)}"
    return UpsertTable(spark, f"{root}/winners", schema, [KEY], updates.RECENCY)


def _quarantine_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, f"{root}/quarantine", SCHEMAS["customer_updates"])


def _read_pending_updates(spark: SparkSession, root: str) -> DataFrame:
    return _latest_updates_table(spark, root).read(
        since=get_latest_version(spark, f"{root}/store").number
    )


def read_live_store(spark: SparkSession, root: str) -> Store:
    """Read the four tables that `stream_updates_into_store` maintains in `root`, with all committed batches applied."""
    return updates.upsert_records(
        read_store(spark, f"{root}/store"), _read_pending_updates(spark, root)
    )


def read_quarantined_updates(spark: SparkSession, root: str) -> DataFrame:
    """Read the deduplicated updates that `stream_updates_into_store` quarantined in `root` for a missing id."""
    return updates.get_updates_without_id(_quarantine_log(spark, root).read())


def stream_updates_into_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Upsert updates into a copy of the store, and return every id in any of its tables, with its attributes.

    Each batch commits whole records atomically, so the four tables of `read_live_store` are always consistent. The
    base tables in ``store/`` are only rewritten once pending changes reach a quarter of their size, so the amortized
    cost scales with the update volume rather than the store size.
    """
    root = output_folder(spark, out_dir)
    store_dir = f"{root}/store"
    latest_updates = _latest_updates_table(spark, root)

    def publish_store(store: Store, version: int) -> None:
        with publishing(spark, store_dir, version) as folder:
            write_store(store, folder, store.buckets)

    @releases_scratch
    def rewrite_store_if_needed() -> None:
        base_version = get_latest_version(spark, store_dir)
        if latest_updates.size(since=base_version.number) >= REWRITE_SHARE * files.size(
            spark, base_version.folder
        ):
            changes = materialize(_read_pending_updates(spark, root))
            publish_store(
                updates.upsert_records(read_store(spark, store_dir), changes),
                latest_updates.version(),
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: _quarantine_log(spark, root).write(
                batch_id + 1, updates.get_updates_without_id(batch_df)
            ),
            lambda: latest_updates.upsert(batch_id, updates.cast_updates(batch_df)),
        )
        if latest_updates.compact(pace.batches_per_compaction):
            rewrite_store_if_needed()

    if get_latest_version(spark, store_dir) is None:
        publish_store(read_store(spark, data_dir), SEED_VERSION)
    run(
        spark,
        _read_update_stream(spark, data_dir, pace).writeStream.foreachBatch(
            process_batch
        ),
        root,
        pace,
    )
    rewrite_store_if_needed()
    return updates.merge_records(
        read_store(spark, store_dir), _read_pending_updates(spark, root)
    ).select(*RECORD_COLUMNS)


def _totals_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, f"{root}/contract_totals", running_totals.SCHEMA)


def read_contract_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Read the metrics that `stream_churn_by_contract` maintains in `root`."""
    return running_totals.format_totals(_totals_log(spark, root).last())


def stream_churn_by_contract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Incrementally maintain and return the churn rate and lost revenue per contract.

    Each customer's record is kept in streaming state. A batch subtracts its customers' previous records from the
    totals and adds the new ones, without reading any other data.
    """
    root = output_folder(spark, out_dir)
    attributes = running_totals.ATTRIBUTES
    totals_log = _totals_log(spark, root)
    stored_records = BatchLog(
        spark, f"{root}/stored_records", typed_columns((KEY, *attributes))
    )
    if not totals_log.folders():
        records = (
            read_store(spark, data_dir)
            .joined("accounts", "churn_status")
            .select(KEY, *attributes)
        )
        seed_df = stored_records.write(SEED_VERSION, records).withColumn(
            "sign", F.lit(1)
        )
        totals_log.write(
            SEED_VERSION, running_totals.apply_deltas(totals_log.last(), seed_df)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Version `batch_id` holds the totals before this batch, even if an interrupted run wrote a later version.
        previous_totals = totals_log.last(through=batch_id)
        totals_log.write(
            batch_id + 1,
            running_totals.apply_deltas(
                previous_totals, running_totals.to_signed_records(batch_df)
            ),
        )

    updates_df = updates.cast_updates(
        _read_update_stream(spark, data_dir, pace), attributes
    )
    order_by = [F.unix_micros("exported_at"), F.col("update_id")]
    changes = track_latest_records(
        stored_records.stream(SEED_VERSION), updates_df, KEY, order_by, attributes
    )
    run(spark, changes.writeStream.foreachBatch(process_batch), root, pace)
    return read_contract_metrics(spark, root)


def alert_log(spark: SparkSession, root: str) -> BatchLog:
    """Return the log in `root` that `stream_high_risk_alerts` appends alerts to."""
    schema = f"update_id bigint, {KEY} string, previous_level string, {PROBABILITY_COLUMN} double"
    return BatchLog(spark, f"{root}/alerts", schema)


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    model_name: str | None = None,
) -> DataFrame:
    """Emit one alert per high-risk update for an active customer who was not already high risk in the store.

    Baseline risk levels are computed once on the first run and kept in streaming state, so each batch looks up
    only its own customers. Returns all alerts so far.
    """
    root = output_folder(spark, out_dir)
    bundle = load_served(spark, model_dir or data_dir, model_name)
    alerts = alert_log(spark, root)
    stored_levels = BatchLog(
        spark, f"{root}/stored_levels", f"{KEY} string, previous_level string"
    )
    if not stored_levels.folders():
        scored_df = score_customers(
            repartition_if_small(read_store(spark, data_dir).unlabelled(), KEY), bundle
        )
        stored_levels.write(
            SEED_VERSION,
            scored_df.select(KEY, risk.risk_level().alias("previous_level")),
        )

    @releases_scratch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        batch_updates = batch_df.where("update_id IS NOT NULL").drop("previous_level")
        batch_levels = batch_df.where("update_id IS NULL").select(KEY, "previous_level")
        joined_df = salted_join(batch_updates, batch_levels, [KEY], "update_id", "left")
        new_alerts = joined_df.where(
            ~F.col("previous_level").eqNullSafe("High")
        ).withColumns(risk.display_score_columns())
        alerts.write(
            batch_id + 1,
            new_alerts.select("update_id", KEY, "previous_level", PROBABILITY_COLUMN),
        )

    active_df = updates.cast_updates(_read_update_stream(spark, data_dir, pace)).where(
        ~customer.churned()
    )
    # Filter early so that only the few high-risk updates enter the deduplication state or trigger a level lookup.
    high_risk_df = score_customers(active_df, bundle, "update_id").where(
        F.col(PROBABILITY_COLUMN) >= risk.HIGH_RISK_THRESHOLD
    )
    level_lookups = high_risk_df.withColumn(
        "previous_level", F.lit(None).cast("string")
    )
    null_order = [F.lit(None).cast("long")]
    levels = track_latest_records(
        stored_levels.stream(SEED_VERSION),
        level_lookups,
        KEY,
        null_order,
        ["previous_level"],
    )
    new_updates = deduplicate_deliveries(high_risk_df, "update_id")
    previous_levels = levels.select(KEY, "before.previous_level")
    updates_and_levels = new_updates.unionByName(
        previous_levels, allowMissingColumns=True
    )
    run(spark, updates_and_levels.writeStream.foreachBatch(process_batch), root, pace)
    return alerts.read()

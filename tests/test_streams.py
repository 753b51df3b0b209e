"""Tests that streaming jobs produce the expected results regardless of arrival order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.catalog import JOBS
from holdfast.errors import MissingInputError
from holdfast.schema import STORE_TABLES
from holdfast.session import small_frame
from holdfast.sources.versions import list_versions
from holdfast.streaming.deliveries import deduplicate_locally
from holdfast.streaming.runner import TriggerSettings
from holdfast.streaming.tables import UpsertTable
from tests.compare import assert_same_rows, run_reference_query
from tests.tables import MODEL_TABLES, copy_tables

STREAM_SOURCES = {
    "score_request_stream": "score_requests",
    "stream_latest_risk": "score_requests",
    "stream_hourly_risk_counts": "score_requests",
    "stream_updates_into_store": "customer_updates",
    "stream_churn_by_contract": "customer_updates",
    "stream_high_risk_alerts": "customer_updates",
}


def delete_last_checkpoint_commit(out_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = Path(out_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_micro_batches_with_crash(spark, job_name, source_dir, tmp_path, out_dir):
    """Run a job on three files of shuffled rows with duplicates, simulating a crash after the second file."""
    data_dir = copy_tables(
        source_dir, tmp_path / "data", (*STORE_TABLES, *MODEL_TABLES)
    )
    source_table = pq.read_table(f"{source_dir}/{STREAM_SOURCES[job_name]}.parquet")
    input_dir = Path(data_dir, f"{STREAM_SOURCES[job_name]}.parquet")
    input_dir.mkdir()
    first_indices, second_indices, third_indices = np.array_split(
        np.random.default_rng(2).permutation(len(source_table)), 3
    )
    trigger_settings = TriggerSettings(files_per_batch=1, batches_per_compaction=2)
    pq.write_table(source_table.take(first_indices), input_dir / "1.parquet")
    pq.write_table(source_table.take(second_indices), input_dir / "2.parquet")
    JOBS[job_name](spark, data_dir, out_dir, pace=trigger_settings)
    delete_last_checkpoint_commit(out_dir)
    pq.write_table(
        source_table.take([*third_indices, *first_indices]), input_dir / "3.parquet"
    )
    return JOBS[job_name](spark, data_dir, out_dir, pace=trigger_settings)


def test_upsert_table_compacts_small_changes_without_rewriting_large_snapshot(
    spark, out_dir
):
    schema = "key string, time int"
    bulk_rows = [(f"key {i}", i) for i in range(20_000)]
    table = UpsertTable(spark, out_dir, schema, ["key"], ["time"])
    compacted = []
    batches = [
        [("a", 5), ("a", 1), *bulk_rows],
        [("b", 1)],
        [("a", 3)],
        [("b", 2)],
        [("c", 1)],
        [("b", 0)],
        [("d", 1)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(batch_id, small_frame(spark, rows, schema))
        compacted.append(table.compact(2))
    assert (compacted, table.version()) == ([False, True] * 3 + [False], 7)
    assert sorted(table.read(since=2).collect()) == [
        ("a", 5),
        ("b", 2),
        ("c", 1),
        ("d", 1),
    ]
    assert sorted(table.read().collect()) == sorted(
        [*table.read(since=2).collect(), *bulk_rows]
    )
    snapshots = list_versions(spark, f"{out_dir}/snapshots")
    assert [spark.read.parquet(snapshot.folder).count() for snapshot in snapshots] == [
        20_002,
        2,
        3,
    ]


def test_stream_with_trigger_interval_picks_up_new_files(
    spark, odd_dir, tmp_path, out_dir
):
    source_table = pq.read_table(f"{odd_dir}/score_requests.parquet")
    input_dir = tmp_path / "score_requests.parquet"
    input_dir.mkdir()
    pq.write_table(source_table.slice(0, 50), input_dir / "1.parquet")
    pq.write_table(source_table.slice(50), tmp_path / "2.parquet")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_latest_risk"],
            spark,
            str(tmp_path),
            out_dir,
            odd_dir,
            TriggerSettings("1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                (tmp_path / "2.parquet").rename(input_dir / "2.parquet")
                query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(
        future.result(), run_reference_query("stream_latest_risk", odd_dir)
    )


def test_deduplicate_locally_reduces_duplicates_before_shuffle(spark):
    df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    deduplicated_ids = [row.id for row in deduplicate_locally(df, "id").collect()]
    assert set(deduplicated_ids) == {0, *(i for i in range(90_000) if i % 3)}
    assert deduplicated_ids.count(0) < 20


def test_missing_source_raises_error_with_table_name(spark, odd_dir, tmp_path):
    with pytest.raises(MissingInputError, match="score_requests"):
        JOBS["score_request_stream"](spark, str(tmp_path), model_dir=odd_dir)

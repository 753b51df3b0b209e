"""Start a streaming query and await its termination."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.session import session_settings

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Duplicates can arrive arbitrarily late, so no watermark may evict seen ids. Keep them on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerSettings:
    """Streaming query settings. By default it processes available data and stops; an `interval` keeps it running."""

    interval: str | None = None
    files_per_batch: int | None = None
    batches_per_compaction: int = 20


def run(
    spark: SparkSession, writer: DataStreamWriter, root: str, settings: TriggerSettings
) -> None:
    """Run a streaming query until it terminates or is interrupted, resuming from the checkpoint in `root`."""
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    writer = (
        writer.trigger(processingTime=settings.interval)
        if settings.interval
        else writer.trigger(availableNow=True)
    )
    with session_settings(spark, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Session helpers: shared scratch space, lineage truncation and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec, TypeVar

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources import files

P = ParamSpec("P")
T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16
# Typical size of a Parquet row group, the smallest unit that a task reads.
ROW_GROUP_BYTES = 128 * 2**20
# Narrow rows expand to about 30 times their Parquet size when sorted for a join.
JOIN_TASK_BYTES = 4 * 2**20
MAX_JOIN_TASKS = 20_000
# The size that Spark reports for an input with no size statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Scratch folders owned by the innermost active `releases_scratch` scope, mapped to their sessions.
_owned_folders: ContextVar[dict[str, SparkSession]] = ContextVar("own_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("holdfast")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Return the folder, shared by all executors, that holds this application's intermediate results."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if folder is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def _register_owned_folder(spark: SparkSession, folder: str) -> str:
    _owned_folders.get({})[folder] = spark
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch space."""
    return _register_owned_folder(
        spark, f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new scratch path that is excluded from cleanup."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{scratch_root(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, which survives executor loss and supports column pruning."""
    spark = frame.sparkSession
    path = scratch_folder(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of a DataFrame, preserving its partitions and their row order."""
    scratch_root(frame.sparkSession)
    checkpointed_df = frame.checkpoint(eager=True)
    for folder in _checkpoint_folders(checkpointed_df):
        _register_owned_folder(frame.sparkSession, folder)
    return checkpointed_df


def checkpoint_rdd(spark: SparkSession, rows: RDD) -> str:
    """Write a reliable checkpoint and return its folder. The RDD must be persisted and not yet used by any job."""
    scratch_root(spark)
    rows.checkpoint()
    rows.count()
    return _register_owned_folder(spark, rows.getCheckpointFile())


def _leaves(frame: DataFrame) -> list:
    """Return the leaf nodes of a DataFrame's analyzed plan. PySpark has no public API for this."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _checkpoint_folders(frame: DataFrame) -> list[str]:
    optional_folders = [
        leaf.rdd().getCheckpointFile()
        for leaf in _leaves(frame)
        if leaf.nodeName() == "LogicalRDD"
    ]
    return [folder.get() for folder in optional_folders if folder.isDefined()]


def _find_referenced_folders(frame: DataFrame, folders: Iterable[str]) -> list[str]:
    """Return the scratch folders that a DataFrame reads, matched by unique basename since URI schemes may differ."""
    basenames = {file.split("/")[-2] for file in frame.inputFiles()}
    basenames |= {folder.split("/")[-1] for folder in _checkpoint_folders(frame)}
    return [folder for folder in folders if folder.split("/")[-1] in basenames]


def release(frame: DataFrame) -> None:
    """Immediately delete the scratch folders that a DataFrame reads and the current `releases_scratch` scope owns."""
    owned = _owned_folders.get({})
    for folder in _find_referenced_folders(frame, list(owned)):
        files.remove(owned.pop(folder), folder)


def release_folder(folder: str | None) -> None:
    """Immediately delete a scratch folder if the current `releases_scratch` scope owns it."""
    owned = _owned_folders.get({})
    if folder in owned:
        files.remove(owned.pop(folder), folder)


def releases_scratch(function: Callable[P, R]) -> Callable[P, R]:
    """Decorate a function to delete its scratch folders on exit, except those that a returned DataFrame reads.

    Ownership of those passes to the enclosing `releases_scratch` scope, if any. Nothing else is ever deleted.
    """

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        owned, result = {}, None
        token = _owned_folders.set(owned)
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _owned_folders.reset(token)
            for folder in (
                _find_referenced_folders(result, owned)
                if owned and isinstance(result, DataFrame)
                else ()
            ):
                _register_owned_folder(owned.pop(folder), folder)
            for folder, spark in owned.items():
                files.remove(spark, folder)

    return wrapper


def _input_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's inputs in bytes, according to plan statistics."""
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in _leaves(frame))


def repartition_if_small(frame: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition an input that is too small to use every core, ahead of expensive per-row work.

    Larger inputs already have enough splits and are returned unchanged. Rows are hash-partitioned by `unique_key`.
    Omit the key to use round-robin partitioning when rows may be duplicated.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *unique_key)
        if _input_bytes(frame) < cores * ROW_GROUP_BYTES
        else frame
    )


def co_partition(dfs: Sequence[DataFrame], unique_key: str) -> list[DataFrame]:
    """Co-partition large inputs on the join key, scaling the partition count with their total size.

    By default, Spark coalesces partitions by compressed size, which can give one task millions of narrow rows.
    """
    num_bytes = sum(map(_input_bytes, dfs))
    if (
        num_bytes
        <= dfs[0].sparkSession.sparkContext.defaultParallelism * JOIN_TASK_BYTES
        or num_bytes >= _UNKNOWN_BYTES
    ):
        return list(dfs)
    return [
        df.repartition(
            min(math.ceil(num_bytes / JOIN_TASK_BYTES), MAX_JOIN_TASKS), unique_key
        )
        for df in dfs
    ]


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[R]:
    """Run one Spark action per item, up to `at_once` concurrently, so that small jobs share the cluster."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    scratch_root(spark)
    with ThreadPoolExecutor(min(len(items), at_once)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark settings for the duration of the block, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

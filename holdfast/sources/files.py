"""File system helpers. PySpark has no file system API, so these call Hadoop through the JVM."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def create_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file, which appears atomically on any file system or object store. Fail if it exists."""
    fs, path = _resolve(spark, f"{folder}/{name}")
    fs.create(path, False).close()


def list_markers(spark: SparkSession, folder: str, prefix: str) -> dict[str, int]:
    """Map each name in `folder` that starts with `prefix` to its modification time in milliseconds."""
    fs, pattern = _resolve(spark, f"{folder}/{prefix}*")
    return {
        status.getPath().getName(): status.getModificationTime()
        for status in fs.globStatus(pattern) or ()
    }


def remove(spark: SparkSession, owned_folder: str) -> None:
    """Recursively delete a scratch folder created by this run."""
    fs, path = _resolve(spark, owned_folder)
    fs.delete(path, True)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or below a path."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()

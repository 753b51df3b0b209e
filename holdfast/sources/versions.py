"""Atomic, versioned output folders on any Hadoop file system.

Each run writes a new numbered version and marks it complete once all its tables are written. Readers use the latest
complete version. As a result, an interrupted run never exposes partial output, related tables are updated together,
and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from holdfast.errors import MissingInputError
from holdfast.sources import files

_MARKER = re.compile(r"_(v(\d{8})-[0-9a-f]{8})\.complete")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    completed_at: int
    folder: str


def list_versions(spark: SparkSession, root: str) -> list[Version]:
    """List the complete versions under `root`, oldest first."""
    return sorted(
        Version(int(match[2]), completed_at, f"{root}/{match[1]}")
        for name, completed_at in files.list_markers(spark, root, "_v").items()
        if (match := _MARKER.fullmatch(name))
    )


def get_latest_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest complete version, or None if there is none."""
    return max(list_versions(spark, root), default=None)


def current_folder(spark: SparkSession, root: str, description: str) -> str:
    """Return the latest version's folder. `description` names the content in the error raised if there is none."""
    version = get_latest_version(spark, root)
    if version is None:
        raise MissingInputError(
            f"Found no {description} in {root}. Run the job that writes it first."
        )
    return version.folder


def table_folder(spark: SparkSession, root: str) -> str:
    """Return the folder containing the tables: the latest version, or `root` itself if it is unversioned."""
    version = get_latest_version(spark, root)
    return version.folder if version else root


@contextmanager
def publishing(
    spark: SparkSession, root: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new folder path and commit it as a version of `root` if the block exits without an error."""
    if number is None:
        previous = get_latest_version(spark, root)
        number = previous.number + 1 if previous else 1
    name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
    yield f"{root}/{name}"
    files.create_marker(spark, root, f"_{name}.complete")

"""Exactly-once streaming output tables whose write cost scales with the batch size rather than the table size.

Batch n is published as version n + 1. A batch replayed after a restart republishes the same version number, and
readers use only one copy of each version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.keys import get_latest_per_key
from holdfast.session import small_frame
from holdfast.sources import files
from holdfast.sources.versions import publishing, list_versions

LATEST = float("inf")
# Existing data is only rewritten when the newer data merged into it is at least this fraction of its size.
REWRITE_SHARE = 0.25
_BASE_LAYER_MARKER = "_builds-on-"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one version per batch."""

    spark: SparkSession
    root: str
    schema: str

    def folders(self, through: float = LATEST) -> dict[int, str]:
        """Return the directory of each version up to and including `through`, oldest first."""
        return {
            version.number: version.folder
            for version in list_versions(self.spark, self.root)
            if version.number <= through
        }

    def scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return small_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Publish `df` as the given version and return a DataFrame over the written files."""
        with publishing(self.spark, self.root, version) as folder:
            df.write.parquet(folder)
        return self.scan([folder])

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.scan(list(self.folders().values()))

    def last(self, through: float = LATEST) -> DataFrame:
        """Read only the latest version up to and including `through`."""
        return self.scan(list(self.folders(through).values())[-1:])

    def stream(self, version: int) -> DataFrame:
        """Read one version as a stream that delivers all rows in its first batch."""
        return self.spark.readStream.schema(self.schema).parquet(
            self.folders()[version]
        )


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest `order` for each key.

    A batch writes only its own latest row per key. `compact` merges these changes into a layer, including older
    layers only while they are not much larger, so write amplification is logarithmic. Reads merge all layers and
    changes. Conflicts are resolved by `order`, not arrival time, so a late or duplicate row never reverts a change.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self._layer_log = BatchLog(spark, f"{root}/snapshots", schema)
        self._spark = spark
        self._root = root
        self._keys = list(keys)
        self._order = order

    def _changes_after(self, layers: dict[int, str]) -> BatchLog:
        """Return the change log after the latest layer. Each layer starts a new log to keep listing costs constant."""
        return replace(
            self._layer_log,
            root=f"{self._root}/changes/after-{max(layers, default=0):08d}",
        )

    def _layers(self) -> dict[int, str]:
        """Return the active layers, oldest first. Each has a marker file that identifies its base layer."""
        all_layers, layers = self._layer_log.folders(), {}
        version = max(all_layers, default=0)
        while version:
            layers = {version: all_layers[version]} | layers
            markers = files.list_markers(
                self._spark, all_layers[version], _BASE_LAYER_MARKER
            )
            version = max(
                (int(name.removeprefix(_BASE_LAYER_MARKER)) for name in markers),
                default=0,
            )
        return layers

    def _parts(self, since: int = 0) -> dict[int, str]:
        layers = self._layers()
        return {
            version: folder
            for version, folder in (
                layers | self._changes_after(layers).folders()
            ).items()
            if version > since
        }

    def _size(self, parts: dict[int, str]) -> int:
        return sum(files.size(self._spark, folder) for folder in parts.values())

    def _rows(self, parts: dict[int, str]) -> DataFrame:
        return self._layer_log.scan(list(parts.values()))

    def version(self) -> int:
        """Return the version of the latest change or layer, or 0 if there is none."""
        return max(self._parts(), default=0)

    def size(self, since: int = 0) -> int:
        """Return the size in bytes of the layers and changes after version `since`."""
        return self._size(self._parts(since))

    def read(self, since: int = 0) -> DataFrame:
        """Return the latest row per key. Keys not updated after version `since` may be omitted."""
        all_rows = self._rows(self._parts())
        candidate_rows = (
            all_rows.join(self._rows(self._parts(since)), self._keys, "left_semi")
            if since
            else all_rows
        )
        return get_latest_per_key(candidate_rows, self._keys, self._order)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Write the batch's latest row per key to the change log."""
        change_log = self._changes_after(self._layer_log.folders(through=batch_id))
        change_log.write(batch_id + 1, get_latest_per_key(df, self._keys, self._order))

    def compact(self, min_pending: int) -> bool:
        """Merge the changes into a new layer once `min_pending` batches are pending. Return whether compaction ran."""
        layers = self._layers()
        parts_to_merge = self._changes_after(layers).folders()
        if len(parts_to_merge) < min_pending:
            return False
        while layers and self._size(parts_to_merge) >= REWRITE_SHARE * files.size(
            self._spark, layers[max(layers)]
        ):
            parts_to_merge.update([layers.popitem()])
        with publishing(
            self._spark, self._layer_log.root, max(parts_to_merge)
        ) as folder:
            get_latest_per_key(
                self._rows(parts_to_merge), self._keys, self._order
            ).write.parquet(folder)
            files.create_marker(
                self._spark, folder, f"{_BASE_LAYER_MARKER}{max(layers, default=0)}"
            )
        return True

"""Merge-on-read upserts on plain Parquet: each batch has its own folder, and reads keep the latest row per key.

Storage is append-only. Interrupted writes have no commit marker and are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.files import glob_paths, write_file

BATCHES_PER_SNAPSHOT = 50

_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class KeyedTable:
    """A persistent table with one row per ``key``, updated in numbered batches by a single writer.

    The first batch and all snapshots are globally sorted by ``clustering``, so that filters on
    those columns can skip most of the data.
    """

    spark: SparkSession
    folder: str
    key: list[str]
    clustering: Sequence[str] = ()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._complete("changes"))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows, which must have unique keys. No-op if ``batch_id`` is already committed."""
        if not self._complete("changes", batch_id):
            self._write(df, "changes", batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self.spark.read.parquet(self._complete("changes", batch_id)[batch_id])

    def read(self, as_of: float = float("inf")) -> DataFrame:
        """Read the latest row per key, optionally only up to and including batch ``as_of``.

        The base snapshot or first batch holds most of the data, so it is only anti-joined with the changed keys.
        """
        batch_paths = {
            batch_id: path
            for batch_id, path in self._complete("changes").items()
            if batch_id <= as_of
        }
        if not batch_paths:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        snapshot_paths = self._complete("snapshots")
        base_id = max(
            (batch_id for batch_id in snapshot_paths if batch_id <= as_of),
            default=min(batch_paths),
        )
        base_df = self.spark.read.parquet((batch_paths | snapshot_paths)[base_id])
        change_paths = [
            path for batch_id, path in batch_paths.items() if batch_id > base_id
        ]
        if not change_paths:
            return base_df
        changes = self.spark.read.option("basePath", f"{self.folder}/changes").schema(
            base_df.schema
        )
        changes = changes.parquet(*change_paths)
        latest_df = changes.groupBy(self.key).agg(
            F.max_by(F.struct(*base_df.columns), "batch").alias("latest")
        )
        unchanged_df = base_df.join(changes.select(self.key), self.key, "left_anti")
        return latest_df.select("latest.*").unionByName(unchanged_df)

    def compact(self, min_batches: int = BATCHES_PER_SNAPSHOT) -> None:
        """Write a new base snapshot once ``min_batches`` batches have been committed since the last one.

        Folders with a lower batch ID than the latest snapshot can be expired.
        """
        batch_ids = self.batches()
        base_id = max([*batch_ids[:1], *self._complete("snapshots")], default=0)
        if sum(batch_id > base_id for batch_id in batch_ids) >= min_batches:
            self._write(self.read(), "snapshots", batch_ids[-1])

    def _complete(self, subfolder: str, batch_id: int | str = "*") -> dict[int, str]:
        """Map each committed batch ID to its folder."""
        markers = glob_paths(
            self.spark,
            f"{self.folder}/{subfolder}/batch={batch_id}/attempt=*/{_MARKER}",
        )
        folders = [marker.removesuffix(f"/{_MARKER}") for marker in markers]
        return {
            int(folder.split("/")[-2].removeprefix("batch=")): folder
            for folder in folders
        }

    def _write(self, df: DataFrame, subfolder: str, batch_id: int) -> None:
        folder = f"{self.folder}/{subfolder}/batch={batch_id}/attempt={uuid4()}"
        if self.clustering and (subfolder == "snapshots" or not self.batches()):
            df = df.orderBy(*self.clustering)
        df.write.parquet(folder)
        write_file(self.spark, f"{folder}/{_MARKER}")

"""A Parquet table that supports appends and upserts in numbered batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from undertone.operators.lookups import broadcast_if_small
from undertone.sources.storage import list_committed_partitions, get_folder_size


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table with one directory of new or updated rows per batch.

    A batch becomes visible only once its write commits. Batch writes are idempotent, and their
    cost depends on batch size rather than table size. With a ``key``, a row replaces earlier rows
    with the same key. Keyed tables are compacted into a full snapshot once the changes since the
    last snapshot span ``snapshot_interval`` batches and are at least as large as that snapshot.
    This limits the changes readers must merge and keeps total snapshot storage within about twice
    the size of the changes. ``superseded`` lists the directories that are safe to delete.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    snapshot_interval: int = 100

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list_committed_partitions(self.spark, f"{self.path}/changes", "batch")

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` (at most one row per key) as ``batch``. Compatible with ``foreachBatch``."""
        self._write("changes", df, batch)
        if self.key and self._needs_snapshot(batch):
            self._write("snapshots", self.read(through=batch), batch)

    def superseded(self) -> list[str]:
        """List the directories no longer needed to read the table or replay its latest batch."""
        latest_batch = max(self.batches(), default=0)
        base_batch = max(
            (batch for batch in self._snapshots() if batch < latest_batch), default=0
        )
        batches_by_kind = {"changes": self.batches(), "snapshots": self._snapshots()}
        return [
            self._folder(kind, b)
            for kind in batches_by_kind
            for b in batches_by_kind[kind]
            if b < base_batch
        ]

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of batch ``through`` (inclusive), defaulting to the latest batch."""
        change_batches = [
            batch for batch in self.batches() if through is None or batch <= through
        ]
        if not change_batches:
            raise FileNotFoundError(f"No batch is stored in {self.path}.")
        base_snapshot = [
            batch for batch in self._snapshots() if batch <= change_batches[-1]
        ][-1:]
        paths = [self._folder("snapshots", batch) for batch in base_snapshot]
        paths += [
            self._folder("changes", b)
            for b in change_batches
            if not base_snapshot or b > base_snapshot[0]
        ]
        base_path, *change_paths = paths
        if not self.key or not change_paths:
            return self._scan(paths).drop("_batch")
        # The base holds most of the table. Broadcast small sets of changed keys to avoid shuffling it.
        changed_keys = broadcast_if_small(self._scan(change_paths).select(*self.key))
        base_df = self._scan([base_path])
        join_conditions = [
            base_df[name].eqNullSafe(changed_keys[name]) for name in self.key
        ]
        return (
            base_df.join(changed_keys, join_conditions, "anti")
            .unionByName(self._newest(change_paths))
            .drop("_batch")
        )

    def _needs_snapshot(self, batch: int) -> bool:
        last_snapshot = max(self._snapshots(), default=-1)
        if batch <= last_snapshot or (batch - last_snapshot) % self.snapshot_interval:
            return False
        change_paths = [
            self._folder("changes", b) for b in range(last_snapshot + 1, batch + 1)
        ]
        changes_size = sum(get_folder_size(self.spark, path) for path in change_paths)
        return changes_size >= get_folder_size(
            self.spark, self._folder("snapshots", last_snapshot)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", "true").parquet(*paths)

    def _newest(self, paths: Sequence[str]) -> DataFrame:
        df = self._scan(paths)
        if len(paths) == 1:
            return df
        values = struct(*[name for name in df.columns if name not in self.key])
        latest_df = df.groupBy(*self.key).agg(max_by(values, "_batch").alias("_newest"))
        return latest_df.select(*self.key, "_newest.*")

    def _snapshots(self) -> list[int]:
        return list_committed_partitions(self.spark, f"{self.path}/snapshots", "batch")

    def _folder(self, kind: str, batch: int) -> str:
        return f"{self.path}/{kind}/batch={batch}"

    def _write(self, kind: str, df: DataFrame, batch: int) -> None:
        batch_df = df.withColumn("_batch", lit(batch).cast("long"))
        batch_df.write.mode("overwrite").parquet(self._folder(kind, batch))

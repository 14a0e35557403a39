"""Parquet tables written as numbered, atomically committed batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from offblock.folders import atomic_folder, children, exists
from offblock.sources.tables import create_literal_df

_BATCH_PREFIX = "batch="


class BatchTable:
    """A single-writer Parquet table partitioned as ``<path>/batch=<id>``.

    ``read`` treats batches as partitions of one table; ``latest`` treats them as table versions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = children(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def has(self, batch_id: int) -> bool:
        return exists(self.spark, self.folder(batch_id))

    def next_batch(self) -> int:
        return max(self.batches(), default=0) + 1

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as batch ``batch_id``, which defaults to the next id."""
        batch_path = self.folder(self.next_batch() if batch_id is None else batch_id)
        with atomic_folder(self.spark, batch_path) as staging_path:
            df.write.parquet(staging_path)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` partition column."""
        batch_paths = [
            self.folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        schema = f"{self.schema}, batch bigint"
        if not batch_paths:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )

    def latest(self, default: DataFrame | None = None) -> DataFrame:
        """Read the latest batch. If none exists, return ``default`` or an empty DataFrame."""
        latest_ids = self.batches()[-1:]
        return (
            self.read(latest_ids).drop("batch")
            if latest_ids or default is None
            else default
        )


class ManifestTable(BatchTable):
    """A batch table where each batch has a manifest of what it covers, such as files or months.

    The manifest is stored in a hidden ``_ledger`` directory inside the batch. A single atomic
    rename commits both data and manifest, so an interrupted write cannot leave them out of sync.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, manifest_schema: str
    ) -> None:
        super().__init__(spark, path, schema)
        self._ledger_schema = f"{manifest_schema}, batch int"

    def ledger(self) -> DataFrame:
        """Return all manifest entries, each with its ``batch`` id."""
        manifest_paths = [
            f"{self.folder(batch_id)}/_ledger/*.parquet" for batch_id in self.batches()
        ]
        if not manifest_paths:
            return create_literal_df(self.spark, [], self._ledger_schema)
        return self.spark.read.schema(self._ledger_schema).parquet(*manifest_paths)

    def commit(
        self,
        df: DataFrame,
        manifest_entries: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Commit ``df`` and its manifest entries as the next batch and return the batch id."""
        batch_id = self.next_batch()
        with atomic_folder(self.spark, self.folder(batch_id)) as staging_path:
            df.write.partitionBy(list(partition_by)).parquet(staging_path)
            manifest_entries.withColumn("batch", lit(batch_id)).write.parquet(
                f"{staging_path}/_ledger"
            )
        return batch_id


class UpsertTable:
    """A keyed merge-on-read table whose write cost scales with batch size, not table size.

    Delta batches store only changed rows, and reads return the latest row per key. To limit read
    amplification, every ``snapshot_every``-th batch compacts the table into a full snapshot.
    Only the latest snapshot and subsequent deltas are read; older batches are safe to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 50,
    ) -> None:
        self._path = path
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def has(self, batch_id: int) -> bool:
        snapshot_ids, deltas = self._live()
        return batch_id <= max(snapshot_ids + deltas.batches(), default=-1)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows. Keys must be unique within ``df``, and batch ids must increase."""
        _, deltas = self._live()
        if len(deltas.batches()) + 1 < self._snapshot_every:
            deltas.append(df, batch_id)
        else:
            versions, _ = self._versions()
            merged = self._newest(
                versions.unionByName(df.withColumn("batch", lit(batch_id)))
            )
            self._snapshots.append(merged, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions, num_batches = self._versions()
        return self._newest(versions) if num_batches > 1 else versions.drop("batch")

    def _live(self) -> tuple[list[int], BatchTable]:
        """Return the latest snapshot id as a list (empty if none) and the table of later deltas."""
        snapshot_ids = self._snapshots.batches()[-1:]
        deltas_path = f"{self._path}/changes-from-{max(snapshot_ids, default=-1) + 1}"
        return snapshot_ids, BatchTable(
            self._snapshots.spark, deltas_path, self._snapshots.schema
        )

    def _versions(self) -> tuple[DataFrame, int]:
        """Return all row versions in the active batches and the number of active batches."""
        snapshot_ids, deltas = self._live()
        delta_ids = deltas.batches()
        versions = deltas.read(delta_ids).unionByName(
            self._snapshots.read(snapshot_ids)
        )
        return versions, len(snapshot_ids + delta_ids)

    def _newest(self, versions: DataFrame) -> DataFrame:
        row_struct = struct(
            [column for column in versions.columns if column != "batch"]
        )
        return (
            versions.groupBy(self._key)
            .agg(max_by(row_struct, "batch").alias("row"))
            .select("row.*")
        )

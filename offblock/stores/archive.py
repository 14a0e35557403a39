"""Flight archive and route summary, incrementally updated from carrier corrections.

Both tables retain the latest correction for each flight, including withdrawals, so a late-arriving
older correction cannot overwrite a newer one. Uncorrected flights are stored with the same schema
and a null ``correction_id``.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, try_divide

from offblock.functions.clock import year_month_key
from offblock.functions.delay import EXACT_SUM_TYPE
from offblock.operators.cleaning import complete_flights
from offblock.operators.corrections import CORRECTION_COLUMNS, get_latest_corrections
from offblock.partitions import num_tasks, repartition_by_keys
from offblock.schemas import ARCHIVE_FIELDS, TABLE_SCHEMAS, to_ddl
from offblock.sources.tables import create_literal_df
from offblock.stores.batches import BatchTable, ManifestTable
from offblock.workspace import JoinSide, checkpoint

_CORRECTIONS_SCHEMA = TABLE_SCHEMAS["flight_corrections"]
_KEYED_CORRECTION_COLUMNS = ["flight_id", *CORRECTION_COLUMNS]
_PARTITION_FIELDS = {"period": "int", "corrected": "int"}
_BATCH_METADATA_SCHEMA = "is_snapshot boolean, num_rows bigint"

# Sums use an exact type so that subtracting a corrected flight introduces no rounding error.
_ROUTE_SUMS_SCHEMA = (
    "origin string, dest string, traffic_before bigint, traffic bigint, "
    f"miles {EXACT_SUM_TYPE}, minutes {EXACT_SUM_TYPE}"
)


class FlightArchive:
    """A merge-on-read copy of ``base_flights`` with all corrections applied so far.

    The first merge writes a snapshot partitioned by month. Later merges write only the changes as
    delta batches, which are applied to the snapshot on read. The table is compacted into a new
    snapshot when the deltas exceed ``max_changed_share`` of the snapshot's rows or already span
    ``max_changes`` batches. Both snapshots and deltas are committed atomically.
    """

    def __init__(
        self,
        base_flights: DataFrame,
        path: str,
        max_changed_share: float = 0.25,
        max_changes: int = 50,
    ) -> None:
        self._spark = base_flights.sparkSession
        self._original = base_flights
        self._max_changed_share = max_changed_share
        self._max_changes = max_changes
        self._table = ManifestTable(
            self._spark,
            path,
            f"{_CORRECTIONS_SCHEMA}, {to_ddl(_PARTITION_FIELDS)}",
            _BATCH_METADATA_SCHEMA,
        )

    def merge(self, corrections: DataFrame) -> None:
        """Insert, replace and withdraw flights, skipping the write if nothing changes.

        Corrected flights have their own partitions, so change detection does not scan the rest.
        """
        active_entries = self._live_batches()
        batch_ids = [entry.batch for entry in active_entries]
        incoming_ids = JoinSide.of(corrections.select("flight_id").distinct())
        existing = incoming_ids.select_from(
            self._table.read(batch_ids).filter("corrected = 1")
        )
        existing = existing.select(_KEYED_CORRECTION_COLUMNS)
        corrections = corrections.select(_KEYED_CORRECTION_COLUMNS)
        updates = checkpoint(
            get_latest_corrections(existing.union(corrections)).subtract(existing)
        )
        num_updates = updates.count()
        if active_entries and not num_updates:
            return
        num_delta_rows = num_updates + sum(
            entry.num_rows for entry in active_entries[1:]
        )
        if 0 < len(
            active_entries
        ) <= self._max_changes and num_delta_rows <= self._room(active_entries[0]):
            self._commit(
                _with_partition_columns(updates).hint("rebalance", "period"),
                False,
                num_updates,
            )
        else:
            self._commit_snapshot(self._stored(batch_ids), updates)

    def flights(self, year_month: tuple[int, int] | None = None) -> DataFrame:
        """Return the current flights, each with its latest ``correction_id``, if any.

        Passing a ``year_month`` such as (2007, 3) prunes the snapshot to that month's partition.
        """
        records = self._stored([entry.batch for entry in self._live_batches()])
        if year_month is not None:
            year, month = map(lit, year_month)
            in_month = (col("flight_year") == year) & (col("flight_month") == month)
            records = records.filter(
                in_month & (col("period") == year_month_key(year, month))
            )
        active_flights = records.filter(~col("withdrawn").eqNullSafe(True))
        return active_flights.select("flight_id", *ARCHIVE_FIELDS, "correction_id")

    def _room(self, snapshot_entry: Row) -> float:
        return self._max_changed_share * snapshot_entry.num_rows

    def _commit(self, df: DataFrame, is_snapshot: bool, num_rows: int) -> None:
        manifest_entry = create_literal_df(
            self._spark, [(is_snapshot, num_rows)], _BATCH_METADATA_SCHEMA
        )
        self._table.commit(df, manifest_entry, partition_by=list(_PARTITION_FIELDS))

    def _commit_snapshot(self, flights: DataFrame, updates: DataFrame) -> None:
        """Write a new snapshot, bounding task size because each task sorts by partition columns."""
        updates_side = JoinSide.of_stored(updates, ["flight_id"])
        merged = _apply_corrections(flights, updates_side)
        num_rows = merged.count()
        # A shuffle join has already repartitioned the flights to the target size.
        if updates_side.is_small:
            num_partitions = num_tasks(self._spark, num_rows)
            merged = merged.repartitionByRange(
                num_partitions, *_PARTITION_FIELDS, "flight_id"
            )
        self._commit(merged, True, num_rows)

    def _live_batches(self) -> list[Row]:
        """Return the manifest entries of the latest snapshot and later deltas, in batch order."""
        manifest = self._table.ledger()
        latest_snapshot_id = manifest.filter("is_snapshot").agg(F.max("batch")).scalar()
        return sorted(
            manifest.filter(col("batch") >= latest_snapshot_id).collect(),
            key=lambda entry: entry.batch,
        )

    def _stored(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return _with_partition_columns(_to_corrections(self._original))
        snapshot = self._table.read(batch_ids[:1]).drop("batch")
        if len(batch_ids) == 1:
            return snapshot
        return _apply_corrections(
            snapshot, JoinSide.of_stored(self._table.read(batch_ids[1:]), ["flight_id"])
        )


class RouteSummary:
    """Incrementally maintained flight count, distance and delay aggregates per route.

    The first version aggregates ``base_flights``. Each refresh starts from that version, subtracts
    the original values of corrected flights and adds the values from their latest corrections. A
    flight is looked up in ``base_flights`` only the first time it is corrected.
    """

    def __init__(self, base_flights: DataFrame, path: str) -> None:
        spark = base_flights.sparkSession
        self._original = base_flights
        self._sums = BatchTable(spark, f"{path}/routes", _ROUTE_SUMS_SCHEMA)
        self._corrected = BatchTable(spark, f"{path}/corrected", _CORRECTIONS_SCHEMA)

    def refresh(self, corrections: DataFrame) -> None:
        """Update the summary to reflect these corrections and all earlier ones."""
        if not self._sums.batches():
            base_sums = _sum_route_deltas(_compute_route_deltas(self._original, +1))
            self._sums.append(base_sums.withColumn("traffic_before", col("traffic")))
        self._corrected.append(self._corrected_flights(corrections))
        corrected_flights = self._corrected.latest()
        sums_and_deltas = (
            self._sums.read(self._sums.batches()[:1])
            .drop("batch")
            .unionByName(
                _compute_route_deltas(
                    corrected_flights.filter(isnull("correction_id")), -1
                )
            )
            .unionByName(
                _compute_route_deltas(corrected_flights.filter(~col("withdrawn")), +1)
            )
        )
        self._sums.append(_sum_route_deltas(sums_and_deltas))

    def _corrected_flights(self, corrections: DataFrame) -> DataFrame:
        """Return the latest correction and any original record for each flight corrected so far."""
        existing = self._corrected.latest()
        new_ids = JoinSide.of(
            corrections.select("flight_id").subtract(existing.select("flight_id"))
        )
        is_original = isnull("correction_id")
        return (
            get_latest_corrections(
                existing.filter(~is_original).unionByName(corrections)
            )
            .unionByName(existing.filter(is_original))
            .unionByName(_to_corrections(new_ids.select_from(self._original)))
        )

    def routes(self) -> DataFrame:
        """Return every route with flights before or after corrections, with corrected means."""
        return self._sums.latest().select(
            "origin",
            "dest",
            "traffic_before",
            "traffic",
            try_divide(col("miles").cast("double"), "traffic").alias("avg_distance"),
            try_divide(col("minutes").cast("double"), "traffic").alias("avg_delay"),
        )


def _to_corrections(flights: DataFrame) -> DataFrame:
    empty_corrections = create_literal_df(flights.sparkSession, [], _CORRECTIONS_SCHEMA)
    return empty_corrections.unionByName(flights, allowMissingColumns=True)


def _with_partition_columns(corrections: DataFrame) -> DataFrame:
    period = year_month_key(col("flight_year"), col("flight_month"))
    is_corrected = isnotnull("correction_id").cast("int")
    return corrections.withColumns({"period": period, "corrected": is_corrected})


def _apply_corrections(flights: DataFrame, corrections: JoinSide) -> DataFrame:
    """Upsert the latest corrections into ``flights``, avoiding a shuffle join if there are few."""
    corrected_ids = corrections.for_join()
    if not corrections.is_small:
        num_rows = flights.count() + corrected_ids.count()
        flights = repartition_by_keys(flights, num_rows, "flight_id")
        corrected_ids = repartition_by_keys(corrected_ids, num_rows, "flight_id").hint(
            "shuffle_hash"
        )
    latest_corrections = _with_partition_columns(
        get_latest_corrections(corrections.rows)
    )
    return flights.join(corrected_ids, "flight_id", "anti").unionByName(
        latest_corrections
    )


def _compute_route_deltas(flights: DataFrame, sign: int) -> DataFrame:
    """Return each complete flight's contribution to its route's sums, negated if ``sign`` is -1."""
    return complete_flights(flights).select(
        "origin",
        "dest",
        lit(0).alias("traffic_before"),
        lit(sign).alias("traffic"),
        (col("distance").cast(EXACT_SUM_TYPE) * sign).alias("miles"),
        (col("dep_delay").cast(EXACT_SUM_TYPE) * sign).alias("minutes"),
    )


def _sum_route_deltas(deltas: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("traffic_before", "traffic", "miles", "minutes")
    ]
    return deltas.groupBy("origin", "dest").agg(*sum_exprs)

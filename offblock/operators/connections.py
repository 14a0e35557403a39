"""Flight connection counts, computed without a self-join on flights or per-minute aggregates.

Departures are grouped by carrier, airport and day, along with arrivals within a layover of that
day. Sorted by scheduled time, an arrival's connections in a layover band form a contiguous range of
departures. A connection is missed if it departed before the arriving passengers were ready.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    stack,
    when,
    xxhash64,
)

from offblock import partitions
from offblock.functions import clock
from offblock.functions.clock import MINUTES_PER_DAY
from offblock.workspace import checkpoint

MIN_LAYOVER = 30
MAX_LAYOVER = 179
BAND_MINUTES = 30
# Times are local, so a westbound flight may appear to arrive up to this long before it departs.
CLOCK_SHIFT_MINUTES = 180

_BAND_EDGES = np.arange(MIN_LAYOVER, MAX_LAYOVER + 2, BAND_MINUTES, dtype=np.int32)
_STATION_KEYS = ["airport_code", "carrier"]
_COUNT_COLUMNS = ["num_connections", "num_missed"]
_COUNTS_SCHEMA = (
    "airport_code string, carrier string, layover_band int, "
    "num_connections bigint, num_missed bigint"
)
# Most (station, day) groups are small, so they are hashed into buckets for NumPy to process.
_BUCKETS_PER_TASK = 16


def _resolve_arrival_time(departure: Column, hhmm_col: str) -> Column:
    """Return the first minute matching ``hhmm_col`` from ``departure - CLOCK_SHIFT_MINUTES`` on."""
    earliest = departure - CLOCK_SHIFT_MINUTES
    return earliest + pmod(
        clock.minute_of_day(col(hhmm_col)) - earliest, MINUTES_PER_DAY
    )


def _explode_movements(legs: DataFrame) -> DataFrame:
    """Explode each leg into one departure row and an arrival row per ``day`` it can connect to.

    Times are minutes from the start of that day. The actual departure or passenger-ready time is
    ``actual`` plus ``days_late`` days. Storing it in two parts prevents overflow on extreme delays.
    """
    scheduled_dep = col("due")
    scheduled = col("planned")
    is_departure = col("leaving")
    actual_dep = scheduled_dep + col("dep_delay") % MINUTES_PER_DAY
    ready_time = _resolve_arrival_time(actual_dep, "arr_time") + MIN_LAYOVER
    outbound = (lit(True), "origin", "dest", scheduled_dep, actual_dep)
    inbound = (
        lit(False),
        "dest",
        "origin",
        _resolve_arrival_time(scheduled_dep, "crs_arr_time"),
        ready_time,
    )
    movements = stack(lit(2), *outbound, *inbound)
    first_day, last_day = (
        floor((scheduled + when(is_departure, 0).otherwise(layover)) / MINUTES_PER_DAY)
        for layover in (MIN_LAYOVER, MAX_LAYOVER)
    )
    day_start = col("day") * MINUTES_PER_DAY
    return (
        legs.select(
            "carrier",
            expr(f"dep_delay div {MINUTES_PER_DAY}").alias("days_late"),
            movements.alias("leaving", "airport_code", "far_end", "planned", "actual"),
        )
        .withColumn("day", explode(sequence(first_day, last_day)))
        .withColumns({name: col(name) - day_start for name in ("planned", "actual")})
    )


def _encode_group_ids(
    table: pa.Table, keys: list[str], group_ids: np.ndarray | int = 0
) -> np.ndarray:
    """Assign a dense, zero-based ID to each combination of existing ``group_ids`` and ``keys``."""
    for key in keys:
        encoded = table[key].combine_chunks().dictionary_encode()
        combined = group_ids * len(
            encoded.dictionary
        ) + encoded.indices.to_numpy().astype(np.int64)
        group_ids = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return group_ids


def _rank_actual_times(movements: pa.Table) -> np.ndarray:
    """Compress actual times into small non-negative integers that preserve their order."""
    days, minute = np.divmod(movements["actual"].to_numpy(), MINUTES_PER_DAY)
    days += movements["days_late"].to_numpy()
    return np.searchsorted(np.unique(days), days) * MINUTES_PER_DAY + minute


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _sum_weights_below(
    values: np.ndarray, weights: np.ndarray, edges: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each limit, sum the weights of smaller values between its consecutive ``edges``.

    Uses a wavelet matrix. From the most significant bit down, values are stably partitioned into
    zeros and ones, and each range maps to the partition matching its limit's bit. When that bit is
    one, the range's zeros are below the limit, so their weights are added.
    """
    totals = np.zeros_like(edges)
    for bit in reversed(
        range(int(max(values.max(initial=0), limits.max(initial=0))).bit_length())
    ):
        is_zero = (values >> bit) & 1 == 0
        zero_counts = _prefix_sums(is_zero)
        zero_weights = _prefix_sums(weights * is_zero)
        indices = edges + ((limits >> bit) & 1) * len(zero_counts)
        totals += np.concatenate([np.zeros_like(zero_weights), zero_weights])[indices]
        edges = np.concatenate(
            [zero_counts, zero_counts[-1] + np.arange(len(zero_counts)) - zero_counts]
        )[indices]
        order = np.argsort(~is_zero, kind="stable")
        values, weights = values[order], weights[order]
    return np.diff(totals, axis=0)


def _count_onward_flights(
    movements: pa.Table, time_ranks: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Count total and missed connections within each group, indexed by band and then arrival."""
    # Offset groups by two days so that no layover range overlaps the next group.
    sort_key = group_ids * 2 * MINUTES_PER_DAY + movements["planned"].to_numpy()
    order = np.argsort(sort_key)
    is_departure = movements["leaving"].to_numpy()[order]
    departures = order[is_departure]
    arrivals = order[~is_departure]
    edges = np.searchsorted(
        sort_key[departures], sort_key[arrivals] + _BAND_EDGES[:, None]
    )
    weights = movements["count"].to_numpy()[departures]
    total = np.diff(_prefix_sums(weights)[edges], axis=0)
    missed = _sum_weights_below(
        time_ranks[departures], weights, edges, time_ranks[arrivals]
    )
    return np.stack([total, missed]).take(np.argsort(arrivals), axis=2)


def _aggregate_movement_batches(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Combine batches with a ``count`` column, aggregating duplicates when the buffer fills."""
    buffer = []
    capacity_left = partitions.MAX_TASK_ROWS
    for batch in batches:
        buffer.append(
            pa.table(batch).append_column("count", [np.ones(len(batch), np.int64)])
        )
        capacity_left -= len(batch)
        if capacity_left < 0:
            merged = pa.concat_tables(buffer).group_by(
                batch.column_names, use_threads=False
            )
            merged = merged.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            buffer = [merged.select(buffer[0].column_names).cast(buffer[0].schema)]
            capacity_left = max(partitions.MAX_TASK_ROWS, len(merged))
    return pa.concat_tables(buffer).combine_chunks()


def _count_bucket_connections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count connections per station and layover band in one bucket of (station, day) groups."""
    movements = _aggregate_movement_batches(batches)
    station_ids = _encode_group_ids(movements, _STATION_KEYS)
    day_ids = _encode_group_ids(movements, ["day"], station_ids)
    time_ranks = _rank_actual_times(movements)
    return_counts = _count_onward_flights(
        movements, time_ranks, _encode_group_ids(movements, ["far_end"], day_ids)
    )
    is_arrival = ~movements["leaving"].to_numpy()
    onward_counts = (
        _count_onward_flights(movements, time_ranks, day_ids) - return_counts
    )
    onward_counts *= movements["count"].to_numpy()[is_arrival]

    _, first_rows = np.unique(station_ids, return_index=True)
    bands = _BAND_EDGES[:-1]
    arrival_station_ids = station_ids[is_arrival]
    sums = np.zeros((len(_COUNT_COLUMNS), len(bands), len(first_rows)), np.int64)
    for metric_band_index in np.ndindex(sums.shape[:2]):
        np.add.at(
            sums[metric_band_index],
            arrival_station_ids,
            onward_counts[metric_band_index],
        )
    keys = movements.select(_STATION_KEYS).take(np.tile(first_rows, len(bands)))
    columns = [
        *keys.columns,
        bands.repeat(len(first_rows)),
        *(counts.ravel() for counts in sums),
    ]
    yield from pa.table(
        columns, names=[*_STATION_KEYS, "layover_band", *_COUNT_COLUMNS]
    ).to_batches()


def missed_connections(flights: DataFrame) -> DataFrame:
    """Count total and missed connections per airport, carrier and scheduled layover band.

    Expects complete flights, and excludes those with an invalid date or time or the same origin and
    destination. A connection pairs an arrival with any same-carrier departure that is scheduled
    ``MIN_LAYOVER`` to ``MAX_LAYOVER`` minutes later and does not return to the arrival's origin.
    It is missed if the actual layover was shorter than ``MIN_LAYOVER`` minutes.
    """
    legs = flights.withColumn("due", clock.scheduled_minute()).filter(
        isnotnull("due")
        & clock.is_clock_time(col("crs_arr_time"))
        & clock.is_clock_time(col("arr_time"))
        & (col("origin") != col("dest"))
    )
    num_tasks = partitions.num_tasks(flights.sparkSession, 2 * flights.count())
    bucket = pmod(xxhash64(*_STATION_KEYS, "day"), lit(num_tasks * _BUCKETS_PER_TASK))
    counts = (
        _explode_movements(legs)
        .withColumn("bundle", bucket)
        .repartition(num_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(_count_bucket_connections, _COUNTS_SCHEMA)
        .filter(col("num_connections") > 0)
        .groupBy(*_STATION_KEYS, "layover_band")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("missed_share", col("num_missed") / col("num_connections"))
    )
    # File splits are planned at execution time, so materialise the small result in this context.
    with partitions.split_scans(flights.sparkSession, num_tasks):
        return checkpoint(counts)

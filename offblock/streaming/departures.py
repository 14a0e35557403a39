"""Streaming per-airport metrics from the departure feed.

Reports are deduplicated first. That shuffles by report ID, which is evenly distributed, and tasks
then partially aggregate before shuffling by airport, so a hub does not skew one state partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, unix_micros, window
from pyspark.sql.streaming import DataStreamWriter

from offblock.functions import delay
from offblock.operators.cleaning import filter_delayed, is_complete
from offblock.operators.directory import join_airports
from offblock.operators.maps import with_airport_delay_scores
from offblock.operators.summaries import compute_origin_stats
from offblock.schemas import TABLE_SCHEMAS, to_ddl
from offblock.stores.batches import BatchTable, UpsertTable
from offblock.streaming.job import StreamJob, write_batches
from offblock.workspace import checkpoint

_MAP_FIELDS = {
    "airport_id": "bigint",
    "origin": "string",
    "lat": "double",
    "lng": "double",
    "num_flights": "bigint",
    "avg_delay": "double",
    "score": "double",
}
_WINDOWS_SCHEMA = (
    "origin string, window_start timestamp, window_end timestamp, num_flights bigint, "
    "num_delayed bigint, avg_delay double, max_delay bigint"
)
_SLOTS_SCHEMA = (
    "origin string, slot timestamp, first_departed_at timestamp, last_departed_at timestamp, "
    f"num_delayed bigint, total_delay {delay.EXACT_SUM_TYPE}, max_delay bigint"
)
_MICROS_PER_MINUTE = 60_000_000


def deduplicate_reports(reports: DataFrame, *required_columns: str) -> DataFrame:
    """Drop reports with a missing value in any required column, then deduplicate the rest.

    Duplicates share the same ``received_at``. It is in the key so that a watermark can evict state.
    """
    return reports.filter(is_complete(required_columns)).dropDuplicates(
        ["report_id", "received_at"]
    )


class AirportScoresJob(StreamJob):
    """Writes a full snapshot of the airport map per batch, since one report affects every score."""

    def __init__(self, spark: SparkSession, folder: str, airports: DataFrame) -> None:
        super().__init__(spark, folder)
        self._airports = airports.select("airport_id", "iata", "lat", "lng")
        self._map = BatchTable(spark, f"{self.folder}/map", to_ddl(_MAP_FIELDS))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        origin_stats = compute_origin_stats(
            deduplicate_reports(stream, "origin", "dep_delay")
        )
        return {"map": write_batches(origin_stats, "complete", self._map, self._score)}

    def _score(self, origin_stats: DataFrame, batch_id: int) -> DataFrame:
        # Checkpoint to consume the whole batch: the state commit requires it and the join may not.
        airport_stats = join_airports(checkpoint(origin_stats), self._airports)
        return with_airport_delay_scores(airport_stats).select(*_MAP_FIELDS)

    def result(self) -> DataFrame:
        return self._map.latest()


class HourlyWindowsJob(StreamJob):
    """Aggregates departure counts and delays per airport and UTC hour.

    Reports received more than ``overdue_minutes`` after departure go to a side table. Lateness is
    computed from the report's own timestamps, so a replay gives the same result as the live feed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, overdue_minutes: int = 360
    ) -> None:
        super().__init__(spark, folder)
        self._overdue_micros = overdue_minutes * _MICROS_PER_MINUTE
        self._windows = UpsertTable(
            spark,
            f"{self.folder}/windows",
            _WINDOWS_SCHEMA,
            key=["origin", "window_start"],
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        required_columns = ("departed_at", "origin", "dep_delay")
        lateness_micros = unix_micros("received_at") - unix_micros("departed_at")
        is_overdue = lateness_micros > self._overdue_micros
        hourly_stats = (
            deduplicate_reports(stream.filter(~is_overdue), *required_columns)
            .groupBy("origin", window("departed_at", "1 hour"))
            .agg(
                delay.num_flights(),
                delay.num_delayed(),
                delay.avg_delay(),
                F.max("dep_delay").alias("max_delay"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )
        overdue_reports = deduplicate_reports(
            stream.filter(is_overdue), *required_columns
        )
        return {
            "windows": write_batches(hourly_stats, "update", self._windows),
            "overdue": self._append_to("overdue", overdue_reports),
        }

    def result(self) -> DataFrame:
        return self._windows.read()

    def overdue(self) -> DataFrame:
        """Return the late reports that were excluded from the hourly aggregates."""
        return self._appended("overdue", TABLE_SCHEMAS["departure_reports"])


class DelayEpisodesJob(StreamJob):
    """Sessionizes each airport's delayed departures into episodes with gaps up to ``gap_minutes``.

    A session window would send all of a hub's reports to one task. Instead, the stream aggregates
    tumbling windows (slots) of ``gap_minutes``, whose reports always belong to one episode, and
    adjacent slots are merged on read. A late report updates only its slot, which may merge two
    episodes.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        self._slots = UpsertTable(
            spark, f"{self.folder}/slots", _SLOTS_SCHEMA, key=["origin", "slot"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        slot_stats = (
            deduplicate_reports(filter_delayed(stream), "departed_at", "origin")
            .groupBy("origin", window("departed_at", f"{self._gap_minutes} minutes"))
            .agg(
                F.min("departed_at").alias("first_departed_at"),
                F.max("departed_at").alias("last_departed_at"),
                count("*").alias("num_delayed"),
                delay.exact_sum(col("dep_delay")).alias("total_delay"),
                F.max("dep_delay").alias("max_delay"),
            )
            .withColumn("slot", col("window.start"))
            .drop("window")
        )
        return {"slots": write_batches(slot_stats, "update", self._slots)}

    def result(self) -> DataFrame:
        origin_window = Window.partitionBy("origin").orderBy("slot")
        previous_departure = lag("last_departed_at").over(origin_window)
        gap_micros = unix_micros("first_departed_at") - unix_micros(previous_departure)
        return (
            self._slots.read()
            .withColumn("begins", gap_micros > self._gap_minutes * _MICROS_PER_MINUTE)
            .withColumn("episode", count_if("begins").over(origin_window))
            .groupBy("origin", "episode")
            .agg(
                F.min("first_departed_at").alias("first_departed_at"),
                F.max("last_departed_at").alias("last_departed_at"),
                F.sum("num_delayed").alias("num_delayed"),
                delay.exact_sum_to_long(F.sum("total_delay")).alias("total_delay"),
                F.max("max_delay").alias("max_delay"),
            )
            .drop("episode")
        )

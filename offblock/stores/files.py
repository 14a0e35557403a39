"""Tables that ingest each source file exactly once, including files that yield no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nvl2

from offblock.functions.delay import exact_sum, exact_sum_to_long
from offblock.operators.ordering import with_prefix_sum
from offblock.operators.parsing import summarize_files, ingest_flights
from offblock.schemas import INGESTED_FLIGHTS_SCHEMA, TABLE_SCHEMAS
from offblock.sources.text import list_files, scan_listed_files
from offblock.stores.batches import ManifestTable
from offblock.workspace import JoinSide, scratch

_FILE_NAME_SCHEMA = "file_name string"
_MONTH_KEYS = ("flight_year", "flight_month")


def _find_new_files(source_df: DataFrame, table: ManifestTable) -> DataFrame:
    return (
        source_df.select("file_name")
        .distinct()
        .join(table.ledger(), "file_name", "anti")
    )


def _join_file_stats(files: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join ``stats`` to the files. Files with no rows get zeros; overflowed sums stay null."""
    stat_columns = stats.drop("file_name").columns
    zero_filled = {name: nvl2("num_flights", name, lit(0)) for name in stat_columns}
    return files.join(stats, "file_name", "left").withColumns(zero_filled)


class LineStaging:
    """Staging table of raw lines, so files in slow codecs such as bzip2 are decompressed once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = ManifestTable(
            spark, path, TABLE_SCHEMAS["flight_lines"], _FILE_NAME_SCHEMA
        )

    def stage(self, source_dir: str, files_per_batch: int = 10_000) -> int:
        """Stage the files in ``source_dir`` whose names are new, and return their count.

        Already staged files are not reopened. The directory is listed once, and new files are
        processed in batches of at most ``files_per_batch``.
        """
        source_files = list_files(self._spark, source_dir)
        new_files = source_files.join(self._table.ledger(), "file_name", "anti")
        with scratch(self._spark) as materialize:
            pending = materialize(
                with_prefix_sum(materialize(new_files), ["file_name"], lit(1))
            )
            for start in range(0, num_new := pending.count(), files_per_batch):
                batch = pending.filter(
                    col("before").between(start, start + files_per_batch - 1)
                )
                paths = [row.path for row in batch.collect()]
                lines = scan_listed_files(
                    self._spark, source_dir, paths, self._first_free_id()
                )
                self._table.commit(lines, batch.select("file_name").coalesce(1))
        return num_new

    def lines(self) -> DataFrame:
        """Return all staged lines, with IDs that are unique across batches."""
        return self._table.read().drop("batch")

    def contents(self) -> DataFrame:
        """Return the line count, valid flight count and total delay of each staged file."""
        files = self._table.ledger().select("file_name")
        return _join_file_stats(files, summarize_files(self.lines()))

    def _first_free_id(self) -> int:
        for batch_id in reversed(self._table.batches()):
            (max_id,) = self._table.read([batch_id]).agg(F.max("line_id")).first()
            if max_id is not None:
                return max_id + 1
        return 0


class MonthlyFlights:
    """Parsed flights partitioned by flight year and month, regardless of source file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = ManifestTable(
            spark,
            path,
            f"{_FILE_NAME_SCHEMA}, {INGESTED_FLIGHTS_SCHEMA}",
            _FILE_NAME_SCHEMA,
        )

    def load(self, lines: DataFrame) -> int | None:
        """Append the valid flights from files that have not been loaded yet.

        Returns the 1-based batch ID of this load, or None if there were no new files.
        """
        new_files = JoinSide.of(_find_new_files(lines, self._table))
        if new_files.is_empty:
            return None
        flights = ingest_flights(
            new_files.select_from(lines), keep=("file_name", "line_id")
        )
        # Rebalance to avoid many small files for sparse months while still splitting large ones.
        return self._table.commit(
            flights.hint("rebalance", *_MONTH_KEYS), new_files.rows, _MONTH_KEYS
        )

    def flights(self) -> DataFrame:
        """Return all stored flights. Filters on year and month use partition pruning."""
        return self._table.read().drop("batch")

    def contents(self) -> DataFrame:
        """Return each loaded file with its batch ID and statistics on its stored flights."""
        file_stats = (
            self.flights()
            .groupBy("file_name")
            .agg(
                count("*").alias("num_flights"),
                count_distinct(*_MONTH_KEYS).alias("num_months"),
                exact_sum_to_long(exact_sum(col("dep_delay"))).alias("total_delay"),
            )
        )
        files = self._table.ledger().withColumnRenamed("batch", "loaded_in_run")
        return _join_file_stats(files, file_stats)

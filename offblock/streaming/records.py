"""Streaming ingestion of flight records: raw lines and carrier corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from offblock.operators.corrections import latest_correction_agg
from offblock.operators.parsing import ingest_flights, find_invalid_lines
from offblock.schemas import INGESTED_FLIGHTS_SCHEMA, TABLE_SCHEMAS
from offblock.stores.batches import UpsertTable
from offblock.streaming.job import StreamJob, write_batches


class LineIngestionJob(StreamJob):
    """Stateless job that parses incoming flight lines and quarantines the invalid ones."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "flights": self._append_to("flights", ingest_flights(stream)),
            "rejected": self._append_to("rejected", find_invalid_lines(stream)),
        }

    def result(self) -> DataFrame:
        return self._appended("flights", INGESTED_FLIGHTS_SCHEMA)

    def rejected(self) -> DataFrame:
        """Return invalid lines with rejection reasons. Header lines fail numeric parsing."""
        schema = f"{TABLE_SCHEMAS['flight_lines']}, reason string, bad_position int"
        return self._appended("rejected", schema)


class LatestCorrectionsJob(StreamJob):
    """Upserts the latest correction and correction count per flight, including withdrawals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{TABLE_SCHEMAS['flight_corrections']}, num_corrections bigint"
        self._current = UpsertTable(
            spark, f"{self.folder}/current", schema, key=["flight_id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        latest_corrections = (
            stream.dropDuplicates(["correction_id", "issued_at"])
            .groupBy("flight_id")
            .agg(
                latest_correction_agg().alias("filing"),
                count("*").alias("num_corrections"),
            )
            .select("flight_id", "filing.*", "num_corrections")
        )
        return {"current": write_batches(latest_corrections, "update", self._current)}

    def result(self) -> DataFrame:
        return self._current.read()

"""Versioned airport directory, updated by upserting new releases of the airport file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offblock.operators.corrections import upsert_airports
from offblock.schemas import TABLE_SCHEMAS
from offblock.stores.batches import BatchTable


class AirportDirectory:
    """A stored copy of ``base_airports``, with one version per upsert."""

    def __init__(self, base_airports: DataFrame, path: str) -> None:
        schema = f"{TABLE_SCHEMAS['airports']}, change_kind string"
        self._versions = BatchTable(base_airports.sparkSession, path, schema)
        self._original = base_airports.withColumn("change_kind", lit("retained"))

    def upsert(self, updates: DataFrame) -> None:
        """Insert or update airports from a parsed airport file. Airports are never deleted."""
        self._versions.append(upsert_airports(self.airports(), updates))

    def airports(self) -> DataFrame:
        """Return the current directory, with each row's ``change_kind`` from the latest upsert."""
        return self._versions.latest(self._original)

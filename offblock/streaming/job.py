"""Base class and exactly-once write helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offblock.folders import exists
from offblock.sources.tables import create_literal_df
from offblock.stores.batches import BatchTable, UpsertTable


class StreamJob(ABC):
    """A resumable streaming job that keeps its tables and checkpoints under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggered every ``interval`` (e.g. '1 minute').

        Without an interval, the queries process all available data and then stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return ``result()``."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _append_to(self, table_name: str, stream: DataFrame) -> DataStreamWriter:
        """Return a Parquet append writer. The file sink's commit log makes it exactly-once."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )

    def _appended(self, table_name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{table_name}"
        if not exists(self.spark, path):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)


def foreach_new_batch(
    stream: DataFrame,
    output_mode: str,
    table: BatchTable | UpsertTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and its ID, unless ``table`` already has it.

    After a restart, Spark may replay a batch that was already written. That batch goes to the noop
    sink instead, because it must still be consumed to commit the stream's state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def write_batches(
    stream: DataFrame,
    output_mode: str,
    table: BatchTable | UpsertTable,
    transform: Callable[[DataFrame, int], DataFrame] = lambda df, batch_id: df,
) -> DataStreamWriter:
    """Apply ``transform`` to each micro-batch and write it to ``table`` under the same batch ID."""
    return foreach_new_batch(
        stream,
        output_mode,
        table,
        lambda df, batch_id: table.append(transform(df, batch_id), batch_id),
    )

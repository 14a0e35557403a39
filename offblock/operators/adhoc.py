"""Hooks for analysts: SQL over named views, and columns from their own Python functions."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

FLIGHTS_VIEW = "complete_flights"
AIRPORT_VIEW = "airport_flights"


def register_temp_view(frame: DataFrame, name: str) -> DataFrame:
    """Make a table available to the session's SQL under ``name``, and return it by that name."""
    frame.createOrReplaceTempView(name)
    return frame.sparkSession.table(name)


def register_flight_views(flights: DataFrame, airport: str) -> None:
    """Name the flights ``complete_flights``, and one airport's part of them ``airport_flights``.

    The airport code is bound as a parameter, so no character in it can change the statement.
    """
    register_temp_view(flights, FLIGHTS_VIEW)
    departures = flights.sparkSession.sql(
        f"SELECT * FROM {FLIGHTS_VIEW} WHERE origin = :airport",
        args={"airport": airport},
    )
    register_temp_view(departures, AIRPORT_VIEW)


def apply_udf(
    frame: DataFrame,
    function: Callable[[Any], Any],
    return_type: DataType | str,
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``function(input_col)`` as a column of the declared type.

    Null arrives as None. The function must depend on its argument alone: values reach Python in
    Arrow batches, and it is called only once for each distinct plain value in a batch.
    """
    declared = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(declared)

    def call_each(values: pa.Array) -> pa.Array:
        return pa.array([function(value) for value in values.to_pylist()], arrow_type)

    @arrow_udf(declared)
    def call_batch(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return call_each(values)
        encoded = values.dictionary_encode(null_encoding="encode")
        return call_each(encoded.dictionary).take(encoded.indices)

    return frame.withColumn(output_col, call_batch(input_col))

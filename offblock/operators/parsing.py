"""Parse raw lines into typed flights and airports, and report why lines are rejected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)

from offblock.functions import text
from offblock.functions.delay import exact_sum, exact_sum_to_long
from offblock.operators.cleaning import (
    filter_by_origin,
    is_complete,
    label_delayed,
    with_departure_hour,
)
from offblock.operators.records import MISSING_NUMBER, get_file_headers
from offblock.schemas import AIRPORT_FIELDS, FLIGHT_FIELDS

# Flight file format: the zero-based position of each parsed field, and the numeric fields that
# may have a fractional part or an exponent.
FIELD_POSITIONS = {
    "flight_year": 0,
    "flight_month": 1,
    "day_of_month": 2,
    "day_of_week": 3,
    "dep_time": 4,
    "crs_dep_time": 5,
    "arr_time": 6,
    "crs_arr_time": 7,
    "carrier": 8,
    "dep_delay": 15,
    "origin": 16,
    "dest": 17,
    "distance": 18,
}
FRACTIONAL_FIELDS = ("dep_time", "arr_time", "dep_delay", "distance")

# Null markers used in the airport file.
MISSING_AIRPORT_VALUES = ("", "\\N")

_MIN_FIELDS = max(FIELD_POSITIONS.values()) + 1
_NUMERIC_FIELDS = [name for name, dtype in FLIGHT_FIELDS.items() if dtype == "bigint"]


def _build_line_pattern() -> str:
    """Build a regex matching the start of a line with enough fields and well-formed numbers."""
    patterns = ["[^,]*+"] * _MIN_FIELDS
    for name in _NUMERIC_FIELDS:
        is_fractional = name in FRACTIONAL_FIELDS
        patterns[FIELD_POSITIONS[name]] = (
            text.DECIMAL_PATTERN if is_fractional else text.INTEGER_PATTERN
        )
    return rf"\A{','.join(patterns)}(?:,|\z)"


def _leading_fields() -> Column:
    """Split a line up to the last parsed field, leaving the remainder as one element."""
    return split("line_text", ",", _MIN_FIELDS + 1)


def _field(name: str) -> Column:
    return get("fields", FIELD_POSITIONS[name])


def _typed_field(name: str) -> Column:
    """Cast a field of a line that matches the line pattern; null only on 64-bit overflow."""
    if name in FRACTIONAL_FIELDS:
        return text.truncate_decimal(_field(name))
    return _field(name).try_cast(FLIGHT_FIELDS[name])


def parse_flights(lines: DataFrame) -> DataFrame:
    """Add the typed flight fields to every line; invalid lines have at least one null field.

    One regex validates the whole line, which is much cheaper than a regex or a failing cast per
    field. ``evaluate_once`` stops the split and casts from being inlined into downstream filters,
    which would make the generated code too large for the JVM to compile, and three times slower.
    """
    is_well_formed = col("line_text").rlike(_build_line_pattern())
    flight = struct([_typed_field(name).alias(name) for name in FLIGHT_FIELDS])
    return (
        lines.select(
            "*",
            text.evaluate_once(when(is_well_formed, _leading_fields())).alias("fields"),
        )
        .select(*lines.columns, text.evaluate_once(flight).alias("flight"))
        .select(*lines.columns, "flight.*")
    )


def ingest_flights(
    lines: DataFrame, origin: str | None = None, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse valid lines into flights with ``dep_delayed`` and ``dep_hour``, keeping duplicates.

    Headers fail numeric validation and are dropped like any other invalid line. With ``origin``,
    only that airport's departures are returned, and lines without its code are skipped before
    parsing. ``keep`` lists the input columns to pass through. Supports streaming DataFrames.
    """
    if origin is None:
        parsed = parse_flights(lines)
    else:
        contains_origin = col("line_text").contains(f",{origin},")
        parsed = filter_by_origin(parse_flights(lines.filter(contains_origin)), origin)
    return with_departure_hour(
        label_delayed(parsed.filter(is_complete()).select(*keep, *FLIGHT_FIELDS))
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that ``ingest_flights`` drops, validating each independently.

    ``reason`` is 'short', 'missing_value' or 'bad_number'. For the last two, ``bad_position`` is
    the position of the first invalid numeric field. Supports streaming DataFrames.
    """

    def position_if_invalid(name: str) -> Column:
        parse = text.read_truncated if name in FRACTIONAL_FIELDS else text.read_integer
        return when(parse(_field(name)).isNull(), FIELD_POSITIONS[name])

    is_short = size("fields") < _MIN_FIELDS
    first_invalid_position = coalesce(*map(position_if_invalid, _NUMERIC_FIELDS))
    is_missing = text.matches(
        get("fields", "bad_position"), rf"\s*+(?:{MISSING_NUMBER})?+\s*+"
    )
    reason = (
        when(is_short, "short")
        .when(is_missing, "missing_value")
        .otherwise("bad_number")
    )
    return (
        parse_flights(lines)
        .filter(~is_complete())
        .select(*lines.columns, text.evaluate_once(_leading_fields()).alias("fields"))
        .withColumn("bad_position", when(~is_short, first_invalid_position))
        .select(*lines.columns, reason.alias("reason"), "bad_position")
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Run ``find_invalid_lines`` on whole files, marking copies of a file's first line as 'header'."""
    headers = get_file_headers(lines).withColumn("header_reason", lit("header"))
    return (
        find_invalid_lines(lines)
        .join(headers, ["file_name", "line_text"], "left")
        .select(
            *lines.columns,
            coalesce("header_reason", "reason").alias("reason"),
            when(isnull("header_reason"), col("bad_position")).alias("bad_position"),
        )
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's line count, valid flight count and total delay of valid flights."""
    delays = parse_flights(lines).select(
        "file_name", when(is_complete(), col("dep_delay")).alias("dep_delay")
    )
    return delays.groupBy("file_name").agg(
        count("*").alias("num_records"),
        count("dep_delay").alias("num_flights"),
        exact_sum_to_long(exact_sum(col("dep_delay"))).alias("total_delay"),
    )


def parse_airports(lines: DataFrame, header: bool = True) -> DataFrame:
    """Parse one airport file into a typed directory, keeping duplicate ids and codes.

    Columns are read by position, ignoring header names. Missing fields and unparseable numbers
    become null. Lines with malformed quoting or no airport id are dropped.
    """
    parsers = {"bigint": text.read_integer, "double": text.read_finite}

    def parse_field(position: int, dtype: str) -> Column:
        field = get("fields", position)
        if dtype in parsers:
            return parsers[dtype](field)
        return when(~field.isin(*MISSING_AIRPORT_VALUES), field)

    if header:
        lines = lines.filter(col("line_id") > lines.agg(F.min("line_id")).scalar())
    columns = [
        parse_field(position, dtype).alias(name)
        for position, (name, dtype) in enumerate(AIRPORT_FIELDS.items())
    ]
    return (
        lines.select(
            "line_id",
            text.evaluate_once(text.csv_fields(col("line_text"))).alias("fields"),
        )
        .select("line_id", *columns)
        .filter(isnotnull("airport_id"))
    )

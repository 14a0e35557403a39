"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark inlines an expression at every reference and, inside a higher-order array function,
    re-evaluates it for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(name: str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(name, lit(""))


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the half-open interval ``[start, end)``."""
    return struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    def sort_and_merge(input_spans: Column) -> Column:
        sorted_bounds = array(
            sort_array(input_spans["start"]), sort_array(input_spans["end"])
        )
        return let(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))

    return let(spans, sort_and_merge)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def slice_bytes(data: Column, byte_span: Column) -> Column:
    """Slice a binary column to the given span."""
    return data.substr(
        (byte_span["start"] + 1).cast("int"),
        (byte_span["end"] - byte_span["start"]).cast("int"),
    )

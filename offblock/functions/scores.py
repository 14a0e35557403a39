"""Expressions for z-scores, the logistic function and log loss."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    exp,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
)


def sigmoid(value: Column) -> Column:
    """Apply the logistic function, mapping any number to the range 0 to 1."""
    return 1 / (1 + exp(-value))


def score_bucket(score: Column, num_buckets: int) -> Column:
    """Return the bucket index of a score from 0 to 1 on a colour scale of ``num_buckets`` steps."""
    return floor(score * num_buckets).cast("int")


def summary_stats(column: str, window: WindowSpec | None = None) -> Column:
    """Return a struct of a column's ``mean``, ``deviation`` and ``range`` over a group or window.

    ``deviation`` is the population standard deviation. Both it and ``range`` are null for a
    constant column. This is detected by comparing min and max, since floating-point error can
    give a constant column a standard deviation slightly above zero.
    """
    mean, stddev, min_value, max_value = (
        agg_func(column) if window is None else agg_func(column).over(window)
        for agg_func in (avg, stddev_pop, F.min, F.max)
    )
    has_variance = max_value > min_value
    return struct(
        mean.alias("mean"),
        when(has_variance, stddev).alias("deviation"),
        when(has_variance, max_value.cast("double") - min_value).alias("range"),
    )


def zscore(value: Column, stats: Column) -> Column:
    """Return the z-score given a ``summary_stats`` struct, or null if the variance is zero."""
    return try_divide(value - stats["mean"], stats["deviation"])


def log_loss(margin: Column, label: Column) -> Column:
    """Compute numerically stable log loss (natural log) from log-odds and a 0/1 label."""
    return greatest(margin, lit(0.0)) - margin * label + log1p(exp(-F.abs(margin)))

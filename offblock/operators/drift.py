"""Data drift between new flights and a model's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from offblock.operators.cleaning import label_delayed, with_departure_hour
from offblock.operators.ordering import with_prefix_sum
from offblock.workspace import broadcast_if_small, checkpoint

ORDERED_VARIABLES = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "dep_hour",
    "distance",
)
CATEGORICAL_VARIABLES = ("dest", "dep_delayed")

_VARIABLE_KEYS = ["origin", "variable_name"]
_VALUE_KEYS = [*_VARIABLE_KEYS, "number", "code"]


def _unpivot_variables(flights: DataFrame, is_new: bool) -> DataFrame:
    """Unpivot to one row per flight and variable: ``number`` if ordered, ``code`` if categorical."""

    def to_variable_struct(name: str) -> Column:
        value, null = col(name), lit(None)
        number, code = (value, null) if name in ORDERED_VARIABLES else (null, value)
        return struct(
            lit(name).alias("variable_name"),
            number.cast("bigint").alias("number"),
            code.cast("string").alias("code"),
        )

    values = inline(
        array(*map(to_variable_struct, ORDERED_VARIABLES + CATEGORICAL_VARIABLES))
    )
    return label_delayed(with_departure_hour(flights)).select(
        "origin", lit(is_new).alias("is_new"), values
    )


def _decimal_product(left: str, right: str) -> Column:
    return col(left).cast("decimal(19, 0)") * col(right)


def compute_input_drift(archive: DataFrame, new_flights: DataFrame) -> DataFrame:
    """Compute ``drift`` (0 to 1) per origin and variable between two tables of complete flights.

    Uses the exact Kolmogorov-Smirnov distance for ordered variables and the exact total variation
    distance for categorical ones. Drift is null if either table has no flights for the origin.
    ``num_unseen`` counts new flights whose value does not occur in the origin's archive.

    Only per-value counts are shuffled. A variable's differences in relative frequency are stored as
    integers over a common denominator and sum to exactly zero. A single global prefix sum therefore
    resets at each origin and variable, so no group has to be processed by a single task.
    """
    value_counts = checkpoint(
        _unpivot_variables(archive, is_new=False)
        .union(_unpivot_variables(new_flights, is_new=True))
        .groupBy(_VALUE_KEYS)
        .agg(
            count_if(~col("is_new")).alias("archived"), count_if("is_new").alias("new")
        )
    )
    totals = value_counts.groupBy(_VARIABLE_KEYS).agg(
        F.sum("archived").alias("num_archive"), F.sum("new").alias("num_new")
    )
    scaled_diff = _decimal_product("archived", "num_new") - _decimal_product(
        "new", "num_archive"
    )
    cdf_diffs = with_prefix_sum(
        value_counts.join(broadcast_if_small(totals), _VARIABLE_KEYS),
        _VALUE_KEYS,
        scaled_diff,
    )

    is_ordered = col("variable_name").isin(*ORDERED_VARIABLES)
    ks_distance = F.max(F.abs("before")).cast("double")
    tv_distance = F.sum(F.abs(scaled_diff)).cast("double") / 2
    distance = when(is_ordered, ks_distance).otherwise(tv_distance)
    return cdf_diffs.groupBy(*_VARIABLE_KEYS, "num_archive", "num_new").agg(
        F.sum(when(col("archived") == 0, col("new")).otherwise(0)).alias("num_unseen"),
        try_divide(
            distance, _decimal_product("num_archive", "num_new").cast("double")
        ).alias("drift"),
    )

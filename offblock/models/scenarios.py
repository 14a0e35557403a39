"""Scoring of what-if scenarios defined by a route, month, weekday and departure hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, sequence, when

from offblock.models.linear import LinearModel
from offblock.operators.cleaning import is_complete
from offblock.workspace import broadcast_if_small

# Default values for features that a scenario does not specify.
SCENARIO_DEFAULTS = {"flight_year": 2007, "day_of_month": 2}

# Options on the what-if form. Note that it has eight weekday values, 0 to 7.
FORM_CHOICES = {
    "flight_month": range(1, 13),
    "day_of_week": range(8),
    "dep_hour": range(24),
}

SCENARIO_COLUMNS = ("origin", "dest", *FORM_CHOICES)


def route_distances(examples: DataFrame) -> DataFrame:
    """Return the mean ``distance`` per route, truncated to whole miles."""
    mean = F.sum(col("distance").cast("double") * col("copies")) / F.sum("copies")
    return examples.groupBy("origin", "dest").agg(mean.cast("bigint").alias("distance"))


def _with_defaults(scenarios: DataFrame) -> DataFrame:
    """Add the default year and day columns if they are missing."""
    missing = [name for name in SCENARIO_DEFAULTS if name not in scenarios.columns]
    return scenarios.withColumns(
        {name: lit(SCENARIO_DEFAULTS[name]).cast("bigint") for name in missing}
    )


def lookup_distance(
    scenarios: DataFrame, distances: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join route distances to scenarios and add the default year and day for scoring."""
    return _with_defaults(
        scenarios.join(broadcast_if_small(distances), ["origin", "dest"], how)
    )


def build_scenario_grid(distances: DataFrame) -> DataFrame:
    """Generate every combination of form options for the given routes, ready for scoring."""
    grid = distances
    for name, choices in FORM_CHOICES.items():
        values = sequence(lit(choices[0]).cast("bigint"), lit(choices[-1]))
        grid = grid.withColumn(name, explode(values))
    return _with_defaults(grid)


def predict_scenarios(
    scenarios: DataFrame, model: LinearModel, distances: DataFrame
) -> DataFrame:
    """Score scenarios and flag those that cannot be scored. Supports streaming DataFrames.

    ``answer_status`` is 'incomplete', 'unknown_route' or 'scored'. Distance, probability and
    prediction are null for unscored rows. Out-of-range values are scored as given.
    """
    complete = is_complete(SCENARIO_COLUMNS)
    status = (
        when(~complete, "incomplete")
        .when(isnull("distance") | isnull("margin"), "unknown_route")
        .otherwise("scored")
    )
    predictions = model.predict(lookup_distance(scenarios, distances, "left"))
    return predictions.withColumn("answer_status", status).select(
        *scenarios.columns,
        "answer_status",
        *(
            when(col("answer_status") == "scored", col(name)).alias(name)
            for name in ("distance", "probability", "prediction")
        ),
    )

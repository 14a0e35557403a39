"""Arrival, cancellation and delay-cause summaries computed from raw flight lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    get,
    lit,
    split,
    when,
)

from offblock.functions import delay, text
from offblock.operators.cleaning import filter_delayed
from offblock.operators.parsing import FIELD_POSITIONS, ingest_flights

# Flight file format: zero-based positions of fields that ingestion does not parse, and the
# cancellation reason codes.
ARRIVAL_DELAY = 14
CANCELLED = 21
CANCELLATION_CODE = 22
DIVERTED = 23
CAUSE_POSITIONS = {
    "carrier": 24,
    "weather": 25,
    "air_traffic": 26,
    "security": 27,
    "late_aircraft": 28,
}
CANCELLATION_CODES = {
    "A": "carrier",
    "B": "weather",
    "C": "air_traffic",
    "D": "security",
}


def _with_fields(df: DataFrame) -> DataFrame:
    return df.withColumn("fields", text.evaluate_once(split("line_text", ","))).drop(
        "line_text"
    )


def _numeric_field(position: int) -> Column:
    return text.read_truncated(get("fields", position))


def summarize_delay_causes(lines: DataFrame) -> DataFrame:
    """Summarize valid flights by origin and delay cause: count, minutes and share of the origin's minutes."""
    minutes_by_cause = create_map(
        [
            expr
            for cause, position in CAUSE_POSITIONS.items()
            for expr in (lit(cause), _numeric_field(position))
        ]
    )
    origin_minutes = F.sum("minutes").over(Window.partitionBy("origin"))
    return (
        _with_fields(ingest_flights(lines, keep=["line_text"]))
        .select("origin", explode(minutes_by_cause).alias("cause", "minutes"))
        .filter(col("minutes") > 0)
        .groupBy("origin", "cause")
        .agg(delay.num_flights(), F.sum(col("minutes").cast("double")).alias("minutes"))
        .withColumn("share_of_minutes", col("minutes") / origin_minutes)
    )


def summarize_delay_recovery(lines: DataFrame) -> DataFrame:
    """Summarize how much time delayed flights recover before arrival on each route."""
    arr_delay = col("arr_delay")
    on_time = (arr_delay <= delay.DELAY_THRESHOLD_MINUTES).cast("int")
    return (
        _with_fields(filter_delayed(ingest_flights(lines, keep=["line_text"])))
        .withColumn("arr_delay", text.evaluate_once(_numeric_field(ARRIVAL_DELAY)))
        .filter(arr_delay.isNotNull())
        .groupBy("origin", "dest")
        .agg(
            delay.num_flights("num_delayed"),
            delay.avg_delay(),
            (avg("dep_delay") - avg(arr_delay)).alias("avg_minutes_made_up"),
            avg(on_time).alias("on_time_arrival_share"),
        )
    )


def summarize_cancellations(lines: DataFrame) -> DataFrame:
    """Count each carrier's scheduled flights, diversions and cancellations by reason.

    Cancelled and diverted flights have missing times, so ingestion drops them and delay metrics
    exclude them. Here, a line is counted if both flags are exactly 0 or 1.
    """
    cancelled = get("fields", CANCELLED)
    diverted = get("fields", DIVERTED)
    reason = when(cancelled == "1", get("fields", CANCELLATION_CODE))
    return (
        _with_fields(lines)
        .filter(cancelled.isin("0", "1") & diverted.isin("0", "1"))
        .groupBy(get("fields", FIELD_POSITIONS["carrier"]).alias("carrier"))
        .agg(
            count("*").alias("num_scheduled"),
            count_if(diverted == "1").alias("num_diverted"),
            count(reason).alias("num_cancelled"),
            *(
                count_if(reason == code).alias(f"by_{name}")
                for code, name in CANCELLATION_CODES.items()
            ),
            (count(reason) / count("*")).alias("cancelled_share"),
        )
    )

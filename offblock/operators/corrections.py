"""Deduplication of flight corrections and upserts into the airport directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from offblock.schemas import AIRPORT_FIELDS, ARCHIVE_FIELDS

# Column order sets precedence: the latest correction is kept, with ties broken by highest ID.
CORRECTION_COLUMNS = ("issued_at", "correction_id", "withdrawn", *ARCHIVE_FIELDS)


def latest_correction_agg() -> Column:
    """Return an aggregate expression that selects a flight's latest correction as a struct.

    ``max`` allows partial aggregation before the shuffle and is unaffected by order or duplicates.
    """
    return F.max(struct(*CORRECTION_COLUMNS))


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each flight, which may be a withdrawal."""
    latest = corrections.groupBy("flight_id").agg(
        latest_correction_agg().alias("filing")
    )
    return latest.select("flight_id", "filing.*")


def upsert_airports(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a parsed airport file into the directory, recording the outcome in ``change_kind``.

    An airport is 'inserted', 'updated', 'unchanged' or, if the file omits it, 'retained'. If the
    file has several lines for an airport, the last one is used.
    """
    attributes = struct([name for name in AIRPORT_FIELDS if name != "airport_id"])
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    latest = updates.groupBy("airport_id").agg(
        max_by(attributes, "line_id").alias("new")
    )
    return (
        existing.select("airport_id", attributes.alias("old"))
        .join(latest, "airport_id", "full")
        .select(
            "airport_id",
            coalesce(new, old).alias("now"),
            change_kind.alias("change_kind"),
        )
        .select("airport_id", "now.*", "change_kind")
    )

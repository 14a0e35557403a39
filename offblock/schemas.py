"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Mapping

# Flight fields required by every analysis. Times are local, in hhmm format;
# "crs" marks scheduled times. Delay is in minutes and distance in miles.
FLIGHT_FIELDS = {
    "flight_year": "bigint",
    "flight_month": "bigint",
    "day_of_month": "bigint",
    "day_of_week": "bigint",
    "dep_time": "bigint",
    "crs_dep_time": "bigint",
    "arr_time": "bigint",
    "crs_arr_time": "bigint",
    "carrier": "string",
    "dep_delay": "bigint",
    "origin": "string",
    "dest": "string",
    "distance": "bigint",
}

# Archived flights also include the aircraft's tail number, if known.
ARCHIVE_FIELDS = {**FLIGHT_FIELDS, "tail_num": "string"}

AIRPORT_FIELDS = {
    "airport_id": "bigint",
    "airport_name": "string",
    "city": "string",
    "country": "string",
    "iata": "string",
    "icao": "string",
    "lat": "double",
    "lng": "double",
    "alt": "bigint",
    "tzone": "double",
    "dst": "string",
    "tz": "string",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


TABLE_SCHEMAS = {
    "flight_lines": "line_id bigint, file_name string, line_text string",
    "flights": f"flight_id bigint, {to_ddl(ARCHIVE_FIELDS)}",
    "flight_corrections": (
        "correction_id bigint, flight_id bigint, issued_at timestamp, withdrawn boolean, "
        f"{to_ddl(ARCHIVE_FIELDS)}"
    ),
    "departure_reports": (
        "report_id bigint, departed_at timestamp, received_at timestamp, carrier string, "
        "origin string, dest string, crs_dep_time bigint, dep_delay bigint, distance bigint"
    ),
    "scenarios": (
        "scenario_id bigint, origin string, dest string, flight_month bigint, "
        "day_of_week bigint, dep_hour bigint"
    ),
    "airports": to_ddl(AIRPORT_FIELDS),
    "airport_lines": "line_id bigint, line_text string",
}

# Schema of a valid flight file line after parsing and labeling.
INGESTED_FLIGHTS_SCHEMA = (
    f"line_id bigint, {to_ddl(FLIGHT_FIELDS)}, dep_delayed boolean, dep_hour int"
)

"""Small test datasets and their builders. All rows and corrupted lines are synthetic."""

import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from offblock.operators.parsing import FIELD_POSITIONS
from offblock.schemas import ARCHIVE_FIELDS, TABLE_SCHEMAS

NOON = datetime(2009, 1, 5, 12, tzinfo=UTC)

DEFAULT_FLIGHT = {
    "flight_year": 2007,
    "flight_month": 1,
    "day_of_month": 1,
    "day_of_week": 1,
    "dep_time": 930,
    "crs_dep_time": 930,
    "arr_time": 1100,
    "crs_arr_time": 1100,
    "carrier": "AA",
    "dep_delay": 0,
    "origin": "JFK",
    "dest": "CLE",
    "distance": 425,
    "tail_num": "X1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build the named input table. The ID defaults to the row number, other columns to null."""
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def flights(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a DataFrame with one row per dict of overrides to ``DEFAULT_FLIGHT``."""
    return table(
        spark, "flights", [DEFAULT_FLIGHT | override for override in overrides]
    )


def lines(spark: SparkSession, *texts: str, file_name: str = "a.csv") -> DataFrame:
    return table(
        spark, "flight_lines", [{"file_name": file_name, "line_text": t} for t in texts]
    )


def make_flight_line(base_fields: Sequence[str] = "0" * 29, **overrides: object) -> str:
    """Format ``DEFAULT_FLIGHT`` as a CSV line, applying any overrides."""
    fields = list(base_fields)
    for name, position in FIELD_POSITIONS.items():
        value = (DEFAULT_FLIGHT | overrides)[name]
        fields[position] = "NA" if value is None else str(value)
    return ",".join(fields)


def make_report(minutes: float = 0, late_by: float = 1, **overrides: object) -> dict:
    """Build a report of a delayed departure ``minutes`` after noon, received ``late_by`` minutes later."""
    departed_at = NOON + timedelta(minutes=minutes)
    timestamps = {
        "departed_at": departed_at,
        "received_at": departed_at + timedelta(minutes=late_by),
    }
    return DEFAULT_FLIGHT | {"dep_delay": 20} | timestamps | overrides


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each named table under ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


# These two sort in opposite orders by code point and by UTF-16 code unit.
NON_ASCII_CODES = ["\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}"]
CODES = ["JFK"] * 6 + [
    "CLE",
    "CLE",
    "HNL",
    "AAA",
    "BBB",
    "",
    "jfk",
    "JFK ",
    "a=b'",
    *NON_ASCII_CODES,
]

EDGE_CASE_NUMBERS = (
    *(
        "NA",
        " NA\t",
        "na",
        "",
        " ",
        "?",
        "NaN",
        "inf",
        "-Infinity",
        "12d",
        "6f",
        "0x1F",
        "1_0",
    ),
    *(
        "+7",
        " 7\t",
        "\x0b7\x0c",
        "7\n",
        "\x017",
        "7\x7f",
        "\xa07",
        "٧",
        "- 7",
        "--7",
        '"7"',
        "007",
    ),
    *(
        "16.",
        "-.5",
        ".",
        "15.9",
        "-3.9",
        "1.6e1",
        "16E0",
        "1e",
        "e1",
        "1e-400",
        "1e400",
        "1e19",
    ),
    *("15.99999999999999999999", "-.00000000000000000009", "0000000000000000000000016"),
    *("9223372036854775808", "-9223372036854775809", "1234567890123456789012"),
)

# Numbers that lose precision as doubles, mapped to their truncated values; None means int64 overflow.
SCIENTIFIC_NOTATION_CASES = {
    "1.59999999999999999e1": 15,
    "9007199254740993e0": 9007199254740993,
    "9.223372036854775807e18": 2**63 - 1,
    "9.223372036854775808e18": None,
    "-9.223372036854775808E+18": -(2**63),
    "-9.223372036854775809e18": None,
    "0e999": 0,
    "1e-999": 0,
    "0." + "0" * 400 + "16e402": 16,
    "1e" + "9" * 400: None,
}

EDGE_CASE_AIRPORT_LINES = (
    '1,"Field, One","A","X","JFK","KJFK",40.64,-73.78,13,-5,"A","Zone/One"',
    '2,"The ""Two"" Field\\"," B ","X",CLE,\\N, 41.41 ,"-81.85", 3 ,5.5,"\\N",""',
    '2,"Amended","B","X","CLE",,4.141e1,-81.85,3.0,1e999,"N","Zone/Two","extra","fields"',
    '3,"Pole","C","X","AAA","K3",90,2,3 ft,NaN,"U","Zone/Three"',
    f'4,"{"é😀" * 3000}","D","X","HNL","K4",21.32,,3,-10,"N","Zone/Four"',
    '5,"Short","E","X","BBB"',
    '6,"No code","F","X","","K6",1,2,3,0,"U","Zone/Six"',
    '7,"Unclosed,"G","X","JFK"',
    '8,Stray"quote,"H","X","JFK"',
    '9,"Trailing" text,"I","X","JFK"',
    '10,"Fine","J","X","JFK","K",1,2,3,0,"U","Z","broken" extra',
    '?,"No id","K","X","JFK"',
    "",
)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all seven tables with nulls, ties, duplicates, invalid values and corrupted text."""
    rng = random.Random(seed)

    def inject_nulls(row: dict, non_nullable: Sequence[str] = ()) -> dict:
        return {
            k: None if k not in non_nullable and rng.random() < 0.01 else v
            for k, v in row.items()
        }

    def inject_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def sample_value(common: Sequence, rare: Sequence) -> object:
        return rng.choice(rare if rng.random() < 0.08 else common)

    def generate_hhmm() -> object:
        common = (
            0,
            5,
            25,
            30,
            500,
            930,
            1000,
            1001,
            1159,
            1200,
            1800,
            2030,
            2335,
            2359,
            2400,
        )
        return sample_value(
            common, (-5, -930, -12345, 975, 2401, 12345, 2**63 - 1, -(2**63))
        )

    def generate_flight() -> dict:
        return inject_nulls(
            {
                "flight_year": sample_value(
                    (2007, 2008), (0, 1, 1582, 9999, 10_000, 2**40)
                ),
                "flight_month": sample_value((2, 3), (0, 12, 13)),
                "day_of_month": sample_value(
                    (1, 2, 3, 4, 9, 27, 28, 29), (0, 31, 32, -(2**40))
                ),
                "day_of_week": sample_value(range(1, 8), (0, 8)),
                **{
                    name: generate_hhmm()
                    for name in ARCHIVE_FIELDS
                    if name.endswith("_time")
                },
                "carrier": sample_value(("AA", "UA", "Q8"), ("", "aa")),
                "dep_delay": sample_value(
                    (-5, 0, 0, 15, 16, 30, 61), (-1380, 2600, 30 - 1440)
                ),
                "origin": rng.choice(CODES),
                "dest": rng.choice(CODES),
                "distance": sample_value((424, 425, 1024, 2475), (0, -7, 9999)),
                "tail_num": sample_value(("X1", "X2"), ("", "x1", None)),
            }
        )

    def generate_flight_line() -> str:
        text = make_flight_line(
            rng.choices([*"0011ABCD", "", "NA", "-4", "15", "40.5"], k=29),
            **generate_flight(),
        )
        corrupt = make_flight_line(
            **generate_flight()
            | {rng.choice(list(FIELD_POSITIONS)): rng.choice(EDGE_CASE_NUMBERS)}
        )
        truncated = ",".join(text.split(",")[: rng.choice((1, 18, 19))])
        edge_cases = (
            "",
            "Year,Month",
            "year,month",
            truncated,
            text.replace(",", ";"),
            f"{text},{'谷' * 9000},",
        )
        return sample_value((text, corrupt), edge_cases)

    def generate_correction(correction_id: int) -> dict:
        return generate_flight() | {
            "correction_id": correction_id,
            "flight_id": sample_value(range(1, 80), (-1, 10**12)),
            "issued_at": NOON + timedelta(days=rng.randrange(3)),
            "withdrawn": rng.random() < 0.3,
        }

    def generate_departure_report(report_id: int) -> dict:
        minutes = 15 * rng.randrange(200) + sample_value(
            (0,), (1 / 60_000_000, -(10**8))
        )
        report = make_report(minutes, sample_value((1, 360), (-5, 360.001, 5000)))
        timestamps = {name: report[name] for name in ("departed_at", "received_at")}
        return inject_nulls(
            generate_flight() | timestamps | {"report_id": report_id},
            ("report_id", "received_at"),
        )

    def generate_scenario() -> dict:
        return inject_nulls(
            {
                "origin": rng.choice(CODES),
                "dest": sample_value(CODES, ("NEW",)),
                "flight_month": rng.randrange(14),
                "day_of_week": rng.randrange(8),
                "dep_hour": sample_value(range(25), (-3, 2**62)),
            }
        )

    def generate_airport(code: str | None) -> dict:
        lat = rng.choice((22.0, 40.64, 40.64, 41.41, 50.0, -90.0, 91.0, None))
        lng = rng.choice((-130.0, -73.78, -73.78, -81.85, -60.0, 181.0, None))
        return {
            "airport_name": "Field",
            "city": "",
            "iata": code,
            "lat": lat,
            "lng": lng,
        }

    first_line_by_file = {
        "flights_2007_01.csv": "Year,Month",
        "flights_2007_07.csv": make_flight_line(),
        "_odd name/[é]*%20+.bz2": "",
    }
    flight_lines = [
        {"file_name": name, "line_text": text}
        for name, text in first_line_by_file.items()
    ]
    flight_lines.append({"file_name": "", "line_text": "\N{BYTE ORDER MARK}only,line"})
    flight_lines += inject_duplicates(
        [
            {
                "file_name": rng.choice(list(first_line_by_file)),
                "line_text": generate_flight_line(),
            }
            for _ in range(1500)
        ]
    )
    return {
        "flight_lines": flight_lines,
        "flights": inject_duplicates([generate_flight() for _ in range(1500)]),
        "flight_corrections": inject_duplicates(
            [generate_correction(i) for i in range(200)]
        ),
        "departure_reports": inject_duplicates(
            [generate_departure_report(i) for i in range(500)]
        ),
        "scenarios": [generate_scenario() for _ in range(300)],
        "airports": [generate_airport(code) for code in (*CODES[4:-1], None, "ZZZ")],
        "airport_lines": [
            {"line_text": text} for text in ("0,header", *EDGE_CASE_AIRPORT_LINES)
        ],
    }

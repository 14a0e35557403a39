"""DuckDB reference queries that define the expected output of each deterministic job.

Tests compare job output against these queries. Each file is named after what it computes and reads
the input tables as views. A ``{{name}}`` placeholder inlines another file's SQL as a subquery.
"""

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named SQL query and expand its placeholders."""
    return expand_sql_references(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_references(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named query in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )

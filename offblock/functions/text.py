"""Parse CSV fields and numbers from raw text.

Spark's casts accept values that are invalid in a flight file (``12d``, ``NaN``, control
characters), so text is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rpad,
    substring,
    transform,
    when,
    zeroifnull,
)

# Java's \s and \d are ASCII only. Possessive quantifiers keep matching linear and avoid stack
# overflows.
INTEGER_PATTERN = r"\s*+[+-]?+\d++\s*+"
DECIMAL_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# A double holds this many decimal digits without losing precision.
_DOUBLE_DIGITS = 15
_BIGINT_DIGITS = 19


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression only once per row. Use at the top level of a projection.

    Predicate pushdown inlines a projected expression into every filter condition that uses it.
    Those filters cannot be pushed below a generator, and this one yields exactly one row.
    """
    return explode(array(expression))


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def truncate_decimal(text: Column) -> Column:
    """Truncate text known to match ``DECIMAL_PATTERN`` toward zero; null on bigint overflow.

    Short text without an exponent is safely cast via double. Otherwise, the decimal point is
    shifted within the digit string to avoid rounding.
    """
    digits = regexp_replace(text, r"(?s)\A[^1-9eE]++|[eE].*|\D", "")
    scale = length(regexp_extract(text, r"\.(\d*)", 1))
    exponent = zeroifnull(regexp_substr(text, lit(r"(?<=[eE])\S+")).cast("double"))
    # Cap the width: one digit more than a bigint holds is enough to trigger overflow.
    width = least(length(digits) - scale + exponent, lit(_BIGINT_DIGITS + 1))
    integer_digits = rpad(digits, greatest(width, lit(0)).cast("int"), "0")
    integer_part = concat(
        when(text.rlike(r"\A\s*-"), "-0").otherwise("0"), integer_digits
    )
    is_short = (
        (octet_length(text) <= _DOUBLE_DIGITS)
        & ~text.contains("e")
        & ~text.contains("E")
    )
    return when(is_short, text.try_cast("double").try_cast("bigint")).otherwise(
        integer_part.try_cast("bigint")
    )


def read_integer(text: Column) -> Column:
    """Parse a bigint with an optional sign and surrounding whitespace; null if invalid."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def read_truncated(text: Column) -> Column:
    """Parse a decimal number as a bigint, truncating toward zero; null if invalid or too large."""
    return when(matches(text, DECIMAL_PATTERN), truncate_decimal(text))


def read_finite(text: Column) -> Column:
    """Parse a decimal number as a double; null if invalid or not finite."""
    value = when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(value) < float("inf"), value)


def csv_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields, returning null if its quoting is malformed.

    Inside double quotes, commas are literal and a doubled quote is an escaped quote. Backslash is
    not an escape character. Spark's CSV reader is avoided because it guesses how to repair
    malformed quoting.
    """

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    terminated = concat(line, lit(","))
    fields = regexp_extract_all(terminated, lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return when(
        matches(terminated, f"(?:{_CSV_FIELD_PATTERN},)++"), transform(fields, unquote)
    )

"""Personal data replaced by pseudonyms of the same format, using only built-in functions.

A value that passes its format's validation is read as a few numbers, each below a radix. A keyed
Feistel network permutes those, and they are written back between the original separators. Equal
values so get equal pseudonyms in every document and different values different ones, with no lookup
table and no shuffle. Whoever has the key can undo it: this is pseudonymisation, not anonymisation.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    greatest,
    inline,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from offblock.llm.expressions import let

FEISTEL_ROUNDS = 10

# Takes an array of numbers and an array of their radices, and returns the permuted numbers.
Permute = Callable[[Column, Column], Column]


def feistel(numbers: Column, radices: Column, key: str, undo: bool = False) -> Column:
    """A keyed permutation of the arrays whose numbers lie below ``radices``, or its inverse.

    The halves of the network are the even and the odd places. In turn, each is shifted by a keyed
    hash of the other, modulo the radices, so no result ever falls outside the format.
    """

    def network(radix: Column) -> Column:
        def step(state: Column, number: Column) -> Column:
            def shift(seed: Column, value: Column, i: Column) -> Column:
                noise = conv(sha2(concat_ws("|", seed, i), 256).substr(1, 14), 16, 10)
                moved = pmod(
                    value + noise.cast("bigint") * (-1 if undo else 1), radix[i]
                )
                return when(i % 2 == number % 2, moved).otherwise(value)

            resting = F.filter(state, lambda _, i: i % 2 != number % 2)
            hashed = concat(array(number), radix, resting).cast("array<string>")
            return let(
                sha2(concat_ws("|", lit(key), hashed), 256),
                lambda seed: transform(state, lambda value, i: shift(seed, value, i)),
            )

        steps = sorted(range(FEISTEL_ROUNDS), reverse=undo)
        return aggregate(lit(steps), numbers.cast("array<bigint>"), step)

    return let(radices, network)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(text, pattern).cast("array<bigint>")


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """``text`` with the matches of ``pattern`` replaced by ``values`` in turn."""
    strings = values.cast("array<string>")
    pieces = zip_with(
        split(text, pattern), strings, lambda gap, new: concat_ws("", gap, new)
    )
    return concat_ws("", pieces)


def _permute_digits(digits: Column, permute: Permute) -> Column:
    return permute(digits, array_repeat(lit(10), F.size(digits)))


def _permute_characters(
    text: Column, alphabets: Sequence[str], permute: Permute
) -> Column:
    """Each character exchanged within its alphabet. Those of no alphabet stay."""
    pattern = f"[{''.join(alphabets)}]"
    characters = _extract_matches(text, pattern)
    choices = lit(list(alphabets))
    own = transform(
        characters, lambda c: F.filter(choices, lambda one: one.contains(c))[0]
    )
    places = zip_with(characters, own, lambda c, alphabet: position(c, alphabet) - 1)
    moved = permute(places, transform(own, lambda alphabet: length(alphabet)))
    new = zip_with(own, moved, lambda alphabet, i: substr(alphabet, i + 1, lit(1)))
    return _replace_matches(text, pattern, new)


def _luhn_digit(digits: Column) -> Column:
    """The check digit that belongs after ``digits``."""
    doubled = transform(
        reverse(digits),
        lambda d, i: when(i % 2 == 0, 2 * d + floor(d / 5)).otherwise(d),
    )
    return pmod(
        aggregate(doubled, lit(0).cast("bigint"), lambda total, d: total - d), 10
    )


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """The first digit, which names the network, stays; the last is the new Luhn check."""

    def rewrite(digits: Column) -> Column:
        size = F.size(digits)
        valid = _luhn_digit(F.slice(digits, 1, size - 1)) == digits[size - 1]
        account = _permute_digits(F.slice(digits, 2, size - 2), permute)
        unchecked = concat(F.slice(digits, 1, 1), account)
        new = let(unchecked, lambda start: concat(start, array(_luhn_digit(start))))
        return when(valid, _replace_matches(value, r"\d", new))

    return let(_extract_numbers(value), rewrite)


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """The country and any bank letters stay, and the check digits are made anew."""
    country = value.substr(1, 2)
    account = substr(value, lit(5))

    def with_check(number: Column) -> Column:
        symbols = _extract_matches(concat(number, country, lit("00")), r"\w")
        values = transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))
        rest = aggregate(
            values, lit(0), lambda r, v: (r * when(v < 10, 10).otherwise(100) + v) % 97
        )
        return concat(country, format_string("%02d", 98 - rest), number)

    new = let(_permute_characters(account, [string.digits], permute), with_check)
    return when(with_check(account) == value, new)


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    places = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return when(valid, let(permute(places, lit([898, 99, 9999])), written))


def _pseudonymize_phone(value: Column, permute: Permute) -> Column:
    """The last ten digits change, so a number is linked with and without its country code."""

    def rewrite(digits: Column) -> Column:
        size = F.size(digits)
        staying = greatest(size - 10, value.startswith("+").cast("int"))
        line = _permute_digits(F.slice(digits, staying + 1, size), permute)
        new = _replace_matches(value, r"\d", concat(F.slice(digits, 1, staying), line))
        return when(size.between(8, 15), new)

    return let(_extract_numbers(value), rewrite)


def _pseudonymize_ip_address(value: Column, permute: Permute) -> Column:
    """Every octet keeps its number of digits."""
    octets = _extract_numbers(value, r"\d+")
    widths = transform(_extract_matches(value, r"\d+"), lambda octet: length(octet))
    lowest = transform(widths, lambda width: lit([0, 10, 100])[width - 1])
    radices = transform(widths, lambda width: lit([10, 90, 156])[width - 1])
    places = zip_with(octets, lowest, lambda octet, low: octet - low)
    new = zip_with(permute(places, radices), lowest, lambda place, low: place + low)
    valid = (array_min(places) >= 0) & (array_max(octets) <= 255)
    return when(valid, _replace_matches(value, r"\d+", new))


def _pseudonymize_date(order: str, value: Column, permute: Permute) -> Column:
    """Another of the 17 x 4297 days of the years 1900 to 2099, with its parts in ``order``."""
    first = date(1900, 1, 1)
    last = date(2099, 12, 31)
    radices = [17, 4297]
    parts = _extract_matches(value, r"\d+")
    day = concat_ws("-", *(parts[order.index(part)] for part in "ymd")).try_cast("date")
    number = datediff(day, lit(first))

    def written(new: Column) -> Column:
        new_day = date_add(lit(first), (new[0] * radices[1] + new[1]).cast("int"))
        new_parts = split(new_day.cast("string"), "-")
        return _replace_matches(
            value, r"\d+", array(*(new_parts["ymd".index(part)] for part in order))
        )

    places = array(floor(number / radices[1]), number % radices[1])
    return when(day.between(first, last), let(permute(places, lit(radices)), written))


_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_ACCENTED = ("ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")
# How the access keys of widely used services begin.
_KEY_PREFIX_PATTERN = "(?:AKIA|gh[opsu]_|sk-|sk_live_|xox[abp]-)"


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    """All Latin letters and digits change, except in the top-level domain."""
    name, ending = (regexp_extract(value, r"(.*)(\.\w+)", group) for group in (1, 2))
    return concat(_permute_characters(name, _ALPHANUMERIC + _ACCENTED, permute), ending)


def _pseudonymize_hex_secret(value: Column, permute: Permute) -> Column:
    mixed = value.rlike(r"\d") & value.rlike(r"\D")
    return when(
        mixed, _permute_characters(value, (string.digits, "abcdef", "ABCDEF"), permute)
    )


def _pseudonymize_access_key(value: Column, permute: Permute) -> Column:
    prefix, secret = (
        regexp_extract(value, f"({_KEY_PREFIX_PATTERN})(.*)", group) for group in (1, 2)
    )
    return concat(prefix, _permute_characters(secret, _ALPHANUMERIC, permute))


@dataclass(frozen=True)
class PiiFormat:
    """A Java pattern, and what gives the pseudonym of a match, or null if it is not valid."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Permute], Column]


# A value neither starts nor ends inside a word or a longer dotted number; a time may follow a date.
_START = r"(?<![0-9A-Za-z])(?!(?<=\d\.)\d)"
_END = r"(?:(?=T\d\d:)|(?![0-9A-Za-z]|\.\d))"
_EMAIL_LOCAL_CHARS = r"[\p{L}\p{N}._%+-]"

# Where several formats match at one place, the first counts.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"{_EMAIL_LOCAL_CHARS}{{1,64}}+@(?:[\w-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymize_email,
    ),
    PiiFormat("secret", r"\p{XDigit}{32,}+", _pseudonymize_hex_secret),
    PiiFormat("secret", _KEY_PREFIX_PATTERN + r"[\w-]{16,}+", _pseudonymize_access_key),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat("date", r"\d{4}[-/]\d\d[-/]\d\d", partial(_pseudonymize_date, "ymd")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", partial(_pseudonymize_date, "mdy")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_pseudonymize_date, "dmy")),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        r"\+\d{1,15}+(?:[ -]\(\d{1,4}\))?(?:[ -]\d{1,8}+){0,5}",
        _pseudonymize_phone,
    ),
)


def replace_personal_data(
    text: Column,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    undo: bool = False,
) -> Column:
    """A struct of the new ``text`` and the ``kinds`` of the values replaced in it, in order."""
    if not key:
        raise ValueError("Pseudonyms need a key")
    any_format = f"{_START}(?:{'|'.join(one.pattern for one in formats)}){_END}"

    def replacement(value: Column) -> Column:
        def as_format(one: PiiFormat) -> Column:
            own_key = hashlib.sha256(f"{one.kind}|{key}".encode()).hexdigest()
            new = one.pseudonym(value, partial(feistel, key=own_key, undo=undo))
            found = struct(
                lit(one.kind).alias("kind"), value.alias("old"), new.alias("new")
            )
            return when(value.rlike(f"^(?:{one.pattern})$"), found)

        return coalesce(*map(as_format, formats))

    def rewrite(found: Column) -> Column:
        values = transform(found, lambda one: coalesce(one["new"], one["old"]))
        new_text = when(
            F.size(found) > 0, _replace_matches(text, any_format, values)
        ).otherwise(text)
        kinds = F.filter(found, lambda one: one["new"].isNotNull())["kind"]
        return struct(new_text.alias("text"), kinds.alias("kinds"))

    return let(
        transform(_extract_matches(coalesce(text, lit("")), any_format), replacement),
        rewrite,
    )


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, whose length in characters does not change.

    Look-alikes that fail validation, such as a card number with a wrong check digit, stay. Hashes
    of ``key`` that suffice to undo the work are part of the query plan, so guard plans and event
    logs like the key itself.

    Every row is rewritten alone and whole, whatever its length. Null and empty texts, repeated
    rows, empty tables and all other columns come out as they went in.
    """
    return docs.withColumn(
        "text", replace_personal_data(col("text"), key, formats)["text"]
    )


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """The inverse of ``pseudonymize`` with the same key and formats."""
    restored = replace_personal_data(col("text"), key, formats, undo=True)
    return docs.withColumn("text", restored["text"])


def pseudonym_report(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Per row: ``doc_id``, ``text`` as by ``pseudonymize``, ``kinds`` and ``n_replaced``."""
    replaced = inline(array(replace_personal_data(col("text"), key, formats)))
    return docs.select("doc_id", replaced).withColumn(
        "n_replaced", F.size("kinds").cast("bigint")
    )

import re
from datetime import datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import array, col, floor, lit

from offblock.llm.jobs import PSEUDONYM_KEY_SETTING, get_pseudonym_key
from offblock.llm.pseudonyms import (
    feistel,
    pseudonym_report,
    pseudonymize,
    depseudonymize,
)
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df

# The key and all PII and credentials below are synthetic test data.
KEY = "test key"
VALID_PII = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "+1 (212) 555-0123": "phone",
    "212.555.0123": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "zoë.q7@mail.example.com": "email",
    "0123456789abcdef" * 2 + "01234567": "secret",
    "sk-MadeUpMadeUpMadeUp": "secret",
}
PII_LOOKALIKES = """4111111111111112, GB83 WEST 1234 5698 7654 32, 666-05-1120, 000-05-1120,
    192.0.02.17, 1.2.3.4.5, 2023-02-29, 13/13/2020, 1899-12-31, version 4.0, x4111111111111111,
    0.4111111111111111, +12, a@b, 256.0.2.17, 12345678901234567890123456789012345"""


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    docs = make_documents_df(
        spark, [(i, f"See ({value}).") for i, value in enumerate(VALID_PII)]
    )
    report = sorted(pseudonym_report(docs, KEY).collect())
    assert [row.kinds for row in report] == [[kind] for kind in VALID_PII.values()]
    return {value: row.text[5:-2] for value, row in zip(VALID_PII, report, strict=True)}


def shape(value: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in value]


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def test_feistel_is_an_invertible_keyed_permutation(spark):
    digits = array(col("id") % 3, floor(col("id") / 3) % 10, floor(col("id") / 30))
    radices = lit([3, 10, 7])
    encrypted = feistel(digits, radices, KEY)
    other_key_encrypted = feistel(digits, radices, "other key")
    decrypted = feistel(encrypted, radices, KEY, undo=True)
    domain_df = spark.range(210).select(
        digits, encrypted, decrypted, other_key_encrypted
    )
    inputs, outputs, restored, other_outputs = zip(*domain_df.collect())
    assert sorted(outputs) == sorted(inputs) and restored == inputs
    assert sum(a == b or b == c for a, b, c in zip(inputs, outputs, other_outputs)) < 15


def test_pseudonyms_change_value_and_preserve_format(pseudonyms):
    for original, pseudonym in pseudonyms.items():
        assert pseudonym != original and shape(pseudonym) == shape(original)


def test_pseudonyms_are_valid_values(pseudonyms):
    for card in (value for value, kind in VALID_PII.items() if kind == "card"):
        reversed_digits = map(int, reversed(extract_digits(pseudonyms[card])))
        assert (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed_digits))
            % 10
            == 0
        )
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert re.fullmatch(
        r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", pseudonyms["078-05-1120"]
    )
    assert str(IPv4Address(pseudonyms["192.0.2.17"])) == pseudonyms["192.0.2.17"]


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0123"]) == "1" + extract_digits(
        pseudonyms["212.555.0123"]
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "02/29/2024": "%m/%d/%Y",
        "29.02.2024": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_replaces_adjacent_pii_consistently_and_ignores_lookalikes(spark, pseudonyms):
    docs = make_documents_df(
        spark,
        [(1, " ".join([*VALID_PII] * 50)), (2, PII_LOOKALIKES), (3, None), (4, "")],
    )
    expected = [
        (1, " ".join([*pseudonyms.values()] * 50), 50 * len(VALID_PII)),
        (2, PII_LOOKALIKES, 0),
        (3, None, 0),
        (4, "", 0),
    ]
    assert_rows(pseudonym_report(docs, KEY).drop("kinds"), expected)


def test_long_secrets_are_fully_pseudonymized(spark):
    # These secrets are synthetic test data.
    secrets = [("0123456789abcdef" * 512)[:size] for size in (257, 512, 8192)]
    secrets += ["sk-" + "MadeUp" * 100, "sk-" + "MadeUp0-" * 100 + "End"]
    docs = make_documents_df(spark, [(1, " ".join(secrets))]).coalesce(1)
    (row,) = pseudonym_report(docs, KEY).collect()
    assert row.kinds == ["secret"] * len(secrets) and row.n_replaced == len(secrets)
    for original, pseudonym in zip(secrets, row.text.split(), strict=True):
        assert shape(pseudonym) == shape(original)
        assert all(
            pseudonym[i : i + 32] != original[i : i + 32]
            for i in range(len(original) - 31)
        )
    assert depseudonymize(make_documents_df(spark, [(1, row.text)]), KEY).collect()[
        0
    ].text == " ".join(secrets)


def test_depseudonymize_restores_original_rows(spark, rows):
    docs = make_documents_df(spark, rows and [*rows, (1000, "\n".join(VALID_PII))])
    pseudonymized_df = pseudonymize(docs, KEY)
    assert pseudonymized_df.filter(col("text").contains("example.com")).isEmpty()
    assert_rows(depseudonymize(pseudonymized_df, KEY), docs.collect())


def test_empty_key_raises_and_unset_key_warns(spark, setting):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents_df(spark, []), "")
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_pseudonym_key(spark)
    setting(PSEUDONYM_KEY_SETTING, KEY)
    assert get_pseudonym_key(spark) == KEY

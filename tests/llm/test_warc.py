"""The pages and damaged archives here are made up for the tests."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from offblock.llm.warc import index_captures, read_warc, write_warc
from offblock.sources.tables import create_literal_df
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, read_rows, with_conflicting_columns

URL = "https://example.org/é"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\x1f谷\r\n\r\n"
EDGE_CASE_PAGES = [
    *[
        (-5, URL, None),
        (-4, None, ""),
        (-3, "", WARC_LIKE_PAYLOAD),
        (-2, URL, WARC_LIKE_PAYLOAD),
    ],
    *[(-9, URL, "twice"), (-9, URL, "twice"), (-8, URL, "twice"), (None, URL, "twice")],
    (-1, URL, generate_text(1, 900_000)),
]


def pages(spark, rows: list[tuple]):
    df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.repartition(3))


def expected_index(rows: list[tuple], min_revisit_bytes: int) -> list[tuple]:
    index = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            i
            for i, _, other_html in rows
            if (other_html or "") == (html or "") and i is not None
        )
        is_revisit = (
            page_id not in (None, canonical_id) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        index.append((page_id, len(payload), digest, *type_and_reference, url))
    return index


def make_gzip_member(
    block: bytes, length: int | None = None, digest_of: bytes | None = None
) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: {length or len(block)}\r\n"
        f"WARC-Payload-Digest:\r\n sha256:{hashlib.sha256(digest_of or block).hexdigest()}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


@pytest.mark.parametrize("min_revisit_bytes", [0, 6])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, small_data, tmp_path, min_revisit_bytes
):
    rows = read_rows(small_data, "pages", "page_id", "url", "html") + EDGE_CASE_PAGES
    write_warc(
        pages(spark, rows), output_dir := str(tmp_path / "100% web"), min_revisit_bytes
    )
    records = read_warc(spark, output_dir)
    index = expected_index(rows, min_revisit_bytes)
    assert_rows(index_captures(records), index)
    expected_payloads = [
        (page_id, (html or "").encode() if entry[3] == "response" else None)
        for (page_id, _, html), entry in zip(rows, index, strict=True)
    ]
    assert_rows(records.select("page_id", "payload"), expected_payloads)


def test_writes_one_gzip_member_per_record_and_escapes_urls(spark, tmp_path):
    rows = [(1, "http://a/b c\r\nWARC-Type: x", "one"), (2, URL, "two")]
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    write_warc(
        pages(spark, rows).coalesce(1), str(tmp_path / "out"), captured_at=captured_at
    )
    (file,) = tmp_path.glob("out/*.warc.gz")
    records = read_warc(spark, str(file)).collect()
    assert (
        gzip.decompress(file.read_bytes()[records[1].offset :]).count(b"WARC/1.1\r\n")
        == 1
    )
    assert {row.url for row in records} == {"http://a/b%20c%0D%0AWARC-Type:%20x", URL}
    assert {row.date for row in records} == {"2020-01-02T03:04:05Z"}
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), str(tmp_path / "out"))


def test_corrupt_records_are_flagged_and_raise_only_in_strict_mode(spark, tmp_path):
    large_payload = random.Random(1).randbytes(200_000)
    members = [
        (make_gzip_member(large_payload), None),
        (make_gzip_member(b"changed", digest_of=b"original"), "wrong payload digest"),
        (make_gzip_member(b"short", length=9), "wrong content length"),
        (gzip.compress(b"hello"), "not a WARC record"),
        (make_gzip_member(large_payload)[:-8] + bytes(8), "damaged gzip member"),
        (make_gzip_member(b"fine"), None),
        (make_gzip_member(b"cut off")[:-12], "damaged gzip member"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(data for data, _ in members))
    records = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [row.problem for row in records] == [problem for _, problem in members]
    assert [row.payload for row in records if not row.problem] == [
        large_payload,
        b"fine",
    ]
    with pytest.raises(
        PythonException, match=f"byte {len(members[0][0])}: wrong payload digest"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "out"))
    assert index_captures(read_warc(spark, str(tmp_path / "out"))).isEmpty()

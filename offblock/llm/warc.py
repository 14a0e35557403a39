"""Web archives (WARC 1.1) with one gzip member per record, and payloads stored only once.

Tasks stream the files through PyArrow's file systems, one file and one record at a time, so a
folder may be a shared mount, HDFS or an object store that PyArrow can reach.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.folders import atomic_folder, qualify_path, task_file, resolve_arrow_path
from offblock.llm.arrays import CHUNK_BYTES, chunks
from offblock.llm.expressions import null_to_empty
from offblock.workspace import broadcast_if_small, materialize

RECORDS_SCHEMA = """
    file string, offset bigint, record_id string, record_type string, page_id bigint, url string,
    date string, refers_to_record string, payload_digest string, payload binary, problem string
"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_START = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16


def _sha1_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((first_line, *lines)).encode() + _BLANK_LINE


def _build_record(page: Mapping, date: str) -> bytes:
    """A page's response record, or its revisit record if it has an ``original``."""

    def record_id(page_id: int | None) -> str:
        name = f"{date} {page_id} {page['content'].hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    is_revisit = page["original"] is not None
    http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    block = _format_headers("HTTP/1.1 200 OK", http) + (b"" if is_revisit else payload)
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record_id(page["original"]) if is_revisit else None,
        "WARC-Payload-Digest": _sha1_digest(payload),
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition as the file of its number, which a repeated task replaces whole."""
    slices = (batch[rows] for batch in batches for rows in chunks(batch["payload"]))
    pages = chain.from_iterable(rows.to_pylist() for rows in slices)
    if (first := next(pages, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    n_records = 0
    with task_file(folder, name) as stream:
        for page in chain([first], pages):
            stream.write(zlib.compress(_build_record(page, date), level, _GZIP_FORMAT))
            n_records += 1
    yield pa.record_batch({"file": [name], "n_records": [n_records]})


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new folder.

    Of rows with equal payloads of at least ``min_revisit_bytes``, that with the smallest id is a
    response and the others revisit it. The folder appears whole or not at all, and its Parquet
    table ``_files`` lists the archives. ``captured_at`` is the present by default.

    The payload is the whole html in UTF-8, and empty for null. A null url or id is left out of its
    record, and spaces and control characters in a url are percent-encoded. Repeated rows each get
    a record; those that tie for the smallest id, and those without an id, are all responses. Other
    columns are ignored, and an empty table gives a folder without archives.
    """
    spark = pages.sparkSession
    payload = null_to_empty("html").cast("binary")
    # Payloads are told apart by SHA-256, since different ones with equal SHA-1 can be made.
    content = unhex(sha2(payload, 256)).alias("content")
    rows = pages.select("page_id", "url", payload.alias("payload"), content)
    by_content = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    ids = by_content.agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    originals = broadcast_if_small(ids.where("first < last").drop("last"))
    original = when(col("first") < col("page_id"), col("first")).alias("original")
    records = rows.join(originals, "content", "left").select(*rows.columns, original)

    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with atomic_folder(spark, folder) as draft:
        write = partial(
            _write_file, qualify_path(spark, draft), date, compression_level
        )
        records.mapInArrow(write, "file string, n_records bigint").write.parquet(
            f"{draft}/_files"
        )


def _seek_next_gzip_member(stream: BinaryIO, offset: int) -> int:
    """Move to the first place from ``offset`` where a gzip member may start, or to the end."""
    stream.seek(offset)
    seen = b""
    while _GZIP_START not in seen and (more := stream.read(_READ_BYTES)):
        seen = seen[1 - len(_GZIP_START) :] + more
    if _GZIP_START in seen:
        stream.seek(stream.tell() - len(seen) + seen.index(_GZIP_START))
    return stream.tell()


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """The offset and content of each gzip member, with None for one that cannot be read."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        inflater = zlib.decompressobj(_GZIP_FORMAT)
        try:
            parts = [inflater.decompress(pending)]
            while not inflater.eof and (pending := stream.read(_READ_BYTES)):
                parts.append(inflater.decompress(pending))
        except zlib.error:
            parts = []
        if inflater.eof:
            yield offset, b"".join(parts)
            offset = stream.tell() - len(inflater.unused_data)
            pending = inflater.unused_data
        else:
            yield offset, None
            offset = _seek_next_gzip_member(stream, offset + 1)
            pending = b""


def _verify_digest(data: bytes, declared: str | None, what: str) -> None:
    """Check a digest, if there is one, given as ``algorithm:value`` in base 32 or 16."""
    if declared is not None:
        algorithm, _, value = declared.partition(":")
        actual = hashlib.new(algorithm.lower().replace("-", ""), data).digest()
        spellings = (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        )
        if value.upper().rstrip("=") not in spellings:
            raise ValueError(f"wrong {what} digest")


def _parse_record(member: bytes | None) -> dict:
    """The columns of a record, or a ValueError that says what is wrong with it."""
    if member is None:
        raise ValueError("damaged gzip member")
    head, _, rest = member.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = fields.get("content-length", "")
    if not length.isdecimal() or rest[int(length) :] != _BLANK_LINE:
        raise ValueError("wrong content length")

    block = rest[: int(length)]
    kind = fields.get("warc-type")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    digest = fields.get("warc-payload-digest")
    page_id = fields.get("warc-page-id")
    _verify_digest(block, fields.get("warc-block-digest"), "block")
    if kind != "revisit":
        _verify_digest(payload, digest, "payload")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": kind,
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest and digest.partition(":")[2].upper(),
        "payload": None if kind == "revisit" else payload,
    }


def _read_files(
    schema: pa.Schema, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        files, path = resolve_arrow_path(file)
        rows, held = [], 0
        with files.open_input_file(path) as stream:
            for offset, member in _iter_gzip_members(stream):
                try:
                    record = _parse_record(member)
                except ValueError as error:
                    if strict:
                        raise ValueError(f"{file} at byte {offset}: {error}") from error
                    record = {"problem": str(error)}
                rows.append({"file": file, "offset": offset} | record)
                held += len(file) + len(member or b"")
                if held >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """The ``RECORDS`` of the ``*.warc.gz`` files in a folder or pattern, each file read in order.

    A record is framed by its content length, and its block and payload digests are verified.
    ``payload`` has no HTTP headers and is null for a revisit. A damaged record stops the job; if
    not ``strict``, it is a row with only its place and ``problem``, and reading goes on after it.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    return files.mapInArrow(
        partial(_read_files, to_arrow_schema(schema), strict), schema
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Per response and revisit: ``page_id``, ``payload_bytes``, ``payload_digest`` and more.

    A revisit has the size of the response that it names, and that response's page as
    ``refers_to``. Both are null if the response is missing or has another digest.
    """
    captures = records.where(col("record_type").isin("response", "revisit"))
    sized = captures.withColumn("own_bytes", F.length("payload").cast("bigint"))
    entries = materialize(sized.drop("file", "offset", "date", "payload", "problem"))
    responses = entries.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_record"), "payload_digest"
    )
    targets = responses.agg(
        F.min("page_id").alias("refers_to"), F.min("own_bytes").alias("bytes")
    )
    named = targets.join(
        entries.select("refers_to_record").distinct(), "refers_to_record", "semi"
    )
    link = ["refers_to_record", "payload_digest"]
    resolved = entries.join(broadcast_if_small(named), link, "left")
    payload_bytes = coalesce("own_bytes", "bytes").alias("payload_bytes")
    return resolved.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to", "url"
    )

"""Write web pages to Zstandard WARC files and read them into a DataFrame, on any file system Spark supports."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm import warc_format
from meterlake.llm.execution import SLICE_BYTES, map_batches, slice_batches
from meterlake.llm.warc_format import Record, WarcError, parse_int_header
from meterlake.operators.lookup import Lookup
from meterlake.session import run_concurrently
from meterlake.sources.storage import Storage

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 32 << 20

# The dictionary only affects the compression ratio, so it is trained on a small sample of truncated pages.
DICTIONARY_BYTES = 64 << 10
DICTIONARY_SAMPLES = 1000
DICTIONARY_SAMPLE_BYTES = 16 << 10

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_ROW_OVERHEAD_BYTES = 1000

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` to files of about ``archive_bytes`` in a new ``output_dir``.

    The payload is ``html`` in UTF-8, or empty if null. Payloads are deduplicated: the page with the largest ``page_id``
    is written as a response, and the others as revisits that reference it. Null ids sort lowest, and rows tied for the
    largest id are all responses. A null URL is written as ``about:blank``, and whitespace in URLs is percent-encoded.
    Extra columns are ignored, and empty input yields no records. Records are dated ``captured_at``, defaulting to now.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(_UNKNOWN_URL))
    hashed = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    payload_groups = hashed.groupBy("sha1").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    records = Lookup.of(payload_groups.where("pages > 1").drop("pages")).join_to(
        hashed, ["sha1"]
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pack = partial(
        _pack_archives,
        dictionary=_train_dictionary(hashed, date),
        date=date,
        archive_bytes=archive_bytes,
    )
    _write_files(map_batches(records, pack, "archive binary"), output_dir)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one row per record, with its ``archive`` and frame ``offset``.

    ``payload_bytes`` and ``payload_digest`` (without the algorithm prefix) describe the full payload, even for
    revisits, whose ``payload`` is null. ``page_id`` and ``refers_to`` are null in third-party archives. A malformed
    record fails the job if ``strict``, and otherwise yields a row with an ``error``. Each task holds one compressed
    file and a few megabytes of its records in memory at a time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return map_batches(
        files.select("path", "content"),
        partial(_unpack_archives, strict=strict),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    sample = pages.withColumn(
        "payload", F.substring("payload", 1, DICTIONARY_SAMPLE_BYTES)
    ).limit(DICTIONARY_SAMPLES)
    records = [_build_page_record(date, **row.asDict()) for row in sample.collect()]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on. The format makes the dictionary optional, so omit it.
        return b""


def _pack_archives(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    dictionary_frame = warc_format.build_skippable_frame(
        zstandard.compress(dictionary), warc_format.DICTIONARY_MAGIC
    )
    pages = (page for batch in slice_batches(batches) for page in batch.to_pylist())
    frames = (compressor.compress(_build_page_record(date, **page)) for page in pages)
    for first_frame in frames:
        archive = bytearray(dictionary_frame if dictionary else b"") + first_frame
        while len(archive) < archive_bytes and (frame := next(frames, None)):
            archive += frame
        yield pa.record_batch({"archive": pa.array([archive], pa.binary())})


def _write_files(archives: DataFrame, output_dir: str) -> None:
    """Write one file per row using Spark's text sink, whose commit protocol discards the output of failed tasks.

    The sink appends a line feed to each row, so each archive ends with a skippable frame that holds just that byte.
    """
    spark = archives.sparkSession
    storage = Storage(archives.sparkSession)
    line = F.concat(
        "archive", F.lit(warc_format.build_skippable_frame(b"\n").removesuffix(b"\n"))
    ).cast("string")
    archives.select(line).write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    output_paths = [entry.path for entry in storage.entries(output_dir)]
    run_concurrently(
        spark,
        lambda path: storage.move(path, path.removesuffix(".txt") + SUFFIX),
        output_paths,
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    sha1: bytes,
    original: dict | None = None,
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = warc_format.serialize_headers("HTTP/1.1 200 OK", http_headers)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, sha1, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page_id:
        return warc_format.serialize_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, sha1, **original),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_format.serialize_record(headers | revisit_headers, http_head)


def _record_id(date: str, sha1: bytes, page_id: int | None, url: str) -> str:
    """Return a deterministic record id, so a revisit can derive the id of its response in any archive."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {sha1.hex()} {page_id} {url}').urn}>"


def _escape_header_url(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _unpack_archives(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        for offset, record in warc_format.read_archive(
            memoryview(content.as_buffer()).cast("B")
        ):
            row = _record_to_row(record)
            if strict and "error" in row:
                raise WarcError(f"{path}, offset {offset}: {row['error']}")
            rows.append({"archive": path, "offset": offset, **row})
            buffered_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload") or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record | WarcError) -> dict:
    if isinstance(record, WarcError):
        return {"error": str(record)}
    headers, http_headers, payload = record
    is_revisit = headers["warc-type"] == "revisit"
    try:
        return {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "date": headers["warc-date"],
            "url": headers.get("warc-target-uri"),
            "page_id": parse_int_header(headers, "page-id"),
            "payload": None if is_revisit else payload,
            "payload_bytes": (
                parse_int_header(http_headers, "content-length")
                if is_revisit
                else len(payload)
            ),
            "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2]
            or None,
            "refers_to_record": headers.get("warc-refers-to"),
            "refers_to": parse_int_header(headers, "refers-to-page-id"),
        }
    except WarcError as error:
        return {"error": str(error)}

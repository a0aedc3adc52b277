"""Read and write web pages as WARC 1.1 archives, with payload deduplication.

Each record is a separate gzip member, so an index can address it by offset. Tasks write archives
through PyArrow file systems, with file names unique to each task attempt. Only archives listed in
the folder's ``manifest`` table are read, so orphaned files from lost executors are ignored.
"""

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    replace,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.documents import skew_join
from shelfwise.llm.words import CHUNK_BYTES, iter_chunks
from shelfwise.operators.skew import task_count
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.files import Location
from shelfwise.storage.outputs import OutputFolder
from shelfwise.storage.scratch import materialize

# Roll over to a new archive once the current one reaches this size.
ARCHIVE_BYTES = 256 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

_PLACE = ("archive", "offset", "length")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})", re.IGNORECASE)
_GZIP = 31
_GZIP_LEVEL = 4
_READ_BYTES = 1 << 16

register_pickle_by_value(__name__)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    default_date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new ``folder``.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a response and the rest as revisit records. The optional ``captured_at``
    timestamp sets the record date. Returns the manifest: ``archive``, ``n_records``, ``n_bytes``.

    Null html becomes an empty payload, a null or empty URL becomes ``UNKNOWN_URL``, and URL
    characters not allowed in a header are percent-encoded. Null ids sort last, ties are broken by
    date and URL, and exact duplicates of a response are also written as responses. Empty input
    produces no archives. Other columns are ignored.
    """
    output = OutputFolder(pages.sparkSession, folder)
    directory = (output.root / "archives").uri()
    date = lit(None)
    if "captured_at" in pages.columns:
        utc_time = expr(
            "timestamp_ntz'1970-01-01' + unix_seconds(captured_at) * INTERVAL 1 SECOND"
        )
        date = concat(replace(utc_time.cast("string"), lit(" "), lit("T")), lit("Z"))
    capture = struct(
        isnull("page_id").alias("lacks_id"),
        col("page_id").cast("long").alias("page_id"),
        coalesce(date, lit(default_date)).alias("date"),
        when(col("url") != "", col("url")).otherwise(UNKNOWN_URL).alias("url"),
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    duplicates = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("count"))
        .where("count > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
        )
        members = (_build_capture_record(**row) for row in rows)
        for first in members:
            yield pa.RecordBatch.from_pylist(
                [_write_archive(directory, chain([first], members))]
            )

    originals = duplicates.drop("count")
    with_originals = skew_join(
        captures, originals, ["digest"], "capture", "left", counts=duplicates
    )
    manifest = with_originals.mapInArrow(
        write_partition, "archive string, n_records long, n_bytes long"
    )
    return output.write("manifest", manifest)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records in a folder, using the ``RECORDS`` schema.

    ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` describe the full payload, even for
    revisit records, whose ``payload`` is null. A corrupt or truncated archive fails the job.
    """
    output = OutputFolder(spark, folder)
    return _read_listed_archives(
        output.read("manifest"), (output.root / "archives").uri(), payloads
    )


def read_crawl(spark: SparkSession, directory: str, payloads: bool = True) -> DataFrame:
    """Read a directory of ``*.warc.gz`` files from any crawler, as in ``read_archives``.

    Supports WARC 1.0 and 1.1 with one gzip member per record. Page ids and the size or SHA-1 of a
    revisit's payload are null if missing from the record. Dates are truncated to whole seconds.
    """
    files = spark.read.format("binaryFile").load(directory, pathGlobFilter="*.warc.gz")
    listing = files.selectExpr(
        "substring_index(path, '/', -1) AS archive", "length AS n_bytes"
    )
    return _read_listed_archives(listing, Location(spark, directory).uri(), payloads)


def fetch_payloads(captures: DataFrame, index: DataFrame, directory: str) -> DataFrame:
    """Add ``payload`` to selected rows of a capture ``index``, reading only the required records.

    ``directory`` contains the archive files. Each row gets the payload of an indexed response with
    the same digest, or null if there is none. Duplicate rows and other columns are preserved.
    """
    join_keys = ["payload_digest"]
    responses = index.where(col("record_type") == "response").select(
        *join_keys, *_PLACE
    )
    locations = (
        skew_join(
            responses, captures.select(*join_keys).distinct(), join_keys, "archive"
        )
        .groupBy(*join_keys)
        .agg(F.min(struct(*_PLACE)).alias("place"))
    )
    requested = captures.drop("payload").select(
        *join_keys, struct("*").alias("capture")
    )
    with_description = requested.withColumn(
        "description", col("capture").cast("string")
    )
    with_locations = skew_join(
        with_description, locations, join_keys, "description", "left"
    )
    uri = Location(captures.sparkSession, directory).uri()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, buffer, n_bytes = 0, [], 0
            for payload in _read_payloads_at(
                uri, batch.drop_columns("capture").to_pylist()
            ):
                buffer.append(payload)
                n_bytes += len(payload or b"")
                if n_bytes >= CHUNK_BYTES or start + len(buffer) == len(batch):
                    rows = batch.select(["capture"]).slice(start, len(buffer))
                    yield rows.append_column("payload", pa.array(buffer, pa.binary()))
                    start = start + len(buffer)
                    buffer = []
                    n_bytes = 0

    sorted_captures = with_locations.select("capture", "place.*").sortWithinPartitions(
        "archive", "offset"
    )
    schema = requested.select(
        "capture", lit(None).cast("binary").alias("payload")
    ).schema
    return sorted_captures.mapInArrow(fetch_partition, schema).select(
        "capture.*", "payload"
    )


def parse_record(content: bytes) -> dict | None:
    """Parse an uncompressed response or revisit record; return None for other record types."""
    headers, body = _parse_headers(content)
    record_id = headers["warc-record-id"]
    record_type = headers["warc-type"]
    n_bytes = int(headers["content-length"])
    if len(body) < n_bytes or body[n_bytes:].strip():
        raise ValueError(f"{record_id} does not fill exactly one gzip member")
    if record_type not in ("response", "revisit"):
        return None
    block = body[:n_bytes]
    http_headers, payload = (
        _parse_headers(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    digest_match = _BASE32_SHA1.fullmatch(headers.get("warc-payload-digest", ""))
    digest = digest_match and digest_match[1].upper()
    if record_type == "response":
        computed_digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        # Crawlers hash chunked or truncated bodies inconsistently, so skip validation for those.
        is_verifiable = (
            "transfer-encoding" not in http_headers and "warc-truncated" not in headers
        )
        if is_verifiable and digest not in (None, computed_digest):
            raise ValueError(f"the payload of {record_id} does not match its digest")
        digest = digest or computed_digest
        payload_bytes = len(payload)
    else:
        content_length = http_headers.get("content-length", "")
        payload = None
        payload_bytes = int(content_length) if content_length.isdecimal() else None
    url = headers["warc-target-uri"]
    page_id, refers_to = (
        headers.get(f"warc-{name}page-id") for name in ("", "refers-to-")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": url.strip("<>") if content.startswith(b"WARC/1.0") else url,
        "date": re.sub(r"\.[0-9]+Z$", "Z", headers["warc-date"]),
        "record_type": record_type,
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "payload": payload,
    }


def _read_listed_archives(
    listing: DataFrame, directory: str, payloads: bool
) -> DataFrame:
    """Read the records of each listed ``archive``, validating its size against ``n_bytes``."""
    schema = RECORDS if payloads else RECORDS.remove(RECORDS.get_field_index("payload"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            records, buffered_bytes, end = [], 0, 0
            for offset, end, content in _iter_gzip_members(directory, entry["archive"]):
                if record := parse_record(content):
                    location = {
                        "archive": entry["archive"],
                        "offset": offset,
                        "length": end - offset,
                    }
                    records.append(record | location)
                if (buffered_bytes := buffered_bytes + len(content)) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
            if end != entry["n_bytes"]:
                raise ValueError(f"{entry['archive']} ends after {end} of its bytes")
            yield pa.RecordBatch.from_pylist(records, schema)

    total_bytes = listing.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = task_count(listing.sparkSession, total_bytes / ARCHIVE_BYTES)
    return listing.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _read_payloads_at(
    directory: str, locations: Iterable[dict]
) -> Iterator[bytes | None]:
    """Yield the payload at each of the sorted locations, reading each distinct record once."""
    file_system, path = _resolve_file_system(directory)
    for name, archive_locations in groupby(locations, itemgetter("archive")):
        if name is None:
            yield from (None for _ in archive_locations)
            continue
        with file_system.open_input_file(f"{path}/{name}") as archive:
            for (length, offset), group in groupby(
                archive_locations, itemgetter("length", "offset")
            ):
                record = parse_record(
                    zlib.decompress(archive.read_at(length, offset), _GZIP)
                )
                yield from (record["payload"] for _ in group)


def _build_capture_record(
    capture: dict, payload: bytes, digest: bytes, original: dict | None
) -> bytes:
    is_revisit = original is not None and original != capture
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], string.punctuation),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header_bytes = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if not is_revisit:
        return _build_gzip_member(headers, http_header_bytes + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(headers | revisit_headers, http_header_bytes)


def _write_archive(directory: str, members: Iterable[bytes]) -> dict:
    """Write gzip members until the archive is full or none remain; return its manifest row."""
    name = f"{uuid.uuid4().hex}.warc.gz"
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": UNKNOWN_DATE,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    file_system, path = _resolve_file_system(directory)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{name}", None, CHUNK_BYTES) as stream:
        n_records, n_bytes = 0, stream.write(
            _build_gzip_member(warcinfo, b"format: WARC File Format 1.1\r\n")
        )
        for member in members:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
            if n_bytes >= ARCHIVE_BYTES:
                break
    return {"archive": name, "n_records": n_records, "n_bytes": n_bytes}


def _iter_gzip_members(directory: str, name: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and decompressed content of each complete gzip member."""
    file_system, path = _resolve_file_system(directory)
    with file_system.open_input_stream(f"{path}/{name}", None, CHUNK_BYTES) as stream:
        start, n_read, chunks, decompressor = 0, 0, [], zlib.decompressobj(_GZIP)
        while data := stream.read(_READ_BYTES):
            n_read += len(data)
            while data:
                chunks.append(decompressor.decompress(data))
                data = decompressor.unused_data
                if decompressor.eof:
                    yield start, n_read - len(data), b"".join(chunks)
                    start, chunks, decompressor = (
                        n_read - len(data),
                        [],
                        zlib.decompressobj(_GZIP),
                    )


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    header_bytes = _serialize_headers(
        "WARC/1.1", headers | {"Content-Length": len(block)}
    )
    return zlib.compress(header_bytes + block + _BLANK_LINE, _GZIP_LEVEL, _GZIP)


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body.

    Tolerates folded lines, missing CRs and invalid UTF-8, all of which servers may send.
    """
    header_bytes, *body = _END_OF_HEADERS.split(message, maxsplit=1)
    lines = _FOLD.sub(" ", header_bytes.decode(errors="replace")).split("\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, b"".join(body)


def _make_record_id(*key_parts: object) -> str:
    """Return a deterministic id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")

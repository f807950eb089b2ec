"""Indexed WARC 1.1 archives that support reading any subset of records by byte range, without a full scan.

An archive is a folder of ``.warc.gz`` files, in which each record is a separate gzip member, plus a Parquet table
``index``. Tasks write the files through PyArrow's file systems, so the folder may be on a shared mount, HDFS, S3 or
Google Cloud Storage. Each task attempt writes to unique file names, and Spark commits the index rows of only one
attempt. The index is therefore the source of truth: files it does not list are orphans from uncommitted attempts.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import stored
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import qualify_path

# Values defined by the WARC 1.1 standard, and the characters allowed unescaped in a URI.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"

# A task reads the records that start within one byte range of a file, in requests and batches of bounded size.
_MAX_RANGE_BYTES = 32 * 2**20
_BATCH_BYTES = 8 * 2**20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive; return its index.

    The payload is the UTF-8 encoded ``html``, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the smallest id becomes a ``response`` and the rest become ``revisit`` records without a
    payload. Rows that tie for that id are all responses, and null ids sort last. In the record, a null URL is written
    as ``about:blank`` and invalid URI characters are percent-encoded; the index keeps the original URL.

    The index has ``page_id``, ``url``, ``payload_digest``, ``record_type``, ``file``, ``offset`` and ``length``.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    # Records use the conventional SHA-1 digest, but it is not collision-resistant enough for deduplication.
    content_hash = unhex(sha2(payload, 256)).alias("content")
    pages = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload"), content_hash
    )

    first_page = F.min(
        when(col("page_id").isNotNull(), struct("page_id", "url"))
    ).alias("original")
    eligible_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    payload_groups = eligible_pages.groupBy("content").agg(
        first_page, count("*").alias("n")
    )
    originals = stored(payload_groups.where("n > 1").drop("n"), "originals")
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    ).alias("original")
    records = lookup_join(pages, originals, "content").select(
        "page_id", "url", "payload", original
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_files, qualify_path(spark, folder), date, file_bytes)
    records.mapInArrow(
        partial(_map_partition_rows, write, _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index. Filter it to select records."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(selection: DataFrame, folder: str, max_gap: int = 2**16) -> DataFrame:
    """Read and parse the record referenced by each row of ``selection``, a subset of the index.

    Records at most ``max_gap`` bytes apart are fetched in one request. The result has ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``, all read from the files. A
    revisit has the digest and size of the full payload, but a null ``payload``. A corrupt record raises an error.
    """
    range_id = floor(col("offset") / _MAX_RANGE_BYTES)
    entries = selection.select("file", "offset", "length").repartition("file", range_id)
    read = partial(_read_ranges, qualify_path(selection.sparkSession, folder), max_gap)
    sorted_entries = entries.sortWithinPartitions("file", "offset")
    return sorted_entries.mapInArrow(
        partial(_map_partition_rows, read, _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def read_pages(selection: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each row of ``selection``, resolving revisits to their payloads."""
    responses = read_index(selection.sparkSession, folder).where(
        "record_type = 'response'"
    )
    locations = responses.groupBy("payload_digest").agg(
        F.min(struct("file", "offset", "length")).alias("at")
    )
    entries = locations.join(
        selection.select("payload_digest").distinct(), "payload_digest"
    ).select("at.*")
    payloads = read_records(entries, folder).select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    pages = lookup_join(
        selection.select("page_id", "url", "payload_digest"), payloads, "payload_digest"
    )
    return pages.drop("payload_digest")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int = _BATCH_BYTES
) -> Iterator[list[dict]]:
    """Group index entries, sorted by file and offset, so that each group can be fetched in one range request."""
    group = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _map_partition_rows(
    step: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply the generator ``step`` to a partition's rows and yield its output in batches of bounded size."""
    rows, buffered_bytes = [], 0
    for row in step(row for batch in batches for row in batch.to_pylist()):
        rows.append(row)
        buffered_bytes += 1000 + len(row.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))


def _write_files(
    folder: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    file_system, path = _resolve_file_system(folder)
    for first_page in pages:
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=2**20
        ) as file:
            for page in chain([first_page], pages):
                digest = _payload_digest(page["payload"])
                length = file.write(
                    gzip.compress(
                        _serialise_record(page, digest, date), compresslevel=4, mtime=0
                    )
                )
                record_type = "revisit" if page["original"] else "response"
                yield dict(
                    zip(
                        _INDEX_SCHEMA.names,
                        (
                            page["page_id"],
                            page["url"],
                            digest,
                            record_type,
                            name,
                            offset,
                            length,
                        ),
                    )
                )
                offset += length
                if offset >= file_bytes:
                    break


def _read_ranges(folder: str, max_gap: int, entries: Iterator[dict]) -> Iterator[dict]:
    file_system, path = _resolve_file_system(folder)
    for group in coalesce_ranges(entries, max_gap):
        start = group[0]["offset"]
        with file_system.open_input_file(f"{path}/{group[0]['file']}") as file:
            data = file.read_at(_end_offset(group[-1]) - start, start)
        for entry in group:
            yield _parse_record(
                gzip.decompress(
                    data[entry["offset"] - start : _end_offset(entry) - start]
                )
            )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=URI_CHARACTERS)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference a response written by another task."""
    name = f"{_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialise_record(page: dict, digest: str, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    http_headers = _serialise_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {"Content-Type": HTTP_RESPONSE, "Content-Length": len(block)}
    return _serialise_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialise_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "response" and _payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": record_type,
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload": payload if record_type == "response" else None,
    }

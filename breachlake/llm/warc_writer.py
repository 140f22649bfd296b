"""Write pages as WARC 1.1 archives with one gzip member per record."""

import base64
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_OID, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from breachlake.filesystem import Location
from breachlake.functions.expressions import aliased_columns
from breachlake.llm.support import materialize_lookup, ship_library, to_utf8
from breachlake.scratch import Scratch, materialize

MIN_REVISIT_BYTES = 1000

# WARC extension field that links a record to its source row.
PAGE_ID_FIELD = "Page-ID"

# The value of zlib's ``wbits`` that selects the gzip container.
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Hadoop's s3a and s3n URI schemes, which map to s3 in Arrow.
_HADOOP_S3 = re.compile(r"\As3[an]:")

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per (``page_id``, ``url``, ``html``) row and return record counts per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    highest ID becomes a response record and the rest become revisit records. Each task writes one
    hidden temporary file and renames it on completion, so a retried task overwrites its own
    output. Raises ``FileExistsError`` if the folder already contains archives.

    A null ``html`` becomes an empty payload and a null ``url`` an empty target URI. Invalid URI
    characters are percent-encoded. Duplicate rows each get a record, and rows with a null ID or
    tied for the highest ID are written as responses. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if target.names("*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    target.make_folder()
    ship_library(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", to_utf8("html").alias("payload")
    ).selectExpr("*", "unhex(sha1(payload)) AS digest")
    originals = (
        payloads.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*aliased_columns(original="max(page_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    with Scratch(spark) as scratch:
        records = payloads.join(
            materialize_lookup(originals, scratch), "digest", "left"
        )
        return materialize(
            records.select(
                "page_id", "url", "payload", "digest", "original"
            ).mapInArrow(
                partial(_write_file, folder=target.absolute(), date=date),
                "file string, records bigint",
            )
        )


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path for use in a task."""
    return FileSystem.from_uri(quote(_HADOOP_S3.sub("s3:", uri), safe=":/@"))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    members = (
        zlib.compress(
            _serialize_record(*(value.as_py() for value in row), date), wbits=GZIP_WBITS
        )
        for batch in batches
        for row in zip(*batch.columns)
    )
    first_member = next(members, None)
    if first_member is None:
        return
    fs, path = resolve_file_system(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}/_draft-{uuid4().hex}"
    record_count = 1
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        stream.write(first_member)
        for member in members:
            stream.write(member)
            record_count += 1
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"file": [f"{folder}/{filename}"], "records": [record_count]})


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
    date: str,
) -> bytes:
    is_revisit = None not in (page_id, original) and page_id != original
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Profile": _IDENTICAL_PAYLOAD if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: bytes) -> str:
    """Build a deterministic ID so a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_OID, f'{page_id} {digest.hex()}').urn}>"

"""Read gzip-compressed WARC archives in parallel, without an index.

Each file is split into byte ranges. A task scans its range for the gzip magic bytes and accepts a
candidate only if it decompresses to a well-formed record. It reads every record that starts in
its range, including those that extend past the end.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from breachlake.llm.support import ship_library
from breachlake.llm.warc_writer import GZIP_WBITS, PAGE_ID_FIELD, resolve_file_system
from breachlake.scratch import Scratch

SPLIT_BYTES = 32 * 2**20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")

# Maximum size of a stored (uncompressed) deflate block, in bytes.
_STORED_BLOCK = 65_535

_READ_BYTES = 2**20
_INFLATE_BYTES = 2**14
_BATCH_BYTES = 2**22
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(Exception):
    """Raised when an archive contains bytes that do not form a complete compressed record."""


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read one row per record from ``*.warc.gz`` in ``folder``, regardless of ``split_bytes``.

    The columns are ``file``, the gzip member's ``offset``, ``record_type``, ``record_id``,
    ``refers_to``, ``url``, ``page_id``, all ``headers`` keyed by lowercase name, and ``payload``
    (the stored HTTP body, or the entire block for a non-HTTP record). Missing fields are null,
    and an empty file or folder returns no rows.

    Corrupt data raises ``CorruptArchiveError``. With ``skip_damaged``, every intact member is
    recovered instead, which may include members of an archive nested in a payload.
    """
    ship_library(spark)
    files = (
        spark.read.load(
            folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        .where("length > 0")
        .select("path", "length")
    )
    ranges = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes})) AS start"
    )
    total_bytes = files.selectExpr("coalesce(sum(length), 0)").first()[0]
    num_partitions = ceil(total_bytes / max(split_bytes, _READ_BYTES))
    read_partition = partial(
        _read_ranges, split_bytes=split_bytes, skip_damaged=skip_damaged
    )
    return (
        ranges.repartition(max(num_partitions, spark.sparkContext.defaultParallelism))
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
        .selectExpr(
            "file",
            "offset",
            "headers['warc-type'] AS record_type",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS refers_to",
            "nullif(headers['warc-target-uri'], '') AS url",
            f"try_cast(headers['{PAGE_ID_FIELD.lower()}'] AS bigint) AS page_id",
            "headers",
            "payload",
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the referenced response's ``columns``, or null if none.

    The records are materialized first so the archives are decompressed only once. Select just the
    columns you need before calling this function.
    """
    scratch = Scratch(records.sparkSession)
    materialized_df = scratch.materialize(records.drop("original"))
    revisits = materialized_df.where("refers_to IS NOT NULL")
    originals = scratch.materialize(
        materialized_df.where("record_type = 'response'")
        .select(col("record_id").alias("refers_to"), struct(*columns).alias("original"))
        .join(revisits.select("refers_to").distinct(), "refers_to", "semi")
        .dropDuplicates(["refers_to"])
    )
    return materialized_df.where("refers_to IS NULL").unionByName(
        revisits.join(originals, "refers_to", "left"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class GzipMember:
    """A gzip member's byte range, with the headers and payload of each record it contains."""

    start: int
    end: int
    records: list[tuple[dict[str, str], bytes]]


class ArchiveReader:
    """Buffered reader for a single open archive file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(
        self, start: int, end: int, skip_damaged: bool = False
    ) -> Iterator[GzipMember]:
        """Yield the gzip members that start in the byte range ``[start, end)``."""
        end = min(end, self._size)
        offset = self._next_member(start, end, skip_damaged) if start else 0
        if offset >= end:
            return
        while offset < end:
            if member := self._member_at(offset):
                yield member
                offset = member.end
            elif skip_damaged:
                offset = self._next_member(offset + 1, end, skip_damaged)
            else:
                raise CorruptArchiveError(
                    f"{self._name} has no valid record at byte {offset}"
                )
        # Corruption just past this range would make the next task skip intact records as nested.
        if not skip_damaged and not self._begins_chain(offset):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or shortly after byte {offset}"
            )

    def _next_member(self, offset: int, end: int, skip_damaged: bool) -> int:
        is_member = self._member_at if skip_damaged else self._begins_chain
        while offset < end:
            magic_pos = self._read(offset, _INFLATE_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
            if magic_pos < 0:
                offset += _INFLATE_BYTES
            elif offset + magic_pos >= end or is_member(offset + magic_pos):
                return offset + magic_pos
            else:
                offset += magic_pos + 1
        return end

    def _begins_chain(self, offset: int) -> bool:
        """Check that contiguous members from ``offset`` reach EOF or exceed a stored block's size.

        An archive nested in a payload is incompressible, so its members are stored verbatim and
        look valid. However, their sequence breaks at the end of the enclosing deflate block.
        """
        lookahead_end = min(offset + _STORED_BLOCK + 1, self._size)
        while offset < lookahead_end:
            if not (member := self._member_at(offset)):
                return False
            offset = member.end
        return True

    def _member_at(self, start: int) -> GzipMember | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        offset = start
        try:
            while not decompressor.eof:
                chunk = self._read(offset, _INFLATE_BYTES)
                offset += len(chunk)
                content += decompressor.decompress(chunk)
                if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
                    return None
            records = list(_parse_records(bytes(content)))
        except (zlib.error, ValueError, KeyError):
            return None
        return GzipMember(start, offset - len(decompressor.unused_data), records)

    def _read(self, offset: int, length: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if offset < self._buffer_start or min(offset + length, self._size) > buffer_end:
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        buffer_offset = offset - self._buffer_start
        return self._buffer[buffer_offset : buffer_offset + length]


def _parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    offset = 0
    while offset < len(content):
        header_end = content.index(_BLANK_LINE, offset)
        header_text = _FOLDED_LINE.sub(
            " ", content[offset:header_end].decode(errors="replace")
        )
        fields = (line.split(":", 1) for line in header_text.split("\r\n")[1:])
        headers = {name.lower(): value.strip() for name, value in fields}
        start = header_end + len(_BLANK_LINE)
        end = start + int(headers["content-length"])
        is_framed = content.startswith(_VERSION, offset) and content.startswith(
            _BLANK_LINE, end
        )
        if end < start or not is_framed:
            raise ValueError("not a WARC record")
        block = content[start:end]
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(_BLANK_LINE)[2] if is_http else block
        offset = end + len(_BLANK_LINE)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int, skip_damaged: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for uri, start in (row.values() for batch in batches for row in batch.to_pylist()):
        fs, path = resolve_file_system(uri)
        with fs.open_input_file(path) as file:
            for member in ArchiveReader(file, uri).members(
                start, start + split_bytes, skip_damaged
            ):
                for headers, payload in member.records:
                    rows.append((uri, member.start, list(headers.items()), payload))
                    batch_bytes += len(payload) + member.end - member.start
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)
                    rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)

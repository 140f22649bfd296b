"""Read and write raw batch files as numbered lines.

A batch file is either a plain text file or, to allow parallel writes, a folder of chunks
partitioned as ``archivo=<name>/desde=<first line number>/``. Large files are read in splits.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from breachlake.filesystem import Location
from breachlake.functions.expressions import aliased_columns
from breachlake.functions.text import BYTE_ORDER_MARK
from breachlake.operators.frames import (
    first_per_key,
    create_literal_df,
    get_shuffle_partitions,
)
from breachlake.operators.joins import estimate_size_bytes, filter_by_keys
from breachlake.scratch import Scratch

LINES_SCHEMA = "archivo string, num_linea bigint, linea string"

MIN_CHUNK_LINES = 5_000
MAX_CHUNK_LINES = 1_000_000

# Broadcast the splits table up to this on-disk size to avoid shuffling the lines.
SPLITS_BROADCAST_BYTES = 32 * 2**20

_CHUNK_PATH_PATTERN = r"r'\Aarchivo=([^/]+)/desde=(-?\d+)/[^/]+\z'"

# Success markers and checksum files that writers create alongside the data.
_MARKER_FILE_PATTERN = re.compile(r"(.*/)?(_SUCCESS|\..*\.crc)")


@dataclass(frozen=True)
class BatchFiles:
    """The ``lines`` of a set of batch files and their ``first_lines``, one per file.

    Both have the columns of ``LINES_SCHEMA``; the first line of an empty file is null. Lines read
    from a folder also have ``id_fila``, a global row number ordered by file name and line number.
    """

    lines: DataFrame
    first_lines: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "BatchFiles":
        """Build from a table of archived lines, scanning minimal text to find the first lines."""
        min_line_numbers = lines.groupBy("archivo").agg(
            *aliased_columns(num_linea="min(num_linea)")
        )
        candidates = filter_by_keys(
            lines, min_line_numbers.select("num_linea").distinct(), "num_linea"
        )
        return cls(lines, first_per_key(candidates, ["archivo"], "num_linea"))


def write_batch_files(
    lines: DataFrame, folder: str, chunk_lines: int | None = None
) -> None:
    """Write archived lines as batch files, with null lines written as blank lines.

    A gap in the numbering starts a new chunk, so line numbers are preserved on a round trip.
    """
    if chunk_lines is None:
        target_chunk_lines = lines.count() // (
            4 * get_shuffle_partitions(lines.sparkSession)
        )
        chunk_lines = min(max(target_chunk_lines, MIN_CHUNK_LINES), MAX_CHUNK_LINES)
    chunk_window = Window.partitionBy("archivo", "stretch").orderBy("num_linea")
    is_chunk_start = (
        ~lag("num_linea").over(chunk_window).eqNullSafe(col("num_linea") - 1)
    )
    # Readers strip a file's leading byte order mark, so double it when it is part of the data.
    line_expr = f"""
        CASE WHEN contains(linea, char(10))
                 THEN raise_error(concat('line feed inside line ', num_linea, ' of ', archivo))
             WHEN num_linea = desde AND startswith(linea, '{BYTE_ORDER_MARK}')
                 THEN concat('{BYTE_ORDER_MARK}', linea)
             ELSE coalesce(linea, '') END
    """
    (
        lines.selectExpr("*", f"num_linea div {chunk_lines} AS stretch")
        .withColumn(
            "desde", F.max(when(is_chunk_start, col("num_linea"))).over(chunk_window)
        )
        .sortWithinPartitions("archivo", "desde", "num_linea")
        .selectExpr("archivo", "desde", f"{line_expr} AS linea")
        .write.partitionBy("archivo", "desde")
        .option("maxRecordsPerFile", 0)
        .text(folder, lineSep="\n")
    )


class NumberedText:
    """Materialized output of ``read_text`` or ``stream_text``, including any added columns.

    Lines are numbered within each file split, then offset using a small table of splits to avoid
    shuffling them. Paths in ``input_files`` that produced no lines are treated as empty files.
    """

    def __init__(
        self,
        text_df: DataFrame,
        folder: str,
        scratch: Scratch,
        input_files: Sequence[str] = (),
    ):
        self._rows = scratch.materialize(
            text_df.selectExpr("*", "monotonically_increasing_id() AS place")
        )
        paths_df = create_literal_df(
            scratch.spark, "path string", [(path,) for path in input_files]
        )
        split_stats = (
            self._rows.select("path", "block", "place", "linea")
            .union(paths_df.selectExpr("path", "0L", "NULL", "NULL"))
            .groupBy("path", "block")
            .agg(
                *aliased_columns(
                    start="min(place)",
                    size="count(place)",
                    opening="min_by(linea, place)",
                )
            )
        )
        root = Location(scratch.spark, folder).absolute()
        self._splits = scratch.materialize(_compute_split_offsets(split_stats, root))

    def lines(self) -> DataFrame:
        """Return the rows with ``archivo``, ``num_linea`` and the global row number ``id_fila``.

        ``opens_file`` flags each file's first line, and ``opening`` holds that line's ``linea``.
        """
        return self._numbered(self._rows)

    def first_lines(self, condition: str = "true") -> DataFrame:
        """Return the first row of ``lines`` for each file whose ``opening`` meets ``condition``.

        An empty file yields a row with only the file name and line number set.
        """
        first_splits = self._splits.filter(f"is_first AND ({condition})")
        start_positions = first_splits.filter("size > 0").selectExpr("start AS place")
        empty_files = first_splits.filter("size = 0").selectExpr(
            "archivo", "1L AS num_linea"
        )
        first_rows = self._numbered(
            filter_by_keys(self._rows, start_positions, "place")
        )
        return first_rows.unionByName(empty_files, allowMissingColumns=True)

    def _numbered(self, df: DataFrame) -> DataFrame:
        can_broadcast = estimate_size_bytes(self._splits) <= SPLITS_BROADCAST_BYTES
        splits = self._splits.hint("broadcast") if can_broadcast else self._splits
        return df.join(splits, F.expr("split = xxhash64(path, block)")).selectExpr(
            "first_row + place - start AS id_fila",
            "archivo",
            "first_number + place - start AS num_linea",
            "is_first AND place = start AS opens_file",
            "opening",
            *(
                column
                for column in df.columns
                if column not in ("path", "block", "place")
            ),
        )


def read_batch_files(spark: SparkSession, folder: str, scratch: Scratch) -> BatchFiles:
    """Read the batch files under ``folder``, named by relative path. Also accepts a single file."""
    text_df = read_text(spark, folder)
    numbered_text = NumberedText(text_df, folder, scratch, text_df.inputFiles())
    columns = ["archivo", "num_linea", "linea"]
    first_lines = scratch.materialize(numbered_text.first_lines().select(*columns))
    return BatchFiles(numbered_text.lines().select("id_fila", *columns), first_lines)


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line under ``folder`` as ``linea``, with its ``path`` and split offset ``block``."""
    return _read_text_with_metadata(spark.read, folder)


def stream_text(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the same columns as ``read_text``. Files must be moved into ``folder`` atomically.

    ``max_files`` limits the files per micro-batch. Use it only with plain files, as it could
    spread a file's chunks across micro-batches.
    """
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return _read_text_with_metadata(spark.readStream.options(**options), folder)


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List paths under ``folder`` that Spark skips for a leading _ or dot, except marker files."""
    return [
        name
        for name in Location(spark, folder).find("[_.]*")
        if not _MARKER_FILE_PATTERN.fullmatch(name)
    ]


def _read_text_with_metadata(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    text_df = reader.schema("value string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS linea",
    )


def _compute_split_offsets(split_stats: DataFrame, root: str) -> DataFrame:
    """Compute the batch file name, first row ID and first line number per split under ``root``.

    The windows process one row per split, which is no more than Spark holds to plan the read.
    """

    def url_decode_sql(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    root_pattern = rf"r'\A(?:[^/]*/+){{1,{len(re.split('/+', root))}}}'"
    chunk_exprs = [
        f"nullif(regexp_extract(relative, {_CHUNK_PATH_PATTERN}, {group}), '')"
        for group in (1, 2)
    ]
    file_window = "PARTITION BY archivo ORDER BY size = 0, base, path, block"
    return (
        split_stats.selectExpr(
            "*",
            url_decode_sql(f"regexp_replace(path, {root_pattern}, '')") + " relative",
        )
        .selectExpr(
            "*",
            f"coalesce({url_decode_sql(chunk_exprs[0])}, relative) AS archivo",
            f"coalesce(bigint({chunk_exprs[1]}), 1) AS base",
        )
        .selectExpr(
            "*", "sum(size) OVER (ORDER BY archivo, base, path, block) AS rows_through"
        )
        .selectExpr(
            "xxhash64(path, block) AS split",
            "archivo",
            "start",
            "size",
            "rows_through - size + 1 AS first_row",
            "base + sum(size) OVER (PARTITION BY path ORDER BY block) - size AS first_number",
            f"row_number() OVER ({file_window}) = 1 AS is_first",
            f"first(opening) OVER ({file_window}) AS opening",
        )
    )

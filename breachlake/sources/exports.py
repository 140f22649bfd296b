"""Spreadsheet-compatible CSV exports: UTF-8, with a byte order mark and a header in every file.

An export folder holds numbered versions, and the latest is the current export. A version becomes
visible only once fully written, so a failed export loses no data. It then replaces the version
this application previously wrote there. Versions from other applications are superseded but never
deleted, since the library only deletes what it created in the same run.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    expr,
    from_csv,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StructType

from breachlake.filesystem import Location, TemporaryFolder
from breachlake.functions.delimited import COMMA_DIALECT, ExportDialect
from breachlake.functions.expressions import aliased_columns
from breachlake.functions.text import BYTE_ORDER_MARK
from breachlake.operators.numbering import partition_row_index_sql
from breachlake.scratch import checkpoint_rows

log = logging.getLogger(__name__)

# Keeps each file small enough to open in a spreadsheet and to read in a single task.
ROWS_PER_FILE = 100_000

_VERSION_PREFIX = "edition-"

# A record ends at the first line feed outside quotes.
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'

# By default Spark also reads a quoted empty field as null; a unique nullValue sentinel prevents it.
_NO_NULL_MARKER = uuid4().hex

# Export versions written by this application and not yet replaced, keyed by path.
_own_editions: dict[str, TemporaryFolder] = {}


@dataclass(frozen=True)
class Export:
    """A single written version of a CSV export."""

    spark: SparkSession
    path: str
    schema: StructType
    dialect: ExportDialect

    def rows(self) -> DataFrame:
        """Parse the exported files into typed rows."""
        return self.records().select(self._fields().alias("fields")).select("fields.*")

    def records(self, keys: Sequence[str] = ()) -> DataFrame:
        """Return the parsed ``keys`` columns followed by the raw CSV record in ``linea``.

        Values may contain line feeds, so files are not split across tasks.
        """
        records_col = regexp_extract_all("value", lit(_CSV_RECORD_PATTERN), 1)
        files_df = self.spark.read.text(self.path, wholetext=True)
        records_df = files_df.select(
            posexplode(records_col).alias("place", "linea")
        ).filter("place > 0")
        return records_df.select(
            *(self._fields()[key].alias(key) for key in keys), "linea"
        )

    def _fields(self) -> Column:
        options = {
            "sep": self.dialect.separator,
            "escape": '"',
            "nullValue": _NO_NULL_MARKER,
        }
        return from_csv("linea", self.schema.toDDL(), options | {"mode": "FAILFAST"})


def export_csv(
    rows: DataFrame,
    folder: str,
    dialect: ExportDialect = COMMA_DIALECT,
    personal: bool = False,
) -> Export:
    """Write ``rows`` as the next export version in ``folder``, with files named in row order.

    A ``personal`` export must not share a folder with another person's, so it raises
    ``FileExistsError`` if the folder contains a version that it cannot replace.
    """
    root = Location(rows.sparkSession, Location(rows.sparkSession, folder).absolute())
    existing_versions = [str(root / name) for name in root.names(f"{_VERSION_PREFIX}*")]
    if external_versions := [
        path for path in existing_versions if path not in _own_editions
    ]:
        if personal:
            raise FileExistsError(
                f"{external_versions[-1]} is an earlier export; choose another folder"
            )
        log.warning(
            "superseding %s, which stays until its owner removes it",
            external_versions[-1],
        )
    version = (
        int(existing_versions[-1].rpartition(_VERSION_PREFIX)[2].partition("-")[0]) + 1
        if existing_versions
        else 1
    )
    name = f"{_VERSION_PREFIX}{version:06}-{uuid4().hex[:8]}"

    staging_folder = TemporaryFolder(root, "_draft")
    try:
        _write_files(rows, Location(rows.sparkSession, str(staging_folder)), dialect)
        staging_folder.keep_as(root / name)
    except BaseException:
        staging_folder.remove()
        raise
    _own_editions[str(staging_folder)] = staging_folder
    for path in set(existing_versions) - set(external_versions):
        _own_editions.pop(path).remove()
    return Export(rows.sparkSession, f"{folder}/{name}", rows.schema, dialect)


def export_report(rows: DataFrame, folder: str, personal: bool = False) -> DataFrame:
    """Export a report as comma-separated CSV and return it in order, without recomputing it."""
    report = checkpoint_rows(rows)
    export_csv(report, folder, personal=personal)
    return report


def open_export(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    dialect: ExportDialect = COMMA_DIALECT,
) -> Export:
    """Open the latest version in an export folder."""
    versions = Location(spark, folder).names(f"{_VERSION_PREFIX}*")
    if not versions:
        raise FileNotFoundError(f"no export in {folder}")
    return Export(spark, f"{folder}/{versions[-1]}", schema, dialect)


def _write_files(rows: DataFrame, folder: Location, dialect: ExportDialect) -> None:
    """Write records as text files and rename them, as Spark's CSV writer cannot quote by type."""
    header = f"{BYTE_ORDER_MARK}{dialect.header(rows.schema)}\n"
    row_index_expr = partition_row_index_sql("monotonically_increasing_id()")
    is_file_start = expr(f"{row_index_expr} % {ROWS_PER_FILE} = 0")
    (
        rows.select(*aliased_columns(linea=dialect.record(rows.schema)))
        .select(concat(when(is_file_start, header).otherwise(""), "linea"))
        .write.mode("append")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .text(str(folder), compression="none", lineSep="\n")
    )
    part_files = sorted(folder.names("part-*"), key=_parse_part_file_name)
    # Spark writes a file for the first partition even if it is empty; that file needs a header too.
    if (folder / part_files[0]).size() == 0:
        (folder / part_files[0]).write_text(header)
    for index, name in enumerate(part_files):
        (folder / name).move_to(folder / f"part-{index:08}.csv")


def _parse_part_file_name(name: str) -> list[int]:
    return [
        int(number)
        for number in re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name).groups()
    ]

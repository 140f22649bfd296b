"""Atomic commits across multiple Parquet tables.

Spark commits one folder at a time, but a load must publish all ten tables atomically. Each write
therefore goes to a new folder under ``data/`` and becomes visible only when a versioned manifest
under ``snapshots/`` lists it. Nothing is overwritten: a failed job leaves the last snapshot intact.
"""

import json
from collections import defaultdict
from collections.abc import Container, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from breachlake.filesystem import Location
from breachlake.functions.expressions import aliased_columns
from breachlake.operators.frames import create_literal_df
from breachlake.session import run_concurrently, prepare_session

# Parquet stores min/max statistics per page, so small pages improve data skipping on sorted rows.
ROWS_PER_PAGE = 2000


@dataclass(frozen=True)
class TablePart:
    """A Parquet folder that belongs to a table.

    ``highest_id`` is the maximum of its first column, if that column is a bigint. ``twin`` is the
    path to a copy of the same rows with a different sort order.
    """

    table: str
    path: str
    rows: int
    highest_id: int | None = None
    twin: str | None = None

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path)


@dataclass(frozen=True)
class Snapshot:
    """A committed store state: all table parts and the commit version of each labeled job."""

    version: int = 0
    parts: list[TablePart] = field(default_factory=list)
    finished: dict[str, int] = field(default_factory=dict)

    def since(self, baseline: "Snapshot") -> "Snapshot":
        """Return a snapshot with only the parts added since ``baseline``."""
        baseline_parts = set(baseline.parts)
        return replace(
            self, parts=[part for part in self.parts if part not in baseline_parts]
        )

    def parts_of(self, table: str) -> list[TablePart]:
        return [part for part in self.parts if part.table == table]

    def rows(self, table: str) -> int:
        return sum(part.rows for part in self.parts_of(table))

    def highest_ids(self) -> dict[str, int]:
        """Return the maximum ID of each table whose non-empty parts all recorded one."""
        max_ids_by_table = defaultdict(list)
        for part in self.parts:
            if part.rows:
                max_ids_by_table[part.table].append(part.highest_id)
        return {
            table: max(ids)
            for table, ids in max_ids_by_table.items()
            if None not in ids
        }

    def read(
        self, spark: SparkSession, table: str, schema: str, twins: bool = False
    ) -> DataFrame:
        """Read a table with the given schema; a table that was never written is empty."""
        paths = [
            (twins and part.twin) or part.path
            for part in self.parts_of(table)
            if part.rows
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(spark, schema)
        )


class TableStore:
    """A folder of versioned tables, opened at its latest snapshot.

    It is designed for a single writer: publishing raises ``FileExistsError`` if another writer
    has published since this store was opened.
    """

    def __init__(self, spark: SparkSession, root: str):
        prepare_session(spark)
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self._snapshots = Location(spark, f"{self.root}/snapshots")
        versions = [
            int(name.removesuffix(".json")) for name in self._snapshots.names("*.json")
        ]
        self.snapshot = self.snapshot_at(max(versions, default=0))

    def catch_up(self) -> None:
        """Refresh to the latest snapshot without listing older manifests."""
        version = self.snapshot.version
        while (self._snapshots / _manifest_file_name(version + 1)).exists():
            version += 1
        if version > self.snapshot.version:
            self.snapshot = self.snapshot_at(version)

    def snapshot_at(self, version: int) -> Snapshot:
        """Load the snapshot at ``version``; version 0 is the empty store."""
        if version == 0:
            return Snapshot()
        manifest = json.loads(
            (self._snapshots / _manifest_file_name(version)).read_text()
        )
        return Snapshot(
            version,
            [TablePart(**part) for part in manifest["parts"]],
            manifest["finished"],
        )

    def snapshots_around(self, label: str) -> tuple[Snapshot, Snapshot]:
        """Return the snapshots immediately before and after the labeled job's commit."""
        version = self.snapshot.finished[label]
        return self.snapshot_at(version - 1), self.snapshot_at(version)

    def holds_data(self) -> bool:
        """Return whether any data has been written to the store, committed or not."""
        return Location(self.spark, f"{self.root}/data").exists()

    def has_finished(self, label: str) -> bool:
        """Return whether a job with this label has committed, so that a restart can skip it."""
        return label in self.snapshot.finished

    def forget(self, label: str) -> None:
        """Drop a job label that is no longer needed from future snapshots."""
        finished_jobs = {
            name: version
            for name, version in self.snapshot.finished.items()
            if name != label
        }
        self.snapshot = replace(self.snapshot, finished=finished_jobs)

    def read(self, table: str, schema: str) -> DataFrame:
        return self.snapshot.read(self.spark, table, schema)

    def add(self, table: str, df: DataFrame) -> DataFrame:
        """Append to one table and return the added rows as written."""
        (part,) = self.write({table: df})
        self.publish([part])
        return part.read(self.spark, df.schema)

    def append(self, tables: Mapping[str, DataFrame], label: str | None = None) -> None:
        self.publish(self.write(tables), label)

    def replace(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> None:
        self.publish(self.write(tables), label, replacing=tables)

    def write(self, tables: Mapping[str, DataFrame]) -> list[TablePart]:
        """Write one part per table. The parts are not visible to readers until ``publish``."""
        return run_concurrently(
            self.spark, [partial(self._write, *table) for table in tables.items()]
        )

    def publish(
        self,
        parts: list[TablePart],
        label: str | None = None,
        replacing: Container[str] = (),
    ) -> None:
        """Atomically commit ``parts``, dropping existing parts of the tables in ``replacing``."""
        version = self.snapshot.version + 1
        retained_parts = [
            part for part in self.snapshot.parts if part.table not in replacing
        ]
        finished_jobs = self.snapshot.finished | ({label: version} if label else {})
        snapshot = Snapshot(version, retained_parts + parts, finished_jobs)
        self._snapshots.publish_text(
            _manifest_file_name(version), json.dumps(asdict(snapshot))
        )
        self.snapshot = snapshot

    def _write(self, table: str, df: DataFrame) -> TablePart:
        path = f"{self.root}/data/{table}/{uuid4().hex}"
        observation = Observation()
        first_column, dtype = df.dtypes[0]
        max_id_expr = (
            f"max({first_column})" if dtype == "bigint" else "max(bigint(NULL))"
        )
        observed_df = df.observe(
            observation, *aliased_columns(filas="count(*)", highest_id=max_id_expr)
        )
        observed_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
            path
        )
        metrics = observation.get
        return TablePart(table, path, metrics["filas"], metrics["highest_id"])


def _manifest_file_name(version: int) -> str:
    return f"{version:012}.json"

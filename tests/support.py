"""Helpers for comparing results."""

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from breachlake import acceptance, cli
from tests.samples import SCHEMAS

# All jobs, each callable with just a SparkSession and a data folder.
JOBS = cli.JOBS | cli.discover_jobs(acceptance)

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"

# Disable AQE partition coalescing so that small inputs are still spread across many tasks.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def rows_of(frame: DataFrame) -> list[tuple]:
    return [tuple(row) for row in frame.collect()]


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats and making lists hashable."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def run_sql(
    folder: str, query: str, *extra_tables: str
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data folder and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in (*SCHEMAS, *extra_tables):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def get_final_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after AQE optimizations."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

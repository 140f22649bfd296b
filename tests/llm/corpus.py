"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from breachlake import specifications
from breachlake.operators.frames import create_literal_df

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung keit ein ber ach zu ge lich ü".split(),
    "es": "ción que os ado ll ez ña bo ja í".split(),
}


def generate_words(num_words: int, seed: object, lang: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object, lang: str = "en") -> str:
    return " ".join(generate_words(num_words, seed, lang))


def create_documents_df(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Create a DataFrame from (ID, text) rows, filling each extra column with its own name."""
    return create_literal_df(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", *(f"'{c}' AS `{c}`" for c in extra_columns)
    )


def run_sql_specification(job_name: str, table_name: str, path: str) -> list[tuple]:
    """Run a job's SQL specification in DuckDB on a single Parquet table and return the rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.read_parquet(path).create_view(table_name)
        return connection.sql(specifications.load_sql(job_name)).fetchall()

"""Read the Parquet tables in a data folder with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from breachlake import sheet
from breachlake.session import prepare_session
from breachlake.sources.batch_files import LINES_SCHEMA

SHEET_TABLE = "sabana"
LINES_TABLE = "lote_csv"


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read_table(
    spark: SparkSession, folder: str, table_name: str, schema: str
) -> DataFrame:
    """Read a table from a data folder with the given schema."""
    prepare_session(spark)
    return spark.read.schema(schema).parquet(table_path(folder, table_name))


def read_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read a delivery that is already split into the 19 string columns."""
    return read_table(spark, folder, SHEET_TABLE, sheet.SCHEMA)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a delivery of raw batch files archived line by line; an empty file is one null line."""
    return read_table(spark, folder, LINES_TABLE, LINES_SCHEMA)

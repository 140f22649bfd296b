"""Store intermediate results in the cluster's shared folder, where they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from breachlake.filesystem import Location, TemporaryFolder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="breachlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/breachlake/{prefix}-{uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, preserving its partitioning and order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """A private folder for intermediate tables.

    It is removed at the end of a ``with`` block. Otherwise it is removed when the application
    ends, which suits results that are read lazily.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        parent = Location(spark, f"{get_shared_folder(spark)}/breachlake")
        self._folder = TemporaryFolder(parent, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back.

        Unlike a checkpoint, the result has size statistics and supports column pruning.
        """
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize ``df`` in ``scratch``, by default a new folder kept until the application ends."""
    return (scratch or Scratch(df.sparkSession)).materialize(df)

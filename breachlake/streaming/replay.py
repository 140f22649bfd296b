"""Backfill a streaming job by replaying stored data through a landing folder, as with live data.

The data lands in ``deliveries`` steps, with each row delivered exactly once. The job is restarted
for each step and resumes from its checkpoint.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from breachlake.filesystem import Location
from breachlake.operators.frames import get_shuffle_partitions
from breachlake.scratch import Scratch, resolve_output_folder
from breachlake.sources.batch_files import write_batch_files
from breachlake.streaming.sinks import checkpoint_location

# Limit on the Parquet bytes a micro-batch reads per shuffle partition.
BYTES_PER_PARTITION = 32 * 2**20


def stream_table(
    spark: SparkSession, landing: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files as they are moved into ``landing``, oldest files first."""
    max_bytes = BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
    return reader.schema(schema).parquet(landing)


def resolve_replay_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return the output folder for a replay.

    A folder with a checkpoint is rejected, as the stream would treat replayed rows as new data.
    """
    folder = resolve_output_folder(spark, output, purpose)
    if Location(spark, checkpoint_location(folder)).exists():
        raise FileExistsError(
            f"a stream has already written to {folder}; choose a new folder"
        )
    return folder


def replay_rows(
    rows: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    deliveries: int,
    order: str | None = None,
) -> None:
    """Run ``job`` on a stream of ``rows``, delivered by ascending ``order`` or else at random."""
    if order is None:
        delivery_expr = f"floor(rand(0) * {deliveries})"
    else:
        probabilities = [step / deliveries for step in range(1, deliveries)]
        boundaries = (
            rows.approxQuantile(order, probabilities, 0.01) if probabilities else []
        )
        delivery_expr = " + ".join(
            ["0", *(f"int({order} > {int(boundary)})" for boundary in boundaries)]
        )

    with Scratch(rows.sparkSession) as scratch:
        staging, landing = _prepare_replay_folders(scratch)
        deliveries_df = rows.selectExpr(
            "*", f"lpad({delivery_expr}, 6, '0') AS delivery"
        )
        if order:
            deliveries_df = deliveries_df.orderBy("delivery", order)
        deliveries_df.write.partitionBy("delivery").parquet(str(staging))
        if order:
            # A delivery may span several micro-batches, which pick up files by modification time.
            now = time.time()
            for age_seconds, name in enumerate(reversed(staging.find("part-*"))):
                (staging / name).set_modified(now - age_seconds)
        stream = stream_table(scratch.spark, str(landing), rows.schema)
        _run_deliveries(staging, landing, job(stream), deliveries)


def replay_batch_files(
    lines: DataFrame, job: Callable[[str], DataStreamWriter], deliveries: int
) -> None:
    """Run ``job`` on a landing folder where archived ``lines`` arrive as complete batch files."""
    with Scratch(lines.sparkSession) as scratch:
        staging, landing = _prepare_replay_folders(scratch)
        write_batch_files(lines, str(staging))
        _run_deliveries(staging, landing, job(str(landing)), deliveries)


def _prepare_replay_folders(scratch: Scratch) -> tuple[Location, Location]:
    staging, landing = (Location(scratch.spark, scratch.new_path()) for _ in range(2))
    landing.make_folder()
    return staging, landing


def _run_deliveries(
    staging: Location, landing: Location, job: DataStreamWriter, deliveries: int
) -> None:
    if deliveries < 1:
        raise ValueError("there must be at least one delivery")
    partition_names = staging.names("*=*")
    for step in range(deliveries):
        start, end = (
            len(partition_names) * boundary // deliveries
            for boundary in (step, step + 1)
        )
        for name in partition_names[start:end]:
            (staging / name).move_to(landing / name)
        job.trigger(availableNow=True).start().awaitTermination()

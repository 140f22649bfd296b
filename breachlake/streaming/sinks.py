"""Exactly-once streaming writes to a ``TableStore``, and shared state store settings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from breachlake.session import apply_defaults
from breachlake.sources.store import TableStore

# Late rows must not be dropped, so state is never evicted and has to be stored off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Number of salt buckets per key in the first deduplication stage.
_DEDUP_BUCKETS = 64

# Publishes one micro-batch to the store under the given label.
Publisher = Callable[[TableStore, DataFrame, str], None]


def deduplicate_stream(stream_df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Emit each distinct key once, in the first micro-batch that contains it.

    Deduplication relies only on streaming state. It runs in two stages, the first salted by input
    partition, so that a hot key cannot overload a single task.
    """
    salted_df = stream_df.selectExpr(
        *key_columns, f"spark_partition_id() % {_DEDUP_BUCKETS} AS lane"
    )
    return salted_df.dropDuplicates().drop("lane").dropDuplicates()


def create_store_writer(
    stream_df: DataFrame, folder: str, output_mode: str, publish: Publisher
) -> DataStreamWriter:
    """Create a writer that publishes each micro-batch exactly once to the store in ``folder``.

    The caller sets the trigger and starts the query. The checkpoint is stored alongside the tables,
    so a new query on the same folder resumes where the last one stopped.
    """
    spark = stream_df.sparkSession
    apply_defaults(spark, STATE_STORE_DEFAULTS)
    store = TableStore(spark, folder)

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"micro-batch {batch_id}"
        store.catch_up()
        # Spark has committed the previous batch and will not replay it.
        store.forget(f"micro-batch {batch_id - 1}")
        if store.has_finished(label):
            # The query stopped after publishing but before committing; only update the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            publish(store, batch_df, label)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_once)
    return writer.option("checkpointLocation", checkpoint_location(folder))


def checkpoint_location(folder: str) -> str:
    """Return the checkpoint path of the stream that writes to the store in ``folder``."""
    return f"{folder}/progress"

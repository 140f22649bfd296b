"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data folder, whose labels
it may use for training. Each result is written as Parquet and read back for the next stage.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from breachlake.llm import jobs
from breachlake.llm.near_duplicates import drop_near_duplicates
from breachlake.llm.toxicity import drop_toxic
from breachlake.scratch import Scratch, resolve_output_folder
from breachlake.session import overridden

log = logging.getLogger(__name__)

# Each join step materializes its result, so its shuffle files can be deleted once it finishes.
SHUFFLE_CLEANUP_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose clauses score as toxic, keeping those with null or empty text."""
    return drop_toxic(docs, jobs.learn_insult_vocabulary(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group, and all documents with no words."""
    with overridden(spark, SHUFFLE_CLEANUP_DEFAULTS):
        return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``; no rows are dropped."""
    redacted_df = jobs.train_default_scanner(spark).redact(docs, path="source")
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to the target domain weights; copies keep their ID."""
    return jobs.fit_language_mixture(spark, docs, sf_dir).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per piece, with its token IDs.

    Each sequence's tier, step and device are written to a table in the shared folder, and its path
    is logged. Joining them to the pieces would shuffle every token.
    """
    packed = jobs.pack_training_sequences(docs)
    schedule_path = resolve_output_folder(spark, None, "training-steps")
    packed.sequences.write.parquet(schedule_path)
    log.info("the sequences' steps are in %s", schedule_path)
    return packed.checksummed()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; empty input returns no rows."""
    scratch = Scratch(spark)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs

"""Jobs that run the corpus operators on a data directory's tables with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from breachlake.llm import toxicity
from breachlake.llm.domains import DomainClassifier
from breachlake.llm.html_text import extract_main_text
from breachlake.llm.mixing import Mixture, fit_mixture
from breachlake.llm.near_duplicates import group_near_duplicates
from breachlake.llm.neighbours import NeighbourIndex
from breachlake.llm.packing import PackedCorpus, pack_documents
from breachlake.llm.secret_examples import generate_synthetic_findings
from breachlake.llm.secret_scan import SecretScanner
from breachlake.llm.url_filter import Rule, filter_urls
from breachlake.llm.warc_reader import read_archives, resolve_revisits
from breachlake.llm.warc_writer import write_archives
from breachlake.scratch import Scratch
from breachlake.session import apply_defaults
from breachlake.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Hold out the toxicity labels of one third of the documents for evaluation.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"

# Target share of training tokens for high-quality text per language and for all low-quality text.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.40, "de": 0.19, "fr": 0.19, "es": 0.17, LOW_QUALITY: 0.05}

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(data_dir, name))


def learn_insult_vocabulary(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Learn the insult vocabulary from the labels in ``data_dir``, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return toxicity.learn_insults(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def train_default_scanner(spark: SparkSession) -> SecretScanner:
    """Train a secret scanner on the library's synthetic findings."""
    return SecretScanner.fit(generate_synthetic_findings(spark))


def fit_language_mixture(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Mixture:
    """Train a domain classifier on ``data_dir`` and fit ``docs``' rates to ``DOMAIN_WEIGHTS``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    quality_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .distinct()
    )
    domain_labels = quality_labels.join(
        documents.select("doc_id", "lang"), "doc_id"
    ).selectExpr(
        "doc_id",
        f"CASE quality WHEN 0 THEN '{LOW_QUALITY}' WHEN 1 THEN lang END AS domain",
    )
    return fit_mixture(
        docs, DomainClassifier.fit(documents, domain_labels), DOMAIN_WEIGHTS
    )


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> PackedCorpus:
    """Pack ``docs`` with the tokenizer in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER), END_OF_DOCUMENT_ID
    )


def tiered_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 256 to 2,048 tokens and return the piece manifest."""
    return pack_training_sequences(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).manifest()


def clause_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(
        documents, learn_insult_vocabulary(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "toxicity.score",
        f"int(toxicity.score >= {toxicity.THRESHOLD}D) AS predicted",
        "size(toxicity.clauses) AS matched_clauses",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every candidate credential in the documents with its random forest prediction."""
    return train_default_scanner(spark).findings(
        read_corpus_table(spark, data_dir, "documents"), "source"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    archive_dir = output or Scratch(spark).new_path()
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, shingle_words=3, similarity=0.9)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that match the corpus to the target domain weights."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_language_mixture(spark, documents, data_dir).decisions(documents)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by similarity to URLs that match a rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(f"vec_id % {query_every} = 0")
    )

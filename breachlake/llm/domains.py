"""Soft domain classification of text using naive Bayes over byte bigrams."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from breachlake.functions.expressions import aliased_columns
from breachlake.llm.support import (
    apply_batched_udf,
    hash_sample,
    materialize_lookup,
    to_utf8,
)
from breachlake.scratch import Scratch

MAX_LABELLED = 20_000

# Fallback domain for a classifier trained without any labelled text.
UNLABELLED = "unlabelled"

_PASSAGE_BYTES = 256
_BLOCK_BYTES = 256 * _PASSAGE_BYTES
_SMOOTHING = 0.01

# Overlapping bigrams are highly correlated, so their log-likelihoods are down-weighted.
_BIGRAM_WEIGHT = 0.2


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model; ``log_likelihoods`` has shape (65,536 byte bigrams, number of domains)."""

    domains: list[str]
    priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, labels_df: DataFrame, max_labelled: int = MAX_LABELLED
    ) -> "DomainClassifier":
        """Train on the full text of at most ``max_labelled`` (``doc_id``, ``domain``) rows.

        Null labels are dropped, and texts shorter than two bytes contribute no bigrams. Labels
        are deduplicated, and a document with two labels is a training example for both.
        """
        valid_labels_df = (
            labels_df.selectExpr("doc_id", "string(domain) AS domain")
            .dropna()
            .distinct()
        )
        bigram_counts = apply_batched_udf(
            _count_bigrams, "pair array<int>, uses array<bigint>", to_utf8("text")
        )
        with Scratch(docs_df.sparkSession) as scratch:
            sample_df = materialize_lookup(
                hash_sample(valid_labels_df, max_labelled, "doc_id", "domain"), scratch
            )
            example_counts = dict(sample_df.groupBy("domain").count().collect())
            totals = (
                docs_df.select("doc_id", "text")
                .join(sample_df, "doc_id")
                .select("domain", bigram_counts.alias("counted"))
                .selectExpr("domain", "inline(arrays_zip(counted.pair, counted.uses))")
                .groupBy("domain", "pair")
                .agg(*aliased_columns(uses="sum(uses)"))
                .collect()
            )
        domains = sorted({row.domain for row in totals}) or [UNLABELLED]
        counts = np.full((2**16, len(domains)), _SMOOTHING)
        for domain, bigram, count in totals:
            counts[bigram, domains.index(domain)] += count
        priors = np.array([example_counts.get(domain, 1) for domain in domains], float)
        log_likelihoods = _BIGRAM_WEIGHT * np.log(counts / counts.sum(axis=0))
        return cls(domains, priors / priors.sum(), log_likelihoods.astype(np.float32))

    def membership(self, text: Column | str) -> Column:
        """Return a struct of the text's word count (``tokens``) and per-domain ``posteriors``.

        Each passage is classified and the posteriors are averaged, so mixed-domain text gets
        proportional membership. Null or empty text yields zero tokens and the priors.
        """
        return apply_batched_udf(
            self._describe, "tokens bigint, posteriors array<double>", to_utf8(text)
        )

    def _describe(self, text: bytes) -> tuple[int, np.ndarray]:
        bigrams = _byte_bigrams(text)
        posterior_sums = np.zeros(len(self.domains))
        for offset in range(0, len(bigrams), _BLOCK_BYTES):
            block = bigrams[offset : offset + _BLOCK_BYTES]
            passage_starts = np.arange(0, len(block), _PASSAGE_BYTES)
            scores = np.add.reduceat(
                self.log_likelihoods.take(block, axis=0), passage_starts
            )
            unnormalized = (
                np.exp(scores - scores.max(axis=1, keepdims=True)) * self.priors
            )
            passage_lengths = np.minimum(len(block) - passage_starts, _PASSAGE_BYTES)
            posterior_sums += (
                passage_lengths / unnormalized.sum(axis=1)
            ) @ unnormalized
        return len(text.split()), (
            posterior_sums / len(bigrams) if len(bigrams) else self.priors
        )


def _byte_bigrams(text: bytes) -> np.ndarray:
    return np.ndarray(max(len(text) - 1, 0), "<u2", text, strides=(1,))


def _count_bigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_byte_bigrams(text).astype(np.int32), return_counts=True)

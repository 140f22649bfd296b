"""Resample a corpus to target domain weights using soft domain membership.

A document with n tokens, posteriors p and sampling rate r contributes an expected r * n * p[d]
tokens to domain d. Projected gradient descent fits the rates by minimizing the squared errors
against the domain targets, each divided by the domain's token count in the corpus. Every step is
one aggregation over all documents, and only one value per domain is collected to the driver.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

from breachlake.llm.domains import DomainClassifier
from breachlake.scratch import Scratch

logger = logging.getLogger(__name__)

MAX_RATE = 4.0

# Materialize the rates after this many steps to keep the query plan short.
_STEPS_PER_TABLE = 10


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and the resulting token totals per domain.

    Rates are computed from a document's posteriors by replaying the ``gradients``, so the mixture
    can be applied to documents without a join.
    """

    classifier: DomainClassifier
    first_rate: float
    max_rate: float
    gradients: list[list[float]]
    natural_tokens: dict[str, float]
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def rate(self, posteriors: Column) -> Column:
        """Return the expected number of copies of a document with these posteriors."""
        return _apply_gradient_steps(
            lit(self.first_rate), posteriors, self.gradients, self.max_rate
        )

    def decisions(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``tokens``, domain ``posteriors``, ``rate`` and ``copies`` per row."""
        membership = self.classifier.membership("text").alias("membership")
        domains = lit(self.classifier.domains)
        return (
            docs.select("doc_id", membership, _uniform_hash(seed).alias("lot"))
            .select("doc_id", "membership.*", "lot")
            .withColumn("rate", self.rate(col("posteriors")))
            .withColumn("posteriors", map_from_arrays(domains, "posteriors"))
            .withColumn("copies", expr("int(floor(rate + lot))"))
            .drop("lot")
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return ``docs`` shuffled, with each row repeated by its ``copies`` from ``decisions``.

        Rates are rounded up or down using a hash of the id and text, so a retried task samples
        the same rows. Copies of a document are distributed across partitions.
        """
        temp_col = f"mixing_{uuid4().hex}"
        copies = floor(
            self.rate(col(temp_col)["posteriors"]) + _uniform_hash(seed)
        ).cast("int")
        copy_indices = F.slice(sequence(lit(1), lit(int(self.max_rate) + 1)), 1, copies)
        return (
            docs.withColumn(temp_col, self.classifier.membership("text"))
            .withColumn(temp_col, explode(copy_indices))
            .withColumn(temp_col, xxhash64("doc_id", "text", temp_col, lit(seed)))
            .hint("rebalance", temp_col)
            .sortWithinPartitions(temp_col)
            .drop(temp_col)
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_share: float = 1.0,
    max_rate: float = MAX_RATE,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit per-document sampling rates from 0 to ``max_rate`` to match the domain ``weights``.

    The target size is ``token_share`` times the corpus's token count. A domain without a weight
    keeps its natural share, a weight for a domain without tokens is ignored, and the other weights
    are normalized to fill the remainder. Gradient descent stops when no domain's error exceeds
    ``tolerance`` times the target size, when the totals stop changing, or after ``max_steps``.
    Infeasible targets produce the nearest feasible mixture and log a warning.

    Null and empty texts have no tokens and do not affect the fit. Duplicate rows each count,
    identical texts get identical rates, and an empty table produces a mixture of zero tokens.
    """
    if min(weights.values(), default=0) < 0 or token_share <= 0 or max_rate <= 0:
        raise ValueError(
            "weights must not be negative; token share and rate must be positive"
        )
    domains = classifier.domains
    initial_rate = float(min(token_share, max_rate))
    memberships = docs.select(classifier.membership("text").alias("own")).select(
        "own.*"
    )
    gradients: list[list[float]] = []
    with Scratch(docs.sparkSession) as scratch:
        rates = checkpoint = scratch.materialize(
            memberships.withColumn("rate", lit(initial_rate))
        )
        expected = _compute_expected_tokens(rates, len(domains))
        natural_tokens = expected / initial_rate
        target = token_share * _compute_target_tokens(
            natural_tokens, [weights.get(name) for name in domains]
        )
        abs_tolerance, max_change = tolerance * target.sum(), np.inf
        while abs(expected - target).max() > abs_tolerance:
            if max_change <= abs_tolerance / 10 or len(gradients) == max_steps:
                logger.warning(
                    "the mix misses a target by %d tokens", abs(expected - target).max()
                )
                break
            # With this per-token and per-domain scaling, a step size of 1 never overshoots.
            gradients.append(
                ((expected - target) / np.maximum(natural_tokens, 1)).tolist()
            )
            pending_gradients = gradients[
                (len(gradients) - 1) // _STEPS_PER_TABLE * _STEPS_PER_TABLE :
            ]
            rate = _apply_gradient_steps(
                col("rate"), col("posteriors"), pending_gradients, max_rate
            )
            rates = checkpoint.withColumn("rate", rate)
            if len(pending_gradients) == _STEPS_PER_TABLE:
                rates = checkpoint = scratch.materialize(rates)
            previous, expected = expected, _compute_expected_tokens(rates, len(domains))
            max_change = abs(expected - previous).max()
    totals = (
        dict(zip(domains, tokens.tolist()))
        for tokens in (natural_tokens, target, expected)
    )
    return Mixture(classifier, initial_rate, max_rate, gradients, *totals)


def _compute_target_tokens(
    natural_tokens: np.ndarray, weights: list[float | None]
) -> np.ndarray:
    target_weights = np.array(weights, float)
    is_weighted = ~np.isnan(target_weights) & (natural_tokens >= 1)
    target = natural_tokens.copy()
    target[is_weighted] = (
        natural_tokens[is_weighted].sum()
        * target_weights[is_weighted]
        / (target_weights[is_weighted].sum() or 1)
    )
    return target


def _compute_expected_tokens(rates: DataFrame, num_domains: int) -> np.ndarray:
    totals = (
        f"coalesce(sum(rate * tokens * posteriors[{d}]), 0D)"
        for d in range(num_domains)
    )
    return np.array(rates.selectExpr(*totals).first())


def _apply_gradient_steps(
    rate: Column, posteriors: Column, gradients: list[list[float]], max_rate: float
) -> Column:
    """Apply one descent step per gradient to ``rate``, clipping to [0, ``max_rate``] each time."""

    def apply_step(current_rate: Column, gradient: Column) -> Column:
        slope = sum(posteriors[d] * gradient[d] for d in range(len(gradients[0])))
        return least(greatest(current_rate - slope, lit(0.0)), lit(float(max_rate)))

    if not gradients:
        return rate
    rows = (", ".join(f"{value!r}D" for value in gradient) for gradient in gradients)
    return aggregate(array(*(expr(f"array({row})") for row in rows)), rate, apply_step)


def _uniform_hash(seed: int) -> Column:
    """Hash the seed and the row's id and text to a deterministic value in [0, 1)."""
    return pmod(xxhash64(lit(seed), "doc_id", "text"), lit(2**40)) / 2**40

"""Rule-based URL filtering with a character language model classifier as the fallback.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs. A URL's score
is its per-character log-likelihood ratio, calibrated to a probability on a holdout set. Training
and scoring use Spark SQL joins and aggregations, so the models do not need to fit on a single
machine.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    right,
    translate,
    unhex,
    when,
)

from breachlake.functions.expressions import aliased_columns
from breachlake.llm.support import materialize_lookup
from breachlake.scratch import Scratch

# Maximum context length, in characters.
MAX_ORDER = 5

# Contexts with a lower count back off to a shorter context.
MIN_CONTEXT_COUNT = 3

_VERDICTS = ("allow", "block")
_CALIBRATION_FOLDS = 5
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MarkovModels:
    """N-gram, context and distinct-successor counts for the allow and block models."""

    grams: DataFrame
    contexts: DataFrame
    max_order: int

    @classmethod
    def count(
        cls, examples: DataFrame, max_order: int, scratch: Scratch
    ) -> "MarkovModels":
        """Count the character n-grams of every order in ``address``, per ``verdict``."""
        grouped_ngrams = examples.select("verdict", _char_ngrams(max_order)).groupBy(
            "gram"
        )
        grams = scratch.materialize(
            grouped_ngrams.agg(
                *aliased_columns(**{v: f"count_if(verdict = '{v}')" for v in _VERDICTS})
            )
            .select(_explode_suffixes(max_order), *_VERDICTS)
            .groupBy("suffix")
            .agg(*aliased_columns(**{v: f"sum({v})" for v in _VERDICTS}))
        )
        totals = {f"{v}_total": f"sum({v})" for v in _VERDICTS}
        distinct_counts = {f"{v}_variety": f"count_if({v} > 0)" for v in _VERDICTS}
        contexts = grams.groupBy(_context_column()).agg(
            *aliased_columns(**totals, **distinct_counts)
        )
        return cls(grams, scratch.materialize(contexts), max_order)

    def log_ratios(self, addresses: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the per-character block/allow ``log_ratio`` for each distinct address ``key``.

        Each distinct n-gram is smoothed once, using Witten-Bell interpolation from the shortest
        context up to the longest one that meets ``MIN_CONTEXT_COUNT``.
        """

        def probability_sql(verdict: str) -> str:
            count, total, distinct = (
                f"o.{verdict}{suffix}" for suffix in ("", "_total", "_variety")
            )
            interpolated = (
                f"(nvl({count}, 0) + {distinct} * p) / ({total} + {distinct})"
            )
            merge_sql = (
                f"(p, o) -> if({total} >= {MIN_CONTEXT_COUNT}, {interpolated}, p)"
            )
            return f"aggregate(orders, {_UNSEEN_CHARACTER_PROBABILITY}D, {merge_sql})"

        ngrams = addresses.select("key", _char_ngrams(self.max_order))
        counts = ", ".join([*_VERDICTS, *self.contexts.columns[1:]])
        ratios = (
            ngrams.select("gram")
            .distinct()
            .select("gram", _explode_suffixes(self.max_order))
            .join(self.grams, "suffix", "left")
            .withColumn("context", _context_column())
            .join(self.contexts, "context", "left")
            .groupBy("gram")
            .agg(
                *aliased_columns(
                    orders=f"sort_array(collect_list(struct(length(suffix), {counts})))"
                )
            )
            .selectExpr(
                "gram",
                f"ln({probability_sql('block')} / {probability_sql('allow')}) AS ratio",
            )
        )
        # Decimal sums are order-independent, which keeps scores deterministic across runs.
        return (
            ngrams.join(materialize_lookup(ratios, scratch), "gram")
            .groupBy("key")
            .agg(
                *aliased_columns(
                    log_ratio="double(sum(CAST(ratio AS decimal(8, 5)))) / count(*)"
                )
            )
        )


@dataclass(frozen=True)
class UrlClassifier:
    """Markov models with a linear calibration from log ratio to the log odds of being blocked."""

    models: MarkovModels
    slope: float
    intercept: float

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_order: int = MAX_ORDER) -> "UrlClassifier":
        """Train on all ``url`` and ``verdict`` rows, deduplicated by address and verdict.

        Calibration holds out a fifth of the addresses, scores them with models trained on the
        rest, and fits two equal-variance Gaussians to the scores. It uses equal class priors,
        since training class sizes do not reflect their frequency in a crawl. If either class has
        no examples, every URL gets a probability of 0.5.
        """
        scratch = Scratch(labelled_df.sparkSession)
        valid_df = labelled_df.filter(col("verdict").isin(*_VERDICTS))
        examples = scratch.materialize(
            valid_df.select(*_address_columns("url"), "verdict").distinct()
        )
        models = MarkovModels.count(examples, max_order, scratch)
        if examples.selectExpr("min(verdict) <=> max(verdict)").first()[0]:
            return cls(models, 0.0, 0.0)

        is_holdout = f"pmod(hash(key), {_CALIBRATION_FOLDS}) = 0"
        holdout_df = examples.filter(is_holdout)
        with Scratch(labelled_df.sparkSession) as fold_scratch:
            fold_models = MarkovModels.count(
                examples.filter(f"NOT {is_holdout}"), max_order, fold_scratch
            )
            moments = (
                f"{moment}(log_ratio) FILTER (WHERE verdict = '{verdict}')"
                for moment in ("avg", "var_pop")
                for verdict in _VERDICTS
            )
            scores = fold_models.log_ratios(holdout_df, fold_scratch).join(
                holdout_df, "key"
            )
            allow_mean, block_mean, *variances = scores.selectExpr(*moments).first()
        if None in (allow_mean, block_mean):
            return cls(models, 1.0, 0.0)
        slope = max(block_mean - allow_mean, 0.0) / max(
            math.fsum(variances) / 2, _MIN_VARIANCE
        )
        return cls(models, slope, -slope * (allow_mean + block_mean) / 2)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_ratio`` and ``block_probability`` for each row's ``url``."""
        scratch = Scratch(df.sparkSession)
        addresses = scratch.materialize(df.select(*_address_columns("url")).distinct())
        scores = materialize_lookup(self.models.log_ratios(addresses, scratch), scratch)
        df = df.drop("log_ratio", "block_probability")
        join_key, _ = _address_columns(df["url"])
        log_odds = scores["log_ratio"] * self.slope + self.intercept
        return df.join(scores, join_key == scores["key"], "left").select(
            df["*"],
            scores["log_ratio"],
            (1 / (1 + exp(-log_odds))).alias("block_probability"),
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The longest rule matching a ``url`` sets its verdict, and block rules win ties. Unmatched URLs
    are blocked if their probability exceeds ``threshold``. If no ``classifier`` is given, one is
    trained on all URLs that match a rule.

    A null URL, or one without ``://``, is scored with an empty host and path. URLs are never
    truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    host, path = split_url("url")
    parsed_df = pages.withColumns({"host": host, "path": path})
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            lit([str(rule), rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(str(rule)), rule.verdict), reverse=True
        )
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    labelled_df = parsed_df.withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )
    prediction = when(col("block_probability") > threshold, "block").otherwise("allow")
    scored_df = (classifier or UrlClassifier.fit(labelled_df)).score(labelled_df)
    return scored_df.withColumn("verdict", coalesce("verdict", prediction))


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path, excluding the query and fragment."""
    text, pattern = coalesce(url, lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(regexp_extract(text, pattern, 1), ascii_uppercase, ascii_lowercase)
    return host, regexp_extract(text, pattern, 2)


def _address_columns(url: Column | str) -> tuple[Column, Column]:
    """Return a fixed-width hash ``key`` and the model input ``address`` (host plus path)."""
    address = concat(*split_url(url))
    return unhex(md5(address)).alias("key"), address.alias("address")


def _char_ngrams(max_order: int) -> Column:
    """Explode ``address``, padded with start and end markers, into ``max_order + 1``-grams."""
    padded = concat(lit("?" * max_order), "address", lit("#"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    return explode(ngrams).alias("gram")


def _explode_suffixes(max_order: int) -> Column:
    lengths = range(1, max_order + 2)
    return explode(array(*(right("gram", lit(n)) for n in lengths))).alias("suffix")


def _context_column() -> Column:
    return expr("left(suffix, length(suffix) - 1)").alias("context")

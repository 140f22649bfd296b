"""Tests for domain posteriors, fitted sampling rates and the resulting sample."""

from collections import Counter

import pytest

from breachlake.llm.domains import UNLABELLED, DomainClassifier
from breachlake.llm.mixing import fit_mixture
from breachlake.operators.frames import create_literal_df
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id bigint, domain string"
LANGUAGES = ["en"] * 6 + ["de"] * 3 + ["es"]
MONOLINGUAL_DOCS = [
    (doc_id, generate_text(60, doc_id, LANGUAGES[doc_id % 10]))
    for doc_id in range(1000)
]
MIXED_LANGUAGE_DOCS = [
    (n, f"{generate_text(300, n)} {generate_text(300, n, 'es')}")
    for n in range(1000, 1030)
]
EDGE_CASE_DOCS = [
    (2000, None),
    (2001, ""),
    (None, "x"),
    MONOLINGUAL_DOCS[0],
    (2002, generate_text(20_000, 0, "de")),
]


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark,
        MONOLINGUAL_DOCS + MIXED_LANGUAGE_DOCS + EDGE_CASE_DOCS,
        "rate",
        "tokens",
        "a.b",
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(doc_id, LANGUAGES[doc_id % 10]) for doc_id in range(300)]
    labels += [(0, "en"), (None, "en"), (5, None), (2000, "en")]
    return DomainClassifier.fit(
        docs, create_literal_df(spark, LABELS_SCHEMA, labels), max_labelled=200
    )


def test_expected_tokens_match_targets_and_sample_matches_rates(docs, classifier):
    weights = {"en": 0.3, "de": 0.3, "es": 0.4, "absent": 9.0}
    mixture = fit_mixture(docs, classifier, weights, token_share=0.8)

    decisions = mixture.decisions(docs).collect()
    token_budget = 0.8 * sum(
        len((text or "").split())
        for _, text in MONOLINGUAL_DOCS + MIXED_LANGUAGE_DOCS + EDGE_CASE_DOCS
    )
    for domain in classifier.domains:
        expected = sum(
            row.rate * row.tokens * row.posteriors[domain] for row in decisions
        )
        assert expected == pytest.approx(mixture.expected_tokens[domain])
        assert expected == pytest.approx(weights[domain] * token_budget, rel=0.001)
    decisions_by_id = {row.doc_id: row for row in decisions}
    assert all(
        decisions_by_id[n].posteriors[LANGUAGES[n % 10]] > 0.9 for n in range(300, 1000)
    )
    assert 0.3 < decisions_by_id[1000].posteriors["en"] < 0.7
    assert (
        0
        <= decisions_by_id[0].rate
        < decisions_by_id[1000].rate
        < decisions_by_id[9].rate
    )
    assert all(abs(row.copies - row.rate) < 1 for row in decisions)
    assert sum(r.copies for r in decisions) == pytest.approx(
        sum(r.rate for r in decisions), 0.1
    )

    sample_df = mixture.sample(docs)
    assert sample_df.columns == docs.columns
    expected_counts = Counter(
        row.doc_id for row in decisions for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in sample_df.collect()) == expected_counts
    assert to_multiset(mixture.sample(docs.repartition(3)).collect()) == to_multiset(
        sample_df.collect()
    )


def test_unreachable_target_clamps_rates_and_warns(docs, classifier, caplog):
    monolingual_df = docs.filter("doc_id < 1000")
    mixture = fit_mixture(monolingual_df, classifier, {"en": 0, "es": 1}, max_rate=2)
    rates = {
        row.doc_id: row.rate for row in mixture.decisions(monolingual_df).collect()
    }
    assert [rates[0], rates[6], rates[9]] == pytest.approx([0, 1, 2], abs=0.01)
    assert "misses a target" in caplog.text


def test_mixture_fitted_without_labels_or_documents_is_noop(spark, docs):
    untrained_classifier = DomainClassifier.fit(
        docs, create_literal_df(spark, LABELS_SCHEMA)
    )
    assert untrained_classifier.domains == [UNLABELLED]
    mixture = fit_mixture(docs.limit(0), untrained_classifier, {"en": 1})
    assert mixture.sample(docs.limit(0)).isEmpty()
    assert to_multiset(mixture.sample(docs).collect()) == to_multiset(docs.collect())

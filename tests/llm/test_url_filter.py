"""Tests for URL rules and the language model log-likelihood ratio. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from breachlake.llm import jobs, url_filter
from breachlake.llm.url_filter import Rule, UrlClassifier, filter_urls
from breachlake.operators.frames import create_literal_df
from tests.llm.corpus import generate_words
from tests.support import to_multiset, get_final_plan


def generate_allowed_url(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    if seed % 2:
        spam = "-".join(rng.choices(["win", "xxx", "casino", "777", "free"], k=3))
        return f"{spam}.test/{rng.getrandbits(20):x}", "block"
    return (
        f"{generate_words(1, seed)[0]}.test/{'/'.join(generate_words(2, -seed))}",
        "allow",
    )


def log_likelihood(address: str, examples: set[str], order: int) -> float:
    """Return the mean per-character log-likelihood using Witten-Bell interpolation."""

    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = "?" * order + text + "#"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    ngrams = [ngram for example in examples for ngram in extract_ngrams(example)]
    total = 0.0
    for context, character in extract_ngrams(address):
        probability = 1 / 256
        for context_len in range(order + 1):
            next_counts = Counter(
                c
                for prefix, c in ngrams
                if prefix.endswith(context[order - context_len :])
            )
            if next_counts.total() >= url_filter.MIN_CONTEXT_COUNT:
                smoothed_count = next_counts[character] + len(next_counts) * probability
                probability = smoothed_count / (next_counts.total() + len(next_counts))
        total += math.log(probability)
    return total / (len(address) + 1)


def test_scores_match_brute_force_and_separate_unseen_urls(spark):
    examples = [generate_allowed_url(seed) for seed in range(400)]
    rows = [(f"http://{address}", verdict) for address, verdict in examples]
    schema = "url string, verdict string"
    classifier = UrlClassifier.fit(
        create_literal_df(spark, schema, rows[:300] * 2), max_order=3
    )

    scored = classifier.score(create_literal_df(spark, schema, rows[300:])).collect()

    assert all(
        abs(row.block_probability - (row.verdict == "block")) < 0.1 for row in scored
    )
    allowed, blocked = (
        {address for address, _ in examples[start:300:2]} for start in (0, 1)
    )
    for row in scored[:6]:
        address = row.url.removeprefix("http://")
        ratio = log_likelihood(address, blocked, 3) - log_likelihood(
            address, allowed, 3
        )
        assert row.log_ratio == pytest.approx(ratio, abs=1e-4)


def test_applies_longest_matching_rule_and_scores_edge_case_urls(spark):
    long_path = "/" + "ñ" * 50_000
    cases = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "x://org/fr/?u=http://example.com/de/": ("org", "/fr/", "org/fr/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://İnternet#/a": ("İnternet", "", None),
        f"http://a.test{long_path}": ("a.test", long_path, None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls = create_literal_df(spark, "url string", [(url,) for url in cases] * 2)
    pages = urls.selectExpr(
        "url", "1 AS key", "2 AS verdict", "3 AS log_ratio", "4 AS address"
    )

    rows = filter_urls(pages, jobs.URL_RULES).collect()

    actual = [(row.url, row.host, row.path, row.rule, row.key) for row in rows]
    assert to_multiset(actual) == to_multiset(
        [(url, *parts, 1) for url, parts in cases.items()] * 2
    )
    verdict_by_rule = {str(rule): rule.verdict for rule in jobs.URL_RULES}
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, ("allow", "block")[row.block_probability > 0.5]
        )


def test_tied_rules_block_and_single_class_rules_allow_unmatched_urls(spark):
    pages = create_literal_df(
        spark, "url string", [("http://a.test/",), ("http://b.test/",)]
    )
    verdicts_df = filter_urls(
        pages, [Rule("allow", "a.test"), Rule("block", "a.test")]
    ).orderBy("url")
    assert [row.verdict for row in verdicts_df.collect()] == ["block", "allow"]
    assert filter_urls(pages.limit(0), []).isEmpty()


def test_url_verdicts_plan_has_no_python_udfs(spark, small_dir):
    plan = get_final_plan(jobs.url_verdicts(spark, small_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))

"""Tests for clause-level toxicity scoring and lexicon learning. All abusive text is synthetic."""

import zlib

import pytest

from breachlake.llm import jobs
from breachlake.llm.toxicity import (
    SEED_INSULTS,
    THRESHOLD,
    ClauseScorer,
    drop_toxic,
    learn_insults,
    score_toxicity,
)
from breachlake.operators.frames import create_literal_df
from tests.llm.corpus import create_documents_df, generate_text, generate_words
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score(text: str) -> float:
    return ClauseScorer(SEED_INSULTS)(text.encode())[0]


@pytest.mark.parametrize(
    "text",
    [
        "You are such an idiot.",
        "No, you’re a MORON!",
        "I will really hurt you",
        "Eres un idiota",
        "Not today. You loser",
        'He said "hello". You idiot.',
        "Stupid. Just stupid.",
        "It's not that I don't care, you idiot",
        'The 5" screen is fine. You idiot.',
        'He said "buy it", and the 5" screen broke. You moron\nThe 7" one works',
        "I just said you are an idiot",
        "No I will kill you",
    ],
)
def test_abusive_clauses_reach_threshold(text):
    assert THRESHOLD <= score(text) <= 1


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "I don't think you are stupid",
        "I will never hurt you",
        "She called him an idiot.",
        "I never said you are an idiot",
        "I think she said you are an idiot",
        'A 5" screen\nThe note read "You idiot."',
        'The note read "You idiot. You loser."',
        "It was a stupid mistake",
        "We will kill the process",
        "The shoes hurt you",
        "An idiotic idiom",
    ],
)
def test_negated_reported_and_untargeted_clauses_score_below_threshold(text):
    assert 0 <= score(text) < THRESHOLD


def test_scores_edge_case_rows_and_preserves_columns(spark):
    long_text = f"{generate_text(50_000, 1)}. I will kill you"
    rows = [
        (1, None),
        (2, ""),
        (None, "you idiot"),
        (3, long_text),
        (4, "fine"),
        (4, "fine"),
    ]
    docs = create_documents_df(spark, rows, "score", "toxicity")

    scored = score_toxicity(docs).selectExpr("doc_id", "score", "toxicity.clauses.kind")

    kinds = [[], [], ["insult"], ["threat"], [], []]
    assert to_multiset(scored.collect()) == to_multiset(
        (row[0], "score", k) for row, k in zip(rows, kinds)
    )
    non_toxic_rows = [
        (*row, "score", "toxicity") for row, kind in zip(rows, kinds) if not kind
    ]
    assert to_multiset(drop_toxic(docs).collect()) == to_multiset(non_toxic_rows)
    assert score_toxicity(docs.limit(0)).isEmpty()


def test_learns_insults_from_labels_without_overfitting_to_duplicates(spark):
    def generate_abusive_words(seed: int) -> list[str]:
        return [*generate_words(9, seed), "zorp", *generate_words(9, -seed)]

    rows = [
        (doc_id, " ".join(generate_abusive_words(doc_id))) for doc_id in range(1, 31)
    ]
    rows += [
        (n, " ".join([*generate_abusive_words(1), "bystander", f"v{n % 5}"]))
        for n in range(31, 200)
    ]
    rows += [
        (doc_id, f"{generate_text(200, doc_id)} jerk chicken")
        for doc_id in range(200, 300)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in rows] + [
        (1, 0),
        (None, 1),
        (300, None),
    ]
    docs = create_documents_df(
        spark, [*rows, (2, None), (300, "unjudged")], "word", "toxic"
    )

    insults = learn_insults(docs, create_literal_df(spark, LABELS_SCHEMA, labels))

    assert insults.keys() - SEED_INSULTS.keys() == {"zorp"}
    assert insults["zorp"] > 0.95 and insults["jerk"] < 0.05


def test_returns_seed_insults_without_labels(spark):
    assert (
        learn_insults(
            create_documents_df(spark, []), create_literal_df(spark, LABELS_SCHEMA)
        )
        == SEED_INSULTS
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = jobs.clause_toxicity(spark, folder)
    rows = scored.join(
        jobs.read_corpus_table(spark, folder, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = to_multiset(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    # Recall is limited: about 5% of toxic labels are on garbled text with no abusive words left.
    assert confusion_matrix[1, 1] > 0.92 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )

"""End-to-end pipeline tests on a synthetic corpus with toxic text, duplicates and credentials."""

from collections import Counter

import pytest

import corpus_pipeline
from breachlake.llm import jobs
from breachlake.llm.secret_scan import PLACEHOLDER
from breachlake.operators.frames import create_literal_df
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Fake credential, used only for testing.
PASSWORD = "9f3c1e7ab24d50c861"


def write_corpus_folder(spark, folder, documents, labels) -> str:
    conflicting_columns = [
        f"0 AS {name}" for name in ("toxicity", "copies", "hits", "rate", "length")
    ]
    docs = create_literal_df(spark, DOCUMENTS_SCHEMA, documents).selectExpr(
        "*", *conflicting_columns
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    create_literal_df(spark, LABELS_SCHEMA, labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, scratch, tmp_path):
    languages = {doc_id: "es" if doc_id % 5 == 0 else "en" for doc_id in range(300)}
    clean_texts = {
        doc_id: generate_text(100, doc_id, lang) for doc_id, lang in languages.items()
    }
    toxic_texts = {
        n: f"{generate_text(20, n)} zorp {generate_text(20, -n)}. zorp"
        for n in range(300, 330)
    }
    duplicates = {330: clean_texts[1], 331: f"{clean_texts[2]} end"}
    edge_cases = {
        332: None,
        333: "",
        334: f"{generate_text(5000, 0)} password={PASSWORD}",
        None: "no id",
    }
    texts = clean_texts | toxic_texts | duplicates | edge_cases
    documents = [
        (doc_id, text, languages.get(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id in toxic_texts)) for doc_id in range(0, 320)] + [
        (332, None, None)
    ]
    folder = write_corpus_folder(spark, tmp_path, [*documents, documents[3]], labels)

    docs = jobs.read_corpus_table(spark, folder, "documents")
    stage_outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = scratch.materialize(stage(spark, docs, folder))
        stage_outputs[name] = docs.collect()

    assert {
        row.doc_id for row in stage_outputs["toxicity"]
    } == texts.keys() - toxic_texts.keys()
    assert Counter(row.doc_id for row in stage_outputs["near_duplicates"]) == Counter(
        [*clean_texts, *edge_cases]
    )
    redacted_texts = (
        clean_texts | edge_cases | {334: edge_cases[334].replace(PASSWORD, PLACEHOLDER)}
    )
    assert {row.doc_id: row.text for row in stage_outputs["secrets"]} == redacted_texts
    assert all(
        row.n_chars == len(row.text)
        for row in stage_outputs["secrets"]
        if row.text is not None
    )
    word_counts = Counter(
        row.lang == "es"
        for row in stage_outputs["mixing"]
        for _ in (row.text or "").split()
    )
    target_ratio = jobs.DOMAIN_WEIGHTS["es"] / jobs.DOMAIN_WEIGHTS["en"]
    assert word_counts[True] / word_counts[False] == pytest.approx(
        target_ratio, rel=0.25
    )
    packed_doc_counts = Counter(
        row.doc_id for row in stage_outputs["packing"] if row.start == 0
    )
    assert packed_doc_counts == Counter(row.doc_id for row in stage_outputs["mixing"])


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [], [])
    ).isEmpty()

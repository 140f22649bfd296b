"""Audit tests for violations the shared sample tables cannot contain. All data is synthetic."""

from datetime import date

import pytest

from breachlake import Model
from breachlake.quality import constraints, enforcement, jobs, rules
from breachlake.schema import EXPOSURE, USER
from tests.samples import make_breach, make_exposure, make_user
from tests.support import to_multiset, rows_of


def test_valid_model_has_no_rule_violations(model_of):
    model = model_of(
        brecha_seguridad=[make_breach(1)],
        usuario=[make_user(1)],
        brecha_usuario_tipo_dato=[make_exposure(1, 1)],
    )
    assert rows_of(rules.summarize_rule_violations(model)) == [(0, 0, 0, 0, True)]


def test_audits_detect_duplicate_ids_and_severity_levels(model_of):
    model = model_of(
        usuario=[make_user(1), make_user(1, organization=2, code="otro")],
        severidad_incidente=[
            (1, "Alta", 5),
            (2, "alta", 5),
            (3, "Baja", 5),
            (4, None, None),
        ],
    )
    assert sorted(
        rows_of(constraints.audit_unique_keys(model).filter("filas > 0"))
    ) == [
        ("severidad_incidente", "nivel_severidad_incidente", 1, 3),
        ("usuario", "email_hash_usuario", 1, 2),
        ("usuario", "id_usuario", 1, 2),
        ("usuario", "pseudonimo_usuario", 1, 2),
    ]
    assert rows_of(constraints.audit_checks(model).filter("filas > 0")) == [
        ("severidad_incidente", "ck_severidad_incidente_nivel", 4, 3)
    ]


def test_deduplication_keeps_earliest_exposure_per_key(model_of, scratch):
    earlier_row, later_row = (
        make_exposure(1, 1, notified=date(2020, 1, day)) for day in (1, 2)
    )
    model = model_of(
        brecha_seguridad=[make_breach(1)],
        usuario=[make_user(1)],
        brecha_usuario_tipo_dato=[later_row, earlier_row, earlier_row],
    )
    accepted_df, rejected_df = enforcement.enforce_exposures(model, scratch)
    assert rows_of(accepted_df) == [earlier_row]
    assert sorted(rows_of(rejected_df)) == [
        (*earlier_row, "repetida"),
        (*later_row, "repetida"),
    ]


def test_enforcement_accounts_for_all_rows_and_is_idempotent(
    spark, awkward_dir, scratch
):
    model = Model.from_folder(spark, awkward_dir)
    accepted_df, rejected_df = enforcement.enforce_exposures(model, scratch)
    assert to_multiset(
        accepted_df.union(rejected_df.drop("estado")).collect()
    ) == to_multiset(model.exposures.collect())
    assert not accepted_df.isEmpty()
    _, rerun_rejected_df = enforcement.enforce_exposures(
        model.replacing({EXPOSURE: accepted_df}), scratch
    )
    assert rerun_rejected_df.isEmpty()


def test_enforced_model_passes_all_audits(spark, awkward_dir, tmp_path):
    status_counts_df = jobs.enforce_model_constraints(spark, awkward_dir, str(tmp_path))
    source_counts_df = Model.from_folder(spark, awkward_dir).row_counts()
    assert to_multiset(
        status_counts_df.groupBy("tabla").sum("filas").collect()
    ) == to_multiset(source_counts_df.collect())

    clean_model = Model.from_folder(spark, str(tmp_path))
    for audit in (constraints.audit_unique_keys, constraints.audit_foreign_keys):
        assert audit(clean_model).filter("filas > 0").isEmpty()
    assert constraints.audit_checks(clean_model).filter("filas > 0").isEmpty()
    assert constraints.audit_columns(clean_model).filter("nulos + largos > 0").isEmpty()


def test_user_enforcement_matches_sequential_inserts_in_id_order(
    spark, medium_dir, scratch
):
    result = enforcement.enforce_table(
        Model.from_folder(spark, medium_dir), USER, scratch
    )
    accepted_rows, rejected_rows = map(rows_of, result)
    duplicate_rows = [
        row[:-1] for row in rejected_rows if row[-1].startswith("repetida")
    ]
    seen_keys, inserted_rows = set(), []
    for row in sorted(accepted_rows + duplicate_rows):
        if seen_keys.isdisjoint(enumerate(row[:4])):
            seen_keys.update(enumerate(row[:4]))
            inserted_rows.append(row)
    assert duplicate_rows and sorted(accepted_rows) == inserted_rows
    assert len(accepted_rows) > 5 * len(rejected_rows)


def test_enforcement_deduplicates_identical_rows(model_of, scratch):
    accepted_df, rejected_df = enforcement.enforce_table(
        model_of(usuario=[make_user(1)] * 3), USER, scratch
    )
    assert rows_of(accepted_df) == [make_user(1)]
    assert rows_of(rejected_df) == [(*make_user(1), "repetida:codigo_usuario")] * 2


@pytest.mark.parametrize("sequential_rows", [2, 100])
def test_only_accepted_rows_cause_unique_key_conflicts(
    model_of, scratch, monkeypatch, sequential_rows
):
    monkeypatch.setattr(enforcement, "SEQUENTIAL_ROWS", sequential_rows)
    # Each user shares a pseudonym or an email hash with the next user.
    users = [
        (*make_user(n)[:2], f"p{n // 2}", f"{(n + 1) // 2:032x}", *make_user(n)[4:])
        for n in range(5)
    ]
    accepted_df, rejected_df = enforcement.enforce_table(
        model_of(usuario=users[::-1]), USER, scratch
    )
    assert sorted(rows_of(accepted_df)) == users[::2]
    reason = "repetida:pseudonimo_usuario"
    assert sorted(rows_of(rejected_df)) == [(*row, reason) for row in users[1::2]]

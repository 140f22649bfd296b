"""Tests for model maintenance after the initial load. All data is synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from breachlake import Model, TableStore, sheet
from breachlake.loading import erasure, jobs, loads, revisions, unique_users
from breachlake.operators.frames import create_literal_df
from breachlake.reports import database
from breachlake.reports import jobs as reports
from breachlake.schema import EXPOSURE, TABLES
from tests.samples import (
    ALIAS,
    CRITICAL,
    make_breach,
    make_exposure,
    make_sheet_rows,
    make_sheet_values,
    make_user,
)
from tests.support import JOBS, to_multiset, rows_of

DAY = date(2026, 6, 1)
STORED_TABLES = {
    "brecha_seguridad": [make_breach(1)],
    "usuario": [make_user(1), make_user(2)],
    "brecha_usuario_tipo_dato": [
        make_exposure(1, number, ALIAS) for number in (1, 1, 2)
    ],
}


@pytest.fixture
def folder(folder_of):
    """Create a stored breach plus two batches that make it critical and add a second breach."""
    batches = [make_sheet_values(1, 2), make_sheet_values(1, 3)], [
        make_sheet_values(2, 1),
        make_sheet_values(1, 2),
    ]
    return folder_of(**STORED_TABLES, sabana=make_sheet_rows(*batches))


def test_maintenance_merges_in_place_and_maintains_sort_orders_and_statistics(
    spark, folder, store
):
    summaries_df = jobs.maintain_model_in_place(spark, folder, DAY, store.root, "vivo")

    assert rows_of(summaries_df) == [
        (1, 29, 5, 3, 1, 3, "US-000002", 2),
        (2, 31, 6, 3, 2, 4, "US-000001", 3),
    ]
    store.catch_up()
    assert set(store.snapshot_at(1).parts) <= set(store.snapshot.parts)
    assert all(part.twin for part in store.snapshot.parts_of(EXPOSURE.name))
    model = Model.from_store(store)
    expected_dated_rows = [
        (*row, date(2026, 1, 11)) for row in model.exposures.collect()
    ]
    assert to_multiset(model.dated_exposures.collect()) == to_multiset(
        expected_dated_rows
    )
    assert (
        dict(spark.sql("DESCRIBE EXTENDED vivo.usuario id_usuario").collect())["max"]
        == "3"
    )
    assert jobs.maintain_model_in_place(
        spark, folder, DAY, store.root, "vivo"
    ).isEmpty()


def test_published_database_is_queryable_from_new_sessions_after_merges(
    spark, folder, store
):
    metrics_df = reports.publish_model_database(
        spark, folder, "us-000001", DAY, store.root, "publica"
    )

    before = [3, 1, 10, 2, 0, 0, 2]
    after = [6, 2, 20, 4, 2, 2, 3]
    assert rows_of(metrics_df) == list(zip(database.DATABASE_OBJECTS, before, after))
    store.catch_up()
    loads.merge_sheet(
        store,
        create_literal_df(
            spark, sheet.SCHEMA, make_sheet_rows([make_sheet_values(2, 2)])
        ),
    )
    database.publish_database(store, "publica")
    client_session = spark.newSession()
    assert client_session.table("publica.v_exposicion_detalle").count() == 7
    expected_objects = [*database.DATABASE_OBJECTS, *(table.name for table in TABLES)]
    assert database.list_database_objects(client_session, "publica") == sorted(
        expected_objects
    )


def test_key_conflict_or_invalid_value_rejects_batch_without_reserving_keys(
    spark, folder_of, store
):
    batches = (
        [
            make_sheet_values(1, 3, pseudonimo_usuario="p1"),
            make_sheet_values(1, 4, email_hash_usuario="A" * 32),
            make_sheet_values(1, 5, email_hash_usuario="a" * 32),
        ],
        [
            make_sheet_values(1, 4),
            make_sheet_values(1, 4, pseudonimo_usuario="p1"),
            make_sheet_values(1, 2),
        ],
        [
            make_sheet_values(1, 6, pseudonimo_usuario="p4"),
            make_sheet_values(1, 7, fecha_deteccion="ayer"),
        ],
    )
    folder = folder_of(**STORED_TABLES, sabana=make_sheet_rows(*batches))

    assert sorted(rows_of(jobs.merge_batches_strict(spark, folder, store.root))) == [
        (1, 0, 3, 1, 2, False, 2, 1, 2, 3),
        (2, 0, 1, 0, 0, True, 2, 1, 3, 5),
        (3, 1, 1, 1, 0, False, 2, 1, 3, 5),
    ]
    store.catch_up()
    rejected_df = store.read(
        unique_users.REJECTED_ROWS_TABLE, unique_users.REJECTED_ROWS_SCHEMA
    )
    assert sorted(rows_of(rejected_df.select("id_fila", "motivo", "columna"))) == [
        (10, "en_conflicto", "pseudonimo_usuario"),
        (20, "en_conflicto", "email_hash_usuario"),
        (30, "en_conflicto", "email_hash_usuario"),
        (70, "en_conflicto", "pseudonimo_usuario"),
        (80, "sin_forma", "fecha_deteccion"),
    ]


def test_breach_history_update_is_incremental_and_idempotent(spark, model_of, store):
    model = model_of(brecha_seguridad=[make_breach(1), make_breach(2, cost=None)])
    overrides = {"severidad_incidente": "Crítica", "costo_estimado_total": "250"}
    batches = (
        [make_sheet_values(1, **overrides), make_sheet_values(1), make_sheet_values(9)],
        [make_sheet_values(1, **overrides), make_sheet_values(2, **overrides)],
        [make_sheet_values(1)],
    )
    sheet_df = create_literal_df(spark, sheet.SCHEMA, make_sheet_rows(*batches))

    revisions.update_breach_history(store, model, sheet_df.filter("lote = 1"), "enero")
    for _ in range(2):
        assert sorted(
            rows_of(revisions.update_breach_history(store, model, sheet_df, "enero"))
        ) == [
            (1, 1, "BR-00001", 3, 5, 100, None, 1),
            (1, 2, "BR-00001", 4, 5, 250, 1, 3),
            (1, 3, "BR-00001", 3, 5, 100, 3, None),
            (2, 1, "BR-00002", 3, 5, None, None, 2),
            (2, 2, "BR-00002", 4, 5, 250, 2, None),
        ]
    assert store.snapshot.version == 2
    expected_breaches = [
        make_breach(1),
        make_breach(2, severity=CRITICAL, cost=Decimal(250)),
    ]
    assert sorted(rows_of(Model.from_store(store).breaches)) == expected_breaches


def test_erased_user_is_absent_from_all_parquet_files(spark, model_of, store, tmp_path):
    user_codes = [("US-000001",), ("US-000001",), ("us-000002",), (None,)]
    requests_df = create_literal_df(spark, "codigo_usuario string", user_codes)

    assert rows_of(erasure.erase(model_of(**STORED_TABLES), requests_df, store)) == [
        (1, 1, 2, 1, 1)
    ]

    tables = [
        pq.read_table(file).to_pydict() for file in Path(tmp_path).rglob("*.parquet")
    ]
    assert {value for table in tables for value in table.get("id_usuario", [])} == {2}
    rerun_store = TableStore(spark, str(tmp_path / "again"))
    assert rows_of(
        erasure.erase(Model.from_store(store), requests_df, rerun_store)
    ) == [(1, 0, 0, 1, 1)]
    with pytest.raises(FileExistsError):
        erasure.erase(Model.from_store(store), requests_df, store)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("publish_model_database", 7),
        ("maintain_model_in_place", 0),
        ("merge_batches_strict", 0),
    ],
)
def test_empty_tables_produce_zeros_instead_of_nulls(spark, empty_dir, name, rows):
    result = JOBS[name](spark, empty_dir).collect()
    assert len(result) == rows
    assert all(None not in row and row[2] == 0 for row in result)

"""Tests for loading data into a table store. All inputs, including corrupt ones, are synthetic."""

from pathlib import Path

import pytest

from breachlake import Model, TableStore, sheet, specifications
from breachlake.errors import LoadRefused
from breachlake.loading import jobs, loads, strict
from breachlake.normalization import rebuild
from breachlake.normalization.spellings import canonicalize_spellings
from breachlake.operators.frames import create_literal_df
from breachlake.quality import constraints
from breachlake.schema import TABLES
from breachlake.scratch import get_shared_folder
from tests.samples import (
    make_breach,
    csv_line,
    make_exposure,
    make_sheet_rows,
    make_sheet_values,
    make_user,
    write_data_folder,
)
from tests.support import to_multiset, rows_of, run_sql


@pytest.fixture
def delivery(spark):
    return lambda *batches: create_literal_df(
        spark, sheet.SCHEMA, make_sheet_rows(*batches)
    )


def collect_model_tables(store: TableStore) -> dict:
    model = Model.from_store(TableStore(store.spark, store.root))
    return {table.name: to_multiset(model[table].collect()) for table in TABLES}


def read_quarantine(store: TableStore):
    return TableStore(store.spark, store.root).read(
        loads.QUARANTINE, loads.QUARANTINE_SCHEMA
    )


def write_files(folder: Path, **files: list[str]) -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(folder)


def test_load_matches_sql_specs_and_quarantines_rejected_rows(
    spark, store, awkward_dir
):
    sheet_df = spark.read.parquet(f"{awkward_dir}/sabana.parquet")

    loads.merge_sheet(store, sheet_df)

    tables = collect_model_tables(store)
    for table, job in {
        "tipo_dato_expuesto": "build_data_types",
        "organizacion": "build_organizations",
        "brecha_seguridad": "build_breaches",
        "usuario": "build_users",
        "brecha_usuario_tipo_dato": "build_exposures",
    }.items():
        assert tables[table] == to_multiset(
            run_sql(awkward_dir, specifications.load_sql(job))[1]
        )
    rejects_sql = specifications.load_sql("sheet_rejects")
    _, expected = run_sql(
        awkward_dir, f"FROM sabana JOIN ({rejects_sql}) USING (id_fila, lote)"
    )
    quarantined_df = read_quarantine(store).select(
        *sheet_df.columns, "motivo", "columna"
    )
    assert to_multiset(quarantined_df.collect()) == to_multiset(expected)
    assert (
        constraints.audit_foreign_keys(Model.from_store(store))
        .filter("filas > 0")
        .isEmpty()
    )


def test_valid_sheet_round_trips_through_model(store, delivery):
    valid_rows = [
        make_sheet_values(breach_number, user_number)
        for breach_number in (1, 2)
        for user_number in (1, 2, 3)
    ]
    loads.merge_sheet(store, delivery(valid_rows))
    assert to_multiset(
        rebuild.rebuild_text_sheet(Model.from_store(store)).collect()
    ) == to_multiset(valid_rows)


def test_merge_preserves_existing_rows_continues_ids_and_is_idempotent(
    store, delivery, folder_of
):
    source_dir = folder_of(
        brecha_seguridad=[make_breach(1)],
        usuario=[make_user(7)],
        brecha_usuario_tipo_dato=[make_exposure(1, 7)],
    )
    renamed_user_row = make_sheet_values(1, 7, pseudonimo_usuario="x")
    sheet_df = delivery(
        [make_sheet_values(1, 9), renamed_user_row, make_sheet_values(1, 3)]
    )
    loads.copy_model(store, source_dir)
    initial_tables = collect_model_tables(store)

    loads.merge_sheet(store, sheet_df)

    merged_tables = collect_model_tables(store)
    assert all(
        initial_tables[table] <= merged_tables[table] for table in initial_tables
    )
    assert sorted(row[:3] for row in merged_tables["usuario"]) == [
        (7, "US-000007", "p7"),
        (8, "US-000003", "p3"),
        (9, "US-000009", "p9"),
    ]
    assert rows_of(read_quarantine(store).select("codigo_usuario", "motivo")) == [
        ("US-000007", "ya_guardada")
    ]
    loads.merge_sheet(store, sheet_df)
    assert collect_model_tables(store) == merged_tables


def test_dangling_foreign_key_does_not_match_new_organization_with_same_id(
    store, delivery, folder_of
):
    loads.copy_model(
        store, folder_of(brecha_seguridad=[make_breach(1, organization=3)])
    )
    loads.merge_sheet(
        store, delivery([make_sheet_values(nombre_organizacion="Tercera")])
    )
    assert rows_of(read_quarantine(store).select("motivo", "columna")) == [
        ("otra_organizacion", "codigo_brecha")
    ]


def test_interrupted_merge_is_atomic_per_batch_and_resumes_to_same_result(
    spark, store, delivery, tmp_path
):
    sheet_df = delivery(
        [make_sheet_values(2, 2)], [make_sheet_values(1, 1), make_sheet_values(2, 1)]
    )
    baseline_store = TableStore(spark, str(tmp_path / "unbroken"))
    expected_counts = to_multiset(
        loads.merge_batches(baseline_store, sheet_df, "enero").collect()
    )

    def interrupt_second_batch(label):
        if label == loads.format_batch_label("enero", 2):
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        loads.merge_batches(store, sheet_df, "enero", interrupt_second_batch)
    assert [row[1] for row in collect_model_tables(store)["usuario"]] == ["US-000002"]

    reopened_store = TableStore(spark, store.root)
    assert (
        to_multiset(loads.merge_batches(reopened_store, sheet_df, "enero").collect())
        == expected_counts
    )
    assert collect_model_tables(reopened_store) == collect_model_tables(baseline_store)
    assert (
        to_multiset(loads.merge_batches(reopened_store, sheet_df, "enero").collect())
        == expected_counts
    )
    assert reopened_store.snapshot.version == 2
    assert not reopened_store.has_finished(loads.format_batch_label("febrero", 1))


def test_rejected_batch_leaves_model_unchanged_and_reports_unknown_labels(
    store, delivery
):
    sheet_df = delivery(
        [make_sheet_values(1, 1), make_sheet_values(1, 2, severidad_incidente="Grave")],
        [make_sheet_values(2, 3)],
        [make_sheet_values(3, 4), make_sheet_values(3, 5, costo_estimado_total="caro")],
    )
    attempts_df = loads.load_batches_atomically(store, sheet_df)
    assert rows_of(
        attempts_df.orderBy("lote").select("estado", "usuarios", "detalle")
    ) == [
        ("etiqueta_desconocida", 0, "severidad_incidente: 'Grave'"),
        ("cargado", 1, None),
        ("valor_invalido", 1, None),
    ]
    assert [row[:2] for row in collect_model_tables(store)["usuario"]] == [
        (1, "US-000003")
    ]


def test_strict_reload_overwrites_model_atomically(spark, store, delivery):
    sheet_df = delivery(
        [make_sheet_values(1, 1, nombre_organizacion="Anterior")],
        [
            make_sheet_values(2, 3),
            make_sheet_values(2, 2, fecha_notificacion_usuario="2026-01-10"),
        ],
        [make_sheet_values(email_hash_usuario="A" * 32)],
        [make_sheet_values(1, 1), make_sheet_values(1, 2, pseudonimo_usuario="p1")],
        [make_sheet_values(), make_sheet_values()],
    )
    attempts_df = strict.reload_batches(store, sheet_df, "recarga_de_prueba")

    assert [row[2:] for row in sorted(rows_of(attempts_df))] == [
        (0, 0, 0, True, 1, 1, 1, 1, 0),
        (0, 0, 0, True, 1, 1, 2, 2, 1),
        (1, 0, 0, False, 1, 1, 2, 2, 1),
        (0, 1, 0, False, 1, 1, 2, 2, 1),
        (0, 0, 1, False, 1, 1, 2, 2, 1),
    ]
    users_df = spark.table("recarga_de_prueba.usuario").select(
        "id_usuario", "codigo_usuario"
    )
    assert sorted(rows_of(users_df)) == [(1, "US-000002"), (2, "US-000003")]
    column_stats = dict(
        spark.sql("DESCRIBE EXTENDED recarga_de_prueba.usuario id_usuario").collect()
    )
    assert column_stats["max"] == "2"


def test_file_load_quarantines_bad_input_and_cleans_up_staging(spark, store, tmp_path):
    valid_line = csv_line(make_sheet_values())
    invalid_line = csv_line(make_sheet_values(fecha_deteccion="ayer"))
    folder = write_files(
        tmp_path / "in",
        a=[sheet.HEADER, valid_line, valid_line, "corta", invalid_line],
        b=["otra;cosa", valid_line],
        c=[],
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    scratch_before = set(shared_dir.glob("breachlake/scratch-*"))

    loads.load_files(store, folder)

    assert loads.get_model_row_counts(store) == [1, 1, 1, 1]
    quarantined_df = read_quarantine(store).select(
        "archivo", "num_linea", "motivo", "columna"
    )
    assert sorted(rows_of(quarantined_df)) == [
        ("a.csv", 3, "repetida", None),
        ("a.csv", 4, "mal_formada", None),
        ("a.csv", 5, "sin_forma", "fecha_deteccion"),
        ("b.csv", 2, "encabezado", None),
    ]
    assert sorted(
        rows_of(store.read(loads.REJECTED_FILES, loads.REJECTED_FILES_SCHEMA))
    ) == [
        ("b.csv", sheet.HEADER, "otra;cosa"),
        ("c.csv", sheet.HEADER, None),
    ]
    assert set(shared_dir.glob("breachlake/scratch-*")) == scratch_before


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (
            [sheet.HEADER.upper()],
            "wrong header in b.csv: expected 'nombre_.* found 'NOMBRE_",
        ),
        (
            [sheet.HEADER, csv_line(make_sheet_values(severidad_incidente="Grave"))],
            "labels .*'Grave'",
        ),
        ([sheet.HEADER, "corta"], "b.csv, line 2: mal_formada"),
    ],
)
def test_all_or_nothing_load_aborts_on_invalid_input(store, tmp_path, lines, message):
    folder = write_files(
        tmp_path / "in", a=[sheet.HEADER, csv_line(make_sheet_values())], b=lines
    )
    with pytest.raises(LoadRefused, match=message):
        loads.load_files(store, folder, all_or_nothing=True)
    assert store.snapshot.version == 0


def test_strict_file_reload_uses_unchecked_csv_dialect(store, tmp_path):
    line = csv_line(make_sheet_values()).replace("Acme", r'"La \"Otra\""')
    strict.reload_files(
        store, write_files(tmp_path / "1", a=["cualquiera", line]), "de_archivos"
    )
    reloaded_tables = collect_model_tables(store)
    assert [row[1] for row in reloaded_tables["organizacion"]] == ['La "Otra"']

    duplicates_dir = write_files(tmp_path / "2", a=["", line], b=["", line])
    with pytest.raises(LoadRefused, match="1 exposiciones_repetidas"):
        strict.reload_files(store, duplicates_dir, "de_archivos")
    with pytest.raises(LoadRefused, match="a.csv, line 2: mal_formada"):
        strict.reload_files(
            store, write_files(tmp_path / "3", a=["", "corta"]), "de_archivos"
        )
    assert collect_model_tables(store) == reloaded_tables


@pytest.mark.parametrize("job", [jobs.csv_stage_rows, jobs.csv_stage_unchecked])
def test_every_data_line_is_staged_or_quarantined(spark, store, awkward_dir, job):
    staged_df = job(spark, awkward_dir, store.root).select("archivo", "num_linea")
    processed_df = staged_df.union(
        read_quarantine(store).select("archivo", "num_linea")
    )
    _, lines = run_sql(awkward_dir, specifications.load_sql("data_lines"))
    assert to_multiset(processed_df.collect()) == to_multiset(
        line[:2] for line in lines
    )


def test_canonicalization_prefers_stored_spelling_then_first_valid(
    delivery, model_of, scratch
):
    sheet_df = delivery(
        [
            make_sheet_values(nombre_organizacion="ANIL", fecha_deteccion="ayer"),
            make_sheet_values(nombre_organizacion="Añil", codigo_usuario="us-000001"),
            make_sheet_values(nombre_organizacion="anil", severidad_incidente="ALTA"),
            make_sheet_values(
                nombre_organizacion="Añil ", pais_residencia_usuario="NORLÁNDIA"
            ),
            make_sheet_values(
                nombre_organizacion="ACMÉ", categoria_sensibilidad_dato="crítica"
            ),
        ]
    )
    canonical_df = canonicalize_spellings(
        sheet_df, model_of(usuario=[make_user(1)]), scratch
    )
    assert [list(row[2:]) for row in sorted(rows_of(canonical_df))] == [
        make_sheet_values(nombre_organizacion="ANIL", fecha_deteccion="ayer"),
        *(
            make_sheet_values(nombre_organizacion=name)
            for name in ("Añil", "Añil", "Añil ", "Acme")
        ),
    ]


def test_case_insensitive_merge_matches_existing_exposure(spark, folder_of):
    folder = folder_of(
        brecha_seguridad=[make_breach(1)],
        usuario=[make_user(1)],
        brecha_usuario_tipo_dato=[make_exposure(1, 1)],
        sabana=make_sheet_rows(
            [
                [value.upper() for value in make_sheet_values(1, 1)],
                [value.lower() for value in make_sheet_values(1, 2)],
                make_sheet_values(1, 2),
                [None] * 19,
            ]
        ),
    )
    row_counts_df = jobs.merge_sheet_case_insensitive(spark, folder).filter(
        "agregadas > 0"
    )
    assert sorted(rows_of(row_counts_df)) == [
        ("brecha_usuario_tipo_dato", 1, 1, 2),
        ("usuario", 1, 1, 2),
    ]


def test_case_insensitive_merge_reuses_stored_labels_and_quarantines_raw_text(
    store, delivery, folder_of
):
    severities = [(1, "ALTA", 3), (3, "Crítica", 4)]
    loads.copy_model(store, folder_of(severidad_incidente=severities))
    rows = [
        make_sheet_values(1, 1),
        make_sheet_values(2, 1, severidad_incidente="critica"),
    ]

    loads.merge_sheet(
        store, delivery([*rows, [v.lower() for v in rows[0]]]), any_case=True
    )

    model = Model.from_store(store)
    assert sorted(rows_of(model.severities)) == severities
    assert sorted(row.id_severidad_incidente for row in model.breaches.collect()) == [
        1,
        3,
    ]
    quarantined_df = read_quarantine(store).select("codigo_brecha", "motivo")
    assert rows_of(quarantined_df) == [("br-00001", "repetida")]


def test_all_unknown_labels_in_rejected_batch_are_stored(store, delivery):
    labels = [
        (column, f"{column[0]}{n:02}")
        for column in sheet.LABEL_COLUMNS
        for n in range(50)
    ]
    sheet_df = delivery(
        [make_sheet_values(**{column: label}) for column, label in labels]
    )
    detail = loads.load_batches_atomically(store, sheet_df).first().detalle
    unknown_labels_df = store.read(
        loads.UNKNOWN_LABELS, loads.UNKNOWN_LABELS_SCHEMA
    ).drop("id_fila")
    assert to_multiset(unknown_labels_df.collect()) == to_multiset(
        (1, *label, 1) for label in labels
    )
    assert "severidad_incidente: 's00' and 49 more" in detail


def test_copied_model_is_unaffected_by_source_changes(store, folder_of):
    source_dir = folder_of(usuario=[make_user(1)])
    loads.copy_model(store, source_dir)
    write_data_folder(Path(source_dir), {"usuario": [make_user(2), make_user(3)]})
    assert rows_of(Model.from_store(store).users) == [make_user(1)]


def test_hidden_and_headerless_files_are_rejected_and_reported_by_name(store, tmp_path):
    valid_line = csv_line(make_sheet_values())
    folder = write_files(
        tmp_path / "in", _b=[sheet.HEADER, valid_line], c=[valid_line, valid_line]
    )
    (tmp_path / "in" / "_SUCCESS").touch()
    with pytest.raises(LoadRefused, match="_b.csv cannot be read"):
        loads.load_files(store, folder, all_or_nothing=True)

    loads.load_files(store, folder)

    rejected_files_df = store.read(
        loads.REJECTED_FILES, loads.REJECTED_FILES_SCHEMA
    ).drop("esperado")
    assert sorted(rows_of(rejected_files_df)) == [
        ("_b.csv", None),
        ("c.csv", valid_line),
    ]
    assert rows_of(read_quarantine(store).select("num_linea", "linea")) == [
        (2, f"{valid_line}\r")
    ]

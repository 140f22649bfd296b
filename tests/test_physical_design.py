"""Tests for catalog tables, statistics and storage layouts."""

import pytest

from breachlake import Model, TableStore, acceptance
from breachlake.loading.loads import copy_model
from breachlake.plans import compaction
from breachlake.schema import COUNTRY, EXPOSURE, TABLES
from breachlake.sources.store import ROWS_PER_PAGE
from tests.support import to_multiset


def test_tuning_report_shows_each_layout_reduces_rows_scanned(spark, data_root):
    folder = str(data_root / "sf0.1")
    runs = {
        row[:2]: row
        for row in acceptance.tuning_evidence_report(spark, folder).collect()
    }

    baseline, by_user = (
        runs["historial_de_usuario", layout] for layout in ("base", "por_usuario")
    )
    assert by_user.exposiciones_leidas == ROWS_PER_PAGE
    assert baseline.exposiciones_leidas >= 10 * ROWS_PER_PAGE
    assert baseline.filas_reales == by_user.filas_reales > 0
    baseline, by_breach = (
        runs["brechas_criticas", layout] for layout in ("base", "por_brecha")
    )
    assert baseline.exposiciones_leidas > 2 * by_breach.exposiciones_leidas > 0
    assert len(runs) == 6
    for run in runs.values():
        assert (
            run.filas_estimadas is not None
            and run.segundos > 0
            and run.bytes_en_archivos > 0
        )
        assert run.filas_redistribuidas > 0
        assert f"exposiciones_{run.diseno}" in run.plan


def test_compaction_preserves_rows_and_writes_one_part_per_table(
    spark, store, small_dir
):
    source_model = Model.from_folder(spark, small_dir)
    for _ in range(2):
        store.append(
            {COUNTRY.name: source_model[COUNTRY], EXPOSURE.name: source_model.exposures}
        )
    exposures_before = to_multiset(Model.from_store(store).exposures.collect())

    compaction.compact_store(spark, store.root)

    compacted_store = TableStore(spark, store.root)
    assert [part.table for part in compacted_store.snapshot.parts] == [
        table.name for table in TABLES
    ]
    exposures = Model.from_store(compacted_store).exposures.collect()
    assert to_multiset(exposures) == exposures_before
    assert exposures == sorted(exposures, key=lambda row: row.id_usuario)

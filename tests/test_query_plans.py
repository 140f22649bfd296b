"""Tests for the query plans that jobs rely on when no table is small enough to broadcast."""

from datetime import date

import pytest

from breachlake import Model, specifications
from breachlake.operators import skew
from breachlake.reports import sql_api
from breachlake.schema import EXPOSURE
from breachlake.session import overridden
from tests.support import BROADCAST_LIMIT, JOBS, to_multiset, get_final_plan, run_sql

DAY = date(2026, 10, 2)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with overridden(
        spark, {BROADCAST_LIMIT: "-1", "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


@pytest.fixture
def model(spark, small_dir):
    return Model.from_folder(spark, small_dir)


def find_file_scans(df, table: str) -> list[str]:
    plan_lines = get_final_plan(df).splitlines()
    return [
        line
        for line in plan_lines
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_sql_report_pushes_date_filter_down_to_scan(spark, model):
    sql_api.install_report(model)
    report_df = spark.sql(
        f"SELECT * FROM {sql_api.REPORT_FUNCTION}(:day)", {"day": DAY}
    )
    scans = find_file_scans(report_df, "brecha_seguridad")
    assert scans
    assert all(
        "GreaterThanOrEqual(fecha_deteccion_brecha,2025-10-02)" in scan
        for scan in scans
    )


def test_sql_history_filters_exposures_before_first_shuffle(spark, model):
    sql_api.install_history(model)
    plan_lines = get_final_plan(
        spark.sql(f"FROM {sql_api.HISTORY_FUNCTION}('US-002823')")
    ).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if f"/{EXPOSURE.name}.parquet" in line
    )
    nearest_operator = next(
        line
        for line in plan_lines[scan_index::-1]
        if "Join" in line or "Exchange" in line
    )
    assert "BroadcastHashJoin" in nearest_operator


@pytest.mark.parametrize("name", ["repeat_victims", "user_histories_batch"])
def test_skew_handling_for_hot_user_keys_matches_sql_spec(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    assert skew.detect_hot_keys(
        Model.from_folder(spark, awkward_dir).exposures, "id_usuario"
    )
    _, expected = run_sql(awkward_dir, specifications.load_sql(name))
    assert to_multiset(JOBS[name](spark, awkward_dir).collect()) == to_multiset(
        expected
    )

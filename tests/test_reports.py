"""Tests for report parameters, sort order, exports and the SQL API. All data is synthetic."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest

from breachlake import Model, acceptance, sheet, specifications
from breachlake.loading.workflow import load_and_report
from breachlake.reports import jobs, sql_api, views
from tests.samples import (
    UNKNOWN_ID,
    make_breach,
    csv_line,
    make_exposure,
    make_sheet_values,
    make_user,
)
from tests.support import JOBS, to_multiset, rows_of, run_sql

ORDERED_JOBS = [
    "critical_breaches_report",
    "user_history_report",
    "sql_critical_breaches",
    "sql_user_history_any_case",
    "slowest_detections",
    "rebuilt_sheet_first_rows",
]


@pytest.fixture(scope="module")
def installed(spark, awkward_dir):
    """Return a session in which the SQL API has been installed twice."""
    session = spark.newSession()
    for _ in range(2):
        sql_api.install(Model.from_folder(session, awkward_dir))
    return session


def read_exported_rows(folder: Path) -> list[list[str]]:
    (csv_path,) = folder.glob("edition-*/part-*.csv")
    with csv_path.open(encoding="utf-8-sig", newline="") as csv_file:
        return list(csv.reader(csv_file))


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_row_order_matches_sql_spec(spark, awkward_dir, name):
    _, expected = run_sql(awkward_dir, specifications.load_sql(name))
    assert len(expected) > 3
    assert rows_of(JOBS[name](spark, awkward_dir)) == expected


@pytest.mark.parametrize(
    ("job", "subject"),
    [
        (jobs.critical_breaches_report, acceptance.REPORT_DATE),
        (jobs.user_history_report, acceptance.USER_CODE),
    ],
)
def test_csv_export_preserves_report_rows_and_order(
    spark, awkward_dir, tmp_path, job, subject
):
    report_df = job(spark, awkward_dir, subject, output=str(tmp_path))
    expected_rows = [
        ["" if value is None else str(value) for value in row]
        for row in report_df.collect()
    ]
    assert read_exported_rows(tmp_path) == [report_df.columns, *expected_rows]


def test_preview_skips_many_breaches_without_matching_rows(model_of):
    model = model_of(
        brecha_seguridad=[make_breach(breach_id) for breach_id in range(100)],
        usuario=[make_user(1)],
        brecha_usuario_tipo_dato=[
            make_exposure(0, UNKNOWN_ID),
            *(make_exposure(n, 1) for n in (1, 98, 99)),
        ],
    )
    preview_rows = views.preview_sheet_rows(model, 2).collect()
    assert [row.codigo_brecha for row in preview_rows] == ["BR-00001", "BR-00098"]


def test_report_date_defaults_to_today(spark, folder_of):
    dates = [date.today() + timedelta(offset) for offset in (-400, -5, 5)]
    folder = folder_of(
        brecha_seguridad=[
            make_breach(breach_id, day) for breach_id, day in enumerate(dates)
        ],
        brecha_usuario_tipo_dato=[
            make_exposure(breach_id, 1) for breach_id in range(3)
        ],
    )
    sql_api.install_report(Model.from_folder(spark, folder))
    queries = [
        f"SELECT * FROM {sql_api.REPORT_FUNCTION}({argument})"
        for argument in ("", "NULL")
    ]
    for report_df in [
        jobs.critical_breaches_report(spark, folder),
        *map(spark.sql, queries),
    ]:
        assert [row.codigo_brecha for row in report_df.collect()] == ["BR-00001"]


def test_all_routines_and_views_are_listed(installed):
    assert len(sql_api.list_installed_routines(installed)) == 8
    assert {*views.VIEWS, "usuario", "pais"} <= {
        row.viewName for row in installed.sql("SHOW VIEWS").collect()
    }


def test_sql_indicators_return_defaults_for_unknown_or_null_id(installed):
    functions = (
        sql_api.DAYS_FUNCTION,
        sql_api.USERS_FUNCTION,
        sql_api.CRITICAL_FUNCTION,
    )
    select_list = ", ".join(f"{function}(id)" for function in functions)
    result_df = installed.sql(
        f"SELECT {select_list} FROM VALUES (-1L), (NULL) AS pedidos(id)"
    )
    assert rows_of(result_df) == [(None, 0, False)] * 2


def test_load_and_report_runs_end_to_end_and_is_idempotent(spark, tmp_path):
    lines = [
        sheet.HEADER,
        *(csv_line(make_sheet_values(*pair)) for pair in [(1, 1), (2, 1), (2, 2)]),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lote.csv").write_text("\n".join(lines), encoding="utf-8-sig")
    args = (spark, str(tmp_path / "in"), str(tmp_path / "out"), date(2026, 6, 1))

    report_rows = load_and_report(*args).collect()

    assert [(row[1], row[4]) for row in report_rows] == [
        ("BR-00002", 2),
        ("BR-00001", 1),
    ]
    assert len(read_exported_rows(tmp_path / "out" / "report")) == 3
    assert to_multiset(load_and_report(*args).collect()) == to_multiset(report_rows)
    assert [spark.table(view).count() for view in views.VIEWS] == [3, 2]

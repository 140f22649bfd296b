"""Tests against hand-computed results for a small synthetic dataset."""

from datetime import date

import pytest

from breachlake.analytics import jobs as analytics
from breachlake.quality import jobs as quality
from tests.samples import (
    ALIAS,
    MEDIUM,
    make_breach,
    make_exposure,
    make_sheet_rows,
    make_sheet_values,
    make_user,
)
from tests.support import rows_of


@pytest.fixture
def folder(folder_of):
    """Create a data folder with two Acme breaches detected on January 11. User 2 lives abroad."""
    return folder_of(
        brecha_seguridad=[
            make_breach(1, days=10),
            make_breach(2, severity=MEDIUM, days=5, cost=None),
        ],
        usuario=[
            make_user(1),
            (*make_user(2)[:4], 5, *make_user(2)[5:]),
            make_user(3),
            make_user(4),
        ],
        brecha_usuario_tipo_dato=[
            make_exposure(1, 1, notified=date(2026, 1, 13)),
            make_exposure(1, 1, notified=date(2026, 3, 1)),
            make_exposure(1, 2, ALIAS, notified=date(2026, 1, 22)),
            make_exposure(1, 3, notified=date(2026, 1, 16)),
            make_exposure(1, 3, ALIAS, notified=None),
            make_exposure(2, 1, ALIAS, notified=date(2026, 1, 21)),
        ],
        sabana=make_sheet_rows(
            [
                make_sheet_values(
                    1, 1, costo_estimado_total="99.995", registros_afectados_total="+7"
                ),
                make_sheet_values(1, 2, registros_afectados_total="8"),
                *[make_sheet_values(9, 9)] * 2,
                make_sheet_values(1, 8, codigo_brecha=None),
            ]
        ),
    )


def test_missed_deadlines(spark, folder):
    missed = analytics.missed_notification_deadlines(
        spark, folder, 10, date(2026, 2, 1)
    )
    assert rows_of(missed) == [("BR-00001", date(2026, 1, 21), 1, 1, 1)]
    assert analytics.missed_notification_deadlines(
        spark, folder, 10, date(2026, 1, 21)
    ).isEmpty()


def test_notification_delays_of_2_5_10_and_11_days_with_one_unnotified_case(
    spark, folder
):
    assert rows_of(analytics.notification_delays(spark, folder)) == [
        ("Acme", 5, 1, 5, 11, 11)
    ]


def test_scorecard(spark, folder):
    assert sorted(rows_of(analytics.organization_scorecard(spark, folder))) == [
        ("Acme", 2, 1, 100, 7.5, 4, 3),
        ("Bolt", 0, 0, None, None, 0, 0),
    ]


def test_cross_border_exposure(spark, folder):
    assert sorted(rows_of(analytics.cross_border_exposure(spark, folder))) == [
        ("Norlandia", "Norlandia", 2, 2, 2),
        ("Norlandia", "Surlandia", 1, 1, 0),
    ]


def test_drift_compares_parsed_values_of_first_row_per_key(spark, folder):
    assert sorted(rows_of(quality.sheet_model_drift(spark, folder))) == [
        ("brecha_seguridad", "BR-00001", "registros_afectados_total", "5", "7"),
        ("usuario", "US-000002", "pais_residencia_usuario", "Surlandia", "Norlandia"),
    ]


def test_lookup_losses(spark, folder):
    losses = {row[0]: row[1:] for row in rows_of(quality.lookup_losses(spark, folder))}
    assert losses.pop("codigo_brecha") == (1, 2, 2, 1)
    assert losses.pop("codigo_usuario") == (0, 2, 3, 2)
    assert list(losses.values()) == [(0, 5, 0, 0)] * 8

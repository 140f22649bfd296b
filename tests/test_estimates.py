"""Tests that check sketches against exact counts and ML models against held-out breaches."""

import math
import random
from datetime import date

import numpy as np
import pytest

from breachlake import Model, acceptance
from breachlake.analytics import jobs, outliers, predictions, sketches
from breachlake.analytics.regression import fit_formula
from breachlake.functions.expressions import column_map
from breachlake.schema import BREACH, EXPOSURE
from tests.samples import CRITICAL, make_breach
from tests.support import to_multiset, rows_of, run_sql

CUTOFF = acceptance.TRAINING_CUTOFF
ML_JOBS = [
    acceptance.predict_breach_cost,
    acceptance.predict_breach_severity,
    jobs.organization_risk_segments,
    jobs.unusual_breaches,
]


def assert_close(estimates: dict, exact_counts: dict):
    assert estimates.keys() == exact_counts.keys()
    for key, exact in exact_counts.items():
        assert abs(estimates[key] - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_user_estimates_are_close_and_row_counts_exact(spark, data_root):
    folder = str(data_root / "sf0.1")
    _, expected = run_sql(
        folder,
        """SELECT codigo_brecha, count(id_usuario), count(DISTINCT id_usuario)
           FROM brecha_seguridad LEFT JOIN brecha_usuario_tipo_dato USING (id_brecha_seguridad)
           GROUP BY ALL""",
    )
    estimates = rows_of(jobs.approx_affected_users(spark, folder))
    assert_close(
        {row[:2]: row[2] for row in estimates}, {row[:2]: row[2] for row in expected}
    )


def test_estimates_ignore_duplicates_and_row_order(spark, model_of):
    model = model_of(brecha_seguridad=[make_breach(1)])
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "1L AS id_brecha_seguridad", "id AS id_usuario"
    )
    baseline, with_duplicates = (
        rows_of(
            sketches.estimate_affected_users(model.replacing({EXPOSURE: exposures}))
        )
        for exposures in (df, df.union(df).repartition(5))
    )
    assert baseline[0][2] == with_duplicates[0][2] == pytest.approx(60_000, rel=0.03)


def test_rolling_year_counts_distinct_users(spark, medium_dir):
    _, expected = run_sql(
        medium_dir,
        """WITH hits AS (
               SELECT DISTINCT nombre_sector_economico AS sector, id_usuario,
                      date_trunc('month', fecha_deteccion_brecha)::DATE AS mes
               FROM brecha_seguridad NATURAL JOIN organizacion NATURAL JOIN sector_economico
               JOIN brecha_usuario_tipo_dato USING (id_brecha_seguridad))
           SELECT sector, fin, count(DISTINCT id_usuario) FILTER (mes = fin),
                  count(DISTINCT id_usuario)
           FROM (SELECT DISTINCT sector, mes AS fin FROM hits) JOIN hits USING (sector)
           WHERE date_diff('month', mes, fin) BETWEEN 0 AND 11 GROUP BY ALL""",
    )
    estimates = rows_of(jobs.approx_rolling_year_users(spark, medium_dir))
    for column in (2, 3):
        assert_close(
            *({row[:2]: row[column] for row in rows} for rows in (estimates, expected))
        )


def test_heavy_hitter_threshold_is_inclusive(spark):
    df = spark.range(50_000).selectExpr("if(id < 500, -1, if(id < 999, -2, id)) AS k")
    assert rows_of(sketches.find_heavy_hitters(df, ["k"], 0.01)) == [("k", -1, 500)]


def test_cost_predictions_beat_training_mean_baseline(spark, medium_dir):
    _, [(mean,)] = run_sql(
        medium_dir,
        f"""SELECT avg(ln(costo_estimado_total_brecha)) FROM brecha_seguridad
            WHERE costo_estimado_total_brecha > 0 AND fecha_deteccion_brecha < '{CUTOFF}'""",
    )
    rows = acceptance.predict_breach_cost(spark, medium_dir).collect()
    log_costs = np.log(
        [(float(cost), predicted) for _, cost, predicted in rows if cost and cost > 0]
    )
    assert (
        np.abs(log_costs[:, 0] - log_costs[:, 1]).mean()
        <= 0.65 * np.abs(log_costs[:, 0] - mean).mean()
    )


def test_severity_predictions_beat_majority_class_baseline(spark, medium_dir):
    _, [(majority_class,)] = run_sql(
        medium_dir,
        f"""SELECT mode(nivel_severidad_incidente) FROM brecha_seguridad
            NATURAL JOIN severidad_incidente WHERE fecha_deteccion_brecha < '{CUTOFF}'""",
    )
    rows = acceptance.predict_breach_severity(spark, medium_dir).dropna().collect()
    actual, predicted = np.array([row[1:] for row in rows]).T
    assert (actual == predicted).mean() >= (actual == majority_class).mean() + 0.10


@pytest.mark.parametrize(
    ("predict", "label"),
    [
        (predictions.cost_estimates, "costo_estimado_total_brecha"),
        (predictions.severity_proposals, "id_severidad_incidente"),
    ],
)
def test_predicts_every_held_out_breach_without_label_leakage(
    spark, awkward_dir, predict, label
):
    model = Model.from_folder(spark, awkward_dir)
    is_held_out = f"fecha_deteccion_brecha >= '{CUTOFF}'"
    relabeled = model.breaches.withColumns(
        column_map(**{label: f"if({is_held_out}, 2, {label})"})
    )

    original_predictions, relabeled_predictions = (
        {row[0]: row[2] for row in predict(variant, CUTOFF).collect()}
        for variant in (model, model.replacing({BREACH: relabeled.repartition(3)}))
    )

    assert original_predictions == relabeled_predictions
    assert len(original_predictions) == model.breaches.filter(is_held_out).count()
    assert all(0 < value < math.inf for value in original_predictions.values())


def test_predictions_with_zero_or_one_training_breach(model_of):
    held_out = make_breach(1, cost=None)
    training = make_breach(2, date(2020, 1, 1), CRITICAL, cost=50)
    for breaches, cost, level in [
        ([held_out], None, None),
        ([held_out, training], 50, 4),
    ]:
        model = model_of(brecha_seguridad=breaches)
        assert predictions.cost_estimates(model, CUTOFF).first()[2] == pytest.approx(
            cost
        )
        assert predictions.severity_proposals(model, CUTOFF).first()[2] == level


def test_segments_are_compact_ordered_and_deterministic(spark, medium_dir):
    _, expected_metrics = run_sql(
        medium_dir,
        """SELECT nombre_organizacion, count(*),
                  (SELECT count(DISTINCT id_usuario) FROM brecha_seguridad AS b
                   JOIN brecha_usuario_tipo_dato USING (id_brecha_seguridad)
                   WHERE b.id_organizacion = o.id_organizacion),
                  avg(greatest(fecha_deteccion_brecha - fecha_ocurrencia_brecha, 0))
           FROM organizacion AS o NATURAL JOIN brecha_seguridad
           GROUP BY nombre_organizacion, o.id_organizacion""",
    )
    rows = rows_of(jobs.organization_risk_segments(spark, medium_dir))
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected_metrics)
    assert to_multiset(
        jobs.organization_risk_segments(spark, medium_dir).collect()
    ) == to_multiset(rows)

    features = np.log1p([row[1:4] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = [
        features[[row[4] == segment_id for row in rows]] for segment_id in range(4)
    ]
    inertia = sum(((segment - segment.mean(axis=0)) ** 2).sum() for segment in segments)
    assert inertia <= 0.55 * (features**2).sum()
    assert np.all(np.diff([segment.mean() for segment in segments]) > 0)


def test_organizations_with_identical_features_share_a_segment(spark, folder_of):
    folder = folder_of(
        brecha_seguridad=[make_breach(1), make_breach(2, organization=2)]
    )
    segments = jobs.organization_risk_segments(spark, folder)
    assert [row.segmento for row in segments.collect()] == [0, 0]


def test_flags_cost_outlier_relative_to_record_count(model_of):
    # Synthetic breaches costing about 10 per record, plus a small breach with a large breach's cost.
    rng = random.Random(6)
    sizes = [int(10 ** rng.uniform(2, 6)) for _ in range(300)]
    breaches = [
        make_breach(breach_id, records=size, cost=int(size * rng.uniform(8, 12)))
        for breach_id, size in enumerate(sizes)
    ]
    breaches += [
        make_breach(900, records=1000, cost=900_000),
        make_breach(901, records=900_000, cost=None),
    ]

    outliers_df = outliers.detect_outlier_breaches(
        model_of(brecha_seguridad=breaches), significance=0.001
    )

    assert rows_of(outliers_df.select("codigo_brecha", "medida", "sentido")) in (
        [("BR-00900", "costo", "alto")],
        [("BR-00900", "registros", "bajo")],
    )


@pytest.mark.parametrize(
    "job", [*ML_JOBS, jobs.approx_affected_users, jobs.approx_rolling_year_users]
)
def test_estimates_handle_empty_and_edge_case_tables(
    spark, empty_dir, awkward_dir, job
):
    empty_df = job(spark, empty_dir)
    edge_case_df = job(spark, awkward_dir)
    assert empty_df.collect() == []
    assert edge_case_df.dtypes == empty_df.dtypes
    assert all(row[0] is not None for row in edge_case_df.collect())


def test_each_catalog_id_has_a_coefficient_and_unknown_ids_share_one(spark):
    df = spark.range(2300).selectExpr(
        "id % 230 AS kind", "least(id % 230, 220) % 7 AS target"
    )
    formula = fit_formula(df, "target", [], {"kind": spark.range(220).toDF("kind")})
    assert df.selectExpr(f"max(abs(target - {formula}))").first()[0] < 0.1

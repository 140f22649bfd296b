"""Multivariate outlier detection for breaches, relative to their peer groups."""

from itertools import combinations_with_replacement, product
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from breachlake.analytics.regression import log_scale
from breachlake.functions.expressions import (
    DAYS_TO_DETECTION,
    column_map,
    aliased_columns,
)
from breachlake.model import Model
from breachlake.operators.frames import create_literal_df
from breachlake.operators.joins import prepare_lookup
from breachlake.scratch import materialize

MEASURES = [
    "costo",
    "registros",
    "usuarios_afectados",
    "dias_hasta_deteccion",
    "dias_hasta_aviso",
]

_PEER_COLUMNS = ["id_sector_economico", "id_vector_ataque"]

# Pseudo-count of average breaches that shrinks each peer group's mean toward the global mean.
_PRIOR_BREACHES = 5


def detect_outlier_breaches(model: Model, significance: float) -> DataFrame:
    """Return outlier breaches, with a false positive rate of about ``significance``.

    Each measure is log-transformed and adjusted for sector and attack vector effects. ``rareza``
    is the Mahalanobis distance of the residuals, so a high cost with few records can be flagged
    even if neither is extreme alone. ``medida`` is the most anomalous measure given the others,
    and ``sentido`` indicates whether it is too high or too low. Null measures are ignored.
    """
    residuals_df = materialize(
        _with_residuals(materialize(_compute_breach_measures(model)))
    )
    # Extreme outliers inflate the covariance and mask milder ones, so refit on the inliers.
    inliers = _with_mahalanobis_distance(
        residuals_df, residuals_df, significance
    ).filter("distance <= too_far")
    return (
        _with_mahalanobis_distance(residuals_df, inliers, significance)
        .filter("distance > too_far")
        .selectExpr(
            "codigo_brecha",
            "nombre_organizacion",
            "nivel_severidad_incidente",
            *MEASURES,
            "round(sqrt(distance), 3) AS rareza",
            "worst.medida",
            "worst.sentido",
        )
        .orderBy(["rareza", "codigo_brecha"], ascending=[False, True])
    )


def _with_mahalanobis_distance(
    df: DataFrame, reference_df: DataFrame, significance: float
) -> DataFrame:
    """Add the squared ``distance`` and the most anomalous measure, fitted on ``reference_df``."""
    dim = len(MEASURES)
    residuals = [f"coalesce(r_{measure}, 0)" for measure in MEASURES]
    # Inverse covariance times residuals: each measure's weighted deviation given the others.
    weighted_residuals = [
        " + ".join(
            f"inverse[{i * dim + j}] * {residual}"
            for j, residual in enumerate(residuals)
        )
        for i in range(dim)
    ]
    measure_scores = ", ".join(
        f"struct(try_divide(abs(pulls[{i}]), sqrt(inverse[{i * dim + i}])) AS misfit,"
        f" '{measure}' AS medida, if(pulls[{i}] > 0, 'alto', 'bajo') AS sentido)"
        for i, measure in enumerate(MEASURES)
    )
    distance = " + ".join(
        f"pulls[{i}] * {residual}" for i, residual in enumerate(residuals)
    )
    not_null_flags = ", ".join(f"r_{measure} IS NOT NULL" for measure in MEASURES)
    return (
        df.selectExpr("*", f"array({not_null_flags}) AS present")
        .join(
            _fit_distance_params(reference_df, significance).hint("broadcast"),
            "present",
        )
        .selectExpr("*", f"array({', '.join(weighted_residuals)}) AS pulls")
        .selectExpr(
            "*", f"{distance} AS distance", f"greatest({measure_scores}) AS worst"
        )
    )


def _compute_breach_measures(model: Model) -> DataFrame:
    exposure_stats = model.exposures.groupBy("id_brecha_seguridad").agg(
        *aliased_columns(
            usuarios_afectados="count(DISTINCT id_usuario)",
            first_notice="min(fecha_notificacion_usuario)",
        )
    )
    return (
        model.breaches.join(exposure_stats, "id_brecha_seguridad", "left")
        .join(model.organizations, "id_organizacion", "left")
        .join(model.severities, "id_severidad_incidente", "left")
        .selectExpr(
            "codigo_brecha",
            "nombre_organizacion",
            "nivel_severidad_incidente",
            *_PEER_COLUMNS,
            "costo_estimado_total_brecha AS costo",
            "registros_afectados_total_brecha AS registros",
            "usuarios_afectados",
            f"{DAYS_TO_DETECTION} AS dias_hasta_deteccion",
            "datediff(first_notice, fecha_deteccion_brecha) AS dias_hasta_aviso",
        )
    )


def _with_residuals(breaches: DataFrame) -> DataFrame:
    """Add ``r_<measure>``: the log-scaled measure minus the global mean and peer group effects."""
    means = breaches.agg(
        *aliased_columns(**{m: f"avg({log_scale(m)})" for m in MEASURES})
    ).first()
    residuals_df = centered_df = breaches.withColumns(
        column_map(
            **{f"r_{m}": f"{log_scale(m)} - {means[m] or 0:.9f}D" for m in MEASURES}
        )
    )
    effect_aggs = {
        f"e_{m}": f"sum(r_{m}) / (count(r_{m}) + {_PRIOR_BREACHES})" for m in MEASURES
    }
    for peer_col in _PEER_COLUMNS:
        effects = prepare_lookup(
            centered_df.groupBy(peer_col).agg(*aliased_columns(**effect_aggs))
        )
        residuals_df = (
            residuals_df.join(effects, peer_col, "left")
            .withColumns(
                column_map(
                    **{f"r_{m}": f"r_{m} - coalesce(e_{m}, 0)" for m in MEASURES}
                )
            )
            .drop(*effect_aggs)
        )
    return residuals_df


def _fit_distance_params(df: DataFrame, significance: float) -> DataFrame:
    """Return the inverse covariance and outlier threshold for each set of non-null measures."""
    covariance = _regularized_covariance(df)
    distance_params = []
    for mask in product((False, True), repeat=len(MEASURES)):
        if any(mask):
            block = np.ix_(mask, mask)
            inverse = np.zeros_like(covariance)
            inverse[block] = np.linalg.inv(covariance[block])
            threshold = _chi_squared_critical_value(sum(mask), significance)
            distance_params.append((mask, inverse.round(6).ravel().tolist(), threshold))
    schema = "present array<boolean>, inverse array<double>, too_far double"
    return create_literal_df(df.sparkSession, schema, distance_params)


def _regularized_covariance(df: DataFrame) -> np.ndarray:
    index_pairs = list(combinations_with_replacement(range(len(MEASURES)), 2))
    moments = df.selectExpr(
        *(f"avg(r_{MEASURES[i]} * r_{MEASURES[j]})" for i, j in index_pairs)
    )
    covariance = np.zeros((len(MEASURES), len(MEASURES)))
    for (i, j), value in zip(index_pairs, moments.first()):
        covariance[i, j] = covariance[j, i] = value or 0.0
    # Nulls and constant measures can make the matrix singular, so clip the eigenvalues from below.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return (eigenvectors * np.maximum(eigenvalues, 1e-3)) @ eigenvectors.T


def _chi_squared_critical_value(dof: int, significance: float) -> float:
    """Approximate the upper chi-squared quantile with the Wilson-Hilferty formula."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(1 - significance) * variance**0.5) ** 3
    )

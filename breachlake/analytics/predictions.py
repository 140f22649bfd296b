"""Cost and severity predictions, trained only on breaches detected before a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame

from breachlake.analytics.regression import fit_formula, log_scale
from breachlake.functions.expressions import (
    DAYS_TO_DETECTION,
    IS_CRITICAL_DATA,
    aliased_columns,
    sql_date,
)
from breachlake.model import Model
from breachlake.schema import SECTOR, SEVERITY, VECTOR
from breachlake.scratch import materialize

_COST = "costo_estimado_total_brecha"
_LEVEL = "nivel_severidad_incidente"
_NUMERIC_FEATURES = [
    log_scale("registros_afectados_total_brecha"),
    log_scale("tamano_empleado_organizacion"),
    log_scale(DAYS_TO_DETECTION),
]

# The smallest and largest positive value of the cost column.
_COST_RANGE = (1e-2, 1e13)


def cost_estimates(model: Model, cutoff: date) -> DataFrame:
    """Return the recorded and predicted cost of each breach detected on or after ``cutoff``.

    Records, size, sector and severity have multiplicative effects, so the target is log cost.
    """
    train_df, test_df = _train_test_split(_build_breach_features(model), cutoff)
    formula = fit_formula(
        train_df.where(f"{_COST} > 0"),
        f"ln({_COST})",
        _NUMERIC_FEATURES,
        {
            _LEVEL: model[SEVERITY],
            "id_sector_economico": model[SECTOR],
            "id_vector_ataque": model[VECTOR],
        },
    )
    low, high = _COST_RANGE
    cost_sql = (
        f"least(greatest(exp({formula}), {low}D), {high}D)"
        if formula
        else "double(NULL)"
    )
    return test_df.selectExpr("codigo_brecha", _COST, f"{cost_sql} AS costo_predicho")


def severity_proposals(model: Model, cutoff: date) -> DataFrame:
    """Return the recorded and predicted severity of each breach detected on or after ``cutoff``.

    Severity is ordinal, so a single regression score is binned to match the training label
    distribution. Cost is excluded to avoid target leakage: it is usually derived from severity.
    """
    sensitivity_features = (
        model.with_sensitivity(model.exposures)
        .groupBy("id_brecha_seguridad")
        .agg(
            *aliased_columns(
                top_sensitivity="max(nivel_categoria_sensibilidad)",
                has_critical_data=f"max(int({IS_CRITICAL_DATA}))",
            )
        )
    )
    breaches = materialize(
        _build_breach_features(model).join(
            sensitivity_features, "id_brecha_seguridad", "left"
        )
    )
    train_df, test_df = _train_test_split(breaches, cutoff)
    labeled_df = train_df.where(f"{_LEVEL} IS NOT NULL")
    numeric_features = [*_NUMERIC_FEATURES, "top_sensitivity", "has_critical_data"]
    formula = fit_formula(
        labeled_df, _LEVEL, numeric_features, {"id_vector_ataque": model[VECTOR]}
    )
    if formula is None:
        return test_df.selectExpr(
            "codigo_brecha", _LEVEL, "int(NULL) AS nivel_predicho"
        )

    score_sql = f"round({formula}, 2) AS score"
    level_sql = _score_to_level_sql(labeled_df.selectExpr(_LEVEL, score_sql))
    return test_df.selectExpr("*", score_sql).selectExpr(
        "codigo_brecha", _LEVEL, f"{level_sql} AS nivel_predicho"
    )


def _score_to_level_sql(scored_df: DataFrame) -> str:
    """Build SQL that bins ``score`` into levels, approximately matching the label distribution.

    Scores have two decimals and lie near the levels, so the histogram collected to the driver is
    only a few thousand rows.
    """
    histogram = scored_df.groupBy(_LEVEL, "score").count().toPandas()
    level_cumsum = histogram.groupby(_LEVEL)["count"].sum().cumsum()
    score_cumsum = histogram.groupby("score")["count"].sum().cumsum()
    upper_bounds = score_cumsum.index[score_cumsum.searchsorted(level_cumsum)]
    cases = (
        f"WHEN score <= {bound}D THEN {level}"
        for level, bound in zip(level_cumsum.index, upper_bounds)
    )
    return f"CASE {' '.join(cases)} ELSE {level_cumsum.index[-1]} END"


def _build_breach_features(model: Model) -> DataFrame:
    return model.breaches.join(
        model.organizations.drop("nombre_organizacion"), "id_organizacion", "left"
    ).join(model.severities, "id_severidad_incidente", "left")


def _train_test_split(breaches: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = f"fecha_deteccion_brecha < {sql_date(cutoff)}"
    return breaches.where(is_before_cutoff), breaches.where(f"NOT {is_before_cutoff}")

"""Bounded-size sketches for approximate distinct counts and heavy hitters."""

from pyspark.sql import DataFrame

from breachlake.functions.expressions import month_number, aliased_columns
from breachlake.model import Model
from breachlake.operators.frames import create_literal_df
from breachlake.operators.joins import prepare_lookup

# HyperLogLog with 2**14 registers: standard error below 1%, and compact in sparse mode.
_USER_SKETCH = "hll_sketch_agg(id_usuario, 14)"

MONTHLY_SKETCHES = "usuarios_por_sector_y_mes"
MONTHLY_SKETCHES_SCHEMA = "nombre_sector_economico string, mes date, resumen binary"


def estimate_affected_users(model: Model) -> DataFrame:
    """Return the exact exposure count and approximate distinct user count per stored breach.

    Each task shuffles one sketch per breach, whereas an exact count would shuffle every user id.
    """
    exposure_stats = model.exposures.groupBy("id_brecha_seguridad").agg(
        *aliased_columns(
            filas="count(*)", usuarios_estimados=_hll_estimate_sql(_USER_SKETCH)
        )
    )
    return (
        model.breaches.join(exposure_stats, "id_brecha_seguridad", "left")
        .select("codigo_brecha", "filas", "usuarios_estimados")
        .fillna(0)
    )


def build_monthly_sketches(model: Model) -> DataFrame:
    """Build one mergeable sketch of affected users per sector and detection month."""
    breaches = (
        model.breaches.join(model.organizations, "id_organizacion")
        .selectExpr("*", "trunc(fecha_deteccion_brecha, 'month') AS mes")
        .select("id_brecha_seguridad", "id_sector_economico", "mes")
    )
    return (
        model.exposures.join(prepare_lookup(breaches), "id_brecha_seguridad")
        .groupBy("mes", "id_sector_economico")
        .agg(*aliased_columns(resumen=_USER_SKETCH))
        .join(model.sectors, "id_sector_economico")
        .select("nombre_sector_economico", "mes", "resumen")
    )


def estimate_trailing_year_users(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing-year distinct users from ``build_monthly_sketches`` output."""
    trailing_union = (
        "hll_union_agg(resumen) OVER (PARTITION BY nombre_sector_economico"
        f" ORDER BY {month_number('mes')} RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"
    )
    return sketches.selectExpr("*", f"{trailing_union} AS trailing_year").selectExpr(
        "nombre_sector_economico",
        "mes",
        f"{_hll_estimate_sql('resumen')} AS usuarios_mes",
        f"{_hll_estimate_sql('trailing_year')} AS usuarios_12_meses",
    )


def find_heavy_hitters(
    df: DataFrame, columns: list[str], min_support: float
) -> DataFrame:
    """Return each column's ids with a relative frequency of at least ``min_support``, with counts.

    A frequent-items pass finds a bounded candidate set with no false negatives. A second pass
    counts only those candidates, so the billions of other ids are never shuffled.
    """
    # With k counters, every id above 1/k of the rows is retained; lower the support for a margin.
    frequent_items = df.freqItems(columns, support=0.8 * min_support).first()
    candidate_rows = [
        (c, value) for c, values in zip(columns, frequent_items) for value in values
    ]
    candidates = create_literal_df(
        df.sparkSession, "columna string, valor bigint", candidate_rows
    )
    return (
        df.unpivot([], columns, "columna", "valor")
        .join(candidates.hint("broadcast"), ["columna", "valor"])
        .groupBy("columna", "valor")
        .agg(*aliased_columns(filas_estimadas="count(*)"))
        .filter(f"filas_estimadas >= {df.count()} * {min_support!r}BD")
    )


def _hll_estimate_sql(sketch: str) -> str:
    # The self-union forces a register-only estimate, which is independent of row order.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

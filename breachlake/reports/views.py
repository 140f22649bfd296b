"""Denormalized views of the model. Rows with an unmatched foreign key are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit

from breachlake.functions.expressions import DAYS_TO_DETECTION
from breachlake.model import Model
from breachlake.operators.joins import filter_by_keys, prefilter_by_hash
from breachlake.schema import BREACH, EXPOSURE, ORGANIZATION, USER
from breachlake.scratch import checkpoint_rows

# View names exposed to SQL clients.
EXPOSURE_VIEW = "v_exposicion_detalle"
BREACH_VIEW = "v_brecha_detalle"

EXPOSURE_DETAIL_COLUMNS = (
    "codigo_usuario",
    "pseudonimo_usuario",
    "codigo_brecha",
    "nombre_organizacion",
    "nombre_tipo_dato_expuesto",
    "nombre_categoria_sensibilidad",
    "nivel_categoria_sensibilidad",
    "fecha_deteccion_brecha",
    "fecha_notificacion_usuario",
)
BREACH_DETAIL_COLUMNS = (
    "id_brecha_seguridad",
    "codigo_brecha",
    "nombre_organizacion",
    "nombre_sector_economico",
    "pais_organizacion",
    "nombre_vector_ataque",
    "nombre_severidad_incidente",
    "nivel_severidad_incidente",
    "fecha_ocurrencia_brecha",
    "fecha_deteccion_brecha",
    f"{DAYS_TO_DETECTION} AS dias_hasta_deteccion",
    "registros_afectados_total_brecha",
    "costo_estimado_total_brecha",
)

# Multiplier applied to the breach limit when a preview returns too few rows.
_LIMIT_GROWTH_FACTOR = 32


def enrich_exposures(model: Model, exposures_df: DataFrame) -> DataFrame:
    """Join breach, data type, category and the exposure's own organization to ``exposures_df``."""
    breaches_df = model.breaches.drop("id_organizacion")
    return model.with_sensitivity(
        exposures_df.join(breaches_df, "id_brecha_seguridad").join(
            model.organizations, "id_organizacion"
        )
    )


def exposure_detail(model: Model) -> DataFrame:
    """Return every exposure with its user, breach, organization, data type and category."""
    user_exposures_df = model.exposures.join(
        model.users.drop("id_organizacion"), "id_usuario"
    )
    return enrich_exposures(model, user_exposures_df).select(*EXPOSURE_DETAIL_COLUMNS)


def enrich_breaches(model: Model) -> DataFrame:
    """Join organization, sector, country, vector and severity to the breaches."""
    countries_df = model.countries.toDF("id_pais_organizacion", "pais_organizacion")
    return (
        model.breaches.join(model.organizations, "id_organizacion")
        .join(model.sectors, "id_sector_economico")
        .join(countries_df, "id_pais_organizacion")
        .join(model.vectors, "id_vector_ataque")
        .join(model.severities, "id_severidad_incidente")
    )


def breach_detail(model: Model) -> DataFrame:
    """Return breaches with organization, sector, country, vector, severity and days to detection."""
    return enrich_breaches(model).selectExpr(*BREACH_DETAIL_COLUMNS)


VIEWS = {EXPOSURE_VIEW: exposure_detail, BREACH_VIEW: breach_detail}


def register_view(model: Model, name: str) -> DataFrame:
    """Register one of ``VIEWS`` as a temporary view and return it without materializing it."""
    VIEWS[name](model).createOrReplaceTempView(name)
    return model.spark.table(name)


def get_longest_undetected_breaches(model: Model, count: int) -> DataFrame:
    """Return the top ``count`` breaches by days to detection, breaking ties by ascending code."""
    ranked_df = breach_detail(model).orderBy(
        desc("dias_hasta_deteccion"), "codigo_brecha"
    )
    return ranked_df.limit(count)


def preview_sheet_rows(model: Model, count: int) -> DataFrame:
    """Rebuild the main columns of the sheet's first ``count`` rows, ordered by breach and user.

    Only the breaches with the lowest codes are joined. The breach limit grows until there are
    enough rows or all breaches are included.
    """
    codes_df = model.breaches.select("codigo_brecha")
    breach_limit = max(count, 1)
    while True:
        lowest_codes_df = codes_df.orderBy("codigo_brecha").limit(breach_limit)
        max_code, num_codes = lowest_codes_df.selectExpr(
            "max(codigo_brecha)", "count(*)"
        ).first()
        breaches_df = model.breaches.filter(
            coalesce(col("codigo_brecha") <= max_code, lit(True))
        )
        exposures_df = filter_by_keys(model.dated_exposures, breaches_df, BREACH.id)
        parent_dfs = {
            t: prefilter_by_hash(model[t], exposures_df, [t.id])
            for t in (USER, ORGANIZATION)
        }
        pruned_model = model.replacing(
            {BREACH: breaches_df, EXPOSURE: exposures_df, **parent_dfs}
        )
        preview_df = checkpoint_rows(_get_first_rows(pruned_model, count))
        if num_codes < breach_limit or preview_df.count() == count:
            return preview_df
        breach_limit *= _LIMIT_GROWTH_FACTOR


def _get_first_rows(model: Model, count: int) -> DataFrame:
    return (
        exposure_detail(model)
        .select(
            "nombre_organizacion",
            "codigo_brecha",
            "fecha_deteccion_brecha",
            "codigo_usuario",
            "nombre_tipo_dato_expuesto",
            "nombre_categoria_sensibilidad",
            "fecha_notificacion_usuario",
        )
        .orderBy(
            "codigo_brecha",
            "codigo_usuario",
            "nombre_tipo_dato_expuesto",
            asc_nulls_last("fecha_notificacion_usuario"),
            "nombre_organizacion",
        )
        .limit(count)
    )

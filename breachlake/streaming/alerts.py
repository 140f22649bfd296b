"""Alerts on critical data exposures for users already affected by other breaches."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from breachlake import sheet
from breachlake.functions.expressions import aliased_columns
from breachlake.functions.forms import label_to_level
from breachlake.model import Model
from breachlake.operators.joins import prepare_lookup
from breachlake.schema import CRITICAL_LEVEL
from breachlake.scratch import Scratch
from breachlake.sources.store import TableStore
from breachlake.streaming.sinks import deduplicate_stream, create_store_writer

ALERTS_TABLE = "alertas"
ALERTS_SCHEMA = "codigo_usuario string, codigo_brecha string, otras_brechas bigint, ultima_deteccion date"

_USER_BREACH_KEY = ["codigo_usuario", "codigo_brecha"]


def raise_repeat_victim_alerts(
    rows: DataFrame, model: Model, folder: str
) -> DataStreamWriter:
    """Append to ``ALERTS_TABLE`` when raw sheet rows expose a repeat victim's critical data.

    Alerts are deduplicated by user and breach.
    """
    is_critical = f"{label_to_level('categoria_sensibilidad_dato')} = {CRITICAL_LEVEL}"

    def publish_batch(store: TableStore, batch_df: DataFrame, label: str) -> None:
        with Scratch(store.spark) as scratch:
            alerts_df = summarize_other_breaches(
                scratch.materialize(batch_df), model, scratch
            )
            store.append({ALERTS_TABLE: alerts_df}, label)

    new_pairs = deduplicate_stream(
        rows.filter(f"{is_critical} AND {sheet.IS_VALID}"), _USER_BREACH_KEY
    )
    return create_store_writer(new_pairs, folder, "append", publish_batch)


def summarize_other_breaches(
    user_breach_pairs: DataFrame, model: Model, scratch: Scratch
) -> DataFrame:
    """Return the count and latest detection date of the user's other stored breaches, per pair.

    Joining each pair to all of its user's breaches would be quadratic for users with many breaches.
    Instead, aggregate each user's history once, then exclude the pair's own breach from the result.
    """
    user_codes = user_breach_pairs.select("codigo_usuario").distinct()
    users = model.users.select("id_usuario", "codigo_usuario").join(
        user_codes, "codigo_usuario", "semi"
    )
    breach_history = scratch.materialize(
        model.exposures.join(prepare_lookup(users, scratch), "id_usuario")
        .select("codigo_usuario", "id_brecha_seguridad")
        .distinct()
        .join(model.breaches, "id_brecha_seguridad")
        .groupBy(*_USER_BREACH_KEY)
        .agg(*aliased_columns(detected="max(fecha_deteccion_brecha)"))
    )
    # Pre-aggregate so the window processes only one row per user and detection date.
    user_summaries = (
        breach_history.groupBy("codigo_usuario", "detected")
        .agg(*aliased_columns(brechas="count(*)"))
        .selectExpr("*", "max(detected) OVER (PARTITION BY codigo_usuario) AS latest")
        .groupBy("codigo_usuario", "latest")
        .agg(
            *aliased_columns(
                all_breaches="sum(brechas)",
                runner_up="max(detected) FILTER (WHERE detected < latest OR brechas > 1)",
            )
        )
    )
    return (
        user_breach_pairs.join(
            prepare_lookup(user_summaries, scratch), "codigo_usuario"
        )
        .join(breach_history, _USER_BREACH_KEY, "left")
        .selectExpr(
            *_USER_BREACH_KEY,
            "all_breaches - if(detected IS NULL, 0, 1) AS otras_brechas",
            "if(detected = latest, runner_up, latest) AS ultima_deteccion",
        )
        .filter("otras_brechas > 0")
    )

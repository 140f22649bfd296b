"""Apply updates from later batches to stored breaches and keep their history (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from breachlake import sheet
from breachlake.functions.expressions import column_map, aliased_columns
from breachlake.functions.forms import label_to_level
from breachlake.model import Model
from breachlake.operators.frames import first_per_key
from breachlake.operators.joins import prepare_lookup
from breachlake.schema import BREACH, SEVERITY
from breachlake.scratch import Scratch
from breachlake.sources.store import TableStore

HISTORY_TABLE = "historial_de_brechas"
HISTORY_SCHEMA = (
    "id_brecha_seguridad bigint, version int, codigo_brecha string, nivel_severidad int, "
    "registros int, costo decimal(15,2), desde_lote int, hasta_lote int"
)
APPLIED_BATCHES_TABLE = "lotes_aplicados"
APPLIED_BATCHES_SCHEMA = "entrega string, lote int"

_TRACKED_COLUMNS = ["nivel_severidad", "registros", "costo"]


def update_breach_history(
    store: TableStore, model: Model, raw_df: DataFrame, delivery: str
) -> DataFrame:
    """Apply a raw sheet's batches to ``HISTORY_TABLE`` and return all versions.

    Each breach in ``model`` starts at version 1 with its stored values. Its first valid row in a
    batch creates a new version if any tracked column differs from the latest version. The history,
    the updated breach table and ``APPLIED_BATCHES_TABLE`` are published atomically. Batches of
    ``delivery`` that were already applied are skipped.
    """
    applied_batches = store.read(APPLIED_BATCHES_TABLE, APPLIED_BATCHES_SCHEMA).filter(
        col("entrega") == delivery
    )
    pending_df = raw_df.filter(
        ~col("lote").isin([row.lote for row in applied_batches.collect()])
    )
    if not store.snapshot.parts_of(HISTORY_TABLE) or not pending_df.isEmpty():
        with Scratch(store.spark) as scratch:
            stored_history = store.read(HISTORY_TABLE, HISTORY_SCHEMA)
            initial_versions = _build_initial_versions(model).join(
                stored_history, BREACH.id, "anti"
            )
            base_history = stored_history.unionByName(
                initial_versions, allowMissingColumns=True
            )
            (history_part,) = store.write(
                {
                    HISTORY_TABLE: _extend_history(
                        base_history, _extract_breach_updates(pending_df, model)
                    )
                }
            )
            latest_versions = history_part.read(store.spark, HISTORY_SCHEMA).filter(
                "hasta_lote IS NULL"
            )
            new_batches = pending_df.select(
                lit(delivery).alias("entrega"), "lote"
            ).distinct()
            other_parts = store.write(
                {
                    BREACH.name: _apply_latest_versions(
                        model, latest_versions, scratch
                    ),
                    APPLIED_BATCHES_TABLE: new_batches,
                }
            )
        store.publish(
            [history_part, *other_parts], replacing=(HISTORY_TABLE, BREACH.name)
        )
    return store.read(HISTORY_TABLE, HISTORY_SCHEMA)


def _build_initial_versions(model: Model) -> DataFrame:
    return model.breaches.join(model.severities, SEVERITY.id, "left").select(
        BREACH.id,
        "codigo_brecha",
        *aliased_columns(
            version="1",
            nivel_severidad=SEVERITY.level,
            registros="registros_afectados_total_brecha",
            costo="costo_estimado_total_brecha",
        ),
    )


def _extract_breach_updates(raw_df: DataFrame, model: Model) -> DataFrame:
    """Return the first valid row's tracked values per stored breach and batch (``desde_lote``)."""
    updates = sheet.parse_valid_rows(raw_df).select(
        "codigo_brecha",
        "id_fila",
        *aliased_columns(
            desde_lote="lote",
            nivel_severidad=label_to_level("severidad_incidente"),
            registros="registros_afectados_total",
            costo="costo_estimado_total",
        ),
    )
    deduplicated_df = first_per_key(
        updates, ["codigo_brecha", "desde_lote"], "id_fila"
    ).drop("id_fila")
    return deduplicated_df.join(
        model.breaches.select(BREACH.id, "codigo_brecha"), "codigo_brecha"
    )


def _extend_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the history with ``updates`` applied; each breach's window has one row per batch.

    An update that matches the previous one also matches the latest version, so all batches can be
    applied in one pass.
    """
    over_clause = (
        f"OVER (PARTITION BY {BREACH.id} ORDER BY version NULLS LAST, desde_lote)"
    )
    is_unchanged = " AND ".join(
        f"{column} = lag({column}) {over_clause}" for column in _TRACKED_COLUMNS
    )
    return (
        history.unionByName(updates, allowMissingColumns=True)
        .selectExpr("*", f"({is_unchanged}) IS TRUE AS unchanged")
        .filter("version IS NOT NULL OR NOT unchanged")
        .selectExpr(
            BREACH.id,
            f"row_number() {over_clause} AS version",
            "codigo_brecha",
            *_TRACKED_COLUMNS,
            "desde_lote",
            f"lead(desde_lote) {over_clause} AS hasta_lote",
        )
    )


def _apply_latest_versions(
    model: Model, latest_versions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the breach table with the latest values; unmatched severity levels get a null id."""
    by_level = model.severities.groupBy(
        *aliased_columns(nivel_severidad=SEVERITY.level)
    )
    severity_ids = by_level.agg(*aliased_columns(severity=f"min({SEVERITY.id})"))
    changes = latest_versions.filter("version > 1").drop("codigo_brecha")
    changes = prepare_lookup(
        changes.join(severity_ids, "nivel_severidad", "left"), scratch
    )
    target_to_source = {
        SEVERITY.id: "severity",
        "registros_afectados_total_brecha": "registros",
        "costo_estimado_total_brecha": "costo",
    }
    return (
        model.breaches.join(changes, BREACH.id, "left")
        .withColumns(
            column_map(
                **{
                    target: f"nvl2(version, {source}, {target})"
                    for target, source in target_to_source.items()
                }
            )
        )
        .select(*BREACH.columns)
    )

"""Constraint enforcement: split stored rows into accepted and rejected rows."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from breachlake.functions.expressions import aliased_columns
from breachlake.model import Model
from breachlake.operators.frames import repeat_rows, union_all
from breachlake.operators.joins import (
    prepare_lookup,
    is_broadcastable,
    prefilter_by_hash,
)
from breachlake.operators.skew import group_by_high_cardinality_key
from breachlake.schema import EXPOSURE, KEYED_TABLES, Table
from breachlake.scratch import Scratch
from breachlake.session import run_concurrently

# A table's (accepted, rejected) rows; ``estado`` holds the rejection reason.
ValidationResult = tuple[DataFrame, DataFrame]

# Maximum number of conflicting rows resolved sequentially by a single task in each pass.
SEQUENTIAL_ROWS = 200_000

_COLUMN_VALUE_KEY = ["columna", "valor"]


def enforce_model(model: Model, scratch: Scratch) -> dict[Table, ValidationResult]:
    """Validate all ten tables, parents first, so that rejections cascade to child rows."""
    results: dict[Table, ValidationResult] = {}
    while pending := [table for table in KEYED_TABLES if table not in results]:
        ready = [
            t for t in pending if all(key.parent in results for key in t.foreign_keys)
        ]
        tasks = [partial(enforce_table, model, table, scratch) for table in ready]
        results |= dict(zip(ready, run_concurrently(model.spark, tasks)))
        model = model.replacing({table: results[table][0] for table in ready})
    return results | {EXPOSURE: enforce_exposures(model, scratch)}


def enforce_table(model: Model, table: Table, scratch: Scratch) -> ValidationResult:
    """Validate a catalog or entity: nulls, widths, checks, foreign keys, then unique keys.

    Rows that pass the other constraints are treated as if inserted in id order: a row is rejected
    only if it duplicates a unique value of an already accepted row.
    """
    rows = model[table]
    error_conditions = {
        f"nulo:{column}": f"{column} IS NULL" for column in table.columns
    }
    error_conditions |= {
        f"largo:{f.name}": f"length({f.name}) > {f.width}"
        for f in table.fields
        if f.width
    }
    error_conditions |= {
        check.name: f"NOT ({check.condition})" for check in table.checks
    }
    for key in table.foreign_keys:
        (column,) = key.columns
        parents = model.for_join(key.parent).selectExpr(key.parent.id, "true")
        rows = rows.join(parents.toDF(column, f"has_{column}"), column, "left")
        error_conditions[f"sin_padre:{column}"] = f"has_{column} IS NULL"
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in error_conditions.items()
    )
    checked = scratch.materialize(
        rows.selectExpr(
            *table.columns,
            f"CASE {cases} END AS fault",
            "monotonically_increasing_id() AS row_id",
        )
    )
    duplicates = prepare_lookup(
        _find_unique_violations(checked.filter("fault IS NULL"), table, scratch),
        scratch,
    )
    with_status = checked.join(duplicates, "row_id", "left").selectExpr(
        *table.columns, "coalesce(fault, concat('repetida:', columna)) AS estado"
    )
    return with_status.filter("estado IS NULL").drop("estado"), with_status.filter(
        "estado IS NOT NULL"
    )


def enforce_exposures(model: Model, scratch: Scratch) -> ValidationResult:
    """Validate the exposures: notification date, the three foreign keys, then the primary key.

    Among otherwise valid rows with the same key, one with the earliest date is accepted. Identical
    rows are collapsed into a count, so the window sees one row per key and date despite duplicates.
    """
    breaches = model.breaches.selectExpr(
        "id_brecha_seguridad", "id_organizacion AS breach_owner"
    )
    users = model.users.selectExpr("id_usuario", "id_organizacion AS user_owner")
    data_types = model.data_types.selectExpr("id_tipo_dato_expuesto", "1 AS known_type")
    rejection_reason = (
        "CASE WHEN fecha_notificacion_usuario IS NULL THEN 'sin_fecha'"
        " WHEN NOT breach_owner <=> id_organizacion THEN 'brecha_ajena'"
        " WHEN NOT user_owner <=> id_organizacion THEN 'usuario_ajeno'"
        " WHEN known_type IS NULL THEN 'tipo_desconocido' END"
    )
    row_number = (
        "row_number() OVER (PARTITION BY id_usuario, id_brecha_seguridad, id_tipo_dato_expuesto"
        " ORDER BY fault NULLS FIRST, fecha_notificacion_usuario)"
    )
    with_breach = model.with_parent(
        model.exposures, breaches, "id_brecha_seguridad", "left"
    )
    checked = scratch.materialize(
        model.by_user(with_breach)
        .groupBy(*with_breach.columns)
        .agg(*aliased_columns(copies="count(*)"))
        .join(users, "id_usuario", "left")
        .join(data_types, "id_tipo_dato_expuesto", "left")
        .selectExpr(*EXPOSURE.columns, "copies", f"{rejection_reason} AS fault")
        .selectExpr("*", f"fault IS NULL AND {row_number} = 1 AS accepted")
    )
    rejected = checked.selectExpr(
        *EXPOSURE.columns,
        "coalesce(fault, 'repetida') AS estado",
        "copies - if(accepted, 1, 0) AS surplus",
    )
    return checked.filter("accepted").select(*EXPOSURE.columns), repeat_rows(
        rejected, "surplus"
    )


def _find_unique_violations(
    valid_rows: DataFrame, table: Table, scratch: Scratch
) -> DataFrame:
    """Return each ``row_id`` duplicating an accepted row's unique value, with one such ``columna``.

    Acceptance depends on which earlier rows were accepted, so conflicts are resolved iteratively.
    Each pass accepts some rows, rejects those that conflict with them, and defers the rest.
    """
    unique_columns = [
        key[0] for key in (table.primary_key, *table.unique) if len(key) == 1
    ]
    stack_args = ", ".join(f"'{column}', string({column})" for column in unique_columns)
    values = valid_rows.selectExpr(
        "row_id",
        f"{table.id} AS id",
        f"stack({len(unique_columns)}, {stack_args}) AS (columna, valor)",
    )
    duplicates = prepare_lookup(
        group_by_high_cardinality_key(values, _COLUMN_VALUE_KEY)
        .count()
        .filter("count > 1")
        .drop("count"),
        scratch,
    )
    if not is_broadcastable(duplicates):
        values = prefilter_by_hash(values, duplicates, _COLUMN_VALUE_KEY)
    conflicts = unresolved = scratch.materialize(
        values.join(duplicates, _COLUMN_VALUE_KEY)
    )
    accepted_values = [conflicts.limit(0)]
    while not unresolved.isEmpty():
        accepted_ids = scratch.materialize(_find_accepted_rows(unresolved, scratch))
        accepted_values.append(
            scratch.materialize(unresolved.join(accepted_ids, "row_id", "semi"))
        )
        resolved_ids = unresolved.join(
            accepted_values[-1], _COLUMN_VALUE_KEY, "semi"
        ).select("row_id")
        unresolved = scratch.materialize(
            unresolved.join(resolved_ids, "row_id", "anti")
        )
    accepted_by_value = union_all(accepted_values).selectExpr(
        *_COLUMN_VALUE_KEY, "struct(id, row_id) AS holder"
    )
    return (
        conflicts.join(accepted_by_value, _COLUMN_VALUE_KEY)
        .filter("holder < struct(id, row_id)")
        .groupBy("row_id")
        .agg(*aliased_columns(columna="min(columna)"))
    )


def _find_accepted_rows(unresolved: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ids of the unresolved rows that can be accepted in this pass.

    Rows that rank first for all their values are accepted in parallel, resolving most conflicts.
    Up to ``SEQUENTIAL_ROWS`` of the earliest rows are also checked in order, so that a long chain
    of conflicts does not need one pass per conflict.
    """

    def deduplicate_in_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accepted_values = set()
        for batch in batches:
            keep_mask = []
            for row_values in batch["cells"].to_pylist():
                keep_mask.append(accepted_values.isdisjoint(row_values))
                if keep_mask[-1]:
                    accepted_values.update(row_values)
            yield batch.select(["row_id"]).filter(keep_mask)

    first_by_value = unresolved.groupBy(*_COLUMN_VALUE_KEY).agg(
        *aliased_columns(holder="min(struct(id, row_id)).row_id")
    )
    rows = scratch.materialize(
        unresolved.join(prepare_lookup(first_by_value, scratch), _COLUMN_VALUE_KEY)
        .groupBy("id", "row_id")
        .agg(
            *aliased_columns(
                is_first="bool_and(row_id = holder)",
                cells="collect_list(columna || ':' || valor)",
            )
        )
    )
    earliest = rows.orderBy("id", "row_id").limit(SEQUENTIAL_ROWS).repartition(1)
    deduplicated = earliest.sortWithinPartitions("id", "row_id").mapInArrow(
        deduplicate_in_order, "row_id bigint"
    )
    return rows.filter("is_first").select("row_id").union(deduplicated)

"""Audits of the constraints declared in ``schema``, which file storage does not enforce.

Each audit reports all of its constraints, including those with no violations. Keys are aggregated
before they are compared, so a hot key is reduced to a single row before it is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from breachlake.functions.expressions import aliased_columns
from breachlake.model import Model
from breachlake.operators.frames import create_literal_df, union_all
from breachlake.operators.joins import is_broadcastable
from breachlake.operators.skew import group_by_high_cardinality_key
from breachlake.schema import CATALOGS, TABLES, Field, Table

_UNIQUE_KEYS = [
    (table, key) for table in TABLES for key in (table.primary_key, *table.unique)
]
_FOREIGN_KEYS = [(table, key) for table in TABLES for key in table.foreign_keys]


def list_foreign_keys(spark: SparkSession) -> DataFrame:
    """List each foreign key's child table, ordered columns and parent table."""
    keys = [
        (table.name, ",".join(key.columns), key.parent.name)
        for table, key in _FOREIGN_KEYS
    ]
    return create_literal_df(
        spark, "tabla string, columnas string, referida string", keys
    )


def audit_unique_keys(model: Model) -> DataFrame:
    """Count the duplicated values and affected rows for each primary or unique key."""
    keys = [(table.name, ",".join(key)) for table, key in _UNIQUE_KEYS]
    constraints = create_literal_df(model.spark, "tabla string, columnas string", keys)
    duplicates = [
        _count_key_values(model, table, key).filter("filas > 1")
        for table, key in _UNIQUE_KEYS
    ]
    return _sum_violations(constraints, duplicates).withColumnRenamed(
        "llaves", "llaves_repetidas"
    )


def audit_foreign_keys(model: Model) -> DataFrame:
    """Count the orphaned rows and distinct unmatched values for each foreign key."""
    orphans = []
    for table, key in _FOREIGN_KEYS:
        parents = (
            model.for_join(key.parent).select(*key.parent_columns).toDF(*key.columns)
        )
        orphans.append(
            _count_key_values(model, table, key.columns).join(
                parents, [*key.columns], "anti"
            )
        )
    constraints = list_foreign_keys(model.spark)
    return _sum_violations(constraints, orphans).select(
        *constraints.columns, "filas", "llaves"
    )


def audit_checks(model: Model) -> DataFrame:
    """Count the checked and failing rows for each check constraint; a null result passes."""
    return union_all(
        _compute_table_metrics(
            model,
            table,
            "restriccion, revisadas, filas",
            [
                f"'{c.name}', count(*), count_if(NOT ({c.condition}))"
                for c in table.checks
            ],
        )
        for table in TABLES
        if table.checks
    )


def audit_columns(model: Model) -> DataFrame:
    """Count each column's nulls and the strings that exceed its declared width."""

    def build_metrics_sql(field: Field) -> str:
        name, width = field.name, field.width
        width_metrics = (
            f"{width}, count_if(length({name}) > {width})" if width else "int(NULL), 0L"
        )
        return f"'{name}', count_if({name} IS NULL), {width_metrics}"

    return union_all(
        _compute_table_metrics(
            model,
            table,
            "columna, nulos, ancho, largos",
            [*map(build_metrics_sql, table.fields)],
        )
        for table in TABLES
    )


def _count_key_values(model: Model, table: Table, key: Sequence[str]) -> DataFrame:
    """Count rows per key value as ``filas``, excluding rows with a null in the key."""
    rows = model[table].dropna(subset=list(key))
    grouped = (
        rows.groupBy(*key)
        if table in CATALOGS or is_broadcastable(rows)
        else group_by_high_cardinality_key(rows, key)
    )
    return grouped.agg(
        *aliased_columns(
            filas="count(*)", tabla=f"'{table.name}'", columnas=f"'{','.join(key)}'"
        )
    )


def _sum_violations(
    constraints: DataFrame, violation_dfs: Sequence[DataFrame]
) -> DataFrame:
    join_keys = ["tabla", "columnas"]
    violations = union_all(df.select(*join_keys, "filas") for df in violation_dfs)
    totals = violations.groupBy(*join_keys).agg(
        *aliased_columns(llaves="count(*)", filas="sum(filas)")
    )
    return constraints.join(totals, join_keys, "left").fillna(0)


def _compute_table_metrics(
    model: Model, table: Table, aliases: str, aggregates: Sequence[str]
) -> DataFrame:
    """Aggregate a table in one pass and unpivot to one row per entry in ``aggregates``."""
    stack_expr = f"stack({len(aggregates)}, {', '.join(aggregates)}) AS ({aliases})"
    return (
        model[table].selectExpr(stack_expr).selectExpr(f"'{table.name}' AS tabla", "*")
    )

"""Find the attribute and spelling variants of each catalog value and entity in a sheet."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from breachlake.functions.expressions import aliased_columns
from breachlake.operators.frames import first_per_key
from breachlake.schema import KEYED_TABLES, Table

# SQL that maps the sheet column named in ``columna`` to the table whose natural keys it holds.
TABLE_OF_COLUMN = "CASE columna {} END".format(
    " ".join(
        f"WHEN '{c}' THEN '{table.name}'"
        for table in KEYED_TABLES
        for c in table.named_in
    )
)


@dataclass(frozen=True)
class EntitySpec:
    """An entity's key column in the sheet and the attribute columns that depend on it."""

    name: str
    key: str
    attributes: tuple[str, ...] = ()


def build_entity_specs(tables: Iterable[Table]) -> list[EntitySpec]:
    return [
        EntitySpec(table.name, key, tuple(field.source for field in table.attributes))
        for table in tables
        for key in table.named_in
    ]


def count_attribute_variants(
    valid_df: DataFrame, specs: Sequence[EntitySpec], scope: Sequence[str] = ()
) -> DataFrame:
    """Count rows per entity (``tabla``), key (``llave``) and distinct set of typed attributes.

    ``filas`` is the row count and ``id_fila`` the first row id; attributes of other entities are
    null. Grouping sets cover all entities in one pass, and partial aggregation collapses the
    sheet's many duplicates before the shuffle.
    """
    grouping_sets = [(spec.key, *spec.attributes) for spec in specs]
    columns = list(
        dict.fromkeys(
            column for grouping_set in grouping_sets for column in grouping_set
        )
    )
    attributes = dict.fromkeys(column for spec in specs for column in spec.attributes)

    def grouping_set_case_sql(exprs: Iterable[str]) -> str:
        cases = (
            f"WHEN {_grouping_id(columns, s)} THEN {expr}"
            for s, expr in zip(grouping_sets, exprs)
        )
        return f"CASE set_id {' '.join(cases)} END"

    return (
        valid_df.groupingSets(
            [[*scope, *grouping_set] for grouping_set in grouping_sets],
            *scope,
            *columns,
        )
        .agg(
            *aliased_columns(
                set_id="grouping_id()", filas="count(*)", id_fila="min(id_fila)"
            )
        )
        .selectExpr(
            *scope,
            f"{grouping_set_case_sql(repr(spec.name) for spec in specs)} AS tabla",
            f"{grouping_set_case_sql(spec.key for spec in specs)} AS llave",
            *attributes,
            "filas",
            "id_fila",
        )
    )


def get_first_attributes(valid_df: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Return the first row's attributes per ``tabla`` and ``llave``, skipping missing columns."""
    specs = [
        replace(
            spec, attributes=tuple(a for a in spec.attributes if a in valid_df.columns)
        )
        for spec in build_entity_specs(tables)
    ]
    variants_df = count_attribute_variants(valid_df, specs).drop("filas")
    return first_per_key(variants_df, ["tabla", "llave"], "id_fila").drop("id_fila")


def value_counts(
    df: DataFrame, columns: list[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return the row count (``filas``) and first ``id_fila`` per ``columna`` and raw ``valor``.

    Nulls are included. Sheet values repeat heavily, so expensive checks are cheaper to run on this
    result than on the original rows.
    """
    return (
        df.unpivot(["id_fila", *scope], columns, "columna", "valor")
        .groupBy(*scope, "columna", "valor")
        .agg(*aliased_columns(filas="count(*)", id_fila="min(id_fila)"))
    )


def count_spellings(df: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Return the row count and ``first_seen`` per ``tabla`` and non-empty name (``valor``)."""
    # Ties within a row are broken by column name, so the organization's country precedes the user's.
    return (
        value_counts(df, [column for table in tables for column in table.named_in])
        .filter("valor <> ''")
        .groupBy(*aliased_columns(tabla=TABLE_OF_COLUMN), "valor")
        .agg(
            *aliased_columns(
                filas="sum(filas)", first_seen="min(struct(id_fila, columna))"
            )
        )
    )


def _grouping_id(columns: Sequence[str], grouping_set: Sequence[str]) -> int:
    """Compute Spark's ``grouping_id()``: a bitmask of omitted columns, the last column at bit 0."""
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(columns))
        if column not in grouping_set
    )

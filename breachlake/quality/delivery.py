"""Pre-load profiling and data quality checks for a delivered sheet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from breachlake import sheet
from breachlake.functions.expressions import aliased_columns
from breachlake.functions.forms import LABEL
from breachlake.functions.text import fold_case_and_accents
from breachlake.normalization.variants import (
    count_spellings,
    build_entity_specs,
    value_counts,
    count_attribute_variants,
)
from breachlake.operators.frames import create_literal_df, union_all
from breachlake.schema import DATA_TYPE, ENTITIES, NAME_CATALOGS, ORGANIZATION


def add_zero_counts(counts: DataFrame, columns: list[str]) -> DataFrame:
    """Append a zero count for each column so that summaries include columns with no values."""
    zeros = [(column, 0) for column in columns]
    return union_all(
        [
            counts,
            create_literal_df(
                counts.sparkSession, "columna string, filas bigint", zeros
            ),
        ]
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile missing, malformed and distinct values and maximum length per batch and column."""
    format_cases = " ".join(
        f"WHEN '{c}' THEN {fmt.accepts('valor')}"
        for c, fmt in sheet.COLUMN_FORMATS.items()
    )
    return (
        value_counts(rows, sheet.COLUMNS, scope=("lote",))
        .groupBy("lote", "columna")
        .agg(
            *aliased_columns(
                filas="sum(filas)",
                nulos="sum(if(valor IS NULL, filas, 0))",
                vacios="sum(if(valor = '', filas, 0))",
                sin_forma=f"sum(if(valor <> '' AND NOT CASE columna {format_cases} END, filas, 0))",
                distintos="count(valor)",
                largo_maximo="max(length(valor))",
            )
        )
    )


def summarize_labels(rows: DataFrame) -> DataFrame:
    """Return the unknown labels, their row count and a pass flag for each label column."""
    label_list = "array_join(sort_array(collect_list(valor)), ', ')"
    return (
        add_zero_counts(find_unknown_labels(rows), sheet.LABEL_COLUMNS)
        .groupBy("columna")
        .agg(
            *aliased_columns(
                filas="sum(filas)",
                desconocidos=f"if(count(valor) > 0, {label_list}, NULL)",
            )
        )
        .selectExpr("*", "filas = 0 AS pasa")
    )


def find_unknown_labels(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each label that maps to no level, with its column, row count and first row."""
    counts = value_counts(
        rows.filter(sheet.HAS_UNKNOWN_LABEL), sheet.LABEL_COLUMNS, scope
    )
    return counts.filter(f"NOT {LABEL.accepts('valor')}")


def format_unknown_labels(unknown_labels: DataFrame) -> str | None:
    """Format the result of ``find_unknown_labels`` as one line, or return None if it is empty.

    Shows each column's first label in sort order and how many more there are.
    """
    summary = unknown_labels.groupBy("columna").agg(
        *aliased_columns(valor="min(valor)", more="count(*) - 1")
    )
    messages = [
        f"{column}: {value!r}" + (f" and {remaining} more" if remaining else "")
        for column, value, remaining in sorted(summary.collect())
    ]
    return ", ".join(messages) or None


def find_attribute_conflicts(valid_rows: DataFrame) -> DataFrame:
    """Find data types, organizations, breaches and users with conflicting attribute values."""
    return (
        count_attribute_variants(valid_rows, build_entity_specs(ENTITIES))
        .groupBy(*aliased_columns(entidad="tabla"), "llave")
        .agg(
            *aliased_columns(
                variantes="count(*)",
                filas="sum(filas)",
                primera_fila="min(id_fila)",
                filas_distintas="sum(filas) - min_by(filas, id_fila)",
            )
        )
        .filter("variantes > 1")
    )


def find_multi_org_users(rows: DataFrame) -> DataFrame:
    """Find user codes with multiple organization names in the raw rows, and list those names."""
    return (
        rows.filter("codigo_usuario <> '' AND nombre_organizacion <> ''")
        .groupBy("codigo_usuario", "nombre_organizacion")
        .agg(*aliased_columns(filas="count(*)"))
        .groupBy("codigo_usuario")
        .agg(
            *aliased_columns(
                organizaciones="count(*)",
                nombres="sort_array(collect_list(nombre_organizacion))",
                filas="sum(filas)",
            )
        )
        .filter("organizaciones > 1")
    )


def find_duplicate_exposures(valid_rows: DataFrame) -> DataFrame:
    """Find duplicate exposures and count their distinct batches and notification dates."""
    return (
        valid_rows.groupBy(*sheet.EXPOSURE_KEY)
        .agg(
            *aliased_columns(
                filas="count(*)",
                lotes="bigint(size(collect_set(lote)))",
                fechas="bigint(size(collect_set(fecha_notificacion_usuario)))",
                primera_fila="min(id_fila)",
                fecha_primera_fila="min_by(fecha_notificacion_usuario, id_fila)",
            )
        )
        .filter("filas > 1")
    )


def group_by_folded_name(rows: DataFrame) -> DataFrame:
    """Group the sheet's names ignoring case and accents, keeping the first spelling of each."""
    return (
        count_spellings(rows, (ORGANIZATION, *NAME_CATALOGS, DATA_TYPE))
        .selectExpr(
            "*", "tabla AS catalogo", f"{fold_case_and_accents('valor')} AS clave"
        )
        .groupBy("catalogo", "clave")
        .agg(
            *aliased_columns(
                nombre="min_by(valor, first_seen)",
                grafias="count(*)",
                apariciones="sum(filas)",
            )
        )
    )

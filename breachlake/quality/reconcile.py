"""Reconcile a delivery with the stored model to find data that a naive load would drop or ignore."""

from pyspark.sql import DataFrame

from breachlake.functions.expressions import aliased_columns
from breachlake.model import Model
from breachlake.normalization.entities import get_stored_keys
from breachlake.normalization.rebuild import denormalize_entity
from breachlake.normalization.variants import (
    TABLE_OF_COLUMN,
    get_first_attributes,
    value_counts,
)
from breachlake.operators.frames import union_all
from breachlake.quality.delivery import add_zero_counts
from breachlake.schema import BREACH, KEYED_TABLES, ORGANIZATION, USER


def count_unmatched_names(rows: DataFrame, model: Model) -> DataFrame:
    """Count the raw rows with null, matched and unmatched values for each sheet lookup column."""
    columns = [column for table in KEYED_TABLES for column in table.named_in]
    stored_keys = (
        get_stored_keys(model, KEYED_TABLES)
        .selectExpr("tabla", "llave AS valor")
        .distinct()
    )
    sheet_keys = value_counts(rows, columns).selectExpr(
        "*", f"{TABLE_OF_COLUMN} AS tabla"
    )
    joined = sheet_keys.join(
        stored_keys.selectExpr("*", "true AS is_stored"), ["tabla", "valor"], "left"
    )
    is_unmatched = "valor IS NOT NULL AND is_stored IS NULL"
    return (
        add_zero_counts(joined, columns)
        .groupBy("columna")
        .agg(
            *aliased_columns(
                nulas="sum(if(valor IS NULL, filas, 0))",
                encontradas="sum(if(is_stored, filas, 0))",
                perdidas=f"sum(if({is_unmatched}, filas, 0))",
                valores_perdidos=f"count_if({is_unmatched})",
            )
        )
    )


def find_attribute_drift(valid_rows: DataFrame, model: Model) -> DataFrame:
    """Find attributes that differ between a stored entity and its first valid row in the sheet."""
    tables = (ORGANIZATION, BREACH, USER)
    attributes = list(
        dict.fromkeys(f.source for table in tables for f in table.attributes)
    )
    stored = union_all(
        denormalize_entity(model, table).selectExpr(
            f"'{table.name}' AS tabla", f"{table.named_in[0]} AS llave", "*"
        )
        for table in tables
    ).selectExpr(
        "tabla", "llave", *(f"{column} AS stored_{column}" for column in attributes)
    )

    # Valid rows have no nulls, so a null sheet value means the attribute belongs to another entity.
    change_conditions = {
        c: f"({c} IS NOT NULL AND NOT {c} <=> stored_{c})" for c in attributes
    }
    stack_args = ", ".join(
        f"'{c}', CAST(stored_{c} AS string), CAST({c} AS string), {condition}"
        for c, condition in change_conditions.items()
    )
    return (
        get_first_attributes(valid_rows, tables)
        .join(stored, ["tabla", "llave"])
        .filter(" OR ".join(change_conditions.values()))
        .selectExpr(
            "tabla AS entidad",
            "llave",
            f"stack({len(attributes)}, {stack_args}) AS (columna, valor_guardado, valor_nuevo, differs)",
        )
        .filter("differs")
        .drop("differs")
    )

"""Canonicalize values that differ only in case, accents or Unicode form."""

from pyspark.sql import DataFrame

from breachlake import sheet
from breachlake.functions.expressions import column_map, aliased_columns
from breachlake.functions.text import fold_case_and_accents
from breachlake.model import Model
from breachlake.normalization.entities import get_stored_keys
from breachlake.normalization.variants import count_spellings
from breachlake.operators.joins import prefilter_by_hash
from breachlake.schema import ENTITIES, LEVEL_CATALOGS, LEVELS, NAME_CATALOGS
from breachlake.scratch import Scratch

_TABLES = (*NAME_CATALOGS, *ENTITIES)


def canonicalize_spellings(df: DataFrame, model: Model, scratch: Scratch) -> DataFrame:
    """Replace each name in a raw sheet with its canonical spelling to allow exact matching.

    The stored spelling takes precedence (the one with the lowest id, if there are several), then
    that of the first valid row. Only the spellings that change are joined to the sheet.
    """
    canonical_df = df.withColumns(
        column_map(**{c: _canonical_label_sql(c) for c in sheet.LABEL_COLUMNS})
    )
    canonical_df = scratch.materialize(canonical_df)
    incoming_df = scratch.materialize(
        count_spellings(canonical_df.filter(sheet.IS_VALID), _TABLES).selectExpr(
            "tabla",
            "valor",
            "true AS delivered",
            "first_seen",
            f"{fold_case_and_accents('valor')} AS clave",
        )
    )
    stored_df = get_stored_keys(model, _TABLES).selectExpr(
        "tabla",
        "llave",
        "false",
        "struct(id, '')",
        f"{fold_case_and_accents('llave')} AS clave",
    )
    candidates_df = scratch.materialize(
        incoming_df.union(prefilter_by_hash(stored_df, incoming_df, ["tabla", "clave"]))
    )
    preferred_df = candidates_df.groupBy("tabla", "clave").agg(
        *aliased_columns(chosen="min_by(valor, struct(delivered, first_seen))")
    )
    corrections_df = scratch.materialize(
        candidates_df.join(preferred_df, ["tabla", "clave"])
        .filter("delivered AND valor <> chosen")
        .select("tabla", "valor", "chosen")
    )
    for table in _TABLES:
        table_corrections_df = corrections_df.filter(f"tabla = '{table.name}'").drop(
            "tabla"
        )
        for column in table.named_in:
            canonical_df = (
                canonical_df.join(
                    table_corrections_df.toDF(column, "chosen"), column, "left"
                )
                .withColumns(column_map(**{column: f"coalesce(chosen, {column})"}))
                .drop("chosen")
            )
    return canonical_df.select(*df.columns)


def with_canonical_labels(model: Model) -> Model:
    """Canonicalize the model's labels so that a canonicalized sheet resolves to the stored ids."""
    return model.replacing(
        {
            table: model[table].withColumns(
                column_map(
                    **{table.natural_key: _canonical_label_sql(table.natural_key)}
                )
            )
            for table in LEVEL_CATALOGS
        }
    )


def _canonical_label_sql(column: str) -> str:
    map_entries = ", ".join(f"'{label.lower()}', '{label}'" for label in LEVELS)
    return f"coalesce(try_element_at(map({map_entries}), {fold_case_and_accents(column)}), {column})"

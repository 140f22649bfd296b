"""Denormalize the model back into a sheet and measure round-trip data loss."""

from collections.abc import Container

from pyspark.sql import DataFrame

from breachlake import sheet
from breachlake.functions.expressions import aliased_columns
from breachlake.model import Model
from breachlake.normalization.claims import (
    classify_exposure_candidates,
    select_new_exposures,
)
from breachlake.normalization.entities import ResolvedEntities
from breachlake.schema import BREACH, DATA_TYPE, EXPOSURE, ORGANIZATION, USER, Table
from breachlake.scratch import Scratch


def denormalize_entity(model: Model, table: Table) -> DataFrame:
    """Return an entity table with its id and sheet column names; missing parents become null."""
    return _join_parent_names(
        _rename_to_sheet_columns(model, table, ()), model, table, (), "left"
    )


def rebuild_typed_sheet(model: Model) -> DataFrame:
    """Return one typed sheet row per exposure whose foreign keys all resolve.

    The organization comes from the exposure. Catalog names are joined last to keep shuffled rows
    small.
    """
    entities = (ORGANIZATION, BREACH, USER)
    df = model.exposures
    for table in entities:
        df = model.with_parent(
            df, _rename_to_sheet_columns(model, table, [ORGANIZATION]), table.id
        )
    df = df.join(_rename_to_sheet_columns(model, DATA_TYPE, ()), DATA_TYPE.id)
    for table in (*entities, DATA_TYPE):
        df = _join_parent_names(df, model, table, [ORGANIZATION], "inner")
    return df.select(*sheet.COLUMNS)


def rebuild_text_sheet(model: Model) -> DataFrame:
    """Return ``rebuild_typed_sheet`` cast to strings, as in a delivery; nulls are preserved."""
    return rebuild_typed_sheet(model).selectExpr(
        *(f"CAST({c} AS string) AS {c}" for c in sheet.COLUMNS)
    )


def count_normalization_losses(df: DataFrame) -> DataFrame:
    """Count invalid, lost, unchanged and changed rows per batch after a load and rebuild."""
    scratch = Scratch(df.sparkSession)
    validated_df = scratch.materialize(sheet.with_validation_error(df))
    valid_df = sheet.cast_columns(validated_df.filter("motivo IS NULL"))
    entities = ResolvedEntities(valid_df, None, scratch)
    exposures_df = scratch.materialize(
        select_new_exposures(classify_exposure_candidates(valid_df, entities))
    )
    model = Model(df.sparkSession, entities.new_rows).replacing(
        {EXPOSURE: exposures_df}
    )

    value_struct = (
        f"struct({', '.join(c for c in sheet.COLUMNS if c not in sheet.EXPOSURE_KEY)})"
    )
    rebuilt_df = rebuild_typed_sheet(model).selectExpr(
        *sheet.EXPOSURE_KEY, f"{value_struct} AS rebuilt"
    )
    compared_df = valid_df.join(rebuilt_df, sheet.EXPOSURE_KEY, "left").selectExpr(
        "lote",
        f"CASE WHEN rebuilt IS NULL THEN 'perdidas' WHEN rebuilt = {value_struct}"
        " THEN 'iguales' ELSE 'cambiadas' END AS outcome",
    )
    invalid_df = validated_df.filter("motivo IS NOT NULL").selectExpr(
        "lote", "'invalidas' AS outcome"
    )
    outcomes = ("invalidas", "perdidas", "iguales", "cambiadas")
    count_exprs = {outcome: f"count_if(outcome = '{outcome}')" for outcome in outcomes}
    return (
        compared_df.unionByName(invalid_df)
        .groupBy("lote")
        .agg(*aliased_columns(filas="count(*)", **count_exprs))
    )


def _rename_to_sheet_columns(
    model: Model, table: Table, excluded_parents: Container[Table]
) -> DataFrame:
    """Rename a table's columns to their sheet names; foreign keys become ``id_of_<sheet column>``."""
    exprs = {table.named_in[0]: table.natural_key}
    for field in table.attributes:
        parent = table.parent_of(field)
        if parent not in excluded_parents:
            exprs[f"id_of_{field.source}" if parent else field.source] = field.name
    return model.for_join(table).select(table.id, *aliased_columns(**exprs))


def _join_parent_names(
    df: DataFrame,
    model: Model,
    table: Table,
    excluded_parents: Container[Table],
    how: str,
) -> DataFrame:
    for field in table.attributes:
        parent = table.parent_of(field)
        join_key = f"id_of_{field.source}"
        if parent and parent not in excluded_parents:
            names_df = model.for_join(parent).select(parent.id, parent.natural_key)
            df = df.join(names_df.toDF(join_key, field.source), join_key, how).drop(
                join_key
            )
    return df

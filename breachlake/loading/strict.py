"""Full reloads with strict validation: a sheet replaces the whole model or changes nothing."""

import logging

from pyspark.sql import DataFrame

from breachlake import sheet
from breachlake.errors import LoadRefused
from breachlake.functions.delimited import UNCHECKED_DIALECT
from breachlake.functions.expressions import aliased_columns
from breachlake.loading.loads import SIZE_SCHEMA, get_model_row_counts
from breachlake.loading.staging import validate_line_structure, parse_well_formed_lines
from breachlake.model import Model
from breachlake.normalization.claims import (
    classify_exposure_candidates,
    select_new_exposures,
)
from breachlake.normalization.entities import ResolvedEntities
from breachlake.normalization.variants import (
    EntitySpec,
    build_entity_specs,
    count_attribute_variants,
)
from breachlake.operators.frames import create_literal_df, union_all
from breachlake.plans.catalog import register_store
from breachlake.plans.statistics import refresh_statistics
from breachlake.quality.rules import summarize_rule_violations
from breachlake.schema import ENTITIES, EXPOSURE, KEYED_TABLES
from breachlake.scratch import Scratch
from breachlake.sources.batch_files import read_batch_files
from breachlake.sources.store import TableStore

log = logging.getLogger(__name__)

RELOAD_ATTEMPTS_TABLE = "intentos_de_recarga"
RELOAD_ATTEMPTS_SCHEMA = (
    "lote int, filas bigint, filas_invalidas bigint, llaves_en_conflicto bigint, "
    f"exposiciones_repetidas bigint, cargado boolean, {SIZE_SCHEMA}, "
    "notificaciones_antes_de_deteccion bigint"
)

_ERROR_COUNT_COLUMNS = (
    "filas_invalidas",
    "llaves_en_conflicto",
    "exposiciones_repetidas",
)

# Each key must uniquely determine its attributes. A pseudonym or hash must map to a single user.
_UNIQUENESS_SPECS = [
    *build_entity_specs(ENTITIES),
    EntitySpec("pseudonimo", "pseudonimo_usuario", ("codigo_usuario",)),
    EntitySpec("email_hash", "email_hash_usuario", ("codigo_usuario",)),
]

# Strict validation does not correct any values, so hashes with uppercase letters are invalid.
_IS_STRICTLY_VALID = "motivo IS NULL AND NOT email_hash_usuario RLIKE '[A-F]'"


def validate_batches_strictly(validated_df: DataFrame) -> DataFrame:
    """Return per-batch error counts and a pass flag from ``sheet.with_validation_error`` output."""
    valid_df = sheet.cast_columns(validated_df.filter(_IS_STRICTLY_VALID))
    row_flags = validated_df.selectExpr(
        "lote", "1 AS filas", f"if({_IS_STRICTLY_VALID}, 0, 1) AS filas_invalidas"
    )
    conflict_flags = (
        count_attribute_variants(valid_df, _UNIQUENESS_SPECS, scope=["lote"])
        .groupBy("lote", "tabla", "llave")
        .agg(*aliased_columns(llaves_en_conflicto="if(count(*) > 1, 1, 0)"))
    )
    duplicate_flags = valid_df.groupBy("lote", *sheet.EXPOSURE_KEY).agg(
        *aliased_columns(exposiciones_repetidas="if(count(*) > 1, 1, 0)")
    )
    return (
        union_all([row_flags, conflict_flags, duplicate_flags])
        .groupBy("lote")
        .agg(
            *aliased_columns(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in ("filas", *_ERROR_COUNT_COLUMNS)
                }
            )
        )
        .selectExpr("*", f"{' + '.join(_ERROR_COUNT_COLUMNS)} = 0 AS cargado")
    )


def replace_model(store: TableStore, valid_df: DataFrame, scratch: Scratch) -> None:
    """Normalize ``valid_df`` and atomically replace all ten tables; ids restart at 1."""
    entities = ResolvedEntities(valid_df, None, scratch)
    tables = {table.name: entities.new_rows(table) for table in KEYED_TABLES}
    tables[EXPOSURE.name] = select_new_exposures(
        classify_exposure_candidates(valid_df, entities)
    )
    store.replace(tables)


def reload_files(store: TableStore, folder: str, database: str) -> None:
    """Reload the model from a folder of batch files, read as one batch in the unchecked dialect.

    Raises ``LoadRefused`` if a line is malformed or the rows fail strict validation.
    """
    with Scratch(store.spark) as scratch:
        validated_lines = validate_line_structure(
            read_batch_files(store.spark, folder, scratch), UNCHECKED_DIALECT, scratch
        )
        if (
            invalid_line := validated_lines.filter("motivo IS NOT NULL")
            .orderBy("id_fila")
            .first()
        ):
            raise LoadRefused(
                f"{invalid_line.archivo}, line {invalid_line.num_linea}: {invalid_line.motivo}"
            )
        raw_df = parse_well_formed_lines(validated_lines, UNCHECKED_DIALECT).selectExpr(
            "*", "1 AS lote"
        )
        attempt = reload_batches(store, raw_df, database).first()
    if attempt is None:
        raise LoadRefused(f"no rows in {folder}")
    if not attempt.cargado:
        raise LoadRefused(
            ", ".join(f"{attempt[column]} {column}" for column in _ERROR_COUNT_COLUMNS)
        )


def reload_batches(store: TableStore, raw_df: DataFrame, database: str) -> DataFrame:
    """Attempt a full reload per batch, in order; return this run's ``RELOAD_ATTEMPTS_TABLE`` rows.

    Rule checks run after every reload. The last successfully loaded model is registered in
    ``database`` with refreshed statistics.
    """
    attempts = []
    rule_checks = None
    with Scratch(store.spark) as scratch:
        validated_df = scratch.materialize(sheet.with_validation_error(raw_df))
        batch_results = sorted(validate_batches_strictly(validated_df).collect())
        for result in batch_results:
            if result.cargado:
                batch_df = validated_df.filter(f"lote = {result.lote}")
                replace_model(store, sheet.cast_columns(batch_df), scratch)
            if result.cargado or rule_checks is None:
                rule_checks = summarize_rule_violations(Model.from_store(store)).first()
            log.info(
                "reload: %s; rule checks: %s", result.asDict(), rule_checks.asDict()
            )
            attempts.append(
                (
                    *result,
                    *get_model_row_counts(store),
                    rule_checks.notificaciones_antes_de_deteccion,
                )
            )
    if any(result.cargado for result in batch_results):
        register_store(store, database)
        refresh_statistics(store.spark, database)
    return store.add(
        RELOAD_ATTEMPTS_TABLE,
        create_literal_df(store.spark, RELOAD_ATTEMPTS_SCHEMA, attempts),
    )

"""Merge batches as transactions, enforcing unique pseudonyms and email hashes."""

from pyspark.sql import DataFrame

from breachlake import sheet
from breachlake.functions.expressions import aliased_columns
from breachlake.loading import loads
from breachlake.model import Model
from breachlake.operators.frames import first_per_key, create_literal_df
from breachlake.operators.joins import prepare_lookup, prefilter_by_hash
from breachlake.scratch import Scratch
from breachlake.sources.store import TableStore

# Raw rows that caused a batch to be rejected; a user who collides on both columns appears twice.
REJECTED_ROWS_TABLE = "filas_rechazadas"
REJECTED_ROWS_SCHEMA = f"{sheet.SCHEMA}, motivo string, columna string"
COLLISION = "en_conflicto"

MERGE_ATTEMPTS_TABLE = "intentos_de_fusion"
MERGE_ATTEMPTS_SCHEMA = (
    "lote int, filas_invalidas bigint, usuarios_nuevos bigint, pseudonimos_en_conflicto bigint, "
    f"hashes_en_conflicto bigint, cargado boolean, {loads.SIZE_SCHEMA}"
)

_UNIQUE_COLUMNS = ["pseudonimo_usuario", "email_hash_usuario"]
_COLUMN_VALUE_KEY = ["columna", "valor"]


def merge_with_uniqueness_check(store: TableStore, raw_df: DataFrame) -> DataFrame:
    """Attempt to merge each batch in order and return this run's ``MERGE_ATTEMPTS_TABLE`` rows.

    A batch is rejected if it has an invalid row, or a new user whose pseudonym or hash belongs to a
    stored user or another new user. A rejected batch adds rows only to ``REJECTED_ROWS_TABLE``.
    """
    attempts = []
    with Scratch(store.spark) as scratch:
        validated_df = scratch.materialize(sheet.with_validation_error(raw_df))
        for batch_number in loads.list_batch_numbers(validated_df):
            batch_df, stored_users = (
                validated_df.filter(f"lote = {batch_number}"),
                Model.from_store(store).users,
            )
            new_users = scratch.materialize(_find_new_users(batch_df, stored_users))
            collisions = prepare_lookup(
                _find_collisions(new_users, stored_users, scratch), scratch
            )
            colliding_df = batch_df.drop("motivo", "columna").join(
                collisions, "id_fila"
            )
            rejected_df = store.add(
                REJECTED_ROWS_TABLE,
                batch_df.filter("motivo IS NOT NULL").unionByName(colliding_df),
            )
            invalid_count, *collision_counts = rejected_df.selectExpr(
                f"count_if(motivo <> '{COLLISION}')",
                *(
                    f"count_if(motivo = '{COLLISION}' AND columna = '{c}')"
                    for c in _UNIQUE_COLUMNS
                ),
            ).first()
            is_valid = not invalid_count and not any(collision_counts)
            if is_valid:
                stored_model = loads.read_stored_model(store)
                store.publish(
                    loads.write_additions(store, stored_model, batch_df, scratch)
                )
            tables = list(loads.SIZE_COLUMNS.values())
            counts_by_table = dict(Model.from_store(store).row_counts(tables).collect())
            row_counts = [counts_by_table[table.name] for table in tables]
            attempts.append(
                (
                    batch_number,
                    invalid_count,
                    new_users.count(),
                    *collision_counts,
                    is_valid,
                    *row_counts,
                )
            )
    return store.add(
        MERGE_ATTEMPTS_TABLE,
        create_literal_df(store.spark, MERGE_ATTEMPTS_SCHEMA, attempts),
    )


def _find_new_users(batch_df: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Return the first valid row for each new user code, with its typed unique columns."""
    valid_df = sheet.cast_columns(batch_df.filter("motivo IS NULL"))
    key_columns = ["codigo_usuario"]
    existing_keys = prefilter_by_hash(
        stored_users.select(*key_columns), valid_df, key_columns
    )
    deduplicated_df = first_per_key(
        valid_df.select(*key_columns, "id_fila", *_UNIQUE_COLUMNS),
        key_columns,
        "id_fila",
    )
    return deduplicated_df.join(existing_keys, key_columns, "anti")


def _find_collisions(
    new_users: DataFrame, stored_users: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``id_fila`` and ``columna`` of each uniqueness violation by a new user."""
    new_values = new_users.unpivot("id_fila", _UNIQUE_COLUMNS, *_COLUMN_VALUE_KEY)
    existing_values = prefilter_by_hash(
        stored_users.unpivot([], _UNIQUE_COLUMNS, *_COLUMN_VALUE_KEY),
        new_values,
        _COLUMN_VALUE_KEY,
    )
    duplicate_values = (
        new_values.select(*_COLUMN_VALUE_KEY)
        .union(existing_values)
        .groupBy(*_COLUMN_VALUE_KEY)
        .count()
        .filter("count > 1")
    )
    collisions = new_values.join(
        prepare_lookup(duplicate_values, scratch), _COLUMN_VALUE_KEY, "semi"
    )
    return collisions.select(
        "id_fila", *aliased_columns(motivo=f"'{COLLISION}'"), "columna"
    )

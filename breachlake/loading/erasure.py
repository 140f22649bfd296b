"""Process user data erasure requests."""

from pyspark.sql import DataFrame

from breachlake.functions.expressions import aliased_columns
from breachlake.model import Model
from breachlake.operators.frames import union_all
from breachlake.operators.joins import prepare_lookup
from breachlake.schema import EXPOSURE, TABLES, USER
from breachlake.scratch import Scratch
from breachlake.sources.store import Snapshot, TableStore

ERASURE_AUDIT = "borrados"
ERASURE_AUDIT_SCHEMA = (
    "id_organizacion bigint, usuarios_borrados bigint, exposiciones_borradas bigint, "
    "usuarios_restantes bigint, exposiciones_restantes bigint"
)


def erase(model: Model, requests: DataFrame, store: TableStore) -> DataFrame:
    """Copy ``model`` to a new store without each requested ``codigo_usuario`` and its exposures.

    Stores retain earlier versions, so full erasure requires one that never contained the rows.
    The owner is responsible for deleting the source. Returns the stored ``ERASURE_AUDIT`` table:
    deleted and remaining row counts per organization, computed by reading the output back.
    """
    if store.holds_data():
        raise FileExistsError(
            f"{store.root} holds data, which might include the erased users"
        )
    with Scratch(store.spark) as scratch:
        user_codes = prepare_lookup(
            requests.select("codigo_usuario").distinct(), scratch
        )
        user_ids = prepare_lookup(
            model.users.join(user_codes, "codigo_usuario", "semi").select(USER.id),
            scratch,
        )
        filtered_model = model.replacing(
            {
                USER: model.users.join(user_codes, "codigo_usuario", "anti"),
                EXPOSURE: model.exposures.join(user_ids, USER.id, "anti"),
            }
        )
        parts = store.write(
            {t.name: filtered_model[t].select(*t.columns) for t in TABLES}
        )
    written_model = Model.from_snapshot(store.spark, Snapshot(parts=parts))
    store.publish(
        parts + store.write({ERASURE_AUDIT: _build_erasure_audit(model, written_model)})
    )
    return store.read(ERASURE_AUDIT, ERASURE_AUDIT_SCHEMA)


def _build_erasure_audit(before: Model, after: Model) -> DataFrame:
    tables = {
        "users": before.users,
        "exposures": before.exposures,
        "users_left": after.users,
        "exposures_left": after.exposures,
    }
    tagged_dfs = (
        df.selectExpr("id_organizacion", f"1 AS {name}") for name, df in tables.items()
    )
    counts = aliased_columns(
        usuarios_borrados="count(users) - count(users_left)",
        exposiciones_borradas="count(exposures) - count(exposures_left)",
        usuarios_restantes="count(users_left)",
        exposiciones_restantes="count(exposures_left)",
    )
    return union_all(tagged_dfs).groupBy("id_organizacion").agg(*counts)

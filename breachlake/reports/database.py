"""Publish the model as a database with persistent views and functions; clients install nothing."""

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from breachlake.plans.catalog import register_store
from breachlake.reports import sql_api, views
from breachlake.schema import DATED_EXPOSURE, KEYED_TABLES
from breachlake.session import run_concurrently
from breachlake.sources.store import TableStore

_INDICATORS = (sql_api.DAYS_FUNCTION, sql_api.USERS_FUNCTION, sql_api.CRITICAL_FUNCTION)
DATABASE_OBJECTS = (
    *views.VIEWS,
    *_INDICATORS,
    sql_api.REPORT_FUNCTION,
    sql_api.HISTORY_FUNCTION,
)

# The columns and FROM clause of each view. {0} is a placeholder for the database name.
_VIEW_SOURCES = {
    views.EXPOSURE_VIEW: (
        views.EXPOSURE_DETAIL_COLUMNS,
        """{0}.brecha_usuario_tipo_dato
        JOIN {0}.organizacion USING (id_organizacion)
        JOIN {0}.brecha_seguridad USING (id_brecha_seguridad)
        JOIN {0}.usuario USING (id_usuario)
        JOIN {0}.tipo_dato_expuesto USING (id_tipo_dato_expuesto)
        JOIN {0}.categoria_sensibilidad USING (id_categoria_sensibilidad)""",
    ),
    views.BREACH_VIEW: (
        views.BREACH_DETAIL_COLUMNS,
        """{0}.brecha_seguridad
        JOIN {0}.organizacion USING (id_organizacion)
        JOIN {0}.sector_economico USING (id_sector_economico)
        JOIN (SELECT id_pais, nombre_pais AS pais_organizacion FROM {0}.pais)
            ON id_pais = id_pais_organizacion
        JOIN {0}.vector_ataque USING (id_vector_ataque)
        JOIN {0}.severidad_incidente USING (id_severidad_incidente)""",
    ),
}


def publish_database(store: TableStore, database: str) -> None:
    """Register the store's tables in ``database`` and create or replace ``DATABASE_OBJECTS``.

    The objects are not materialized. The history function ignores case and accents in user codes.
    Spark resolves table functions only in the current database, so clients must run ``USE`` first.
    """
    refresh_tables(store, database)
    for name, (columns, source) in _VIEW_SOURCES.items():
        query = f"SELECT {', '.join(columns)} FROM {source.format(database)}"
        store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    installer = sql_api.RoutineInstaller(store.spark, database)
    installer.define_indicators()
    installer.define_report()
    installer.define_history(sql_api.HISTORY_FUNCTION, any_case=True)


def refresh_tables(store: TableStore, database: str) -> None:
    """Re-register the tables so the views and routines reflect the store's latest loads."""
    register_store(store, database, (*KEYED_TABLES, DATED_EXPOSURE))


def list_database_objects(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of the persistent tables, views and routines in ``database``."""
    tables = spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").collect()
    routines = spark.sql(f"SHOW USER FUNCTIONS IN {database}").collect()
    routine_names = [
        row.function.rpartition(".")[2] for row in routines if "." in row.function
    ]
    return sorted([row.tableName for row in tables] + routine_names)


def collect_object_metrics(
    spark: SparkSession,
    database: str,
    reference_date: date | None,
    user_code: str | None,
) -> dict[str, int]:
    """Query one metric per object: its row count or, for an indicator, its sum over breaches."""
    spark.sql(f"USE {database}")
    calls = [f"{sql_api.REPORT_FUNCTION}(:day)", f"{sql_api.HISTORY_FUNCTION}(:code)"]
    sum_exprs = ", ".join(f"nvl(sum(bigint({name})), 0)" for name in _INDICATORS)
    indicator_exprs = ", ".join(
        f"{name}(id_brecha_seguridad) AS {name}" for name in _INDICATORS
    )
    queries = [
        *(f"SELECT count(*) FROM {view}" for view in views.VIEWS),
        f"SELECT {sum_exprs} FROM (SELECT {indicator_exprs} FROM brecha_seguridad)",
        *(f"SELECT count(*) FROM {call}" for call in calls),
    ]

    def run_query(query: str) -> tuple:
        return spark.sql(query, {"day": reference_date, "code": user_code}).first()

    results = run_concurrently(spark, [partial(run_query, query) for query in queries])
    return dict(
        zip(DATABASE_OBJECTS, (value for row in results for value in row), strict=True)
    )

"""SQL interface to the model, its views and its reports.

The routines are Spark SQL functions. The optimizer inlines them, so a per-row call becomes a
join, and their arguments are pushed down to the scans as filters. They are installed either as
temporary functions in a session, or as persistent functions in a database whose tables they read.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from breachlake import schema
from breachlake.functions.expressions import (
    DAYS_TO_DETECTION,
    IS_CRITICAL_DATA,
    IS_SEVERE,
    in_year_ending,
)
from breachlake.functions.text import ascii_lower, fold_case_and_accents
from breachlake.model import Model
from breachlake.operators.joins import short_hash_sql
from breachlake.reports import views
from breachlake.reports.critical import REPORT_COLUMNS
from breachlake.reports.history import HISTORY_COLUMNS, NO_CODE, NOTICE
from breachlake.schema import DETECTION_DATE_COPY_COLUMN, Table

# Function names exposed to SQL clients.
DAYS_FUNCTION = "fn_dias_hasta_deteccion"
USERS_FUNCTION = "fn_usuarios_afectados_brecha"
CRITICAL_FUNCTION = "fn_brecha_expuso_dato_critico"
BREACH_INDICATORS_FUNCTION = "sp_indicadores_brecha"
REPORT_FUNCTION = "sp_brechas_criticas_ultimo_anio"
HISTORY_FUNCTION = "sp_historial_exposicion_usuario"
CASE_INSENSITIVE_HISTORY_FUNCTION = "sp_historial_exposicion_usuario_flexible"
NOTICE_FUNCTION = "sp_historial_o_aviso"

# Temporary view over ``Model.dated_exposures``.
_DATED_VIEW = "v_exposicion_fechada"

_BREACH_ID = schema.BREACH.id
_CHRONOLOGICAL_ORDER_SQL = """ORDER BY fecha_notificacion_usuario NULLS LAST, codigo_brecha,
    nombre_tipo_dato_expuesto, nombre_organizacion"""


@dataclass(frozen=True)
class RoutineInstaller:
    """Creates or replaces SQL functions in ``database``, or temporary ones if it is not set."""

    spark: SparkSession
    database: str | None = None

    def define_indicators(self) -> None:
        """Define the three indicators as scalar functions that take a breach id.

        Two of them unpack the same subquery, so a statement that calls both scans the exposures
        once. A constant id, or a filter on the id, is pushed down to that scan.
        """
        days_sql = f"""
            SELECT max({DAYS_TO_DETECTION}) FROM {self[schema.BREACH]} WHERE {_BREACH_ID} = brecha"""
        packed_sql = f"""coalesce((
            SELECT max(2 * usuarios_afectados + int(expuso_dato_critico))
            FROM ({self._impact(self._dated_exposures)}) WHERE {_BREACH_ID} = brecha), 0)"""
        self._define(f"{DAYS_FUNCTION}(brecha bigint) RETURNS int", f"({days_sql})")
        self._define(
            f"{USERS_FUNCTION}(brecha bigint) RETURNS int", f"int({packed_sql} DIV 2)"
        )
        self._define(
            f"{CRITICAL_FUNCTION}(brecha bigint) RETURNS boolean",
            f"{packed_sql} % 2 = 1",
        )

    def define_card(self) -> None:
        """Define a table function that returns indicators by breach code, reading only that breach."""
        exposures_sql = f"(SELECT * FROM {self._dated_exposures} WHERE {_in_range_sql(_BREACH_ID, 'wanted')})"
        body = f"""
            WITH wanted AS (SELECT * FROM {self[schema.BREACH]} WHERE codigo_brecha = codigo)
            SELECT codigo_brecha, {DAYS_TO_DETECTION} AS dias_hasta_deteccion,
                   int(coalesce(usuarios_afectados, 0)) AS usuarios_afectados,
                   coalesce(expuso_dato_critico, false) AS expuso_dato_critico
            FROM wanted LEFT JOIN ({self._impact(exposures_sql)}) USING ({_BREACH_ID})"""
        self._define(f"{BREACH_INDICATORS_FUNCTION}(codigo string) RETURNS TABLE", body)

    def define_report(self) -> None:
        """Define the critical breaches report as a table function; an omitted or null date is today.

        Exposure files with detection dates outside the year are skipped. A prefilter on short
        hashes of the candidate breach ids drops nearly all other exposures before the first shuffle.
        """
        end_date_sql = "coalesce(fecha, current_date())"
        body = f"""
            WITH candidates AS (
                SELECT * FROM {self[schema.BREACH]}
                SEMI JOIN (SELECT * FROM {self[schema.SEVERITY]} WHERE {IS_SEVERE})
                    USING (id_severidad_incidente)
                WHERE {in_year_ending("fecha_deteccion_brecha", end_date_sql)}
            ), relevant AS (
                {_prefilter_by_hash_sql(self._dated_exposures, "candidates", _BREACH_ID)}
                WHERE {DETECTION_DATE_COPY_COLUMN} IS NULL OR {in_year_ending(DETECTION_DATE_COPY_COLUMN, end_date_sql)}
            )
            SELECT {", ".join(REPORT_COLUMNS)}
            FROM ({self._impact("relevant")})
            JOIN candidates USING ({_BREACH_ID})
            JOIN {self[schema.ORGANIZATION]} USING (id_organizacion)
            JOIN {self[schema.VECTOR]} USING (id_vector_ataque)
            WHERE expuso_dato_critico
            ORDER BY usuarios_afectados DESC, codigo_brecha"""
        self._define(f"{REPORT_FUNCTION}(fecha date DEFAULT NULL) RETURNS TABLE", body)

    def define_history(self, name: str, any_case: bool) -> None:
        """Define a table function for a user code's history; ``any_case`` ignores case and accents."""
        body = f"WITH {self._history(any_case)} SELECT * FROM history {_CHRONOLOGICAL_ORDER_SQL}"
        self._define(f"{name}(codigo string) RETURNS TABLE", body)

    def define_history_or_notice(self) -> None:
        """Define a case-insensitive history function; an unknown code yields one ``mensaje`` row."""
        body = f"""
            WITH {self._history(any_case=True)}, notice AS (
                SELECT concat('{NOTICE}', coalesce(codigo, '{NO_CODE}')) AS mensaje
                FROM (SELECT count(*) AS found FROM users) WHERE found = 0
            )
            SELECT string(NULL) AS mensaje, * FROM history
            UNION ALL SELECT mensaje{", NULL" * len(HISTORY_COLUMNS)} FROM notice
            {_CHRONOLOGICAL_ORDER_SQL}"""
        self._define(f"{NOTICE_FUNCTION}(codigo string) RETURNS TABLE", body)

    def __getitem__(self, table: Table) -> str:
        return f"{self.database}.{table.name}" if self.database else table.name

    @property
    def _dated_exposures(self) -> str:
        return self[schema.DATED_EXPOSURE] if self.database else _DATED_VIEW

    def _impact(self, exposures_sql: str) -> str:
        """Build a query for each breach's affected user count and critical data flag.

        Grouping by user first spreads a skewed breach across tasks.
        """
        return f"""
            SELECT {_BREACH_ID}, count(*) AS usuarios_afectados,
                   bool_or(critical) AS expuso_dato_critico
            FROM (SELECT {_BREACH_ID}, bool_or({IS_CRITICAL_DATA}) AS critical
                  FROM {exposures_sql}
                  LEFT JOIN {self[schema.DATA_TYPE]} USING (id_tipo_dato_expuesto)
                  LEFT JOIN {self[schema.CATEGORY]} USING (id_categoria_sensibilidad)
                  GROUP BY {_BREACH_ID}, id_usuario)
            GROUP BY {_BREACH_ID}"""

    def _history(self, any_case: bool) -> str:
        """Build the CTEs for the ``users`` matching ``codigo`` and their unordered ``history``.

        The user id range is pushed down to the exposure scan. The rebalance lets the downstream
        sort sample the few matching rows instead of repeating the scan.
        """
        match_condition = prefilter_condition = "codigo_usuario = codigo"
        if any_case:
            match_condition = f"{fold_case_and_accents('codigo_usuario')} = {fold_case_and_accents('codigo')}"
            # Full case and accent folding blocks pushdown, so the id range uses ASCII folding only.
            prefilter_condition = (
                "octet_length(codigo_usuario || codigo) > length(codigo_usuario || codigo)"
                f" OR {ascii_lower('codigo_usuario')} = {ascii_lower('codigo')}"
            )
        return f"""
            possible AS (SELECT * FROM {self[schema.USER]} WHERE {prefilter_condition}),
            users AS (SELECT id_usuario FROM {self[schema.USER]} WHERE {match_condition}),
            own AS (
                {_prefilter_by_hash_sql(self[schema.EXPOSURE], "possible", "id_usuario")}
                WHERE {_in_range_sql("id_usuario", "possible")}
            ), history AS (
                SELECT /*+ REBALANCE */ {", ".join(HISTORY_COLUMNS)}
                FROM own
                SEMI JOIN users USING (id_usuario)
                JOIN {self[schema.ORGANIZATION]} USING (id_organizacion)
                JOIN {self[schema.BREACH]} USING ({_BREACH_ID})
                JOIN {self[schema.DATA_TYPE]} USING (id_tipo_dato_expuesto)
                JOIN {self[schema.CATEGORY]} USING (id_categoria_sensibilidad)
            )"""

    def _define(self, signature: str, body: str) -> None:
        prefix = (
            f"FUNCTION {self.database}." if self.database else "TEMPORARY FUNCTION "
        )
        self.spark.sql(f"CREATE OR REPLACE {prefix}{signature} RETURN {body}")


def install(model: Model) -> None:
    """Register the ten tables, both detail views and all routines, replacing existing ones."""
    _register_temp_views(model, schema.TABLES)
    for view in views.VIEWS:
        views.register_view(model, view)
    install_indicators(model)
    install_report(model)
    install_history(model)
    RoutineInstaller(model.spark).define_card()


def install_indicators(model: Model) -> None:
    """Install the three indicators as scalar functions that take a breach id."""
    _register_temp_views(
        model, [schema.BREACH, schema.DATED_EXPOSURE]
    ).define_indicators()


def install_report(model: Model) -> None:
    """Install the critical breaches report as a table function; an omitted or null date is today."""
    parent_tables = [schema.BREACH, schema.SEVERITY, schema.ORGANIZATION, schema.VECTOR]
    _register_temp_views(model, [*parent_tables, schema.DATED_EXPOSURE]).define_report()


def install_history(model: Model) -> None:
    """Install the user history functions: exact, case-insensitive and with a not-found message."""
    installer = _register_temp_views(
        model, [schema.USER, schema.BREACH, schema.ORGANIZATION, schema.EXPOSURE]
    )
    installer.define_history(HISTORY_FUNCTION, any_case=False)
    installer.define_history(CASE_INSENSITIVE_HISTORY_FUNCTION, any_case=True)
    installer.define_history_or_notice()


def list_installed_routines(spark: SparkSession) -> list[str]:
    """Return the sorted names of the routines available in this session."""
    return sorted(
        row.function for row in spark.sql("SHOW USER FUNCTIONS 'fn_*|sp_*'").collect()
    )


def _register_temp_views(model: Model, tables: Iterable[Table]) -> RoutineInstaller:
    """Register ``tables`` and both sensitivity lookup tables as temp views; return an installer."""
    for table in {*tables, schema.DATA_TYPE, schema.CATEGORY}:
        if table is schema.DATED_EXPOSURE:
            model.dated_exposures.createOrReplaceTempView(_DATED_VIEW)
        else:
            model.for_join(table).createOrReplaceTempView(table.name)
    return RoutineInstaller(model.spark)


def _in_range_sql(column: str, relation: str) -> str:
    """Build a predicate that bounds ``column`` by its minimum and maximum in ``relation``."""
    # Spark would merge min and max into one struct, whose fields it cannot push down to Parquet.
    min_sql, max_sql = (
        f"(SELECT {column} FROM {relation} ORDER BY 1 {direction} NULLS LAST LIMIT 1)"
        for direction in ("ASC", "DESC")
    )
    return f"{column} >= {min_sql} AND {column} <= {max_sql}"


def _prefilter_by_hash_sql(relation: str, key_relation: str, column: str) -> str:
    """Build the SQL equivalent of ``joins.prefilter_by_hash``."""
    return f"""
        SELECT /*+ BROADCAST(hashes) */ * FROM {relation}
        SEMI JOIN (SELECT DISTINCT {short_hash_sql(column)} AS short_hash FROM {key_relation}) AS hashes
            ON {short_hash_sql(column)} = short_hash"""

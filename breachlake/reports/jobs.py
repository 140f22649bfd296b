"""Reporting jobs that read from a data folder.

``output`` is the job's output directory. It defaults to a new folder under the shared folder.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from breachlake.functions.delimited import (
    COMMA_DIALECT,
    SEMICOLON_DIALECT,
    ExportDialect,
)
from breachlake.loading import loads
from breachlake.model import Model
from breachlake.operators.frames import create_literal_df, union_all
from breachlake.reports import backfill, critical, history, indicators, sql_api, views
from breachlake.reports.database import (
    list_database_objects,
    collect_object_metrics,
    publish_database,
    refresh_tables,
)
from breachlake.scratch import resolve_output_folder
from breachlake.session import run_concurrently
from breachlake.sources.exports import export_csv, export_report
from breachlake.sources.store import TableStore
from breachlake.sources.tables import read_sheet

log = logging.getLogger(__name__)


def critical_breaches_report(
    spark: SparkSession,
    data_dir: str,
    reference_date: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rank and export the severe breaches of the last year that exposed critical data.

    The year ends on ``reference_date``; None means today.
    """
    report_df = critical.critical_breaches(
        Model.from_folder(spark, data_dir), reference_date
    )
    return export_report(
        report_df, resolve_output_folder(spark, output, "critical-breaches")
    )


def user_history_report(
    spark: SparkSession,
    data_dir: str,
    user_code: str | None,
    output: str | None = None,
) -> DataFrame:
    """Export one user's exposure history, logging a warning if the user code is unknown."""
    model = Model.from_folder(spark, data_dir)
    history_df = history.user_history(model, user_code)
    report_df = export_report(
        history_df, resolve_output_folder(spark, output, "user-history"), personal=True
    )
    if report_df.isEmpty() and (
        message := history.unknown_user_notice(model, user_code)
    ):
        log.warning("%s", message)
    return report_df


def critical_breaches_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Summarize the critical breaches report as of every month end in a period."""
    return backfill.build_month_end_summaries(
        Model.from_folder(spark, data_dir), first_month, last_month
    )


def critical_notification_list(
    spark: SparkSession, data_dir: str, reference_date: date | None = None
) -> DataFrame:
    """List users in the reported breaches with their exposed data and pending notifications."""
    return critical.users_to_notify(Model.from_folder(spark, data_dir), reference_date)


def compare_report_exports(
    spark: SparkSession,
    data_dir: str,
    earlier_date: date,
    later_date: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the report for two dates, one in each CSV dialect, and reconcile the exports."""
    model = Model.from_folder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "report-exports")

    def round_trip_report(
        name: str, report_date: date | None, dialect: ExportDialect
    ) -> DataFrame:
        report_df = critical.critical_breaches(model, report_date)
        return export_csv(report_df, f"{output_dir}/{name}", dialect).rows()

    exports = [
        partial(round_trip_report, "earlier", earlier_date, SEMICOLON_DIALECT),
        partial(round_trip_report, "later", later_date, COMMA_DIALECT),
    ]
    return critical.compare_reports(*run_concurrently(spark, exports))


def user_histories_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored exposure history of every user in the sheet."""
    return history.user_histories(
        Model.from_folder(spark, data_dir), read_sheet(spark, data_dir)
    )


def user_request_status(
    spark: SparkSession,
    data_dir: str,
    direct_requests: Sequence[str] = (),
) -> DataFrame:
    """Report whether a user exists for each code in the sheet or in ``direct_requests``."""
    direct_df = create_literal_df(
        spark, "codigo_usuario string", [(code,) for code in direct_requests]
    )
    requests_df = read_sheet(spark, data_dir).select("codigo_usuario").union(direct_df)
    return history.request_status(Model.from_folder(spark, data_dir), requests_df)


def days_to_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from occurrence to detection for every breach id in the model."""
    model = Model.from_folder(spark, data_dir)
    return indicators.with_days_to_detection(indicators.all_breach_ids(model), model)


def affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct affected users for every breach id in the model."""
    model = Model.from_folder(spark, data_dir)
    return indicators.with_affected_users(indicators.all_breach_ids(model), model)


def exposed_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether critical data was exposed for every breach id in the model."""
    model = Model.from_folder(spark, data_dir)
    return indicators.with_critical_flag(indicators.all_breach_ids(model), model)


def breach_card(spark: SparkSession, data_dir: str, breach_code: str) -> DataFrame:
    """Look up one breach by its code and return its three indicators."""
    return indicators.indicators_of(Model.from_folder(spark, data_dir), breach_code)


def exposure_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the denormalized view of all exposures."""
    return views.register_view(Model.from_folder(spark, data_dir), views.EXPOSURE_VIEW)


def breach_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the denormalized view of all breaches."""
    return views.register_view(Model.from_folder(spark, data_dir), views.BREACH_VIEW)


def exposure_view_for_user(
    spark: SparkSession, data_dir: str, user_code: str | None
) -> DataFrame:
    """Return the exposure detail view filtered to one user."""
    model = Model.from_folder(spark, data_dir)
    return views.exposure_detail(
        history.narrowed_to(model, history.find_users(model, user_code))
    )


def slowest_detections(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the breaches that went undetected the longest."""
    return views.get_longest_undetected_breaches(
        Model.from_folder(spark, data_dir), count
    )


def rebuilt_sheet_first_rows(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Rebuild the first rows of the sheet from the model to spot-check a completed load."""
    return views.preview_sheet_rows(Model.from_folder(spark, data_dir), count)


def export_comma_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the breach detail view as comma-delimited CSV and return each breach's raw record."""
    view_df = views.breach_detail(Model.from_folder(spark, data_dir))
    export = export_csv(
        view_df, resolve_output_folder(spark, output, "breach-detail"), COMMA_DIALECT
    )
    return export.records(keys=["codigo_brecha"])


def export_semicolon_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the exposure detail view as semicolon-delimited CSV and return the raw records."""
    view_df = views.exposure_detail(Model.from_folder(spark, data_dir))
    return export_csv(
        view_df,
        resolve_output_folder(spark, output, "exposure-detail"),
        SEMICOLON_DIALECT,
    ).records()


def sql_breach_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install the three indicators as SQL functions and call them for every breach."""
    sql_api.install_indicators(Model.from_folder(spark, data_dir))
    log.info(
        "installed routines: %s", ", ".join(sql_api.list_installed_routines(spark))
    )
    return spark.sql(f"""
        SELECT codigo_brecha,
               {sql_api.DAYS_FUNCTION}(id_brecha_seguridad) AS dias_hasta_deteccion,
               {sql_api.USERS_FUNCTION}(id_brecha_seguridad) AS usuarios_afectados,
               {sql_api.CRITICAL_FUNCTION}(id_brecha_seguridad) AS expuso_dato_critico
        FROM brecha_seguridad
        """)


def sql_critical_breaches(
    spark: SparkSession, data_dir: str, reference_date: date | None = None
) -> DataFrame:
    """Install the critical breaches report as a SQL table function and call it with a date."""
    sql_api.install_report(Model.from_folder(spark, data_dir))
    return spark.sql(
        f"SELECT * FROM {sql_api.REPORT_FUNCTION}(:day)", {"day": reference_date}
    )


def sql_user_history_any_case(
    spark: SparkSession, data_dir: str, user_code: str | None
) -> DataFrame:
    """Install and call the case-insensitive SQL table function for a user's history."""
    sql_api.install_history(Model.from_folder(spark, data_dir))
    query = f"SELECT * FROM {sql_api.CASE_INSENSITIVE_HISTORY_FUNCTION}(:code)"
    return spark.sql(query, {"code": user_code})


def sql_user_history_notice(
    spark: SparkSession, data_dir: str, user_codes: Sequence[str | None]
) -> DataFrame:
    """Query each distinct user code's history in SQL; unknown codes return a not-found message."""
    sql_api.install_history(Model.from_folder(spark, data_dir))
    query = f"SELECT string(:code) AS codigo_solicitado, * FROM {sql_api.NOTICE_FUNCTION}(:code)"
    return union_all(
        spark.sql(query, {"code": code}) for code in dict.fromkeys(user_codes)
    )


def publish_model_database(
    spark: SparkSession,
    data_dir: str,
    user_code: str | None,
    reference_date: date | None = None,
    output: str | None = None,
    database: str = "brechas",
) -> DataFrame:
    """Publish a copy of the model with its views and routines, and merge the sheet into it.

    Return each object's metric before and after the merge, queried from a new session with the
    given user code and date.
    """
    store = TableStore(spark, resolve_output_folder(spark, output, "published-model"))
    loads.copy_model(store, data_dir)
    publish_database(store, database)
    log.info(
        "%s holds %s",
        database,
        ", ".join(list_database_objects(spark.newSession(), database)),
    )
    before = collect_object_metrics(
        spark.newSession(), database, reference_date, user_code
    )
    loads.merge_sheet(store, read_sheet(spark, data_dir))
    refresh_tables(store, database)
    after = collect_object_metrics(
        spark.newSession(), database, reference_date, user_code
    )
    metrics = [(name, before[name], after[name]) for name in before]
    return create_literal_df(
        spark, "objeto string, antes bigint, despues bigint", metrics
    )

"""Acceptance entry points that run jobs with fixed dates and codes for reproducible results.

The underlying jobs default to the current date and require an explicit user or breach code. The
SQL specifications define the expected results for the values below.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlake.analytics import jobs as analytics
from breachlake.loading import jobs as loading
from breachlake.model import Model
from breachlake.plans import jobs as plans
from breachlake.reports import jobs as reports
from breachlake.schema import USER
from breachlake.streaming import jobs as streaming

REPORT_DATE = date(2026, 10, 2)
FOLLOW_UP_DATE = date(2026, 10, 7)
LEAP_DAY = date(2024, 2, 29)
BACKFILL_MONTHS = (date(2022, 1, 1), date(2026, 9, 1))
TRAINING_CUTOFF = date(2026, 1, 1)

BREACH_CODE = "BR-00001"
USER_CODE = "US-002823"
UNKNOWN_USER_CODE = "US-999999"


def files_to_critical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.files_to_critical_report(spark, data_dir, REPORT_DATE)


def maintain_model_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.maintain_model_in_place(spark, data_dir, REPORT_DATE)


def critical_breaches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.critical_breaches_report(spark, data_dir, REPORT_DATE)


def user_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_history_report(spark, data_dir, USER_CODE)


def critical_breaches_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.critical_breaches_backfill(spark, data_dir, *BACKFILL_MONTHS)


def critical_notification_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.critical_notification_list(spark, data_dir, REPORT_DATE)


def compare_report_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compare_report_exports(spark, data_dir, REPORT_DATE, FOLLOW_UP_DATE)


def user_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_request_status(spark, data_dir, [UNKNOWN_USER_CODE])


def breach_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.breach_card(spark, data_dir, BREACH_CODE)


def exposure_view_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exposure_view_for_user(spark, data_dir, USER_CODE)


def sql_critical_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sql_critical_breaches(spark, data_dir, LEAP_DAY)


def sql_user_history_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sql_user_history_any_case(spark, data_dir, USER_CODE.lower())


def sql_user_history_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a known user, an unknown user, a null code and a user with no exposures."""
    model = Model.from_folder(spark, data_dir)
    unexposed_users = model.users.join(
        model.exposures.select(USER.id).distinct(), USER.id, "anti"
    )
    (unexposed_user_code,) = unexposed_users.selectExpr("min(codigo_usuario)").first()
    user_codes = [USER_CODE, UNKNOWN_USER_CODE, None, unexposed_user_code]
    return reports.sql_user_history_notice(spark, data_dir, user_codes)


def publish_model_database(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.publish_model_database(spark, data_dir, USER_CODE, REPORT_DATE)


def missed_notification_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.missed_notification_deadlines(spark, data_dir, as_of=REPORT_DATE)


def predict_breach_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.predict_breach_cost(spark, data_dir, TRAINING_CUTOFF)


def predict_breach_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.predict_breach_severity(spark, data_dir, TRAINING_CUTOFF)


def tune_critical_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.tune_critical_breaches(spark, data_dir, REPORT_DATE)


def tune_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.tune_user_history(spark, data_dir, USER_CODE)


def tuning_evidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.tuning_evidence_report(spark, data_dir, USER_CODE, REPORT_DATE)


def stream_critical_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.stream_critical_breaches(spark, data_dir, REPORT_DATE)

"""Analytics jobs that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlake import defaults
from breachlake.analytics import (
    linkage,
    outliers,
    predictions,
    rollups,
    sketches,
    timing,
)
from breachlake.analytics.segments import compute_risk_segments
from breachlake.model import Model
from breachlake.schema import EXPOSURE
from breachlake.scratch import resolve_output_folder
from breachlake.sources.store import TableStore


def user_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exposure frequency, severity and notification dates per user."""
    return rollups.user_summaries(Model.from_folder(spark, data_dir))


def organization_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard of breaches, cost, duration and affected users per organization."""
    return rollups.scorecards(Model.from_folder(spark, data_dir))


def sector_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total breaches, records, cost and distinct users by sector and country, with subtotals."""
    return rollups.sector_country_cube(Model.from_folder(spark, data_dir))


def monthly_vector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each attack vector's monthly metrics with the previous month and trailing year."""
    return rollups.vector_trend(Model.from_folder(spark, data_dir))


def cross_border_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected users by organization country and user country."""
    return rollups.country_pairs(Model.from_folder(spark, data_dir))


def data_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of exposed data types that co-occur for the same user and breach."""
    return rollups.types_leaked_together(Model.from_folder(spark, data_dir))


def notification_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from breach detection to user notification per organization."""
    return timing.compute_delays_by_organization(Model.from_folder(spark, data_dir))


def missed_notification_deadlines(
    spark: SparkSession,
    data_dir: str,
    deadline_days: int = defaults.NOTIFICATION_DEADLINE_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """List breaches that missed the notification deadline, with late and pending user counts."""
    return timing.find_missed_deadlines(
        Model.from_folder(spark, data_dir), deadline_days, as_of
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 of the days from occurrence to notification per attack vector."""
    return timing.compute_delays_by_vector(Model.from_folder(spark, data_dir))


def repeat_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each breach who were already exposed in an earlier breach."""
    return timing.count_prior_exposures(Model.from_folder(spark, data_dir))


def approx_affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per breach with HyperLogLog sketches, for dashboards."""
    return sketches.estimate_affected_users(Model.from_folder(spark, data_dir))


def approx_rolling_year_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a user sketch per sector and month, then estimate trailing-year users from them."""
    store = TableStore(spark, resolve_output_folder(spark, output, "monthly-sketches"))
    monthly_sketches = sketches.build_monthly_sketches(
        Model.from_folder(spark, data_dir)
    )
    store.replace({sketches.MONTHLY_SKETCHES: monthly_sketches})
    stored_sketches = store.read(
        sketches.MONTHLY_SKETCHES, sketches.MONTHLY_SKETCHES_SCHEMA
    )
    return sketches.estimate_trailing_year_users(stored_sketches)


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent ids in the exposure table to help choose its storage layout."""
    columns = [*EXPOSURE.primary_key, "id_organizacion"]
    return sketches.find_heavy_hitters(
        Model.from_folder(spark, data_dir).exposures, columns, share
    )


def linked_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users sharing an email hash or pseudonym so an access request covers all of them."""
    return linkage.group_linked_identities(Model.from_folder(spark, data_dir))


def breach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breaches connected by shared users and count the organizations in each cluster."""
    return linkage.cluster_breaches_by_shared_users(Model.from_folder(spark, data_dir))


def approx_similar_breaches(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find breach pairs with similar sets of affected users, such as duplicate incidents."""
    return linkage.find_overlapping_breaches(
        Model.from_folder(spark, data_dir), threshold
    )


def predict_breach_cost(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Predict the cost of recent breaches, training on those detected before the cutoff."""
    return predictions.cost_estimates(Model.from_folder(spark, data_dir), cutoff)


def predict_breach_severity(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    """Predict the severity of recent breaches, training on those detected before the cutoff."""
    return predictions.severity_proposals(Model.from_folder(spark, data_dir), cutoff)


def organization_risk_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster breached organizations into risk segments numbered by increasing exposure."""
    return compute_risk_segments(Model.from_folder(spark, data_dir), segments)


def unusual_breaches(
    spark: SparkSession, data_dir: str, significance: float = 0.005
) -> DataFrame:
    """List breaches that are outliers for their sector and attack vector, most anomalous first."""
    return outliers.detect_outlier_breaches(
        Model.from_folder(spark, data_dir), significance
    )

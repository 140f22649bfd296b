"""Data quality jobs over a data folder.

``output`` is a job's output folder; it defaults to a new subfolder of the shared folder.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from breachlake import defaults
from breachlake.model import Model
from breachlake.operators.frames import union_all
from breachlake.quality import constraints, delivery, enforcement, reconcile, rules
from breachlake.schema import EXPOSURE, TABLES, Table
from breachlake.scratch import Scratch, resolve_output_folder
from breachlake.sheet import parse_valid_rows
from breachlake.sources.store import TableStore
from breachlake.sources.tables import read_sheet


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every batch: missing, malformed and distinct values, and widths."""
    return delivery.profile_columns(read_sheet(spark, data_dir))


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the severity and sensitivity labels that map to no level and would fail a load."""
    return delivery.summarize_labels(read_sheet(spark, data_dir))


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with conflicting attribute values in the sheet's valid rows."""
    return delivery.find_attribute_conflicts(
        parse_valid_rows(read_sheet(spark, data_dir))
    )


def multi_org_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with multiple organizations in the sheet; a user can have only one."""
    return delivery.find_multi_org_users(read_sheet(spark, data_dir))


def repeated_sheet_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate exposures in the sheet and report whether their dates match."""
    return delivery.find_duplicate_exposures(
        parse_valid_rows(read_sheet(spark, data_dir))
    )


def folded_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sheet's names regardless of case and accents, and count their spellings."""
    return delivery.group_by_folded_name(read_sheet(spark, data_dir))


def lookup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sheet rows that each name-to-id join against the stored model would drop."""
    model = Model.from_folder(spark, data_dir)
    return reconcile.count_unmatched_names(read_sheet(spark, data_dir), model)


def sheet_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the sheet's changes to stored entities, which an insert-only merge would ignore."""
    model = Model.from_folder(spark, data_dir)
    return reconcile.find_attribute_drift(
        parse_valid_rows(read_sheet(spark, data_dir)), model
    )


def table_counts(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, int] = defaults.EXPECTED_ROWS,
) -> DataFrame:
    """Compare actual and expected row counts for the ten model tables."""
    return rules.compare_row_counts(Model.from_folder(spark, data_dir), expected)


def validate_loaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of the four post-load rules and report whether the model passes."""
    return rules.summarize_rule_violations(Model.from_folder(spark, data_dir))


def early_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exposures that were notified before their breach was detected."""
    return rules.find_early_notifications(Model.from_folder(spark, data_dir))


def organization_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users recorded as affected by another organization's breach."""
    return rules.find_organization_mismatches(Model.from_folder(spark, data_dir))


def breaches_without_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the breaches with no exposures; each should have at least one."""
    return rules.find_breaches_without_exposure(Model.from_folder(spark, data_dir))


def users_without_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users with no exposures; each should have at least one."""
    return rules.find_users_without_exposure(Model.from_folder(spark, data_dir))


def multi_date_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who were notified of the same breach on multiple dates."""
    return rules.find_multiple_notification_dates(Model.from_folder(spark, data_dir))


def late_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the users who registered after a breach recorded as affecting them."""
    return rules.find_late_registrations(Model.from_folder(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every primary and unique key for duplicate values."""
    return constraints.audit_unique_keys(Model.from_folder(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every foreign key, single or composite, for orphaned rows."""
    return constraints.audit_foreign_keys(Model.from_folder(spark, data_dir))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the check constraints: levels, size, date order, record count, cost and hash format."""
    return constraints.audit_checks(Model.from_folder(spark, data_dir))


def null_and_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every column for nulls and for strings that exceed its declared width."""
    return constraints.audit_columns(Model.from_folder(spark, data_dir))


def enforce_exposure_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid exposures to a clean table, and quarantine and return the rejected rows."""
    store = TableStore(spark, resolve_output_folder(spark, output, "clean-exposures"))
    with Scratch(spark) as scratch:
        accepted, rejected = enforcement.enforce_exposures(
            Model.from_folder(spark, data_dir), scratch
        )
        store.replace(
            {EXPOSURE.name: accepted, _quarantine_table_name(EXPOSURE): rejected}
        )
    return _read_quarantine(store, EXPOSURE)


def enforce_model_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model's valid rows, quarantine the rest, and count rows by table and status."""
    store = TableStore(spark, resolve_output_folder(spark, output, "clean-model"))
    with Scratch(spark) as scratch:
        results = enforcement.enforce_model(Model.from_folder(spark, data_dir), scratch)
        store.replace(
            {table.name: accepted for table, (accepted, _) in results.items()}
            | {
                _quarantine_table_name(table): rejected
                for table, (_, rejected) in results.items()
            }
        )
    accepted_counts = Model.from_store(store).row_counts()
    rejected = union_all(
        _read_quarantine(store, table).selectExpr(f"'{table.name}' AS tabla", "estado")
        for table in TABLES
    )
    return accepted_counts.selectExpr(
        "tabla", "'aceptada' AS estado", "registros AS filas"
    ).union(rejected.groupBy("tabla", "estado").count())


def _quarantine_table_name(table: Table) -> str:
    return f"{table.name}_en_cuarentena"


def _read_quarantine(store: TableStore, table: Table) -> DataFrame:
    return store.read(_quarantine_table_name(table), f"{table.ddl}, estado string")

"""Entry points for loading a folder of batch files."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlake.loading.loads import load_files
from breachlake.loading.strict import reload_files
from breachlake.model import Model
from breachlake.plans.statistics import analyze_store
from breachlake.quality.rules import summarize_rule_violations
from breachlake.reports import views
from breachlake.reports.critical import critical_breaches
from breachlake.reports.database import publish_database
from breachlake.session import run_concurrently
from breachlake.sources.exports import export_report
from breachlake.sources.store import TableStore

log = logging.getLogger(__name__)

RULE_CHECKS_TABLE = "validaciones"


def load_folder(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    all_or_nothing: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Load batch files into the model in ``model_folder`` and return each table's row count.

    Invalid files and rows are quarantined; with ``all_or_nothing`` they fail the whole load.
    If ``database`` is set, the model is published under that name with its views and routines.
    """
    store = TableStore(spark, model_folder)
    load_files(store, input_folder, all_or_nothing)
    if database:
        publish_database(store, database)
    return Model.from_store(store).row_counts()


def reload_folder(
    spark: SparkSession, input_folder: str, model_folder: str, database: str = "modelo"
) -> DataFrame:
    """Reload the model in ``model_folder`` with strict validation; return each table's row count.

    Headers are skipped without validation and backslash is the escape character. Any validation
    error leaves the existing model unchanged.
    """
    store = TableStore(spark, model_folder)
    reload_files(store, input_folder, database)
    return Model.from_store(store).row_counts()


def analyze_model(
    spark: SparkSession, model_folder: str, database: str = "modelo"
) -> DataFrame:
    """Refresh and return statistics for the model in ``model_folder`` without rewriting it."""
    return analyze_store(TableStore(spark, model_folder), database)


def load_and_report(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    reference_date: date | None = None,
) -> DataFrame:
    """Load batch files, run the rule checks, register the detail views and export the report.

    ``<output_folder>/model`` is a store with the ten tables, the quarantine and the rule checks;
    ``<output_folder>/report`` holds the export. Reruns insert only rows missing from the model.
    """
    store = TableStore(spark, f"{output_folder}/model")
    load_files(store, input_folder)
    model = Model.from_store(store)
    for view in views.VIEWS:
        views.register_view(model, view)
    rule_checks, report = run_concurrently(
        spark,
        [
            lambda: store.add(
                RULE_CHECKS_TABLE, summarize_rule_violations(model)
            ).first(),
            lambda: export_report(
                critical_breaches(model, reference_date), f"{output_folder}/report"
            ),
        ],
    )
    log.log(
        logging.INFO if rule_checks.pasa else logging.WARNING,
        "rule checks: %s",
        rule_checks.asDict(),
    )
    return report

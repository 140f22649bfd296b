"""Staging and loading jobs that run on a data folder.

``output`` is the job's output folder. It defaults to a new subfolder of the shared folder.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlake import schema, sheet
from breachlake.functions.delimited import (
    CHECKED_DIALECT,
    UNCHECKED_DIALECT,
    InputDialect,
)
from breachlake.functions.expressions import aliased_columns
from breachlake.functions.forms import label_to_level
from breachlake.loading import (
    erasure,
    loads,
    recurring,
    revisions,
    staging,
    strict,
    unique_users,
    workflow,
)
from breachlake.model import Model
from breachlake.normalization import rebuild
from breachlake.normalization.claims import (
    build_exposure_candidates,
    select_new_exposures,
    find_rejected_rows,
)
from breachlake.normalization.entities import build_catalogs, build_table
from breachlake.operators.frames import create_literal_df
from breachlake.plans.layouts import store_arranged
from breachlake.scratch import Scratch, resolve_output_folder
from breachlake.sources.batch_files import BatchFiles, write_batch_files
from breachlake.sources.store import TableStore
from breachlake.sources.tables import read_lines, read_sheet


class LoadInterruptedError(Exception):
    """Raised to simulate a failure when testing load recovery."""


def validate_csv_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate batch file headers and store the expected and actual header of rejected files."""
    files = BatchFiles.from_lines(read_lines(spark, data_dir))
    store = TableStore(spark, resolve_output_folder(spark, output, "header-gate"))
    store.replace({loads.REJECTED_FILES: staging.find_header_mismatches(files)})
    return staging.validate_headers(files)


def csv_stage_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage well-formed lines from files with a valid header as text, and quarantine the rest."""
    return _stage_lines(read_lines(spark, data_dir), CHECKED_DIALECT, output)


def csv_stage_unchecked(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage files with backslash escapes, blanks as empty strings and no header validation."""
    return _stage_lines(read_lines(spark, data_dir), UNCHECKED_DIALECT, output)


def reconcile_csv_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch file's lines by status: rejected, malformed, invalid or ready to load."""
    return staging.count_lines_by_status(
        BatchFiles.from_lines(read_lines(spark, data_dir))
    )


def cast_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the sheet's numeric, date, hash and level columns, using null for invalid values."""
    columns = (
        "tamano_empleados_organizacion",
        "registros_afectados_total",
        "costo_estimado_total",
        "fecha_ocurrencia",
        "fecha_deteccion",
        "fecha_registro_usuario",
        "fecha_notificacion_usuario",
        "email_hash_usuario",
    )
    return read_sheet(spark, data_dir).select(
        "id_fila",
        *aliased_columns(
            **{
                column: sheet.COLUMN_FORMATS[column].typed(column) for column in columns
            },
            nivel_severidad=label_to_level("severidad_incidente"),
            nivel_sensibilidad=label_to_level("categoria_sensibilidad_dato"),
            valida=sheet.IS_VALID,
        ),
    )


def sheet_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the rows a load into an empty model would reject, with reasons."""
    store = TableStore(spark, resolve_output_folder(spark, output, "rejects"))
    with Scratch(spark) as scratch:
        validated_df = scratch.materialize(
            sheet.with_validation_error(read_sheet(spark, data_dir))
        )
        candidates = build_exposure_candidates(
            sheet.cast_columns(validated_df.filter("motivo IS NULL")), None, scratch
        )
        store.replace(
            {loads.QUARANTINE: find_rejected_rows(validated_df, candidates, scratch)}
        )
    quarantine_df = store.read(loads.QUARANTINE, loads.QUARANTINE_SCHEMA)
    return quarantine_df.select("id_fila", "lote", "motivo", "columna")


def build_name_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sheet's sectors, countries and attack vectors, assigning IDs in name order."""
    return build_catalogs(_read_valid_rows(spark, data_dir), schema.NAME_CATALOGS)


def build_level_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sheet's severity and sensitivity labels, assigning IDs in level order."""
    return build_catalogs(_read_valid_rows(spark, data_dir), schema.LEVEL_CATALOGS)


def build_data_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sheet's data types, taking the category from the first row for each."""
    return build_table(_read_valid_rows(spark, data_dir), schema.DATA_TYPE)


def build_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sheet's organizations, taking attributes from the first valid row for each."""
    return build_table(_read_valid_rows(spark, data_dir), schema.ORGANIZATION)


def build_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sheet's breaches, taking attributes from the first valid row for each."""
    return build_table(_read_valid_rows(spark, data_dir), schema.BREACH)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sheet's users, taking attributes from the first valid row for each."""
    return build_table(_read_valid_rows(spark, data_dir), schema.USER)


def build_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one exposure per breach, user and data type within the same organization."""
    return select_new_exposures(
        build_exposure_candidates(
            _read_valid_rows(spark, data_dir), None, Scratch(spark)
        )
    )


def merge_new_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the sheet's new users to a copy of the stored user table and return them."""
    store = TableStore(spark, resolve_output_folder(spark, output, "new-users"))
    loads.copy_model(store, data_dir, [schema.USER])
    existing_model = Model.from_folder(spark, data_dir)
    new_users = build_table(
        _read_valid_rows(spark, data_dir), schema.USER, existing_model
    )
    return store.add(schema.USER.name, new_users)


def merge_new_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the exposures that the sheet would add to the stored model."""
    existing_model = Model.from_folder(spark, data_dir)
    candidates = build_exposure_candidates(
        _read_valid_rows(spark, data_dir), existing_model, Scratch(spark)
    )
    return candidates.filter("motivo IS NULL").select(
        *sheet.EXPOSURE_KEY,
        "nombre_organizacion",
        "fecha_notificacion_usuario",
        "brecha_nueva",
        "usuario_nuevo",
    )


def merge_sheet_into_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the sheet into a copy of the model and return table row counts before and after."""
    store = _copy_model(
        spark, data_dir, resolve_output_folder(spark, output, "merged-model")
    )
    return _merge_and_count(store, read_sheet(spark, data_dir))


def merge_sheet_case_insensitive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge like ``merge_sheet_into_model``, ignoring case and accents when matching names."""
    store = _copy_model(
        spark, data_dir, resolve_output_folder(spark, output, "merged-model")
    )
    return _merge_and_count(store, read_sheet(spark, data_dir), any_case=True)


def load_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the archived batch files, load them and return row counts for the ten model tables."""
    with _unpack_to_temp_folder(spark, data_dir) as landing_dir:
        return workflow.load_folder(
            spark, landing_dir, resolve_output_folder(spark, output, "loaded-model")
        )


def files_to_critical_report(
    spark: SparkSession,
    data_dir: str,
    reference_date: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Unpack and load the archived batch files, then build the critical breaches report."""
    target = resolve_output_folder(spark, output, "files-to-report")
    with _unpack_to_temp_folder(spark, data_dir) as landing_dir:
        return workflow.load_and_report(spark, landing_dir, target, reference_date)


def load_batches_atomic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each sheet batch atomically and return its status and the model's growth."""
    store = TableStore(spark, resolve_output_folder(spark, output, "batch-model"))
    return loads.load_batches_atomically(store, read_sheet(spark, data_dir)).drop(
        "detalle"
    )


def reload_model_strict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "modelo_recargado",
) -> DataFrame:
    """Attempt a strict full reload of the model from each batch and return each batch's status."""
    store = TableStore(spark, resolve_output_folder(spark, output, "reloaded-model"))
    return strict.reload_batches(store, read_sheet(spark, data_dir), database)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test recovery by interrupting an incremental merge in its second batch and resuming it."""
    target = resolve_output_folder(spark, output, "resumed-model")
    rows = read_sheet(spark, data_dir)
    batch_numbers = loads.list_batch_numbers(rows)
    failing_batch = max(batch_numbers[:2], default=0)

    def inject_failure(label: str | None) -> None:
        if label == loads.format_batch_label(data_dir, failing_batch):
            raise LoadInterruptedError(label)

    with suppress(LoadInterruptedError):
        loads.merge_batches(
            _copy_model(spark, data_dir, target), rows, data_dir, inject_failure
        )
    return loads.merge_batches(TableStore(spark, target), rows, data_dir)


def merge_batches_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge batches into a copy of the model, rejecting any with a duplicate pseudonym or hash."""
    store = _copy_model(
        spark, data_dir, resolve_output_folder(spark, output, "merged-model")
    )
    return unique_users.merge_with_uniqueness_check(store, read_sheet(spark, data_dir))


def maintain_model_in_place(
    spark: SparkSession,
    data_dir: str,
    reference_date: date | None = None,
    output: str | None = None,
    database: str = "modelo_vivo",
) -> DataFrame:
    """Merge each batch into a layout-optimized model, refresh statistics and run both reports.

    The model is copied to ``output`` only on the first run.
    """
    store = TableStore(spark, resolve_output_folder(spark, output, "live-model"))
    if not store.snapshot.version:
        store_arranged(Model.from_folder(spark, data_dir), store)
    rows = read_sheet(spark, data_dir)
    return recurring.load_and_summarize(store, rows, data_dir, database, reference_date)


def revise_breaches_with_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update existing breaches with values from later batches and return the version history."""
    store = TableStore(spark, resolve_output_folder(spark, output, "revised-breaches"))
    model = Model.from_folder(spark, data_dir)
    return revisions.update_breach_history(
        store, model, read_sheet(spark, data_dir), data_dir
    )


def erase_users(
    spark: SparkSession,
    data_dir: str,
    requests: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the model without the requested users and their exposures, and return the audit table.

    ``requests`` is the path to a Parquet table with ``codigo_usuario``. It defaults to the sheet.
    """
    requests_df = (
        spark.read.parquet(requests) if requests else read_sheet(spark, data_dir)
    )
    store = TableStore(spark, resolve_output_folder(spark, output, "erased-model"))
    return erasure.erase(Model.from_folder(spark, data_dir), requests_df, store)


def rebuild_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 19-column text sheet from the stored model."""
    return rebuild.rebuild_text_sheet(Model.from_folder(spark, data_dir))


def sheet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and rebuild the sheet, then count the lost or changed rows per batch."""
    return rebuild.count_normalization_losses(read_sheet(spark, data_dir))


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet.parse_valid_rows(read_sheet(spark, data_dir))


@contextmanager
def _unpack_to_temp_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Unpack the archived batch files into a temporary folder and yield its path."""
    with Scratch(spark) as scratch:
        landing_dir = scratch.new_path()
        write_batch_files(read_lines(spark, data_dir), landing_dir)
        yield landing_dir


def _merge_and_count(
    store: TableStore, rows: DataFrame, any_case: bool = False
) -> DataFrame:
    row_counts = [
        (table.name, store.snapshot.rows(table.name)) for table in schema.TABLES
    ]
    counts_before = create_literal_df(
        store.spark, "tabla string, antes bigint", row_counts
    )
    loads.merge_sheet(store, rows, any_case=any_case)
    return counts_before.join(Model.from_store(store).row_counts(), "tabla").selectExpr(
        "tabla", "antes", "registros - antes AS agregadas", "registros AS despues"
    )


def _copy_model(spark: SparkSession, data_dir: str, target: str) -> TableStore:
    store = TableStore(spark, target)
    loads.copy_model(store, data_dir)
    return store


def _stage_lines(
    lines: DataFrame, dialect: InputDialect, output: str | None
) -> DataFrame:
    spark = lines.sparkSession
    validated_df = staging.validate_line_structure(
        BatchFiles.from_lines(lines), dialect
    )
    store = TableStore(spark, resolve_output_folder(spark, output, "staging"))
    store.replace({loads.QUARANTINE: validated_df.filter("motivo IS NOT NULL")})
    return staging.parse_well_formed_lines(validated_df, dialect)

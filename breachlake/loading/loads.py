"""Insert-only loads into a ``TableStore``: new keys are added and existing rows never change."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from breachlake import sheet
from breachlake.errors import LoadRefused
from breachlake.functions.expressions import aliased_columns
from breachlake.loading import staging
from breachlake.model import Model
from breachlake.normalization.claims import (
    classify_exposure_candidates,
    select_new_exposures,
    flag_existing_exposures,
    find_rejected_rows,
)
from breachlake.normalization.entities import ResolvedEntities
from breachlake.normalization.spellings import (
    canonicalize_spellings,
    with_canonical_labels,
)
from breachlake.operators.frames import create_literal_df
from breachlake.operators.joins import prepare_lookup
from breachlake.plans.layouts import write_arranged
from breachlake.quality.delivery import format_unknown_labels, find_unknown_labels
from breachlake.schema import (
    BREACH,
    DATA_TYPE,
    EXPOSURE,
    KEYED_TABLES,
    ORGANIZATION,
    TABLES,
    USER,
    Table,
)
from breachlake.scratch import Scratch
from breachlake.session import run_concurrently
from breachlake.sources.batch_files import list_hidden_files, read_text
from breachlake.sources.store import TablePart, TableStore

log = logging.getLogger(__name__)

# Rejected rows. Sheet rows carry a batch number; file rows carry a file name and line number.
QUARANTINE = "cuarentena"
QUARANTINE_SCHEMA = f"{sheet.SCHEMA}, archivo string, num_linea bigint, linea string, motivo string, columna string"
REJECTED_FILES = "archivos_rechazados"
REJECTED_FILES_SCHEMA = "archivo string, esperado string, encontrado string"
UNKNOWN_LABELS = "etiquetas_desconocidas"
UNKNOWN_LABELS_SCHEMA = (
    "lote int, columna string, valor string, filas bigint, id_fila bigint"
)

# Row count columns in the load logs, mapped to the tables they count.
SIZE_COLUMNS = {
    "organizaciones": ORGANIZATION,
    "brechas": BREACH,
    "usuarios": USER,
    "exposiciones": EXPOSURE,
}
SIZE_SCHEMA = ", ".join(f"{name} bigint" for name in SIZE_COLUMNS)

LOAD_ATTEMPTS_TABLE = "intentos_de_carga"
LOAD_ATTEMPTS_SCHEMA = f"lote int, filas bigint, filas_invalidas bigint, estado string, {SIZE_SCHEMA}, detalle string"

# Called with the load's label after the parent tables are written and before the exposures are.
ProgressCallback = Callable[[str | None], None]


def copy_model(
    store: TableStore, folder: str, tables: Sequence[Table] = TABLES
) -> None:
    """Initialize an empty store with a copy of the model from a data folder or another store.

    To avoid the copy, merge directly into the store that holds the model.
    """
    if not store.snapshot.version:
        source = Model.from_folder(store.spark, folder)
        store.replace({table.name: source[table] for table in tables})


def get_model_row_counts(store: TableStore) -> list[int]:
    """Return the row count of each table in ``SIZE_COLUMNS``."""
    return [store.snapshot.rows(table.name) for table in SIZE_COLUMNS.values()]


def read_stored_model(store: TableStore) -> Model | None:
    """Return the store's model, or None if it has no rows yet."""
    return (
        Model.from_store(store)
        if any(store.snapshot.rows(t.name) for t in TABLES)
        else None
    )


def write_additions(
    store: TableStore,
    stored: Model | None,
    checked: DataFrame,
    scratch: Scratch,
    after_parents: Callable[[], None] | None = None,
    delivered: DataFrame | None = None,
) -> list[TablePart]:
    """Write a sheet's new rows for the ``stored`` model and the quarantine, without publishing.

    ``checked`` is the output of ``sheet.with_validation_error``, already materialized because it is
    read repeatedly. If its text was rewritten, ``delivered`` supplies the original text for the
    quarantine.
    """
    valid_df = sheet.cast_columns(checked.filter("motivo IS NULL"))
    entities = ResolvedEntities(valid_df, stored, scratch)
    new_rows = {
        t.name: entities.new_rows(t) for t in KEYED_TABLES if entities.count_new(t)
    }

    def classify_candidates() -> DataFrame:
        classified = scratch.materialize(
            classify_exposure_candidates(valid_df, entities)
        )
        may_already_exist = all(
            entities.count_stored(table) for table in (BREACH, USER, DATA_TYPE)
        )
        return (
            flag_existing_exposures(classified, stored, scratch)
            if may_already_exist
            else classified
        )

    candidates, parent_parts = run_concurrently(
        store.spark, [classify_candidates, partial(store.write, new_rows)]
    )
    if after_parents:
        after_parents()

    def write_exposures() -> list[TablePart]:
        breaches = None
        if stored and stored.has_breach_order:
            referenced_breaches = entities.prefilter(stored.breaches, BREACH)
            breaches = referenced_breaches.unionByName(entities.new_rows(BREACH))
        return [write_arranged(store, select_new_exposures(candidates), breaches)]

    def write_quarantine() -> list[TablePart]:
        rejected_df = find_rejected_rows(checked, candidates, scratch)
        if delivered is not None:
            reasons = prepare_lookup(
                rejected_df.select("id_fila", "motivo", "columna"), scratch
            )
            rejected_df = delivered.join(reasons, "id_fila")
        return store.write({QUARANTINE: rejected_df})

    exposure_parts, quarantine_parts = run_concurrently(
        store.spark, [write_exposures, write_quarantine]
    )
    return parent_parts + exposure_parts + quarantine_parts


def merge_sheet(
    store: TableStore,
    rows: DataFrame,
    label: str | None = None,
    on_progress: ProgressCallback | None = None,
    any_case: bool = False,
) -> None:
    """Add a raw sheet's valid rows to the model and quarantine the rest in one atomic publish.

    Existing rows are neither copied nor rewritten. The call is a no-op if ``label`` was already
    published, so retries are safe. With ``any_case``, names, codes and labels are matched ignoring
    case and accents, and the stored spelling is preserved.
    """
    if label and store.has_finished(label):
        log.info("%s is already loaded", label)
        return
    with Scratch(store.spark) as scratch:
        stored_model, original_df = read_stored_model(store), None
        if any_case:
            stored_model, original_df = (
                with_canonical_labels(Model.from_store(store)),
                rows,
            )
            rows = canonicalize_spellings(rows, stored_model, scratch)
        validated_df = scratch.materialize(sheet.with_validation_error(rows))
        after_parents = partial(on_progress, label) if on_progress else None
        new_parts = write_additions(
            store, stored_model, validated_df, scratch, after_parents, original_df
        )
        store.publish(new_parts, label)


def load_files(store: TableStore, folder: str, all_or_nothing: bool = False) -> None:
    """Load a folder of batch files in file name order.

    Rejected files, malformed lines and rejected rows are quarantined; files that Spark treats as
    hidden count as rejected. With ``all_or_nothing``, any of these except a duplicate or
    conflicting row raises ``LoadRefused`` instead.
    """
    hidden_files = list_hidden_files(store.spark, folder)
    if hidden_files and all_or_nothing:
        raise LoadRefused(
            f"{hidden_files[0]} cannot be read under a name that starts with _ or a dot"
        )
    text_df = read_text(store.spark, folder)
    with Scratch(store.spark) as scratch:
        validated_df, rejected_files = staging.stage_text(
            text_df, folder, scratch, text_df.inputFiles()
        )
        if all_or_nothing:
            _require_valid_rows(store, validated_df, rejected_files)
        if hidden_files:
            hidden_file_rows = [(name, sheet.HEADER, None) for name in hidden_files]
            rejected_files = rejected_files.union(
                create_literal_df(store.spark, REJECTED_FILES_SCHEMA, hidden_file_rows)
            )
        merge_staged(store, staging.StagedFiles(validated_df, rejected_files), scratch)


def merge_staged(
    store: TableStore,
    files: staging.StagedFiles,
    scratch: Scratch,
    label: str | None = None,
) -> None:
    """Publish the new model rows, quarantined rows and file rejections from staged batch files."""
    new_parts, rejection_parts = run_concurrently(
        store.spark,
        [
            partial(
                write_additions, store, read_stored_model(store), files.checked, scratch
            ),
            partial(store.write, {REJECTED_FILES: files.refused}),
        ],
    )
    store.publish(new_parts + rejection_parts, label)


def format_batch_label(delivery: str, batch_number: int) -> str:
    return f"{delivery}, batch {batch_number}"


def list_batch_numbers(rows: DataFrame) -> list[int]:
    """Return a sheet's distinct batch numbers in load order."""
    return sorted(row.lote for row in rows.select("lote").distinct().collect())


def merge_batches(
    store: TableStore,
    rows: DataFrame,
    delivery: str,
    on_progress: ProgressCallback | None = None,
) -> DataFrame:
    """Merge a sheet one batch at a time, skipping batches completed by a previous run.

    ``delivery`` identifies the sheet, since batch numbers restart with each delivery. Returns the
    number of rows added and the resulting row count for each batch and table.
    """
    row_counts = []
    for batch_number in list_batch_numbers(rows):
        label = format_batch_label(delivery, batch_number)
        merge_sheet(store, rows.filter(f"lote = {batch_number}"), label, on_progress)
        before, after = store.snapshots_around(label)
        row_counts += [
            (
                batch_number,
                t.name,
                after.rows(t.name) - before.rows(t.name),
                after.rows(t.name),
            )
            for t in TABLES
        ]
    schema = "lote int, tabla string, agregadas bigint, despues bigint"
    return create_literal_df(store.spark, schema, row_counts)


def load_batches_atomically(store: TableStore, rows: DataFrame) -> DataFrame:
    """Load each batch as a transaction; an invalid row rejects its batch but not later ones.

    Unknown labels are written to ``UNKNOWN_LABELS``. Returns this run's rows from
    ``LOAD_ATTEMPTS_TABLE``, with the unknown labels summarized in ``detalle``.
    """
    attempts = []
    with Scratch(store.spark) as scratch:
        validated_df = scratch.materialize(sheet.with_validation_error(rows))
        batch_results = validated_df.groupBy("lote").agg(
            *aliased_columns(
                filas="count(*)",
                filas_invalidas="count(motivo)",
                estado=f"CASE WHEN bool_or({sheet.HAS_UNKNOWN_LABEL}) THEN 'etiqueta_desconocida'"
                " WHEN count(motivo) > 0 THEN 'valor_invalido' ELSE 'cargado' END",
            )
        )
        for result in sorted(batch_results.collect()):
            batch_df, detail = validated_df.filter(f"lote = {result.lote}"), None
            if result.filas_invalidas:
                detail = format_unknown_labels(
                    store.add(UNKNOWN_LABELS, find_unknown_labels(batch_df, ["lote"]))
                )
                log.warning(
                    "batch %s refused: %s %s", result.lote, result.estado, detail or ""
                )
            else:
                store.publish(
                    write_additions(store, read_stored_model(store), batch_df, scratch)
                )
            attempts.append((*result, *get_model_row_counts(store), detail))
    return store.add(
        LOAD_ATTEMPTS_TABLE,
        create_literal_df(store.spark, LOAD_ATTEMPTS_SCHEMA, attempts),
    )


def _require_valid_rows(
    store: TableStore, checked: DataFrame, rejected_files: DataFrame
) -> None:
    if file := rejected_files.orderBy("archivo").first():
        raise LoadRefused(
            f"wrong header in {file.archivo}: expected {file.esperado!r}, found {file.encontrado!r}"
        )
    if invalid_row := checked.filter("motivo IS NOT NULL").orderBy("id_fila").first():
        (labels_part,) = store.write({UNKNOWN_LABELS: find_unknown_labels(checked)})
        if summary := format_unknown_labels(
            labels_part.read(store.spark, UNKNOWN_LABELS_SCHEMA)
        ):
            raise LoadRefused(
                f"unknown labels in {summary}; all are listed in {labels_part.path}"
            )
        location = f"{invalid_row.archivo}, line {invalid_row.num_linea}"
        raise LoadRefused(
            f"{location}: {invalid_row.motivo} {invalid_row.columna or ''}".rstrip()
        )

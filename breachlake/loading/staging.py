"""Parse batch file lines into the sheet's 19 string columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from breachlake import sheet
from breachlake.functions.delimited import CHECKED_DIALECT, InputDialect
from breachlake.functions.expressions import column_map, aliased_columns
from breachlake.functions.text import (
    BYTE_ORDER_MARK,
    strip_byte_order_mark,
    strip_carriage_return,
)
from breachlake.operators.joins import prepare_lookup
from breachlake.scratch import Scratch
from breachlake.sources.batch_files import BatchFiles, NumberedText

WRONG_HEADER = "encabezado"
MALFORMED = "mal_formada"

_LINE_TEXT_SQL = strip_carriage_return("linea")
_FOUND_HEADER_SQL = strip_byte_order_mark(_LINE_TEXT_SQL)


class StagedFiles(NamedTuple):
    """Validated data lines (``checked``) and files rejected for a header mismatch (``refused``).

    ``motivo`` holds each line's first header, structure or value error. ``linea`` keeps the raw
    text only for lines that were not parsed.
    """

    checked: DataFrame
    refused: DataFrame


def validate_headers(files: BatchFiles) -> DataFrame:
    """Return each file's header, whether it is the expected one, and the data line count."""
    line_counts = files.lines.groupBy("archivo").agg(
        *aliased_columns(lineas_de_datos="count(*) - 1")
    )
    return files.first_lines.join(line_counts, "archivo").select(
        "archivo",
        *aliased_columns(encontrado=_FOUND_HEADER_SQL, aceptado=_is_header_sql()),
        "lineas_de_datos",
    )


def find_header_mismatches(files: BatchFiles) -> DataFrame:
    """Return the expected and actual headers for each file where they differ."""
    return _build_header_rejections(files.first_lines.filter(f"NOT {_is_header_sql()}"))


def validate_line_structure(
    files: BatchFiles,
    dialect: InputDialect = CHECKED_DIALECT,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the lines after each file's first, with any header or structure error in ``motivo``.

    The lines are not shuffled: only one header check result per file is joined to them.
    """
    is_header_valid = _is_header_sql() if dialect.checks_header else "true"
    header_results = files.first_lines.select(
        "archivo", *aliased_columns(header_number="num_linea", aceptado=is_header_valid)
    )
    is_well_formed = dialect.is_well_formed(_LINE_TEXT_SQL, len(sheet.COLUMNS))
    reason_sql = (
        f"CASE WHEN NOT aceptado THEN '{WRONG_HEADER}'"
        f" WHEN {is_well_formed} IS NOT TRUE THEN '{MALFORMED}' END"
    )
    return (
        files.lines.join(prepare_lookup(header_results, scratch), "archivo")
        .filter("num_linea > header_number")
        .selectExpr(*files.lines.columns, f"{reason_sql} AS motivo")
    )


def parse_well_formed_lines(
    validated_lines: DataFrame, dialect: InputDialect = CHECKED_DIALECT
) -> DataFrame:
    """Split the lines that passed ``validate_line_structure`` into the sheet's string columns."""
    well_formed_lines = validated_lines.filter("motivo IS NULL")
    return _with_sheet_columns(well_formed_lines, _LINE_TEXT_SQL, dialect).drop(
        "linea", "motivo"
    )


def parse_and_validate_lines(files: BatchFiles) -> DataFrame:
    """Parse and validate lines; ``motivo`` holds the first header, structure or value error."""
    validated_lines = validate_line_structure(files, CHECKED_DIALECT).withColumnRenamed(
        "motivo", "line_fault"
    )
    return _split_and_validate(validated_lines).drop("line_fault")


def stage_text(
    text_df: DataFrame, folder: str, scratch: Scratch, input_files: Sequence[str] = ()
) -> StagedFiles:
    """Parse and validate the text read from ``folder`` in one pass, and materialize it once.

    A line's raw text is stored only if it cannot be reconstructed from the fields, since it is
    needed again only when the file's header turns out to be invalid.
    """
    is_well_formed = CHECKED_DIALECT.is_well_formed(_LINE_TEXT_SQL, len(sheet.COLUMNS))
    parsed_df = _split_and_validate(
        text_df.selectExpr("*", f"if({is_well_formed}, NULL, '{MALFORMED}') line_fault")
    )
    is_reconstructible = """motivo IS NULL AND NOT contains(linea, '"')"""
    compact_columns = column_map(
        linea=f"if({is_reconstructible}, NULL, linea)",
        ending="if(endswith(linea, char(13)), char(13), '')",
    )
    numbered_text = NumberedText(
        parsed_df.withColumns(compact_columns).drop("line_fault"),
        folder,
        scratch,
        input_files,
    )

    raw_line_sql = (
        f"coalesce(linea, concat_ws(',', {', '.join(sheet.COLUMNS)}) || ending)"
    )
    is_header_valid = _is_header_sql("opening")
    output_columns = column_map(
        **{
            column: f"if(accepted, {column}, NULL)"
            for column in (*sheet.COLUMNS, "columna")
        },
        linea=f"if(accepted AND NOT motivo <=> '{MALFORMED}', NULL, {raw_line_sql})",
        motivo=f"if(accepted, motivo, '{WRONG_HEADER}')",
    )
    data_lines = (
        numbered_text.lines()
        .filter("NOT opens_file")
        .selectExpr("*", f"{is_header_valid} AS accepted")
    )
    invalid_headers = numbered_text.first_lines(f"NOT {is_header_valid}").withColumns(
        column_map(linea=raw_line_sql)
    )
    return StagedFiles(
        data_lines.withColumns(output_columns).drop(
            "opens_file", "opening", "ending", "accepted"
        ),
        _build_header_rejections(invalid_headers),
    )


def count_lines_by_status(files: BatchFiles) -> DataFrame:
    """Count each file's data lines by status: header mismatch, malformed, invalid or valid."""
    data_lines = parse_and_validate_lines(files).selectExpr(
        "archivo", "true AS is_data", "motivo"
    )
    file_placeholders = files.first_lines.selectExpr(
        "archivo", "false AS is_data", "NULL AS motivo"
    )
    conditions = {
        "lineas_de_datos": "true",
        "por_encabezado": f"motivo = '{WRONG_HEADER}'",
        "mal_formadas": f"motivo = '{MALFORMED}'",
        "invalidas": f"motivo NOT IN ('{WRONG_HEADER}', '{MALFORMED}')",
        "validas": "motivo IS NULL",
    }
    count_exprs = {
        name: f"count_if(is_data AND {condition})"
        for name, condition in conditions.items()
    }
    return (
        data_lines.union(file_placeholders)
        .groupBy("archivo")
        .agg(*aliased_columns(**count_exprs))
    )


def _is_header_sql(line_sql: str = "linea") -> str:
    prefixes = ("", BYTE_ORDER_MARK)
    endings = ("", r"\r")
    header_variants = (
        f"'{prefix}{sheet.HEADER}{ending}'" for prefix in prefixes for ending in endings
    )
    return f"(({line_sql} IN ({', '.join(header_variants)})) IS TRUE)"


def _build_header_rejections(first_lines: DataFrame) -> DataFrame:
    header_columns = aliased_columns(
        esperado=f"'{sheet.HEADER}'", encontrado=_FOUND_HEADER_SQL
    )
    return first_lines.select("archivo", *header_columns)


def _split_and_validate(lines: DataFrame) -> DataFrame:
    """Parse lines that have no ``line_fault``, and set ``motivo`` and ``columna`` on every line."""
    parsed_df = _with_sheet_columns(
        lines, f"if(line_fault IS NULL, {_LINE_TEXT_SQL}, NULL)", CHECKED_DIALECT
    )
    error_columns = column_map(
        motivo="coalesce(line_fault, motivo)",
        columna="if(line_fault IS NULL, columna, NULL)",
    )
    return sheet.with_validation_error(parsed_df).withColumns(error_columns)


def _with_sheet_columns(
    lines: DataFrame, line_sql: str, dialect: InputDialect
) -> DataFrame:
    field_exprs = [
        f"{dialect.value(f'get(fields, {index})')} AS {column}"
        for index, column in enumerate(sheet.COLUMNS)
    ]
    return (
        lines.selectExpr("*", f"{line_sql} AS content")
        .selectExpr("*", f"{dialect.split('content')} AS fields")
        .selectExpr(*lines.columns, *field_exprs)
    )

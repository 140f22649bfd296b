"""SQL expressions for parsing and formatting delimited lines.

Spark's CSV parser silently repairs stray quotes and short lines, and its writer cannot quote by
data type. Loads must detect malformed lines and exports must match their dialect byte for byte,
so both are implemented as explicit SQL expressions.
"""

from dataclasses import dataclass

from pyspark.sql.types import DateType, StringType, StructField, StructType


@dataclass(frozen=True)
class InputDialect:
    """Parsing options for the comma-separated lines of a batch file."""

    checks_header: bool
    backslash_escapes: bool
    empty_is_null: bool

    @property
    def _field(self) -> str:
        # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
        content_pattern = r'[^"\\]++|\\.|""' if self.backslash_escapes else '[^"]++|""'
        return f'"(?:{content_pattern})*+"|[^",]*+'

    def is_well_formed(self, line: str, num_fields: int) -> str:
        """Return SQL that checks for exactly ``num_fields`` unquoted or fully quoted fields."""
        field_pattern = f"(?:{self._field})"
        matches = rf"{line} RLIKE r'(?s)\A{field_pattern}(?:,{field_pattern}){{{num_fields - 1}}}\z'"
        comma_count = f"octet_length({line}) - octet_length(replace({line}, ','))"
        return f"""if(contains({line}, '"'), {matches}, {comma_count} = {num_fields - 1})"""

    def split(self, line: str) -> str:
        """Return SQL that splits a well-formed line into an array of fields, preserving quotes."""
        regex_split = (
            rf"regexp_extract_all(concat({line}, ','), r'(?s)\G({self._field}),', 1)"
        )
        return f"""if(contains({line}, '"'), {regex_split}, split({line}, ','))"""

    def value(self, field: str) -> str:
        """Return SQL that unquotes and unescapes a field."""
        inner = f"substr({field}, 2, length({field}) - 2)"
        if self.backslash_escapes:
            unquoted = rf"""regexp_replace({inner}, r'(?s)[\\"](.)', '$1')"""
        else:
            unquoted = f"""replace({inner}, '""', '"')"""
        null_clause = f"WHEN {field} = '' THEN NULL" if self.empty_is_null else ""
        return f"""CASE WHEN startswith({field}, '"') THEN {unquoted} {null_clause} ELSE {field} END"""


CHECKED_DIALECT = InputDialect(
    checks_header=True, backslash_escapes=False, empty_is_null=True
)
UNCHECKED_DIALECT = InputDialect(
    checks_header=False, backslash_escapes=True, empty_is_null=False
)


@dataclass(frozen=True)
class ExportDialect:
    """Export format options. Nulls become empty fields, and strings are quoted only as needed."""

    separator: str
    quotes_dates: bool

    def header(self, schema: StructType) -> str:
        """Return the literal header line (not SQL), with every column name quoted."""
        return self.separator.join(f'"{name}"' for name in schema.names)

    def record(self, schema: StructType) -> str:
        """Return SQL that serializes a row as one record, without the trailing newline."""
        fields = ", ".join(f"coalesce({self._render(field)}, '')" for field in schema)
        return f"concat_ws('{self.separator}', {fields})"

    def _render(self, field: StructField) -> str:
        column = f"`{field.name}`"
        if isinstance(field.dataType, StringType):
            special_chars = (f"'{self.separator}'", "'\"'", "char(13)", "char(10)")
            conditions = [
                f"{column} = ''",
                *(f"contains({column}, {char})" for char in special_chars),
            ]
            quoted = f"""concat('"', replace({column}, '"', '""'), '"')"""
            return f"if({' OR '.join(conditions)}, {quoted}, {column})"
        if isinstance(field.dataType, DateType) and self.quotes_dates:
            return f"""concat('"', CAST({column} AS string), '"')"""
        return f"CAST({column} AS string)"


COMMA_DIALECT = ExportDialect(",", quotes_dates=False)
SEMICOLON_DIALECT = ExportDialect(";", quotes_dates=True)

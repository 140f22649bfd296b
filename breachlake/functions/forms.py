"""Format validation and type conversion for staged text.

Spark's casts are too lenient on their own (they accept ``2026-3-7`` or ``1e3``), so each one is
guarded by a regex. Invalid input never raises, whether or not ANSI mode is enabled.
"""

from dataclasses import dataclass

from breachlake.functions.text import ascii_lower
from breachlake.schema import LEVELS

# Other accepted spellings of a label.
LABEL_ALIASES = {"Crítica": "Critica"}

_TEXT = "<text>"


@dataclass(frozen=True)
class TextParser:
    """A pair of SQL templates that validate a text value's format and convert it."""

    test: str
    conversion: str = _TEXT
    sql_type: str = "string"

    def accepts(self, value: str) -> str:
        """Return SQL that checks whether the text is valid; null input yields null."""
        return f"({self.test.replace(_TEXT, value)})"

    def convert(self, value: str) -> str:
        """Return SQL that converts already validated text to its typed value."""
        return self.conversion.replace(_TEXT, value)

    def typed(self, value: str) -> str:
        """Return SQL that yields the typed value, or null if the text is invalid."""
        return f"CASE WHEN {self.accepts(value)} THEN {self.convert(value)} END"


def text(max_length: int) -> TextParser:
    """Build a parser that accepts 1 to ``max_length`` characters and leaves them unchanged."""
    return TextParser(f"{_TEXT} <> '' AND length({_TEXT}) <= {max_length}")


def label_to_level(label: str) -> str:
    """Return SQL that maps a severity or sensitivity label to its level, or null if unknown."""
    levels = LEVELS | {alias: LEVELS[name] for alias, name in LABEL_ALIASES.items()}
    cases = " ".join(f"WHEN '{name}' THEN {level}" for name, level in levels.items())
    return f"CASE {label} {cases} END"


def _guarded_cast(pattern: str, sql_type: str) -> TextParser:
    """Build a parser for text that matches ``pattern`` and can be cast to ``sql_type``.

    Leading and trailing spaces and carriage returns are allowed.
    """
    cast = f"try_cast({_TEXT} AS {sql_type})"
    predicate = rf"{_TEXT} RLIKE r'\A[ \r]*{pattern}[ \r]*\z' AND {cast} IS NOT NULL"
    return TextParser(predicate, cast, sql_type)


def _label() -> TextParser:
    valid_labels = ", ".join(f"'{name}'" for name in (*LEVELS, *LABEL_ALIASES))
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{name}'" for alias, name in LABEL_ALIASES.items()
    )
    return TextParser(
        f"{_TEXT} IN ({valid_labels})", f"CASE {_TEXT} {alias_cases} ELSE {_TEXT} END"
    )


INTEGER = _guarded_cast("[+-]?[0-9]+", "int")
MONEY = _guarded_cast(r"[+-]?[0-9]+(?:\.[0-9]+)?", "decimal(15,2)")
DATE = _guarded_cast("(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")
LABEL = _label()
HASH = TextParser(rf"{_TEXT} RLIKE r'\A[0-9a-fA-F]{{32}}\z'", ascii_lower(_TEXT))

"""Synthetic labelled findings to bootstrap a secret scanner until reviewed findings are available.

Every value is derived from hashes of a row number; none is or ever was a real credential.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from breachlake.llm.secret_scan import DICTIONARY
from breachlake.llm.support import sql_string_literal


def _random_choice_sql(choices: Iterable[str], salt: str) -> str:
    """Build SQL that picks an expression from ``choices`` by hashing the row id with ``salt``."""
    choices = list(choices)
    return f"elt(1 + pmod(hash(id, '{salt}'), {len(choices)}), {', '.join(choices)})"


def _random_text_sql(texts: Iterable[str], salt: str) -> str:
    choices = list(texts)
    index = f"pmod(hash(id, '{salt}'), {len(choices)})"
    return f"split({sql_string_literal('|'.join(choices))}, '[|]')[{index}]"


def _random_length_sql(low: int, high: int) -> str:
    return f"{low} + pmod(hash(id, 'length'), {high - low + 1})"


_SYLLABLES = "an ble ch ci de eau en er ge heit ing la lich ment nd on ou que re sch st th tion ung"

# Per-row components used to build the synthetic values.
_PARTS = {
    "hex": "sha2(string(id), 256)",
    "noise": "regexp_replace(base64(unhex(sha2(string(id), 512))), '[^A-Za-z0-9]', '')",
    "syllables": " || ".join(
        _random_text_sql(_SYLLABLES.split(), f"syllable{n}") for n in range(14)
    ),
    **{f"word{n}": _random_text_sql(DICTIONARY, f"word{n}") for n in range(4)},
}

_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _upper_sql(text: str) -> str:
    return f"translate({text}, '{_LOWER}', '{_LOWER.upper()}')"


def _capitalize_sql(text: str) -> str:
    return f"{_upper_sql(f'left({text}, 1)')} || substring({text}, 2)"


_LONG_WORD = f"left(syllables, {_random_length_sql(16, 28)})"
_VALUES = {
    "issued": [
        f"'AKIA' || {_upper_sql('left(noise, 16)')}",
        f"'AKIA' || {_upper_sql('left(translate(noise, 1234567890, word0), 16)')}",
        "'ghp_' || left(noise, 36)",
        "'sk_live_' || left(noise, 24)",
        "'AIza' || left(noise, 35)",
        "concat_ws('-', 'xoxb', crc32(hex), left(noise, 24))",
        "concat_ws('.', 'eyJ' || left(noise, 30), 'eyJ' || reverse(noise), right(noise, 43))",
        r"concat_ws('\n', '-----BEGIN PRIVATE KEY-----', noise, '-----END PRIVATE KEY-----')",
    ],
    "random": [f"left(noise, {_random_length_sql(16, 64)})", "left(noise, 42) || '=='"],
    "hexadecimal": [
        f"left(hex, {_random_length_sql(12, 64)})",
        f"left(hex, {_random_length_sql(16, 40)})",
        "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})(.+)', '$1-$2-$3-$4-$5')",
    ],
    "password": [
        f"left(noise, {_random_length_sql(8, 14)})",
        f"left(syllables, {_random_length_sql(5, 9)}) || pmod(hash(id), 10000)",
        f"{_capitalize_sql('left(syllables, 7)')} || pmod(hash(id), 100) || '!'",
    ],
    "long word": [_LONG_WORD, _upper_sql(_LONG_WORD), _capitalize_sql(_LONG_WORD)],
    "short word": [
        f"left(syllables, {_random_length_sql(6, 12)})",
        _capitalize_sql("left(syllables, 8)"),
    ],
    "number": [
        f"left(translate(hex, 'abcdef', '012345'), {_random_length_sql(6, 24)})"
    ],
    "name": [
        "concat_ws('_', word0, word1, word2)",
        _upper_sql("concat_ws('_', word0, word1, word2)"),
        "concat_ws('.', word0, word1)",
        f"word0 || {_capitalize_sql('word1')} || {_capitalize_sql('word2')}",
        "concat_ws('/', word0, 'v2', word1, word2 || '-' || word3)",
    ],
    "stand-in": [
        "concat_ws('_', 'your', word0, 'here')",
        f"repeat('x', {_random_length_sql(8, 40)})",
        "'changeme' || pmod(hash(id), 1000)",
        f"'AKIA' || {_upper_sql('left(noise, 9)')} || 'EXAMPLE'",
    ],
}

# Text that precedes a value, by context type.
_CONTEXT_PREFIXES = {
    "prose": ["and then the ", "as we saw. ", "de la ", "", "see "],
    "secret": [
        "password=",
        'token = "',
        "api_key: ",
        "SECRET='",
        "Bearer ",
        "mysql://root:",
    ],
    "harmless": ["commit ", "sha256: ", 'request_id="', "checksum=", "png;base64,"],
    "setting": ["Note: ", "name=", 'title = "', "color: ", "version="],
}
_PATHS = {
    "live": ["", "web", "src/app/main.py", "config/production.yaml", ".env"],
    "sample": ["tests/fixtures/login.json", "docs/setup.md"],
}
_PATHS["any"] = _PATHS["live"] + _PATHS["sample"]

# Each case is (value type, context type, path type, is_secret).
_CASES = [
    *(
        ("issued", context, "any", True)
        for context in ("prose", "prose", "secret", "harmless")
    ),
    *(
        (kind, "secret", "any", True)
        for kind in ("random", "hexadecimal", "hexadecimal")
    ),
    ("random", "prose", "live", True),
    ("random", "harmless", "any", False),
    ("password", "secret", "live", True),
    ("password", "secret", "sample", False),
    ("password", "setting", "any", False),
    *(("hexadecimal", context, "any", False) for context in ("prose", "harmless")),
    *(
        (kind, "prose", "any", False)
        for kind in ("long word", "long word", "number", "name")
    ),
    *((kind, "setting", "any", False) for kind in ("short word", "number", "stand-in")),
    *((kind, "secret", "any", False) for kind in ("name", "stand-in")),
]


def generate_synthetic_findings(
    spark: SparkSession, rows: int = 6000, first_row: int = 0
) -> DataFrame:
    """Generate labelled secrets and common false positives for ``SecretScanner.fit``."""
    suffix = _random_text_sql(
        [" and so on", '"\n', "", ", which is", ";", "@db.internal/app"], "end"
    )
    structs = (
        f"struct(`{kind}` AS value, `{context} lead` AS before, `{path_type} path` AS path,"
        f" {is_secret} AS is_secret)"
        for kind, context, path_type, is_secret in _CASES
    )
    cases = f"array({', '.join(structs)})"
    return (
        spark.range(first_row, first_row + rows, numPartitions=1)
        .selectExpr("id", *(f"{sql} AS {name}" for name, sql in _PARTS.items()))
        .selectExpr(
            "id",
            *(
                f"{_random_choice_sql(exprs, 'form')} AS `{kind}`"
                for kind, exprs in _VALUES.items()
            ),
            *(
                f"{_random_text_sql(texts, 'lead')} AS `{name} lead`"
                for name, texts in _CONTEXT_PREFIXES.items()
            ),
            *(
                f"{_random_text_sql(texts, 'path')} AS `{name} path`"
                for name, texts in _PATHS.items()
            ),
        )
        .selectExpr(
            f"inline(slice({cases}, 1 + id % {len(_CASES)}, 1))", f"{suffix} AS after"
        )
    )

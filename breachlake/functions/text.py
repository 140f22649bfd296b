"""SQL expressions for text cleanup and normalized comparison keys.

Spark's ``lower`` is avoided on purpose: its first use builds collation tables for every code point,
which stalls each new executor for many seconds.
"""

from string import ascii_lowercase, ascii_uppercase

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters A to Z, leaving other characters unchanged."""
    lowercased = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if({text} RLIKE '[A-Z]', {lowercased}, {text})"


def fold_case_and_accents(text: str) -> str:
    """Build a key that ignores case, accents and Unicode normalization form, but not whitespace.

    Applies canonical decomposition (NFD), removes combining marks and lowercases the result. Spark
    SQL has no decomposition function, so non-ASCII text is handled by libraries bundled with Spark.
    """
    decomposed = f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {text}, false)"
    unaccented = rf"regexp_replace({decomposed}, r'\p{{M}}', '')"
    lowercased = f"reflect('org.apache.commons.lang3.StringUtils', 'toRootLowerCase', {unaccented})"
    return (
        f"if(octet_length({text}) > length({text}), {lowercased}, {ascii_lower(text)})"
    )


def strip_carriage_return(line: str) -> str:
    """Drop one trailing carriage return."""
    return (
        f"if(endswith({line}, char(13)), substr({line}, 1, length({line}) - 1), {line})"
    )


def strip_byte_order_mark(line: str) -> str:
    """Drop one leading byte order mark."""
    return f"if(startswith({line}, '{BYTE_ORDER_MARK}'), substr({line}, 2), {line})"

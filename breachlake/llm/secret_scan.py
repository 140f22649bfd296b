"""Detect and redact credentials using only Spark SQL.

A high-recall regex extracts candidates, and a random forest trained on labelled findings filters
out false positives. The forest is compiled to a SQL expression, so scanning runs per row and needs
neither Python workers nor a shuffle of the text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from breachlake.llm.support import hash_sample, sql_string_literal
from breachlake.scratch import Scratch

THRESHOLD = 0.5
MAX_LABELLED = 50_000
PLACEHOLDER = "[SECRET]"

# Size of the context window on each side of a candidate, in characters.
CONTEXT_CHARS = 40

# Common words in identifiers, paths and placeholders.
DICTIONARY = tuple("""
    access account admin api app auth base build cache change class client code config connection
    content create data default demo description dummy error event example factory file format get
    handler here home http image index input insert item key library list local login manager
    message model module name number object output page password path project public read replace
    request response result sample secret server service session set settings source static string
    system test text the time token type update user value version with your
    """.split())

# An ASCII-armoured key may have header fields, and has escaped line breaks in string literals.
_KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_FIELD = r"(?:\s|\\[rn]){1,16}(?:Comment|DEK-Info|Proc-Type|Version): [^\r\n\\]*+"
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}(?:{_KEY_FIELD}){{0,4}}[\w+/=\s\\]*+(?:-----END {_KEY_LABEL})?"

# Matches a private key, a password in a URL, an assigned value, or a long run of token characters.
_PADDING = r"""(?:={1,2}(?![\w"']))?"""
_CANDIDATE = (
    r"(?<![\w+/-])(?=\S{6})(?:"
    rf"{_PRIVATE_KEY}"
    r"""|(?<=:)[^\s:@/"']{4,}+(?=@\w)"""
    rf"""|(?<=[=:] ?["']?)(?!//)[^\s=:"'`,;&<>()\[\]{{}}]{{6,}}+{_PADDING}"""
    rf"|[\w+/-]{{16,}}+(?:\.[\w-]{{10,}}+){{0,2}}{_PADDING})"
)

# Documented prefixes of common key and token formats.
_ISSUER = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza"
    r"|eyJ[\w-]+\.|-----BEGIN)"
)
_LEAD_IN = r"""(?: is| was)?[\s"'=:,>-]{1,6}$"""
_SECRET_CUE = (
    rf"(?i)(?:auth|bearer|credentials?|key|pass(?:word|wd)?|pwd|secret|token){_LEAD_IN}"
)
_HARMLESS_CUE = (
    rf"(?i)(?:base64|checksum|commit|digest|etag|hash|id|md5|sha\d*){_LEAD_IN}"
)
_DUMMY_VALUE = (
    r"(?i)changeme|dummy|example|fake|placeholder|redacted|sample|your|xxxx|\*{4}"
)
_SAMPLE_PATH = (
    r"(?i)(?<![a-z])(?:docs?|examples?|fixtures?|mocks?|samples?|spec|tests?)(?![a-z])"
)
_SETTINGS_PATH = (
    r"(?i)config|credentials|deploy|secrets|settings|\.(?:env|ini|pem|toml|ya?ml)$"
)


@dataclass(frozen=True)
class SecretScanner:
    """A trained scanner; ``forest`` is SQL that maps features ``x`` to a secret probability."""

    forest: str
    dictionary: Sequence[str] = DICTIONARY
    threshold: float = THRESHOLD

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        trees: int = 15,
        depth: int = 9,
        max_labelled: int = MAX_LABELLED,
    ) -> "SecretScanner":
        """Train a scanner on at most ``max_labelled`` labelled findings.

        ``findings`` must have the candidate ``value``, the text ``before`` and ``after`` it,
        ``path`` and ``is_secret``. Duplicates and rows without a value or label are dropped. If no
        rows remain, the scanner classifies every candidate as a secret.
        """
        columns = ["value", "before", "after", "path", "is_secret"]
        labelled = (
            findings.select(columns).dropna(subset=["value", "is_secret"]).fillna("")
        )
        sample = hash_sample(
            labelled.filter("value <> ''").distinct(), max_labelled, *columns
        )
        features = expr(_features_sql("value", "before", "after", "path", dictionary))
        with Scratch(findings.sparkSession) as scratch:
            examples = scratch.materialize(
                sample.select(
                    features.alias("x"), col("is_secret").cast("double").alias("label")
                )
            )
            if examples.isEmpty():
                return cls("1D", dictionary)
            # With 0/1 labels, regression trees split by Gini impurity and predict probabilities.
            regressor = RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=0)
            model = regressor.fit(examples.withColumn("features", array_to_vector("x")))
        tree_exprs = (
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        )
        return cls(f"({' + '.join(tree_exprs)}) / {trees}", dictionary)

    def findings(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return one row per candidate in ``text``; ``path`` names the source path column.

        The output has ``doc_id``, ``start`` (zero-based code point offset), ``length``,
        ``probability``, ``is_secret`` (probability at or above the threshold) and ``preview`` (up
        to four leading characters). Null and empty texts have no findings, null paths are treated
        as empty, texts are never truncated, and duplicate rows are reported once.
        """
        path_col = docs[path] if path else lit("")
        texts = docs.select("doc_id", "text", path_col.alias("path"))
        candidates_sql = f"posexplode({self._judged('path')}) AS (place, found)"
        return (
            texts.selectExpr("*", "xxhash64(text, path) AS version")
            .selectExpr("doc_id", "version", candidates_sql)
            .filter("found.value IS NOT NULL")
            .selectExpr(
                "doc_id",
                "version",
                "place",
                "length(found.before) AS skipped",
                "bigint(length(found.value)) AS length",
                "found.probability",
                "left(found.value, least(4, length(found.value) DIV 4)) AS preview",
            )
            .distinct()
            .selectExpr(
                "doc_id",
                "sum(skipped + length) OVER (PARTITION BY doc_id, version ORDER BY place) - length"
                " AS start",
                "length",
                "probability",
                f"probability >= {self.threshold} AS is_secret",
                "preview",
            )
        )

    def redact(
        self, docs: DataFrame, path: str | None = None, placeholder: str = PLACEHOLDER
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``placeholder``, preserving all rows and nulls."""
        path_sql = f"`{path.replace('`', '``')}`" if path else "''"
        redacted = f"if(c.probability >= {self.threshold}, {sql_string_literal(placeholder)}, c.value)"
        parts = f"transform({self._judged(path_sql)}, c -> concat_ws('', c.before, {redacted}))"
        return docs.withColumn("text", expr(f"coalesce(array_join({parts}, ''), text)"))

    def _judged(self, path: str) -> str:
        """Build SQL that splits ``text`` into ``(before, value, probability)`` candidate structs.

        The last struct holds only the trailing text. The result is null if there are no candidates.
        """
        pattern = sql_string_literal(_CANDIDATE)
        features = _features_sql(
            "hit", "gaps[i]", "gaps[i + 1]", f"nvl({path}, '')", self.dictionary
        )
        probability = f"if(hit IS NULL, NULL, {_let_sql('x', features, self.forest)})"
        candidate = (
            f"struct(gaps[i] AS before, hit AS value, {probability} AS probability)"
        )
        candidates = (
            f"transform(array_append(hits, string(NULL)), (hit, i) -> {candidate})"
        )
        with_context = _let_sql("gaps", f"split(text, {pattern})", candidates)
        matches = f"regexp_extract_all(text, {pattern}, 0)"
        return _let_sql("hits", matches, f"if(size(hits) > 0, {with_context}, NULL)")


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _features_sql(
    value: str, before: str, after: str, path: str, dictionary: Sequence[str]
) -> str:
    """Build SQL for a candidate's feature array."""

    def rlike(text: str, pattern: str) -> str:
        return f"{text} RLIKE {sql_string_literal(pattern)}"

    def matches_per_char(pattern: str) -> str:
        return f"regexp_count({value}, {sql_string_literal(pattern)}) / length({value})"

    def coverage(pattern: str) -> str:
        return f"1 - length(regexp_replace({value}, {sql_string_literal(pattern)}, '')) / length({value})"

    before = f"right({before}, {CONTEXT_CHARS})"
    after = f"left({after}, {CONTEXT_CHARS})"
    word_patterns = sorted(map(re.escape, dictionary), key=len, reverse=True)
    features = [
        f"length({value})",
        matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        matches_per_char("(?i)[aeiouy][b-df-hj-np-tv-xz]"),
        *map(coverage, ["[0-9]", "[A-Z]", "[0-9a-fA-F]", r"\p{L}", "[_./-]"]),
        coverage(f"(?i){'|'.join(word_patterns)}"),
        rlike(value, _ISSUER),
        rlike(value, _DUMMY_VALUE),
        rlike(path, _SAMPLE_PATH),
        rlike(path, _SETTINGS_PATH),
        rlike(before, rf"{_SECRET_CUE}|://[^\s/:]*:$"),
        rlike(before, _HARMLESS_CUE),
        rlike(f"concat({before}, ' ', {after})", _DUMMY_VALUE),
        rlike(after, r"^[(\[]"),
    ]
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Compile the next subtree in ``toDebugString`` output to nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_subtree = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_subtree}, {_tree_to_sql(lines)})"

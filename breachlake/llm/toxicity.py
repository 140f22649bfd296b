"""Score document toxicity by matching clauses against a weighted finite-state grammar."""

import re
from collections.abc import Iterator, Mapping
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from breachlake.functions.expressions import column_map, aliased_columns
from breachlake.llm.clause_grammar import GRAMMAR, Symbol
from breachlake.llm.support import (
    apply_batched_udf,
    hash_sample,
    materialize_lookup,
    to_utf8,
)
from breachlake.scratch import Scratch

THRESHOLD = 0.7
MAX_LABELLED = 100_000

# Common insults in English, Spanish, French and German, with their prior weights.
SEED_INSULTS = dict.fromkeys(
    """
    asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum
    scumbag stupid estúpido gilipollas idiota imbécil abruti connard crétin imbécile salaud
    arschloch dummkopf trottel vollidiot
    """.split(),
    0.85,
)

# The grammar's other word classes in the same languages.
WORD_CLASSES = {
    Symbol.VIOLENCE: "beat hurt kill murder shoot stab strangle matar frapper tuer töten umbringen",
    Symbol.INTENT: "going gonna i'll shall we'll will vamos voy allons vais werde werden",
    Symbol.PERSON: """he he's her him she she's them they they're u you you're yourself
        eres te tú usted toi tu vous dich dir du ihr""",
    Symbol.SPEAKER: "i we nosotros yo j'ai je nous ich wir",
    Symbol.NEGATION: """ain't aren't don't isn't never no not wasn't weren't won't
        nunca jamais pas kein keine nicht nie""",
    Symbol.REPORT: """called calling calls claimed quoted reported said says shouted wrote
        dijo llamó dit traité nannte sagte""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.FILLER: """a absolute all an are be complete is just little really so such think to total
        utter very was were muy un una es êtes une bist ein eine seid""",
}

# Minimum specificity and strength of a learned insult. Specificity is 0 if documents containing the
# word are toxic at the base rate, and 1 if all are toxic. Strength is the word's number of distinct
# contexts in toxic documents, multiplied by its squared specificity.
_MIN_SPECIFICITY = 0.35
_MIN_STRENGTH = 3

# A learned insult must also reach this fraction of the document's maximum word strength in at least
# two toxic documents.
_TOP_WORD_SHARE = 1 / 3

# Pseudocount for a seed's prior weight, in labelled documents.
_SEED_EVIDENCE = 4

_TOKEN = re.compile(r"""\w+(?:'\w+)?|[.!?;\n,:"“”„«»]""")
_CLAUSE_ENDS = frozenset(".!?;\n")
_QUOTES = frozenset(WORD_CLASSES[Symbol.QUOTE].split())
_PLAIN_WORD = {Symbol.OTHER: 1.0}


def score_toxicity(
    docs: DataFrame, insults: Mapping[str, float] = SEED_INSULTS
) -> DataFrame:
    """Add a ``toxicity`` struct column with the ``score`` and matched ``clauses`` of ``text``.

    Each clause has a ``kind`` (insult or threat), ``weight`` and ``words``. The score is the
    probability that at least one clause is abusive, so it is not diluted in long texts. Null and
    empty texts score 0, identical texts get the same score, and empty input returns no rows.
    """
    return docs.withColumn("toxicity", _toxicity_column(insults))


def drop_toxic(
    docs: DataFrame,
    insults: Mapping[str, float] = SEED_INSULTS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, including those with null or empty text."""
    return docs.filter(_toxicity_column(insults)["score"] < threshold)


def learn_insults(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> dict[str, float]:
    """Learn a weighted insult vocabulary from at most ``max_labelled`` labelled documents.

    ``labels`` must have ``doc_id`` and ``toxic``. Evidence for a word is its number of distinct
    contexts in toxic documents, so duplicate documents do not inflate it. Words that only co-occur
    with a much stronger word are excluded.

    Null labels are ignored and conflicting labels resolve to toxic. If there are no labels, the
    seed vocabulary is returned unchanged.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_columns(toxic="max(int(toxic)) = 1")
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = materialize_lookup(
            hash_sample(doc_labels, max_labelled, "doc_id"), scratch
        )
        texts = docs.select("doc_id", to_utf8("text").alias("text")).join(
            sample, "doc_id"
        )
        occurrences = scratch.materialize(_extract_word_contexts(texts.filter("toxic")))
        (toxic_rate,) = sample.selectExpr("coalesce(avg(int(toxic)), 0D)").first()
        evidence = scratch.materialize(
            _compute_word_evidence(occurrences, texts.filter("NOT toxic"), toxic_rate)
        )
        seeds = evidence.filter(col("word").isin(*SEED_INSULTS)).collect()
        learned_weights = _select_top_words(occurrences, evidence).collect()

    insults = dict(SEED_INSULTS)
    for seed in seeds:
        prior = _SEED_EVIDENCE * insults[seed.word]
        insults[seed.word] = (seed.toxic + prior) / (
            seed.toxic + seed.clean + _SEED_EVIDENCE
        )
    return insults | {
        word: max(weight, insults.get(word, 0)) for word, weight in learned_weights
    }


class ClauseScorer:
    """Split text into clauses and score those containing a trigger word against the grammar."""

    def __init__(self, insults: Mapping[str, float]):
        self._readings = {
            word: {symbol: 1.0}
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        # An insult can also act as a modifier of a stronger insult in the same clause.
        self._readings |= {
            word: {Symbol.SLUR: weight, Symbol.EPITHET: 1.0}
            for word, weight in insults.items()
        }
        self._triggers = {*insults, *WORD_CLASSES[Symbol.VIOLENCE].split()}

    def __call__(self, text: bytes) -> tuple[float, list[tuple[str, float, str]]]:
        tokens = _tokenize(text)
        if self._triggers.isdisjoint(tokens):
            return 0.0, []
        matches = []
        for clause in _split_clauses(_drop_unmatched_quotes(tokens)):
            if not self._triggers.isdisjoint(clause):
                symbol_weights = [
                    self._readings.get(token, _PLAIN_WORD) for token in clause
                ]
                weight, kind = GRAMMAR.best_match(symbol_weights)
                if weight:
                    matches.append((kind.name.lower(), weight, " ".join(clause)))
        return 1.0 - prod(1 - weight for _, weight, _ in matches), matches


def _drop_unmatched_quotes(tokens: list[str]) -> list[str]:
    """Remove quotation marks that are not closed on the same line, such as inch marks."""
    filtered, open_quote_index = [], None
    for token in [*tokens, "\n"]:
        if token in _QUOTES:
            open_quote_index = len(filtered) if open_quote_index is None else None
        elif token == "\n" and open_quote_index is not None:
            del filtered[open_quote_index]
            open_quote_index = None
        filtered.append(token)
    return filtered


def _split_clauses(tokens: list[str]) -> Iterator[list[str]]:
    """Split tokens into clauses, carrying any open quotation over to the next clause."""
    clause, in_quote = [], False
    for token in tokens:
        if token in _CLAUSE_ENDS:
            yield clause
            clause = ['"'] if in_quote else []
        else:
            clause.append(token)
            in_quote ^= token in _QUOTES
    yield clause


def _toxicity_column(insults: Mapping[str, float]) -> Column:
    return_type = (
        "score double, clauses array<struct<kind string, weight double, words string>>"
    )
    return apply_batched_udf(ClauseScorer(insults), return_type, to_utf8("text"))


def _tokenize(text: bytes) -> list[str]:
    return _TOKEN.findall(text.decode(errors="replace").casefold().replace("’", "'"))


def _distinct_tokens(text: bytes) -> list[str]:
    return list(set(_tokenize(text)))


def _extract_word_contexts(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with a hash of its two neighbours, skipping consecutive repeats."""
    neighbours = "get(words, i - 1) AS before, get(words, i + 1) AS after"
    return (
        texts.select(
            "doc_id",
            apply_batched_udf(_tokenize, "array<string>", "text").alias("words"),
        )
        .selectExpr(
            "doc_id",
            f"inline(transform(words, (word, i) -> struct(word, {neighbours})))",
        )
        .filter(r"NOT word <=> before AND word RLIKE '\\p{L}'")
        .selectExpr("doc_id", "word", "hash(before, after) AS context")
    )


def _compute_word_evidence(
    occurrences: DataFrame, clean_texts: DataFrame, toxic_rate: float
) -> DataFrame:
    """Count each word's distinct toxic ``contexts`` and its ``toxic`` and ``clean`` documents."""
    clean_words = explode(apply_batched_udf(_distinct_tokens, "array<string>", "text"))
    context_rows = (
        occurrences.select("word", "context")
        .distinct()
        .selectExpr("word", "'contexts' AS kind")
    )
    toxic_rows = (
        occurrences.select("word", "doc_id").distinct().selectExpr("word", "'toxic'")
    )
    clean_rows = clean_texts.select(clean_words, lit("clean"))
    counts = {
        kind: f"count_if(kind = '{kind}')" for kind in ("contexts", "toxic", "clean")
    }
    precision = "least(toxic, contexts) / (least(toxic, contexts) + clean)"
    base_rate = f"{toxic_rate}D"
    is_specific = f"specificity >= {_MIN_SPECIFICITY} AND strength >= {_MIN_STRENGTH}"
    return (
        context_rows.union(toxic_rows)
        .union(clean_rows)
        .groupBy("word")
        .agg(*aliased_columns(**counts))
        .withColumns(
            column_map(
                specificity=f"try_divide({precision} - {base_rate}, 1 - {base_rate})"
            )
        )
        .withColumns(column_map(strength="contexts * specificity * specificity"))
        .withColumns(column_map(is_specific=is_specific))
        .filter(col("is_specific") | col("word").isin(*SEED_INSULTS))
    )


def _select_top_words(occurrences: DataFrame, evidence: DataFrame) -> DataFrame:
    return (
        occurrences.join(evidence.filter("is_specific"), "word")
        .select("doc_id", "word", "contexts", "specificity", "strength")
        .distinct()
        .selectExpr("*", "max(strength) OVER (PARTITION BY doc_id) AS strongest")
        .filter(f"strength >= {_TOP_WORD_SHARE} * strongest")
        .groupBy(
            "word", *aliased_columns(weight="specificity * contexts / (contexts + 1)")
        )
        .count()
        .filter("count >= 2")
        .select("word", "weight")
    )

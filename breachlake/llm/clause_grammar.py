"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers over word classes are composed into one. The first two tag insults and
threats; the other three adjust the weight for target, negation and reported speech. Weights
multiply along a path, and a clause's score is the weight of its best path.
"""

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import cache, reduce

# Multipliers applied to a match's weight in each context.
SINGLE_INSULT_WEIGHT = 0.85
UNTARGETED_INSULT_WEIGHT = 0.87
UNTARGETED_THREAT_WEIGHT = 0.15
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.35


class Symbol(Enum):
    """Word classes, plus the two tags that the grammar emits in place of a matched word."""

    SLUR = auto()
    EPITHET = auto()
    VIOLENCE = auto()
    INTENT = auto()
    PERSON = auto()
    SPEAKER = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    FILLER = auto()
    OTHER = auto()
    INSULT = auto()
    THREAT = auto()


TOXIC_TAGS = (Symbol.INSULT, Symbol.THREAT)

# An arc is (output symbol, next state, weight).
Arc = tuple[Symbol, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """Emits one output symbol per input symbol; a ``final`` weight of 0 rejects a state."""

    start: Hashable
    arcs: Callable[[Hashable, Symbol], Iterator[Arc] | list[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``, expanding states lazily."""

        @cache
        def composed_arcs(state: tuple, symbol: Symbol) -> list[Arc]:
            return [
                (output, (self_next, other_next), self_weight * other_weight)
                for intermediate, self_next, self_weight in self.arcs(state[0], symbol)
                for output, other_next, other_weight in other.arcs(
                    state[1], intermediate
                )
            ]

        def final_weight(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), composed_arcs, final_weight)

    def best_match(
        self, words: Sequence[Mapping[Symbol, float]]
    ) -> tuple[float, Symbol | None]:
        """Return the best path's weight and last toxic tag, given each word's weighted classes."""
        paths = {self.start: (1.0, None)}
        for candidates in words:
            next_paths = {}
            for state, (weight, tag) in paths.items():
                for symbol, symbol_weight in candidates.items():
                    for output, next_state, arc_weight in self.arcs(state, symbol):
                        path_weight = weight * symbol_weight * arc_weight
                        if (
                            next_state not in next_paths
                            or path_weight > next_paths[next_state][0]
                        ):
                            next_paths[next_state] = (
                                path_weight,
                                output if output in TOXIC_TAGS else tag,
                            )
            paths = next_paths
        final_paths = [
            (weight * self.final(state), tag) for state, (weight, tag) in paths.items()
        ]
        return max(final_paths, key=lambda path: path[0])


def _insult_arcs(state: tuple[bool, bool], symbol: Symbol) -> Iterator[Arc]:
    """Tag slurs as insults; the state tracks whether an insult and an epithet have been seen."""
    has_insult, has_epithet = state
    if symbol is Symbol.SLUR:
        yield Symbol.INSULT, (True, has_epithet), 1.0
    elif symbol is Symbol.EPITHET:
        yield Symbol.FILLER, (has_insult, True), 1.0
    else:
        yield symbol, state, 1.0


def _threat_arcs(intends: bool, symbol: Symbol) -> Iterator[Arc]:
    """Tag a violent word as a threat when it follows an intent word, as in "will really hurt"."""
    if symbol is Symbol.VIOLENCE and intends:
        yield Symbol.THREAT, False, 1.0
    preserves_intent = symbol in (Symbol.FILLER, Symbol.NEGATION, Symbol.PERSON)
    yield symbol, symbol is Symbol.INTENT or (intends and preserves_intent), 1.0


def _target_arcs(state: tuple[Symbol, float], symbol: Symbol) -> Iterator[Arc]:
    """Give full weight to a toxic tag next to a person; the state is (previous symbol, weight)."""
    prev_symbol, weight = state
    if symbol in (Symbol.FILLER, Symbol.NEGATION, Symbol.INTENT):
        yield symbol, state, 1.0
        return
    if Symbol.PERSON in (prev_symbol, symbol) and (
        prev_symbol in TOXIC_TAGS or symbol in TOXIC_TAGS
    ):
        weight = 1.0
    elif symbol in TOXIC_TAGS:
        weight = max(
            weight,
            (
                UNTARGETED_INSULT_WEIGHT
                if symbol is Symbol.INSULT
                else UNTARGETED_THREAT_WEIGHT
            ),
        )
    yield symbol, (symbol, weight), 1.0


def _negation_arcs(negated: bool, symbol: Symbol) -> Iterator[Arc]:
    """Down-weight negated tags. Negation ends at the next content word or a second negation."""
    weight = NEGATION_WEIGHT if negated and symbol in TOXIC_TAGS else 1.0
    scope_continues = symbol not in (Symbol.OTHER, Symbol.SPEAKER)
    yield symbol, scope_continues and negated != (symbol is Symbol.NEGATION), weight


def _reported_speech_arcs(
    state: tuple[bool, bool, bool], symbol: Symbol
) -> Iterator[Arc]:
    """Down-weight tags that are quoted or follow a reporting verb whose subject is not "I"."""
    quoted, attributed, after_speaker = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if (quoted or attributed) and symbol in TOXIC_TAGS
        else 1.0
    )
    next_state = (
        quoted != (symbol is Symbol.QUOTE),
        attributed or (symbol is Symbol.REPORT and not after_speaker),
        symbol is Symbol.SPEAKER or (after_speaker and symbol is Symbol.FILLER),
    )
    yield symbol, next_state, weight


GRAMMAR = reduce(
    Transducer.compose,
    [
        Transducer(
            (False, False),
            _insult_arcs,
            lambda s: SINGLE_INSULT_WEIGHT if s == (True, False) else 1.0,
        ),
        Transducer(False, _threat_arcs),
        Transducer((Symbol.OTHER, 0.0), _target_arcs, final=lambda state: state[1]),
        Transducer(False, _negation_arcs),
        Transducer((False, False, False), _reported_speech_arcs),
    ],
)

"""A grammar for abusive clauses, implemented as a cascade of weighted finite-state transducers.

Each transducer consumes the output symbols of the previous one, and weights multiply along the
cascade. A clause's score is the sum of the weights of the arcs that emit ``MATCH``.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    MILD_INSULT = 2
    THREAT = 3
    TARGET = 4
    SPEAKER = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    CLAUSE_END = 10
    LINE_END = 11
    AIMED_INSULT = 12
    AIMED_MILD_INSULT = 13
    MATCH = 14


# Scope of a negation, target or threat, measured in ordinary words.
SCOPE_WORDS = 3
REPORTED_WEIGHT = 0.2
NEGATED_WEIGHT = 0.1
THREAT_WEIGHT, OWN_THREAT_WEIGHT = 1.0, 4.0
INSULT_WEIGHTS = {
    Symbol.MILD_INSULT: 0.4,
    Symbol.INSULT: 1.0,
    Symbol.AIMED_MILD_INSULT: 2.0,
    Symbol.AIMED_INSULT: 3.0,
}
CONSECUTIVE_INSULT_WEIGHT = 1.5

_END_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)
_TARGETED_INSULTS = {
    Symbol.INSULT: Symbol.AIMED_INSULT,
    Symbol.MILD_INSULT: Symbol.AIMED_MILD_INSULT,
}

# (next state, output symbol, weight)
Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: ``arc`` is defined for every state and symbol."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, second: "Transducer") -> "Transducer":
        """Compose this transducer with ``second``. The resulting states are pairs of their states."""

        def composed_arc(states: tuple, symbol: Symbol) -> Arc:
            first_state, first_output, first_weight = self.arc(states[0], symbol)
            second_state, second_output, second_weight = second.arc(
                states[1], first_output
            )
            return (
                (first_state, second_state),
                second_output,
                first_weight * second_weight,
            )

        return Transducer((self.start, second.start), composed_arc)

    def table(self) -> list[list[tuple[int, float]]]:
        """Build the transition table: (next state, match weight) per reachable state and symbol. Start is state 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        for state in states:
            rows.append([])
            for next_state, output, weight in (
                self.arc(state, symbol) for symbol in Symbol
            ):
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                rows[-1].append(
                    (state_ids[next_state], weight if output == Symbol.MATCH else 0.0)
                )
        return rows


def _discount_reported_speech(state: str, symbol: Symbol) -> Arc:
    """Discount the rest of a clause after a reporting verb, and any quotation that opens within it."""
    weight = 1.0 if state == "direct" else REPORTED_WEIGHT
    if state == "quoted":
        return (
            "direct" if symbol in (Symbol.QUOTE, Symbol.LINE_END) else state,
            symbol,
            weight,
        )
    if state == "reported" and symbol == Symbol.QUOTE:
        return "quoted", symbol, weight
    return (
        (
            "reported"
            if symbol == Symbol.REPORT
            else "direct" if symbol in _END_SYMBOLS else state
        ),
        symbol,
        weight,
    )


def _discount_negation(reach: int, symbol: Symbol) -> Arc:
    """Discount symbols within the scope of a negation. A comma ends the scope."""
    next_reach = (
        0 if symbol == Symbol.PAUSE else _update_scope(reach, symbol, Symbol.NEGATION)
    )
    return next_reach, symbol, NEGATED_WEIGHT if reach else 1.0


def _mark_targeted_insult(reach: int, symbol: Symbol) -> Arc:
    """Mark an insult as targeted if it closely follows a reference to a person."""
    return (
        _update_scope(reach, symbol, Symbol.TARGET),
        _TARGETED_INSULTS.get(symbol, symbol) if reach else symbol,
        1.0,
    )


def _match_threat(state: tuple[bool, int], symbol: Symbol) -> Arc:
    """Match a violent verb followed by a target, with a higher weight if the clause mentions the speaker."""
    has_speaker, reach = state
    if reach and symbol == Symbol.TARGET:
        return (
            (has_speaker, 0),
            Symbol.MATCH,
            OWN_THREAT_WEIGHT if has_speaker else THREAT_WEIGHT,
        )
    has_speaker = symbol == Symbol.SPEAKER or (
        has_speaker and symbol not in _END_SYMBOLS
    )
    return (
        (
            has_speaker,
            (
                0
                if symbol == Symbol.PAUSE
                else _update_scope(reach, symbol, Symbol.THREAT)
            ),
        ),
        symbol,
        1.0,
    )


def _match_insult(after_insult: bool, symbol: Symbol) -> Arc:
    """Match an insult, with a higher weight if it is targeted or directly follows another insult."""
    if symbol not in INSULT_WEIGHTS:
        return False, symbol, 1.0
    return (
        True,
        Symbol.MATCH,
        INSULT_WEIGHTS[symbol] * (CONSECUTIVE_INSULT_WEIGHT if after_insult else 1.0),
    )


def _update_scope(reach: int, symbol: Symbol, trigger: Symbol) -> int:
    if symbol == trigger:
        return SCOPE_WORDS
    return 0 if symbol in _END_SYMBOLS else max(reach - (symbol == Symbol.WORD), 0)


@cache
def _compile_grammar() -> list[list[tuple[int, float]]]:
    cascade = [
        Transducer("direct", _discount_reported_speech),
        Transducer(0, _discount_negation),
        Transducer(0, _mark_targeted_insult),
        Transducer((False, 0), _match_threat),
        Transducer(False, _match_insult),
    ]
    return reduce(Transducer.then, cascade).table()


def score_clauses(symbols: Iterable[int]) -> list[float]:
    """Return the weight of each clause that matches the grammar, in text order."""
    transitions = _compile_grammar()
    state = 0
    clause_weight = 0.0
    weights = []
    for symbol in symbols:
        state, weight = transitions[state][symbol]
        clause_weight += weight
        if clause_weight and symbol in _END_SYMBOLS:
            weights.append(clause_weight)
            clause_weight = 0.0
    return [*weights, clause_weight] if clause_weight else weights

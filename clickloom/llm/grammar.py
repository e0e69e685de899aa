"""A weighted finite-state grammar for detecting abusive clauses, composed from five small transducers.

Each transducer consumes one symbol per word and emits one weighted symbol. It is defined as a function from
``(state, symbol)`` to ``(next_state, output_symbol, weight)`` and starts every clause in state 0. Composition feeds
each transducer's output to the next and multiplies their weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

# Input word classes, followed by the symbols that only transducers emit.
WORD, ABUSE, VIOLENCE, INTENT, TARGET, NEGATION, REPORT = WORD_CLASSES = range(7)
AIMED_ABUSE, VICTIM, INSULT, THREAT = range(7, 11)

# Window size in words after each cue, and the weight multiplier for each pattern.
TARGET_REACH = 5
VICTIM_REACH = 2
INTENT_REACH = 5
NEGATION_REACH = 4
AIMED = 2.0
PILED_UP = 1.25
UNINTENDED = 0.5
NEGATED = 0.25
REPORTED = 0.4

Arc = tuple[int, int, float]
Transducer = Callable[[int, int], Arc]


def target(state: int, symbol: int) -> Arc:
    """Tag abuse shortly after a target ("you are an idiot") and a target shortly after violence ("hurt you").

    The state is the remaining window size: positive after a target, negative after a violent word.
    """
    if symbol == TARGET:
        return TARGET_REACH, VICTIM if state < 0 else TARGET, 1.0
    if symbol == VIOLENCE:
        return -VICTIM_REACH, symbol, 1.0
    next_state = state - (state > 0) + (state < 0)
    return next_state, AIMED_ABUSE if symbol == ABUSE and state > 0 else symbol, 1.0


def insult(state: int, symbol: int) -> Arc:
    """Match abuse, upweighting it if it is targeted and if it directly follows other abuse."""
    if symbol in (ABUSE, AIMED_ABUSE):
        return (
            1,
            INSULT,
            (AIMED if symbol == AIMED_ABUSE else 1.0) * (PILED_UP if state else 1.0),
        )
    return 0, symbol, 1.0


def threat(state: int, symbol: int) -> Arc:
    """Match violence against a person, in full only after a word of intent ("I will hurt you")."""
    if symbol == INTENT:
        return INTENT_REACH, symbol, 1.0
    if symbol == VICTIM:
        return 0, THREAT, 1.0 if state else UNINTENDED
    return max(state - 1, 0), symbol, 1.0


def negation(state: int, symbol: int) -> Arc:
    """Downweight matches shortly after a negation ("you are not an idiot")."""
    if symbol == NEGATION:
        return NEGATION_REACH, symbol, 1.0
    return (
        max(state - 1, 0),
        symbol,
        NEGATED if state and symbol in (INSULT, THREAT) else 1.0,
    )


def reported_speech(state: int, symbol: int) -> Arc:
    """Downweight matches in the rest of the clause after a reported-speech cue ("they called you an idiot")."""
    return (
        int(state or symbol == REPORT),
        symbol,
        REPORTED if state and symbol in (INSULT, THREAT) else 1.0,
    )


class Grammar:
    """A composition of transducers, compiled into one transition table over their reachable state combinations."""

    def __init__(
        self,
        transducers: Sequence[Transducer] = (
            target,
            insult,
            threat,
            negation,
            reported_speech,
        ),
    ):
        states = [(0,) * len(transducers)]
        self._arcs: list[list[Arc]] = []
        for state in states:
            self._arcs.append([])
            for symbol in WORD_CLASSES:
                next_state, weight = (), 1.0
                for transducer, substate in zip(transducers, state, strict=True):
                    next_substate, symbol, factor = transducer(substate, symbol)
                    next_state = (*next_state, next_substate)
                    weight = weight * factor
                if next_state not in states:
                    states.append(next_state)
                self._arcs[-1].append((states.index(next_state), symbol, weight))

    def matches(self, clause: Iterable[int]) -> Iterator[tuple[int, int, float]]:
        """Yield the position, type (``INSULT`` or ``THREAT``) and weight of each match in a clause's word classes."""
        state = 0
        for position, symbol in enumerate(clause):
            state, output_symbol, weight = self._arcs[state][symbol]
            if output_symbol in (INSULT, THREAT):
                yield position, output_symbol, weight

"""Weighted finite-state transducers (FSTs), and an abusive-language grammar composed from five of them.

A path's weight is the sum of its arc weights plus a final weight. The first two transducers rewrite
word classes into abuse and threat events, the next two discount negated or reported events, and the
last accepts clauses with a remaining event, adding weight if the clause targets someone.
"""

import math
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

ALPHABET = range(16)
# TARGET and OBJECT are second-person pronouns. OBJECT forms mark the grammatical object regardless of word order.
(
    OTHER,
    INSULT,
    INTENSIFIER,
    HARM,
    INTENT,
    TARGET,
    OBJECT,
    NEGATOR,
    REPORTER,
    QUOTE,
    PAUSE,
) = ALPHABET[:11]
ABUSE, HARSH_ABUSE, MENACE, VOWED_MENACE, HEARSAY = ALPHABET[11:]

EVENT_WEIGHTS = {ABUSE: 1.0, HARSH_ABUSE: 1.5, MENACE: 1.5, VOWED_MENACE: 2.0}
AIMED_WEIGHT = 1.0
REPORTED_SHARE = 0.15
# Scope, in words, of a negator, an intent word, and a harm verb or its object.
NEGATION_REACH, INTENT_REACH, HARM_REACH = 4, 5, 3

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """Deterministic weighted FST with start state 0. `arcs[state][symbol]` is (next state, output, weight)."""

    arcs: list[list[Arc]]
    finals: list[float]

    @classmethod
    def explore(
        cls,
        start: Hashable,
        step: Callable[[Hashable, int], Arc],
        final: Callable[[Hashable], float] = lambda _: 0.0,
    ) -> "Transducer":
        """Build a transducer by breadth-first search from `start`, using `step` as the transition function."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            outgoing_arcs = [step(state, symbol) for symbol in ALPHABET]
            for next_state, _, _ in outgoing_arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            arcs.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in outgoing_arcs
                ]
            )
        return cls(arcs, [final(state) for state in states])

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into `other`."""

        def step(states: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (first_state, second_state), output, first_weight + second_weight

        return self.explore(
            (0, 0),
            step,
            lambda states: self.finals[states[0]] + other.finals[states[1]],
        )

    def weight(self, symbols: Iterable[int]) -> float:
        """Return the path weight for `symbols`, or negative infinity if the input is rejected."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            total += weight
        return total + self.finals[state]


def _update_trigger_countdown(
    remaining: int, symbol: int, trigger: int, reach: int
) -> int:
    """Reset the countdown to `reach` on a trigger, clear it on a PAUSE, and otherwise decrement it towards zero."""
    return (
        reach if symbol == trigger else 0 if symbol == PAUSE else max(0, remaining - 1)
    )


def insults() -> Transducer:
    """Build an FST that rewrites an insult to ABUSE, or to HARSH_ABUSE after an intensifier."""

    def step(after_intensifier: bool, symbol: int) -> Arc:
        if symbol == INSULT:
            event = HARSH_ABUSE if after_intensifier else ABUSE
            return False, event, EVENT_WEIGHTS[event]
        return symbol == INTENSIFIER, symbol, 0.0

    return Transducer.explore(False, step)


def threats() -> Transducer:
    """Build an FST that emits MENACE for a harm verb targeting a person, or VOWED_MENACE after an intent word.

    An OBJECT may also precede the verb, as in German, French and Spanish.
    """
    scopes = {INTENT: INTENT_REACH, HARM: HARM_REACH, OBJECT: HARM_REACH}

    def step(state: tuple[int, int, int], symbol: int) -> Arc:
        intent_remaining, harm_remaining, object_remaining = state
        if (
            harm_remaining
            and symbol in (TARGET, OBJECT)
            or object_remaining
            and symbol == HARM
        ):
            event = VOWED_MENACE if intent_remaining else MENACE
            return (0, 0, 0), event, EVENT_WEIGHTS[event]
        return (
            tuple(
                _update_trigger_countdown(remaining, symbol, *scope)
                for remaining, scope in zip(state, scopes.items())
            ),
            symbol,
            0.0,
        )

    return Transducer.explore((0, 0, 0), step)


def negation() -> Transducer:
    """Build an FST that cancels events within the scope of a negator."""

    def step(remaining: int, symbol: int) -> Arc:
        next_state = _update_trigger_countdown(
            remaining, symbol, NEGATOR, NEGATION_REACH
        )
        if remaining and symbol in EVENT_WEIGHTS:
            return next_state, OTHER, -EVENT_WEIGHTS[symbol]
        return next_state, symbol, 0.0

    return Transducer.explore(0, step)


def reported_speech() -> Transducer:
    """Build an FST that rewrites events in quotes or after a reporting verb to HEARSAY and downweights them."""

    def step(state: tuple[bool, bool], symbol: int) -> Arc:
        quoted, reported = state
        if symbol in EVENT_WEIGHTS and (quoted or reported):
            return state, HEARSAY, (REPORTED_SHARE - 1) * EVENT_WEIGHTS[symbol]
        if symbol == QUOTE:
            return (not quoted, False), symbol, 0.0
        return (quoted, symbol == REPORTER or reported and symbol != PAUSE), symbol, 0.0

    return Transducer.explore((False, False), step)


def targets() -> Transducer:
    """Build an FST that accepts clauses with an event, adding weight for a non-hearsay event with a target."""

    def step(state: tuple[bool, bool, bool], symbol: int) -> Arc:
        has_direct_event, has_hearsay, has_target = state
        implies_target = symbol in (TARGET, OBJECT, MENACE, VOWED_MENACE)
        next_state = (
            has_direct_event or symbol in EVENT_WEIGHTS,
            has_hearsay or symbol == HEARSAY,
            has_target or implies_target,
        )
        return next_state, symbol, 0.0

    def final_weight(state: tuple[bool, bool, bool]) -> float:
        has_direct_event, has_hearsay, has_target = state
        return (
            AIMED_WEIGHT * (has_direct_event and has_target)
            if has_direct_event or has_hearsay
            else -math.inf
        )

    return Transducer.explore((False, False, False), step, final_weight)


def abuse_grammar() -> Transducer:
    """Compose the five transducers into a single FST that scores a clause with one transition per word."""
    return reduce(
        Transducer.then,
        [insults(), threats(), negation(), reported_speech(), targets()],
    )

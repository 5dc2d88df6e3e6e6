"""A weighted finite-state grammar of abuse, composed from small transducers.

Words become symbols: insult, threat, target, negation, reporting word or other.
Four transducers read the symbols of a clause side by side, each with one
concern; composed, they form one table that says of every insult or threat
whether it is aimed at someone, negated or merely reported. A target or a reporting
word may also follow, as in "I will kill you" or "you idiot, he said", so two of them
read the clause backwards as well.
"""

from __future__ import annotations

from itertools import product

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
SYMBOLS = (OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT)

#: Words that begin each role; English, German, French and Spanish.
ROLES = {
    INSULT: "idiot moron stupid loser scum trash pathetic worthless disgusting fool vermin "
    "dummkopf abschaum imbécile ordure estúpido basura",
    THREAT: "kill murder hurt destroy shoot töten umbringen tuer frapper matar golpear",
    TARGET: "you your he she they them his her du dich ihr euch tu toi vous ils usted tú ustedes ellos",
    NEGATION: "not never no isn aren don nicht kein keine niemals pas jamais nunca",
    REPORT: "said says called wrote claimed quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}

#: Words a negation reaches.
NEGATION_REACH = 3

#: A transducer: (state, symbol) -> (next state, whether its mark is on). State 0 begins a clause.
Transducer = dict[tuple[int, int], tuple[int, bool]]


def _reach(trigger: int, words: int) -> Transducer:
    """On for the given number of words after a trigger."""
    return {
        (state, symbol): (words if symbol == trigger else max(0, state - 1), state > 0)
        for state in range(words + 1)
        for symbol in SYMBOLS
    }


def _latch(trigger: int) -> Transducer:
    """On from a trigger to the end of the clause."""
    return {
        (state, symbol): (int(state or symbol == trigger), bool(state))
        for state in (0, 1)
        for symbol in SYMBOLS
    }


def _match() -> Transducer:
    """On at a threat; the composed table reports insults and threats only."""
    return {(0, symbol): (0, symbol == THREAT) for symbol in SYMBOLS}


def compose(*parts: Transducer) -> dict[tuple[int, int], tuple[int, int]]:
    """One table for transducers read side by side; marks become bits, first part lowest."""
    numbers: dict[tuple[int, ...], int] = {(0,) * len(parts): 0}
    table, todo = {}, [(0,) * len(parts)]
    while todo:
        state = todo.pop()
        for symbol in SYMBOLS:
            steps = [part[s, symbol] for part, s in zip(parts, state, strict=True)]
            after = tuple(s for s, _ in steps)
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            marks = sum(1 << i for i, (_, on) in enumerate(steps) if on)
            table[numbers[state], symbol] = (numbers[after], marks)
    return table


GRAMMAR = compose(_match(), _latch(TARGET), _reach(NEGATION, NEGATION_REACH), _latch(REPORT))
#: What may also stand after a match: a target or a reporting word.
BACKWARDS = compose(_latch(TARGET), _latch(REPORT))
_BITS = (0, 2, 8, 10)
#: Readings of a match: every combination of threat, targeted, negated and reported.
READINGS = 16


def prior_weights() -> list[float]:
    """How much each reading counts before any label is seen."""
    return [
        1.0 * (1.2 if threat else 1) * (1.3 if target else 1) * (0.4 if negated else 1) * (0.4 if reported else 1)
        for reported, negated, target, threat in product((0, 1), repeat=4)
    ]


def read_clause(symbols: list[int], weights: list[float]) -> tuple[int, float] | None:
    """The reading and weight of the strongest match of a clause."""
    state, following = 0, []
    for symbol in reversed(symbols):
        state, marks = BACKWARDS[state, symbol]
        following.append(_BITS[marks])
    state, best = 0, None
    for symbol, weight, after in zip(symbols, weights, reversed(following), strict=True):
        state, marks = GRAMMAR[state, symbol]
        if symbol in (INSULT, THREAT) and (best is None or weight > best[1]):
            best = (marks | after, weight)
    return best

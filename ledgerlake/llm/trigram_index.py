"""Trigram queries derived from regular expressions, and an inverted index to answer them.

A text can match an expression only if it holds certain runs of characters; cut
into trigrams, these form a Boolean query: all clauses must hold, and a clause
holds if all trigrams of one of its alternatives occur. An index over a block of
texts intersects and unites posting lists to find the few that need a real scan.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser as parser

import numpy as np

#: Most strings followed side by side while reading an expression.
_BRANCHING = 64

Query = list[frozenset[frozenset[bytes]]]


def _trigrams(text: str) -> frozenset[bytes]:
    raw = text.lower().encode()
    return frozenset(raw[i : i + 3] for i in range(len(raw) - 2))


class _Reader:
    """Follows all strings an expression may spell out and notes what they require."""

    def __init__(self) -> None:
        self.strings, self.clauses = {""}, []

    def flush(self) -> None:
        """The strings end here: whatever follows is unknown."""
        needs = {_trigrams(s) for s in self.strings}
        if all(needs):
            self.clauses.append(frozenset(n for n in needs if not any(o < n for o in needs)))
        self.strings = {""}

    def append(self, endings: set[str]) -> None:
        if len(self.strings) * len(endings) > _BRANCHING:
            self.flush()
        self.strings = {s + e for s in self.strings for e in endings}

    def read(self, tokens) -> None:
        for op, value in tokens:
            spelled = _spelled([(op, value)])
            if spelled is not None and len(spelled) <= _BRANCHING:
                self.append(spelled)
            elif op is ops.SUBPATTERN:
                self.read(value[3])
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] > 0:
                for _ in range(min(value[0], 3)):
                    self.read(value[2])
                self.flush()
            elif op is not ops.AT:
                self.flush()


def _spelled(tokens) -> set[str] | None:
    """All strings a piece can match, or None if they are unbounded or not listed."""
    out = {""}
    for op, value in tokens:
        if op is ops.LITERAL:
            part = {chr(value).lower()}
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            part = {chr(c).lower() for _, c in value}
        elif op is ops.SUBPATTERN:
            part = _spelled(value[3])
        elif op is ops.BRANCH:
            branches = [_spelled(b) for b in value[1]]
            part = None if None in branches else set().union(*branches)
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            part = _spelled(value[2])
            part = None if part is None else part | {""}
        else:
            return None
        if part is None or len(out) * len(part) > _BRANCHING:
            return None
        out = {a + b for a in out for b in part}
    return out


def trigram_query(pattern: str) -> Query:
    """Clauses every match of ``pattern`` fulfils; empty if it needs no trigram.

    Trigrams are lower-case ASCII, whatever the case the pattern asks for.
    """
    reader = _Reader()
    reader.read(parser.parse(pattern, re.ASCII))
    reader.flush()
    return reader.clauses


class TrigramIndex:
    """Posting lists over a block of UTF-8 texts, for the trigrams of given queries."""

    def __init__(self, trigrams: list[bytes]):
        self.numbers = {t: i + 1 for i, t in enumerate(trigrams)}
        self.table = np.zeros(1 << 24, np.uint16)
        for trigram, number in self.numbers.items():
            self.table[int.from_bytes(trigram, "big")] = number

    def add_block(self, texts: list[bytes]) -> None:
        """Index a block in place of the one before."""
        raw = np.frombuffer(b"\0\0".join([*texts, b""]).lower(), np.uint8).astype(np.uint32)
        found = self.table[(raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]] if len(raw) > 2 else raw[:0]
        at = np.flatnonzero(found)
        ends = np.cumsum([len(t) + 2 for t in texts])
        pairs = found[at].astype(np.int64) * len(texts) + np.searchsorted(ends, at, side="right")
        pairs = np.unique(pairs)
        cuts = np.searchsorted(pairs, np.arange(1, len(self.numbers) + 2) * len(texts))
        self.size = len(texts)
        self.postings = {
            t: pairs[cuts[n - 1] : cuts[n]] - n * len(texts) for t, n in self.numbers.items()
        }

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts that fulfil every clause; all of them for no clauses."""
        left = np.arange(self.size)
        for clause in query:
            united = np.zeros(self.size, bool)
            for alternative in clause:
                lists = sorted((self.postings[t] for t in alternative), key=len)
                both = lists[0]
                for other in lists[1:]:
                    both = np.intersect1d(both, other, assume_unique=True)
                united[both] = True
            left = left[united[left]]
        return left

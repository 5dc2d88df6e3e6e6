"""Periodic runs of words: menus, tables and generator loops that say the same again and again.

A run repeats its first ``period`` words at least three times, so each of its words occurs
three times or more in any segment that holds the run. Words that are rarer within the
current segment split it, and so on in the parts, until nothing splits any more: ordinary
prose falls apart. What is left is scanned lag by lag. A run of period ``q`` spans two
neighbouring multiples of ``q``, so each lag looks only at those, and all lags together
cost little more than the segment's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest words in a run, and fewest times that it repeats its period.
WORDS, TIMES = 24, 3
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches in which every word occurs often enough to belong to a run."""
    todo = [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < WORDS:
            continue
        _, word, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = start + np.flatnonzero(counts[word] < TIMES)
        if len(rare):
            todo += zip([start, *(rare + 1).tolist()], [*rare.tolist(), end], strict=True)
        else:
            yield start, end


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two equally long arrays agree; looks in growing steps."""
    at, step = 0, 32
    while at < len(left):
        differ = np.flatnonzero(left[at : at + step] != right[at : at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return len(left)


def _scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a segment as start, length and smallest period."""
    found, long = [], []
    for lag in range(1, len(words) // TIMES + 1):
        marks = words[::lag]
        same = marks[1:] == marks[:-1]
        at = np.flatnonzero(same[1:] & same[:-1]) * lag
        if not len(at):
            continue
        at = at[words[at + lag // 2] == words[at + lag // 2 + lag]]
        # Where a run's period divides the lag, the words agree at this lag too: no new run.
        long = [run for run in long if run[1] > 2 * lag]
        again = [(start, start + length) for start, length, period in long if lag % period == 0]
        for first, last in again:
            at = at[(at < first) | (at + 2 * lag >= last)]
        end = 0
        for mark in at.tolist():
            if mark < end:
                continue
            start = mark - _agreeing(words[:mark][::-1], words[lag : mark + lag][::-1])
            end = mark + _agreeing(words[mark:-lag], words[mark + lag :])
            length = end + lag - start
            known = any(first <= start and end + lag <= last for first, last in again)
            if length >= max(WORDS, TIMES * lag) and not known:
                found.append((start, length, lag))
                long.append(found[-1])
    return found


def word_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal run of a text's words as start, length and smallest period, in that order."""
    numbers: dict[str, int] = {}
    coded = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    return sorted(
        (first + start, length, period)
        for first, last in _segments(coded)
        for start, length, period in _scan(coded[first:last])
    )


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words, with the first period of each run standing for all of it."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return " ".join(w for w, runs_here in zip(words, np.cumsum(edges).tolist(), strict=False) if not runs_here)


def find_periodic_runs(
    docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed_text"
) -> DataFrame:
    """The documents with their periodic runs and the text that is left without repetitions.

    Words stand between ASCII white space. A run is a longest stretch of at least 24 words
    that repeats its smallest period three times or more; runs may overlap. ``runs`` holds
    start (word number from 0), length and period, in that order. ``collapsed_text`` joins by
    one space all words outside runs and each run's first period. Columns of these names are
    replaced. NULL, empty and blank texts have no runs and an empty collapsed text; every row
    counts for itself, and an empty table stays empty.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, left = [], []
            for value in batch[text]:
                words = _WORD.findall(value or "")
                here = word_runs(words)
                found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in here])
                left.append(_collapsed(words, here) if here else " ".join(words))
            yield batch.assign(**{runs: found, collapsed: left})

    shaped = docs.withColumns({runs: F.expr(f"cast(array() as {_RUNS})"), collapsed: F.lit("")})
    return shaped.mapInPandas(run, shaped.schema)


def document_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one repeated most often, and digests of the rest.

    The strongest run has the greatest length per period; ties go to the smaller start, then
    period. ``exponent_milli`` is that ratio in thousandths, rounded down.
    """
    found = find_periodic_runs(docs.select("doc_id", "text"))
    strength = F.transform(
        "runs",
        lambda r: F.struct(
            (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r.alias("run")
        ),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    strongest = found.withColumn("top", F.array_max(strength)["run"])
    return strongest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )

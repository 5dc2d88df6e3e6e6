"""Periodic runs against a plain search, on made-up word sequences."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import periodic_runs


def _plain(words):
    """Every stretch that is longest for its smallest period, by trying all periods everywhere."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _sequences():
    random.seed(5)
    for size in (0, 1, 23, 24, 25, 80, 200):
        yield ["a"] * size
        yield [random.choice("ab") for _ in range(size)]
        yield [random.choice("abcdefghijklmnop") for _ in range(size)]
    for _ in range(150):
        words = []
        while len(words) < random.randint(30, 260):
            block = [random.choice("abcd") * random.randint(1, 2) for _ in range(random.randint(1, 25))]
            words += block * random.choice([1, 1, 2, 3, 4, 9]) + block[: random.randint(0, len(block))]
        yield words
    yield (["a"] * 8 + ["b"]) * 12
    yield (["a", "b"] * 20 + ["c"]) * 5


@pytest.mark.parametrize("words", list(_sequences()), ids=lambda w: str(len(w)))
def test_runs(words):
    assert periodic_runs.word_runs(words) == _plain(words)


def test_documents_of_every_kind(spark):
    menu = "home\tnews  about " * 9 + "the end"
    long = "one two three four five " * 60_000
    rows = [(1, menu), (1, menu), (2, None), (3, ""), (4, " \n\t "), (None, "a " * 24), (5, long), (6, "  x " * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("runs", "top", "words")})
    found = periodic_runs.find_periodic_runs(docs).select("doc_id", "runs", "collapsed_text").collect()
    assert sorted(found, key=repr) == sorted(
        [
            (1, [(0, 27, 3)], "home news about the end"),
            (1, [(0, 27, 3)], "home news about the end"),
            (2, [], ""),
            (3, [], ""),
            (4, [], ""),
            (None, [(0, 24, 1)], "a"),
            (5, [(0, 300_000, 5)], "one two three four five"),
            (6, [], "  x   x   x"),
        ],
        key=repr,
    )
    assert periodic_runs.document_periodic_runs(docs).count() == len(rows)
    assert periodic_runs.document_periodic_runs(docs.where("false")).count() == 0


def test_the_run_repeated_most_often_is_named(spark):
    text = " ".join(["a b"] * 12 + ["x"] + ["c"] * 24 + ["y"] + ["d"] * 24)
    row = periodic_runs.document_periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 25, 24, 1, 24000)

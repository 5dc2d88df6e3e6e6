"""URL rules answered by a cascade of Bloom filters, without a join.

A rule is a host and a path prefix, such as ``example.org/en/``. It fits its
host and all subdomains where the URL's path starts with the rule's; the longest
fitting rule decides. Each URL yields the few keys that could be rules; a
cascade tells which are.

The first filter encodes the listed keys. It also accepts some keys of the
corpus that are not listed; the second filter encodes those, the third the
listed keys that the second accepts by mistake, and so on until a filter makes
no mistake. The first filter that rejects a key decides, so the answer is exact
for every key of the corpus the cascade was built over.

The filters travel with the plan. They take one to three bytes for each listed key, so
a list of a million hosts, which the driver holds anyway, adds a few megabytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import ascii_lower, read_table, saved

_WORD = 64

#: Rules of the page filter: (verdict, host and path prefix).
PAGE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


@dataclass(frozen=True)
class Level:
    """One Bloom filter: bit count, hashes per key, seed and the words of its bits."""

    bits: int
    hashes: int
    seed: int
    words: tuple[int, ...] = ()

    def positions(self, key: Column) -> list[Column]:
        return [
            F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(j)), F.lit(self.bits).cast("long"))
            for j in range(self.hashes)
        ]

    def accepts(self, key: Column) -> Column:
        # One text, which the optimizer turns into an array once: no limit on its length.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(at: Column) -> Column:
            word = F.element_at(words, (F.floor(at / _WORD) + 1).cast("int"))
            return F.getbit(word, (at % _WORD).cast("int")) == 1

        return reduce(Column.__and__, [is_set(p) for p in self.positions(key)])


def _filter_of(keys: DataFrame, count: int, rate: float, seed: int) -> Level:
    """A Bloom filter over the ``key`` column with about the given rate of false answers."""
    hashes = max(1, round(-math.log2(rate)))
    bits = max(64, math.ceil(max(count, 1) * hashes / math.log(2)))
    level = Level(bits, hashes, seed)
    at = keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % _WORD).cast("int"))
    found = at.groupBy(F.floor(F.col("at") / _WORD).alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = [0] * -(-bits // _WORD)
    for row in found.collect():  # one row for each word of the filter
        words[row["word"]] = row["bits"]
    return Level(bits, hashes, seed, tuple(words))


@dataclass(frozen=True)
class Cascade:
    """Alternating filters of listed keys and of the mistakes of the level before."""

    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            accepted = self.levels[depth].accepts(key)
            answer = F.when(accepted, answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade exact for every ``key`` of ``universe`` and of ``listed``.

    Keys outside both may get a wrong "listed". The first filter is sized so
    that it accepts about as many unlisted keys as there are listed ones, so
    every later level stays as small as the list, however large the corpus.
    """
    listed = saved(listed.select("key").where("key IS NOT NULL").distinct())
    n = listed.count()
    if n == 0:
        return Cascade(())
    total = universe.select(F.approx_count_distinct("key")).first()[0]
    rate = min(0.5, n * math.sqrt(0.5) / max(total, 1))
    levels = [_filter_of(listed, n, rate, seed=0)]
    inside = listed
    outside = saved(
        universe.select("key")
        .where(levels[0].accepts(F.col("key")))
        .distinct()
        .join(listed, "key", "left_anti")
    )
    # Levels in turn encode ``outside`` and ``inside``; each round keeps the keys
    # of the other side that the new filter accepts by mistake.
    while (count := outside.count()) > 0:
        level = _filter_of(outside, count, 0.5, seed=len(levels))
        levels.append(level)
        inside, outside = outside, saved(inside.where(level.accepts(F.col("key"))))
    return Cascade(tuple(levels))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty without ``://`` or for NULL."""
    pattern = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def rule_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every host suffix of up to ``labels`` labels with every path prefix that
    ends at one of the first ``depth`` slashes."""
    hosts = [F.when(F.size(F.split(host, r"\.")) >= i, F.substring_index(host, ".", -i)) for i in range(1, labels + 1)]
    prefixes = [F.concat(F.substring_index(path, "/", i), F.lit("/")) for i in range(1, depth + 1)]
    keys = [F.when(F.startswith(path, p), F.concat(h, p)) for h in hosts for p in prefixes]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest fitting one, else NULL) and ``verdict``.

    Rules are (``block`` or ``allow``, key) with a key that ends in a slash.
    Where no rule fits, the URL is on no list and gets ``default``. Rows with a
    NULL URL have an empty host and path. Columns of the new names are replaced.
    """
    rules = list(rules)
    if bad := [k for _, k in rules if not k.endswith("/")]:
        raise ValueError(f"rules must end in a slash: {bad}")
    host, path = url_parts(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = max(k.split("/")[0].count(".") + 1 for _, k in rules)
    keys = rule_keys(F.col("host"), F.col("path"), labels, max(k.count("/") for _, k in rules))
    universe = parts.select(F.explode(keys).alias("key"))
    spark = pages.sparkSession
    lists = {
        verdict: build_cascade(
            spark.createDataFrame([(k,) for v, k in rules if v == verdict], "key string"), universe
        )
        for verdict in ("block", "allow")
    }

    def fitting(key: Column) -> Column:
        verdict = F.when(lists["block"].contains(key), F.lit("block")).when(
            lists["allow"].contains(key), F.lit("allow")
        )
        return F.struct(F.length(key).alias("length"), key.alias("rule"), verdict.alias("verdict"))

    best = F.array_max(F.filter(F.transform(keys, fitting), lambda r: r["verdict"].isNotNull()))
    return (
        parts.withColumn("__rule", best)
        .withColumns(
            {"rule": F.col("__rule.rule"), "verdict": F.coalesce(F.col("__rule.verdict"), F.lit(default))}
        )
        .drop("__rule")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")

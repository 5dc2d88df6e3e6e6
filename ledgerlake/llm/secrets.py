"""Secrets in texts: regular expressions run only where a trigram index lets them match.

Each task indexes its texts block by block, for the trigrams its rules need.
A rule scans only the texts its trigram query finds; a rule without mandatory
trigrams, such as a run of hexadecimal digits, scans them all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table
from ledgerlake.llm.trigram_index import TrigramIndex, trigram_query

#: Bytes of text indexed at once.
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern and the least length of one of its groups.

    Matches are taken left to right without overlap; those too short are dropped.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # Runs of hexadecimal digits are maximal, so a least length here drops the same ones.
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: Further credentials with a fixed beginning.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", least=39),
)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = BASE_RULES + TOKEN_RULES,
    column: str = "secrets",
) -> DataFrame:
    """Add ``column``: an array of (kind, start, end) in code points, end exclusive,
    by start and then in the order of the rules.

    NULL and empty texts have none. Other columns stay; one of that name is replaced.
    """
    rules = list(rules)
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({t for q in queries for clause in q for need in clause for t in need})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, patterns = TrigramIndex(trigrams), [r.compiled() for r in rules]

        def scan(texts: list[str], raw: list[bytes]) -> list[list[tuple[str, int, int]]]:
            index.add_block(raw)
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for number, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
                for i in index.candidates(query):
                    for match in pattern.finditer(texts[i]):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[i].append((match.start(), number, match.end()))
            return [[(rules[k].kind, s, e) for s, k, e in sorted(spans)] for spans in found]

        for batch in batches:
            out, texts, raw, size = [], [], [], 0
            for value in batch[text]:
                texts.append(value or "")
                raw.append(texts[-1].encode())
                size += len(raw[-1])
                if size >= BLOCK_BYTES:
                    out += scan(texts, raw)
                    texts, raw, size = [], [], 0
            if texts:
                out += scan(texts, raw)
            batch[column] = [[{"kind": k, "start": s, "end": e} for k, s, e in x] for x in out]
            yield batch

    spans = F.expr("cast(array() as array<struct<kind: string, start: int, end: int>>)")
    schema = docs.withColumn(column, spans).schema
    return docs.withColumn(column, spans).mapInPandas(run, schema)


def _of_kinds(spans: str, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts of secrets by kind and all their places, for every document."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in BASE_RULES]
    return found.select(
        "doc_id",
        *(
            F.size(_of_kinds("secrets", [kind])).cast("long").alias(f"n_{kind}") for kind in kinds
        ),
        F.sha2(_joined(_of_kinds("secrets", kinds)), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )

"""Benchmark decontamination: find test phrases in training text by FM-index.

Each task gathers its documents into shards and builds one FM-index per shard.
All phrases of the benchmark are searched in it at once, their occurrences are
located, and overlapping ones merge into removal spans. Words no phrase holds
end a run of text: no phrase can cross them, so they need no place in the index.

The benchmark is sent to the tasks in blocks of at most ``PHRASES`` phrases;
a larger one takes several passes over the same rows, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table, saved, utf8
from ledgerlake.llm.fm_index import FMIndex

#: Words of a phrase; a shorter item is one phrase.
WINDOW = 10
#: Phrases sent to the tasks at once (about 100 bytes each), and words of one index.
PHRASES, SHARD_WORDS = 500_000, 1_000_000

#: Separators become spaces and A to Z lower case; digits, a to z and all
#: characters beyond ASCII make up words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class Phrases:
    """Distinct phrases of a set of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[object, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            line = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(line) - window + 1) if line else 0):
                owners.setdefault(tuple(line[at : at + window]), set()).add(str(item))
        self.by_length: dict[int, np.ndarray] = {}
        self.items: dict[int, list[list[str]]] = {}
        for length in sorted({len(p) for p in owners}):
            phrases = [p for p in owners if len(p) == length]
            self.by_length[length] = np.array(phrases, np.int64)
            self.items[length] = [sorted(owners[p]) for p in phrases]

    def shortest(self) -> int:
        return min(self.by_length, default=0)


def _runs(words: list[bytes], phrases: Phrases) -> np.ndarray:
    """Word numbers, 0 for words of no phrase and for runs too short to hold one."""
    number = phrases.numbers.get
    line = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
    if (least := phrases.shortest()) > 1 and len(line):
        known = np.concatenate(([0], line > 0, [0])).astype(np.int8)
        edges = np.flatnonzero(np.diff(known)).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] < least]:
            line[start:end] = 0
    return line


def search_shard(
    documents: list[list[bytes]], phrases: Phrases
) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """For each document its merged spans of hit words and the items found in it."""
    lines = [_runs(words, phrases) for words in documents]
    # Kept symbols with one 0 for each gap, and where each came from.
    starts = np.concatenate(([0], np.cumsum([len(x) + 1 for x in lines]))).astype(np.int64)
    text = np.concatenate([np.append(x, 0) for x in lines]) if lines else np.zeros(0, np.int64)
    keep = text > 0
    keep[1:] |= text[:-1] > 0
    origin, text = np.flatnonzero(keep), text[keep]
    covered = np.zeros(int(starts[-1]) + 1, np.int64)
    items: list[set[str]] = [set() for _ in documents]
    if len(text):
        index = FMIndex(text)
        for length, rows in phrases.by_length.items():
            low, high = index.search(rows)
            hit = np.flatnonzero(low < high)
            counts = (high - low)[hit]
            if not len(hit):
                continue
            first = np.repeat(low[hit] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
            places = origin[index.locate(first + np.arange(counts.sum()))]
            np.add.at(covered, places, 1)
            np.add.at(covered, places + length, -1)
            owner = np.searchsorted(starts, places, side="right") - 1
            pairs = np.unique(np.column_stack((owner, np.repeat(hit, counts))), axis=0)
            for document, phrase in pairs.tolist():
                items[document].update(phrases.items[length][phrase])
    inside = np.cumsum(covered) > 0
    out = []
    for i, found in enumerate(items):
        spans = []
        if found:
            own = np.concatenate(([0], inside[starts[i] : starts[i + 1]], [0])).astype(np.int8)
            spans = [tuple(s) for s in np.flatnonzero(np.diff(own)).reshape(-1, 2).tolist()]
        out.append((spans, sorted(found)))
    return out


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given spans of words; what lay between words of a span goes too."""
    plain = text.translate(_WORD_BYTES)
    edges = np.flatnonzero(np.diff(np.frombuffer(b" " + plain + b" ", np.uint8) != 32))
    starts, ends = edges[::2], edges[1::2]
    out, at = [], 0
    for first, last in spans:
        out.append(text[at : starts[first]])
        at = int(ends[last - 1])
    return b"".join([*out, text[at:]])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Add to each row ``n_words``, ``spans`` (hit words as [start, end) pairs), ``items``
    (ids of the items with a phrase in it, as sorted strings) and ``clean_text``.

    A phrase is ``window`` consecutive words of an item. NULL and empty texts have
    no words; items without words have no phrases. The row's other columns stay,
    save that those of the new names are replaced.
    """
    new = ["n_words", "spans", "items", "clean_text"]
    docs = docs.drop(*new)
    spark = docs.sparkSession
    source = saved(benchmark.select("item_id", utf8(F.col("text")).alias("text")))
    # A word takes two bytes at least, so this bounds the phrases from above.
    most = source.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = int(most // PHRASES) + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    out = docs.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "spans": F.expr("cast(array() as array<array<int>>)"),
            "items": F.expr("cast(array() as array<string>)"),
            "clean_text": F.lit(None).cast("string"),
        }
    )
    for i in range(blocks):
        items = [(r[0], bytes(r[1])) for r in source.where(block == i).collect()]
        phrases = spark.sparkContext.broadcast(Phrases(items, window))
        out = out.mapInPandas(_search(phrases, text, last=i == blocks - 1), out.schema)
    untouched = F.size("spans") == 0
    return out.withColumn("clean_text", F.when(untouched, F.col(text)).otherwise(F.col("clean_text")))


def _search(phrases, text: str, last: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch[text]]
            results, held, count, sizes = [], [], 0, []
            for raw in texts:
                held.append(words_of(raw))
                sizes.append(len(held[-1]))
                count += sizes[-1]
                if count >= SHARD_WORDS:
                    results += search_shard(held, phrases.value)
                    held, count = [], 0
            results += search_shard(held, phrases.value)
            spans = [
                _merge([*map(tuple, old), *new])
                for old, (new, _) in zip(batch["spans"], results, strict=True)
            ]
            batch["n_words"] = sizes
            batch["spans"] = [[list(s) for s in x] for x in spans]
            batch["items"] = [
                sorted({*old, *new}) for old, (_, new) in zip(batch["items"], results, strict=True)
            ]
            if last:
                batch["clean_text"] = [
                    cut_words(t, s).decode() if s else None
                    for t, s in zip(texts, spans, strict=True)
                ]
            yield batch

    return run


def cut_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without the passages they share with the benchmark.

    A text of which nothing but white space is left goes altogether.
    """
    found = find_contamination(docs, benchmark, text)
    empty = (F.size("spans") > 0) & (F.trim("clean_text") == "")
    return found.where(~empty).withColumn(text, F.col("clean_text")).select(docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = find_contamination(
        read_table(spark, root, "documents").select("doc_id", "text"),
        read_table(spark, root, "benchmark"),
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )

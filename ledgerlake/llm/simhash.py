"""Near-duplicate documents by SimHash, compared in vertical bit slices.

Every text gets a 64-bit fingerprint from its word shingles. Two fingerprints
link when they differ in at most ``radius`` bits. To find the links:

* Equal fingerprints collapse to one row before anything else.
* The 64 bits are cut into blocks; fingerprints within the radius agree on at
  least ``blocks - radius`` of them, so each choice of that many blocks is a key
  under which close fingerprints meet. A crowded key is split into chunks that
  meet pair by pair in tasks of their own.
* Fingerprints that meet are compared bit plane by bit plane: plane b holds bit b
  of 64 fingerprints in each machine word, carry-save counters add up the
  differences of all of them at once, and a row is abandoned as soon as every
  counter in it has passed the radius.

Each comparison hands on a spanning star of the groups it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.common import read_table, row_identity, saved, utf8
from ledgerlake.llm.components import connected_components

BITS = 64
#: Hash seed of the shingles.
SEED = 42
#: Fingerprints compared as one block; more under one key are split into chunks.
LANES = 1024
CHUNK = 8 * LANES
#: Queries compared together, and bit planes between two tests for abandoning rows.
ROWS, PLANES = 256, 8


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: bit b is set if it is set in over half the shingle hashes.

    A to Z are lower-cased; words are separated by ASCII white space. A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    total = np.zeros(BITS, np.int64)
    ends = (ends[width - 1 :] - 1).tolist()
    for at in range(0, len(starts), 65536):
        spans = zip(starts[at : at + 65536], ends[at : at + 65536], strict=True)
        hashes = np.array([digest(line[s:e], SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed long) and the row's identity; NULL text is empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(bytes(t), shingle_words) for t in batch["text"]]
            found = np.array(prints, np.uint64).view(np.int64)
            yield batch.drop(columns="text").assign(fingerprint=found)

    kind = docs.schema["doc_id"].dataType.simpleString()
    identity = row_identity(F.col("doc_id"), F.coalesce(F.col(text), F.lit("")))
    rows = docs.select("doc_id", *identity, utf8(F.col(text)).alias("text"))
    return rows.mapInPandas(run, f"doc_id {kind}, row long, text_sum long, fingerprint long")


def close_masks(lanes: np.ndarray, count: int, radius: int) -> np.ndarray:
    """For each of the first ``count`` lanes a row of bits: which later lanes differ
    from it in at most ``radius`` bits."""
    n, queries = len(lanes), lanes[:count]
    width = -(-n // 64)
    padded = np.zeros(width * 64, np.uint64)
    padded[:n] = lanes
    shifts = np.arange(BITS, dtype=np.uint64)
    planes = np.packbits(
        ((padded[None, :] >> shifts[:, None]) & np.uint64(1)).astype(np.uint8), axis=1, bitorder="little"
    ).view(np.uint64)
    flips = np.where((queries[:, None] >> shifts) & np.uint64(1), ~np.uint64(0), np.uint64(0))
    counters = max(1, radius.bit_length())
    # Counters start so that they overflow at the first difference past the radius.
    spare = (1 << counters) - 1 - radius
    alive = np.arange(len(queries))
    # Earlier lanes, the query's own and the padding count as past the radius.
    lane = np.arange(width * 64)
    settled = (lane <= alive[:, None]) | (lane >= n)
    over = np.packbits(settled, axis=1, bitorder="little").view(np.uint64)
    out = np.zeros_like(over)
    digits = [
        np.full_like(over, ~np.uint64(0) if spare >> i & 1 else np.uint64(0)) for i in range(counters)
    ]
    for plane in range(BITS):
        carry = flips[alive, plane][:, None] ^ planes[plane]
        for digit in digits:
            kept = digit & carry
            digit ^= carry
            carry = kept
        over |= carry
        if plane % PLANES == PLANES - 1 and plane < BITS - 1:
            keep = (~over).any(axis=1)
            if not keep.all():
                alive, over = alive[keep], over[keep]
                digits = [d[keep] for d in digits]
                if not len(alive):
                    return out
    out[alive] = ~over
    return out


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as all links among ``prints`` would."""
    n = len(prints)
    label = np.arange(n)
    for at in range(0, n, ROWS):
        rest = prints[at:]
        masks = close_masks(rest, min(ROWS, len(rest)), radius)
        row, lane = np.nonzero(np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little"))
        a, b = row + at, lane + at
        while len(a):
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            x, y = x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(n))
    return prints[linked], prints[label[linked]]


def _compare(radius: int):
    """Compare sorted candidates: whole cells together, small cells in one block."""

    def links(prints: list[np.ndarray]) -> pd.DataFrame:
        a, b = spanning_links(np.unique(np.concatenate(prints)).view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        count, last = 0, None
        for batch in batches:
            cells, prints = batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()
            cuts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1]))) if len(cells) else []
            for start, end in zip(cuts, [*cuts[1:], len(cells)], strict=True):
                if cells[start] != last and count >= LANES:
                    yield links(held)
                    held, count = [], 0
                held.append(prints[start:end])
                count += end - start
                last = cells[start]
        if held:
            yield links(held)

    return run


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` between distinct ``fingerprint`` values that join every group
    of values reachable through steps of at most ``radius`` differing bits."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for i, kept in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << edges[j + 1]) - (1 << edges[j])) for j in kept)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(signed)), F.lit(i)))
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    crowded = saved(
        rows.groupBy("key")
        .count()
        .where(F.col("count") > CHUNK)
        .select("key", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    )
    if crowded.take(1):
        chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
        others = F.sequence(F.lit(0), F.col("chunks") - 1)
        rows = (
            rows.join(crowded, "key", "left")
            .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
            .withColumn("chunk", chunk)
            .withColumn("other", F.explode(others))
            .select(
                "fingerprint",
                F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("cell"),
            )
        )
    else:
        rows = rows.withColumnRenamed("key", "cell")
    return (
        rows.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInPandas(_compare(radius), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, text: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long), ``component_id`` and ``component`` of every row.

    ``component_id`` is the smallest doc_id reachable through links, the row's own
    included (NULL if none has an id); ``component`` names the group even where ids
    repeat. NULL and wordless texts share fingerprint 0. Repeated rows stay
    repeated. ``row`` and ``text_sum`` identify a row; other columns are ignored.
    """
    prints = saved(with_fingerprints(docs, text, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(close_links(distinct.select("fingerprint"), radius))
    members = distinct.join(
        groups.select(F.col("node").alias("fingerprint"), F.col("component")), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = members.join(lowest, "component").select("fingerprint", "component", "component_id")
    return prints.join(labels, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """The rows of ``docs`` with one left of each near-duplicate group: the smallest doc_id.

    A row without an id stays only if its whole group has none.
    """
    groups = near_duplicates(docs, text, shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row", "text_sum")
    chosen = groups.groupBy("component").agg(F.min(order).alias("first"))
    own = ["__row", "__text_sum"]
    chosen = chosen.select("first.row", "first.text_sum").toDF(*own)
    identity = row_identity(F.col("doc_id"), F.coalesce(F.col(text), F.lit("")))
    rows = docs.withColumns(dict(zip(own, identity, strict=True))).join(chosen, own, "left_semi")
    # Rows equal in id and text lie side by side after the join; the first stays.
    place = F.row_number().over(Window.partitionBy(*own).orderBy(F.lit(0)))
    return rows.withColumn("__place", place).where("__place = 1").drop(*own, "__place")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")

"""Removal of passages that an earlier document holds, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. To find such strings without sorting every suffix of
the corpus, each string is filed under its smallest hashed gram, so equal strings
are filed together. Consecutive strings under one gram form a snippet.

1. Every chunk of documents reports the grams it uses; only grams that two
   documents use go on.
2. Snippets of shared grams, each once per chunk with the smallest id that has it,
   meet by gram. Where they differ, the interval tree of their suffix array gives
   all maximal repeats with all their occurrences (`repeat_tree`). A gram with very
   many snippets, such as a line that stands in many surroundings, would fill one
   task: its strings are filed singly under their own hashes instead.
3. Every chunk learns the smallest id behind each part of its snippets and cuts
   its documents.

A snippet repeated by any number of documents takes one place per chunk. Chunks
are of bounded size and report packed arrays. Texts are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table, utf8
from ledgerlake.llm.repeat_tree import EDGE, maximal_repeats, suffix_table

#: Bytes of a string that counts as repeated, and of the grams it is filed under.
LENGTH, GRAM = 50, 24
#: Strings in one snippet at most, so a snippet has at most LENGTH + SPREAD - 1 bytes.
SPREAD = LENGTH - GRAM + 1
#: Text in one chunk, and text hashed at once.
CHUNK_BYTES, SLAB_BYTES = 8 << 20, 1 << 18
#: Bits of a gram's hash. Two grams with one hash cost time, never a wrong result.
HASH_BITS = 48
#: Suffixes sorted at once.
SUFFIXES = 200_000
#: Snippets of one gram that are compared with each other, counted once per chunk.
CROWD = 20_000

NOBODY = np.iinfo(np.int64).max


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes; close neighbours take little room."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def snippets(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gram hash, start, end and checksum of every snippet of the texts that lie end to end in ``raw``."""
    count = len(raw) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4
    rolled, width, factor = raw.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    eight = rolled
    while width < 16:
        rolled = rolled[:-width] * np.uint64(factor) + rolled[width:]
        factor, width = factor * factor % (1 << 64), width * 2
        if width == 8:
            eight = rolled
    grams = len(raw) - GRAM + 1
    hashed = rolled[:grams] * np.uint64(0xC2B2AE3D27D4EB4F) + eight[16 : 16 + grams]
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed >>= np.uint64(64 - HASH_BITS)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashed)))
    lowest, width = hashed, 1
    while width * 2 <= SPREAD:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), width * 2
    lowest = np.minimum(lowest[:count], lowest[SPREAD - width : SPREAD - width + count])
    # Strings that would cross the end of a text belong to none.
    crossing = np.zeros(len(raw) + 1, np.int64)
    np.add.at(crossing, np.maximum(ends - LENGTH + 1, 0), 1)
    np.add.at(crossing, ends, -1)
    inside = np.cumsum(crossing[:count]) == 0
    stop = ~inside
    stop[0] = True
    stop[1:] |= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
    stops = np.flatnonzero(stop)
    runs = np.diff(stops, append=count)
    stops, runs = stops[inside[stops]], runs[inside[stops]]
    pieces = -(-runs // SPREAD)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(stops, pieces) + part * SPREAD
    end = np.minimum(start + SPREAD, np.repeat(stops + runs, pieces)) + LENGTH - 1
    # Smallest hashes crowd at the low end; an odd factor spreads them over all ranges.
    spread = lowest[start] * np.uint64(0x9E3779B97F4B) & np.uint64((1 << HASH_BITS) - 1)
    checksum = sums[end - GRAM + 1] - sums[start]
    return spread.astype(np.int64), start, end, checksum.view(np.int64)


class Chunk:
    """The snippets of a chunk's documents: hash, document, and place in it."""

    def __init__(self, documents: pd.DataFrame):
        self.texts = [bytes(t) for t in documents["text"]]
        ids = documents["doc_id"]
        self.known = ids.notna().to_numpy()
        self.ids = np.array([i if k else NOBODY for i, k in zip(ids, self.known, strict=True)], np.int64)
        found, at = [], 0
        while at < len(self.texts):
            last, size = at, 0
            while last < len(self.texts) and size < SLAB_BYTES:
                size += len(self.texts[last])
                last += 1
            ends = np.cumsum([len(t) for t in self.texts[at:last]])
            raw = np.frombuffer(b"".join(self.texts[at:last]), np.uint8)
            hashes, start, end, checksum = snippets(raw, ends)
            document = np.searchsorted(ends, start, side="right")
            base = np.concatenate(([0], ends))[document]
            found.append(np.stack((hashes, document + at, start - base, end - base, checksum)))
            at = last
        self.hash, self.document, self.start, self.end, self.checksum = (
            np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
        )
        order = np.argsort(self.hash, kind="stable")
        self.hash, self.document = self.hash[order], self.document[order]
        self.start, self.end, self.checksum = self.start[order], self.end[order], self.checksum[order]

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes, and whether two of the documents use each."""
        if not len(self.hash):
            return np.zeros(0, np.int64), np.zeros(0, bool)
        first = np.flatnonzero(np.diff(self.hash, prepend=-1))
        last = np.append(first[1:], len(self.hash)) - 1
        return self.hash[first], self.document[first] != self.document[last]

    def sizes(self) -> np.ndarray:
        """Different snippets of each gram, in the order of ``grams``."""
        gram = self._gram()
        order = np.lexsort((self.checksum, gram))
        gram, checksum = gram[order], self.checksum[order]
        new = (np.diff(gram, prepend=-1) != 0) | (np.diff(checksum, prepend=0) != 0)
        return np.bincount(gram[new])

    def _gram(self) -> np.ndarray:
        return np.cumsum(np.diff(self.hash, prepend=-1) != 0) - 1

    def keep(self, shared: np.ndarray, crowded: np.ndarray) -> None:
        """Leave only snippets whose gram is marked in the order of ``grams``; split the crowded ones."""
        gram = self._gram()
        kept, split = (shared & ~crowded)[gram], crowded[gram]
        strings = self.end[split] - self.start[split] - LENGTH + 1
        step = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        document, start = np.repeat(self.document[split], strings), np.repeat(self.start[split], strings) + step
        places = zip(document.tolist(), start.tolist(), strict=True)
        own = (blake2b(self.texts[d][s : s + LENGTH], digest_size=HASH_BITS // 8).digest() for d, s in places)
        hashes = np.fromiter((int.from_bytes(h, "big") for h in own), np.int64, len(start))
        self.hash = np.concatenate((self.hash[kept], hashes))
        self.document = np.concatenate((self.document[kept], document))
        self.start = np.concatenate((self.start[kept], start))
        self.end = np.concatenate((self.end[kept], start + LENGTH))

    def distinct(self) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """Hash, text and smallest id of each distinct snippet, and each snippet's number."""
        places = zip(self.hash.tolist(), self.document.tolist(), self.start.tolist(), self.end.tolist(), strict=True)
        spelled = [(h, self.texts[d][s:e]) for h, d, s, e in places]
        order = {key: i for i, key in enumerate(sorted(set(spelled)))}
        number = np.fromiter((order[key] for key in spelled), np.int64, len(spelled))
        lowest = np.full(len(order), NOBODY)
        np.minimum.at(lowest, number, self.ids[self.document])
        return np.array([h for h, _ in order], np.int64), [t for _, t in order], lowest, number


def _ranges(hashes: np.ndarray, count: int) -> list[tuple[int, slice]]:
    """Cut sorted hashes into the ranges that meet in one task."""
    at = np.searchsorted(hashes, [(i << HASH_BITS) // count for i in range(count + 1)])
    return [(i, slice(at[i], at[i + 1])) for i in range(count) if at[i] < at[i + 1]]


_REPORT = "chunk long, range int, hashes binary, marks binary, sizes binary"
_SNIPPETS = "chunk long, range int, hashes binary, lengths binary, texts binary, owners binary"
#: Marks of shared and of crowded grams, or the smallest ids behind snippets and behind parts of them.
_ANSWER = (
    "chunk long, range int, marks binary, crowded binary, owners binary, "
    "snippet binary, part_start binary, part_end binary, part_owner binary"
)


def _report(count: int):
    def run(key: tuple, documents: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(documents)
        hashes, twice = chunk.grams()
        sizes = chunk.sizes()
        rows = [
            (key[0], i, pack(hashes[at]), np.packbits(twice[at]).tobytes(), pack(sizes[at]))
            for i, at in _ranges(hashes, count)
        ]
        return pd.DataFrame(rows, columns=["chunk", "range", "hashes", "marks", "sizes"])

    return run


def _shared(reports: pd.DataFrame) -> pd.DataFrame:
    """Mark the grams that two documents use, and the crowded ones, in the order each chunk reported them."""
    lists = [unpack(h) for h in reports["hashes"]]
    twice = [
        np.unpackbits(np.frombuffer(m, np.uint8), count=len(x)).astype(bool)
        for m, x in zip(reports["marks"], lists, strict=True)
    ]
    everything = np.sort(np.concatenate([*lists, *(x[t] for x, t in zip(lists, twice, strict=True))]))
    shared = np.unique(everything[1:][everything[1:] == everything[:-1]])
    total = np.zeros(len(shared), np.int64)
    places = []
    for hashes, sizes in zip(lists, reports["sizes"], strict=True):
        at = np.searchsorted(shared, hashes)
        found = np.append(shared, -1)[at] == hashes
        total[at[found]] += unpack(sizes)[found]
        places.append((np.packbits(found).tobytes(), at[found]))
    marks, crowded = [], []
    for hashes, (mark, at) in zip(lists, places, strict=True):
        found = np.unpackbits(np.frombuffer(mark, np.uint8), count=len(hashes)).astype(bool)
        found[found] = total[at] > CROWD
        marks.append(mark)
        crowded.append(np.packbits(found).tobytes())
    answer = {"chunk": reports["chunk"], "range": reports["range"], "marks": marks, "crowded": crowded}
    return pd.DataFrame(answer).reindex(columns=[c.split()[0] for c in _ANSWER.split(", ")])


def _marked(documents: pd.DataFrame, answers: pd.DataFrame, count: int) -> Chunk:
    """The chunk with the snippets of shared grams only, and single strings for crowded ones."""
    chunk = Chunk(documents)
    hashes, _ = chunk.grams()
    marked = {"marks": np.zeros(len(hashes), bool), "crowded": np.zeros(len(hashes), bool)}
    told = answers[answers["marks"].notna()].set_index("range")
    for i, at in _ranges(hashes, count):
        size = at.stop - at.start
        for name, marks in marked.items():
            marks[at] = np.unpackbits(np.frombuffer(told.at[i, name], np.uint8), count=size).astype(bool)
    chunk.keep(marked["marks"], marked["crowded"])
    return chunk


def _send(count: int):
    def run(key: tuple, documents: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        hashes, texts, owners, _ = _marked(documents, answers, count).distinct()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        press = zstandard.ZstdCompressor(level=1).compress
        rows = [
            (key[0], i, pack(hashes[at]), pack(lengths[at]), press(b"".join(texts[at])), pack(owners[at]))
            for i, at in _ranges(hashes, count)
        ]
        return pd.DataFrame(rows, columns=["chunk", "range", "hashes", "lengths", "texts", "owners"])

    return run


def _parts(texts: list[bytes], owners: np.ndarray) -> np.ndarray:
    """Parts of differing snippets that a smaller id has: columns snippet, start, end, owner."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    matrix = np.array(texts, f"S{LENGTH + SPREAD - 1}").view(np.uint8).reshape(len(texts), -1)
    row, offset, common = suffix_table(matrix, lengths, LENGTH)
    before = matrix[row, np.maximum(offset - 1, 0)].astype(np.int64)
    before[offset == 0] = EDGE
    found = np.array(maximal_repeats(common, before, owners[row], LENGTH), np.int64).reshape(-1, 4)
    first, last, length, lowest = found.T
    size = last - first
    member = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
    snippet, start, owner = row[member], offset[member], np.repeat(lowest, size)
    news = owner < owners[snippet]
    return np.stack((snippet, start, start + np.repeat(length, size), owner))[:, news]


def _compare(snippets_in: pd.DataFrame) -> pd.DataFrame:
    """The smallest id behind every snippet of a range, and behind parts that others share."""
    owner_of: dict[bytes, int] = {}
    hash_of: dict[bytes, int] = {}
    own: list[list[bytes]] = []
    for row in snippets_in.itertuples():
        ends = np.cumsum(unpack(row.lengths)).tolist()
        joined = zstandard.ZstdDecompressor().decompress(row.texts)
        texts = [joined[s:e] for s, e in zip([0, *ends[:-1]], ends, strict=True)]
        own.append(texts)
        for text, owner, hashed in zip(texts, unpack(row.owners).tolist(), unpack(row.hashes).tolist(), strict=True):
            if owner < owner_of.get(text, NOBODY + 1):
                owner_of[text] = owner
            hash_of[text] = hashed
    texts = sorted(hash_of, key=hash_of.__getitem__)
    hashes = np.fromiter((hash_of[t] for t in texts), np.int64, len(texts))
    owners = np.fromiter((owner_of[t] for t in texts), np.int64, len(texts))
    # A gram with a single snippet has nothing to compare.
    new = np.diff(hashes, prepend=-1) != 0
    alone = new & np.append(new[1:], True)
    rest = np.flatnonzero(~alone)
    heads = np.flatnonzero(new[rest])
    parts: dict[bytes, list[tuple[int, int, int]]] = {}
    at = 0
    while at < len(rest):
        # Whole grams, up to about SUFFIXES suffixes.
        cut = np.searchsorted(heads, at + SUFFIXES // SPREAD, side="left")
        end = int(heads[cut]) if cut < len(heads) else len(rest)
        some = [texts[i] for i in rest[at:end]]
        for snippet, start, stop, owner in _parts(some, owners[rest[at:end]]).T.tolist():
            parts.setdefault(some[snippet], []).append((start, stop, owner))
        at = end
    rows = []
    for chunk, number, known in zip(snippets_in["chunk"], snippets_in["range"], own, strict=True):
        extra = [(i, *part) for i, text in enumerate(known) for part in parts.get(text, ())]
        columns = np.array(extra, np.int64).reshape(-1, 4).T
        whole = np.fromiter((owner_of[t] for t in known), np.int64, len(known))
        rows.append((chunk, number, None, None, pack(whole), *map(pack, columns)))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _ANSWER.split(", ")])


def _spans_of(chunk: Chunk, answers: pd.DataFrame, count: int) -> Iterator[tuple[int, int, int]]:
    """Document, start and end of everything a smaller id has."""
    hashes, _, _, number = chunk.distinct()
    owner = np.full(len(hashes), NOBODY)
    parts = [np.zeros((4, 0), np.int64)]
    told = answers[answers["owners"].notna()].set_index("range")
    for i, at in _ranges(hashes, count):
        row = told.loc[i]
        owner[at] = unpack(row["owners"])
        found = np.stack([unpack(row[c]) for c in ("snippet", "part_start", "part_end", "part_owner")])
        found[0] += at.start
        parts.append(found)
    ids, known = chunk.ids[chunk.document], chunk.known[chunk.document]
    whole = known & (owner[number] < ids)
    yield from zip(chunk.document[whole], chunk.start[whole], chunk.end[whole], strict=True)
    snippet, start, end, part_owner = np.concatenate(parts, axis=1)
    order = np.argsort(snippet, kind="stable")
    low = np.searchsorted(snippet[order], number)
    size = np.where(known & ~whole, np.searchsorted(snippet[order], number, side="right") - low, 0)
    place = np.repeat(np.arange(len(number)), size)
    part = order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)]
    held = part_owner[part] < ids[place]
    place, part = place[held], part[held]
    base = chunk.start[place]
    yield from zip(chunk.document[place], base + start[part], base + end[part], strict=True)


_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def _cut(count: int):
    def run(documents: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = _marked(documents, answers, count)
        spans: dict[int, list[tuple[int, int]]] = {}
        for document, start, end in _spans_of(chunk, answers, count):
            spans.setdefault(int(document), []).append((int(start), int(end)))
        removed, kept = [], []
        for i, text in enumerate(chunk.texts):
            merged: list[list[int]] = []
            for start, end in sorted(spans.get(i, ())):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[s:e] for s, e in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": s, "end": e} for s, e in merged])
        return pd.DataFrame(
            {
                "doc_id": documents["doc_id"].astype("Int64"),
                "n_bytes": [len(t) for t in chunk.texts],
                "removed": removed,
                "kept": kept,
            }
        )

    return run


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Cut from each text what documents with smaller ids hold in the same 50 or more bytes.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes of
    every row. Strings are judged on the texts as they came, so a passage stays once,
    in the smallest id. NULL and empty texts stay empty. Rows with a NULL id keep
    their text and count for no other; rows that share an id do not cut each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col(text)).alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = math.ceil(size / CHUNK_BYTES) + 1
    # Ranges grow more slowly than chunks, so that reports stay worth packing.
    count = min(chunks, max(512, chunks // 8))
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))
    dealt = rows.withColumn("chunk", chunk).repartition("chunk")
    shared = (
        dealt.groupBy("chunk")
        .applyInPandas(_report(count), _REPORT)
        .groupBy("range")
        .applyInPandas(_shared, _ANSWER)
    )
    owners = (
        dealt.groupBy("chunk")
        .cogroup(shared.groupBy("chunk"))
        .applyInPandas(_send(count), _SNIPPETS)
        .groupBy("range")
        .applyInPandas(_compare, _ANSWER)
    )
    return (
        dealt.groupBy("chunk")
        .cogroup(shared.unionByName(owners).groupBy("chunk"))
        .applyInPandas(_cut(count), _RESULT)
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a checksum of the rest."""
    found = remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

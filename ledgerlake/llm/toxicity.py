"""Toxicity scores from clauses matched by a weighted finite-state grammar.

Labelled documents teach two things. A lexicon: words, and beginnings that several
words share, which toxic texts hold more often than chance explains; each weighs as
much as the evidence for it. And how much each reading of a match counts: plain, aimed at
someone, negated or reported (`toxicity_grammar`). Labels, language and source
never enter a score, only the text does.

The fit uses at most ``SAMPLE`` labelled documents of either class; scoring reads
every text in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table, saved
from ledgerlake.llm.toxicity_grammar import (
    INSULT,
    OTHER,
    READINGS,
    ROLES,
    THREAT,
    prior_weights,
    read_clause,
)

#: Labelled documents of each class used for the fit.
SAMPLE = 10_000
#: Characters of a word's beginning that may be an entry.
STEMS = range(3, 9)
#: Pseudo-documents at the average toxicity that hold back rare entries.
CAUTION = 5.0
#: Least weight (in log odds over the average) of a word that counts as an insult.
LEAST_WEIGHT = 1.5
#: Least likelihood ratio of an entry, times the logarithm of how many there are.
SURPRISE = 1.5
#: Weight of a listed insult or threat before any label speaks for it.
LISTED_WEIGHT = 2.0

_WORD = re.compile(r"\w+")
#: A colon ends no clause: what follows it may be what somebody said.
_CLAUSES = re.compile(r"[.!?;\n]+")
_PRIOR = prior_weights()
_SYMBOL = {word: symbol for symbol, words in ROLES.items() for word in words.split()}


def _entries(word: str) -> list[str]:
    """Lexicon entries a word may match: itself and its beginnings, marked with ``*``."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def _words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


@dataclass
class ToxicityModel:
    """Entry counts in toxic and clean sample texts, and the weights of clause readings."""

    counts: dict[str, tuple[int, float]] = field(default_factory=dict)
    toxic: int = 0
    clean: float = 0.0
    coefficients: np.ndarray = field(
        default_factory=lambda: np.array([-4.0, *prior_weights(), 0.5, 0.5])
    )

    def __post_init__(self) -> None:
        self._known: dict[str, float] = {}

    def entry_weight(self, toxic: float, clean: float) -> float:
        rate = (self.toxic + 1) / (self.toxic + self.clean + 2)
        share = (toxic + CAUTION * rate) / (toxic + clean + CAUTION)
        return math.log(share / (1 - share)) - math.log(rate / (1 - rate))

    def surprise(self, toxic: float, clean: float) -> float:
        """How badly the average toxicity explains an entry's texts (likelihood ratio)."""
        rate, texts = self.toxic / (self.toxic + self.clean), toxic + clean
        parts = ((toxic, rate * texts), (clean, (1 - rate) * texts))
        return 2 * sum(seen * math.log(seen / expected) for seen, expected in parts if seen)

    def is_telling(self, toxic: float, clean: float, chance: float) -> bool:
        """Whether an entry weighs enough, on more evidence than ``chance``."""
        return self.entry_weight(toxic, clean) >= LEAST_WEIGHT and self.surprise(toxic, clean) >= chance

    def word_weight(self, word: str, own: tuple[float, float] = (0, 0)) -> float:
        """The strongest entry of a word; ``own`` takes a sample text's own count out."""
        if own == (0, 0) and word in self._known:
            return self._known[word]
        weight = LISTED_WEIGHT if _SYMBOL.get(word) in (INSULT, THREAT) else 0.0
        for entry in _entries(word):
            if entry in self.counts:
                toxic, clean = self.counts[entry]
                weight = max(weight, self.entry_weight(max(0, toxic - own[0]), max(0, clean - own[1])))
        if own == (0, 0):
            if len(self._known) > 500_000:
                self._known.clear()
            self._known[word] = weight
        return weight

    def features(self, text: str | None, own: tuple[float, float] = (0, 0)) -> np.ndarray:
        """One, the summed weight of each reading's clauses, the strongest clause weighed by
        its reading, and the weight of all matches for every hundred words."""
        out = np.zeros(READINGS + 3)
        out[0] = 1
        lower = (text or "").lower()
        weights = {w: self.word_weight(w, own) for w in set(_WORD.findall(lower))}
        strong = {w: x for w, x in weights.items() if x >= LEAST_WEIGHT}
        if not strong:
            return out
        length = 0
        for clause in _CLAUSES.split(lower):
            words = _WORD.findall(clause)
            length += len(words)
            if strong.keys().isdisjoint(words):
                continue
            symbols = [
                (THREAT if _SYMBOL.get(w) == THREAT else INSULT) if w in strong else _SYMBOL.get(w, OTHER)
                for w in words
            ]
            if match := read_clause(symbols, [strong.get(w, 0.0) for w in words]):
                out[1 + match[0]] += match[1]
                out[-2] = max(out[-2], _PRIOR[match[0]] * match[1])
        out[-1] = np.log1p(100 * out[1:-2].sum() / length)
        out[1:-2] = np.log1p(out[1:-2])
        return out

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic."""
        return float(1 / (1 + np.exp(-self.features(text) @ self.coefficients)))


def _fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near ``prior``."""
    held = np.full(len(prior), 1.0)
    held[0] = 1e-3
    at = prior.copy()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
        slope = features.T @ (weights * (labels - chance)) - held * (at - prior)
        bend = (features * (weights * chance * (1 - chance))[:, None]).T @ features + np.diag(held)
        step = np.linalg.solve(bend, slope)
        at += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return at


def _sketch(text: str) -> int:
    """The smallest hash of a text's three-word runs: copies and near copies share it."""
    words = text.lower().split()
    runs = (" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)))
    return min(xxhash.xxh64_intdigest(r) for r in runs) >> 1


def _entry_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the toxic and the clean texts that hold each lexicon entry."""
    found: tuple[Counter[str], Counter[str]] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            found[toxic].update({e for w in _words(text) for e in _entries(w)})
    if entries := list(found[0] | found[1]):
        yield pd.DataFrame({"entry": entries, "toxic": [found[1][e] for e in entries], "clean": [found[0][e] for e in entries]})


def _shared_beginnings(counts: DataFrame) -> DataFrame:
    """The counts, with each beginning's most frequent word taken out of the beginning's own.

    What is left speaks for the beginning itself: ``worthless`` says nothing about ``work``.
    """
    lengths = F.filter(F.array(*map(F.lit, STEMS)), lambda n: n < F.length("entry"))
    beginnings = F.transform(lengths, lambda n: F.concat(F.substring("entry", 1, n), F.lit("*")))
    words = counts.where(~F.endswith("entry", F.lit("*")))
    leading = words.select(F.explode(beginnings).alias("entry"), F.struct("toxic", "clean").alias("word"))
    return counts.join(leading.groupBy("entry").agg(F.max("word").alias("word")), "entry", "left").select(
        "entry",
        (F.col("toxic") - F.coalesce("word.toxic", F.lit(0))).alias("toxic"),
        F.greatest(F.col("clean") - F.coalesce("word.clean", F.lit(0)), F.lit(0)).alias("clean"),
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic`` 0 or 1).

    Each class gives up to about ``sample`` documents, picked by a hash of their
    id. Copies and near copies count once. Documents without text or label are
    left out; without any label the listed words and prior weights remain.
    """
    marked = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel()
    rates = {k: min(1.0, sample / n) for k, n in sizes.items()}
    steps = 1_000_000
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(steps))
    picked = marked.where(drawn < F.when(F.col("toxic") == 1, rates[1] * steps).otherwise(rates[0] * steps))

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["sketch"] = [_sketch(t) for t in batch["text"]]
            yield batch

    # At most about two samples of ids, so this side may go to every task.
    texts = docs.select("doc_id", "text").where("trim(text) <> ''").join(F.broadcast(picked), "doc_id")
    texts = saved(
        texts.select("text", "toxic")
        .mapInPandas(sketched, "text string, toxic int, sketch long")
        .groupBy("sketch")
        .agg(F.max(F.struct("toxic", "text")).alias("one"))
        .select("one.text", "one.toxic")
    )
    seen = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not seen.get(1) or not seen.get(0):
        return ToxicityModel()

    # Clean texts stand for all clean labels: one counts as many as it was drawn from.
    scale = rates[1] / rates[0]
    counts = texts.mapInPandas(_entry_counts, "entry string, toxic long, clean long").groupBy("entry")
    counts = saved(counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 2"))
    model = ToxicityModel({}, seen[1], seen[0] * scale)
    # Among many entries some look toxic by chance, so more entries ask for more evidence.
    chance = SURPRISE * math.log(max(2, counts.count()))
    untaught = docs.sparkSession.sparkContext.broadcast(model)

    def telling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(toxic, clean * scale) for toxic, clean in zip(batch["toxic"], batch["clean"], strict=True)]
            kept = [untaught.value.is_telling(*pair, chance) for pair in pairs]
            yield batch[np.array(kept, bool)]

    lexicon = _shared_beginnings(counts).mapInPandas(telling, "entry string, toxic long, clean long")
    model.counts = {r["entry"]: (r["toxic"], r["clean"] * scale) for r in lexicon.collect()}
    known = docs.sparkSession.sparkContext.broadcast(model)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                known.value.features(t, (1, 0) if y else (0, scale))
                for t, y in zip(batch["text"], batch["toxic"], strict=True)
            ]
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [r.tolist() for r in rows]})

    rows = texts.mapInPandas(described, "toxic int, features array<double>").collect()
    marks = np.array([r["toxic"] for r in rows], float)
    model.coefficients = _fit(
        np.array([r["features"] for r in rows]),
        marks,
        np.where(marks == 1, 1.0, scale),
        ToxicityModel().coefficients,
    )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "toxicity"
) -> DataFrame:
    """Add ``column``, the chance from 0 to 1 that each text is toxic.

    NULL and empty texts get the score of a text without any match. Other
    columns stay; one of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[column] = [shared.value.score(t) for t in batch[text]]
            yield batch

    out = docs.withColumn(column, F.lit(0.0))
    return out.mapInPandas(run, out.schema)


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are kept for testing: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document, learned without the held-out labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    ids = docs.withColumn("held_out", held_out())
    return score_toxicity(ids, model, column="score").select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )

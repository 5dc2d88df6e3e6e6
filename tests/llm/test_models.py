"""Corpus operators that learn or weigh: held-out accuracy, recall and balance."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import mixing, nearest, sharding, toxicity
from ledgerlake.llm.toxicity_grammar import GRAMMAR, INSULT, NEGATION, OTHER, REPORT, TARGET, read_clause
from tests.conftest import data_dir


def test_neighbours_reach_their_recall(spark, monkeypatch):
    # Small blocks, so that the equal vectors' leaf spreads over several groups.
    monkeypatch.setattr(nearest, "MEMBERS", 50)
    monkeypatch.setattr(nearest, "TOGETHER", 4)
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 16))
    matrix = centres[random.integers(0, 20, 4000)] + random.normal(size=(4000, 16)) * 0.3
    matrix[1000:2000] = matrix[1000]  # a quarter of all vectors are equal
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 4000, 50):
        gaps = np.sqrt(np.square(matrix - matrix[query]).sum(axis=1))
        gaps[query] = np.inf
        best = np.lexsort((np.arange(4000), gaps))[:10]
        hits += len({i for i, _ in found[query]} & set(best.tolist()))
        assert all(math.isclose(s, gaps[i], abs_tol=1e-12) for i, s in found[query])
    assert hits >= 0.9 * 800


def test_an_outlier_in_a_tiny_leaf_still_gets_all_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 20)
    random = np.random.default_rng(2)
    matrix = np.repeat(random.normal(size=(20, 4)) * 50, 50, axis=0) + random.normal(size=(1000, 4)) * 0.01
    matrix[::100] = random.normal(size=(10, 4)) * 5000  # far from everything and from each other
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).groupBy("query_id").count().collect()
    assert len(found) == 50 and {r["count"] for r in found} == {10}


def test_toxicity_on_held_out_labels(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id")
    rows = scored.where("toxic IS NOT NULL").select("score", "toxic").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    better = np.mean([np.mean(np.less(clean, s) + 0.5 * np.equal(clean, s)) for s in toxic])
    assert better > 0.9


def test_grammar_reads_context():
    def marks(*symbols):
        return read_clause(list(symbols), [3.0 if s == INSULT else 0.0 for s in symbols])

    assert marks(OTHER, INSULT) == (0, 3.0)
    assert marks(TARGET, INSULT) == (2, 3.0)
    assert marks(NEGATION, OTHER, INSULT) == (4, 3.0)
    assert marks(NEGATION, OTHER, OTHER, OTHER, INSULT) == (0, 3.0)
    assert marks(REPORT, TARGET, INSULT) == (10, 3.0)
    assert marks(OTHER, TARGET) is None
    assert len({state for state, _ in GRAMMAR}) == 16


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys, plain = spark.range(20000).withColumnRenamed("id", "key"), sharding.Topology.uniform(16)
    both = sharding.assign_shards(sharding.assign_shards(keys, "key", plain), "key", plain.with_shard(), "grown")
    assert both.where("shard <> grown AND grown <> 16").count() == 0
    sizes = [r["count"] for r in both.groupBy("grown").count().collect()]
    assert len(sizes) == 17 and max(sizes) < 1.15 * 20000 / 17 and min(sizes) > 0.85 * 20000 / 17


def test_the_number_of_shards_alone_decides(spark):
    keys = spark.range(5000).withColumnRenamed("id", "key")
    for shards in (16, 17, 19):
        now, more = sharding.Topology.grown(shards), sharding.Topology.grown(shards + 1)
        both = sharding.assign_shards(sharding.assign_shards(keys, "key", now.with_shard()), "key", more, "other")
        assert both.where("shard <> other").count() == 0


def test_slots_are_gapless_within_shards(spark):
    found = sharding.document_shards(spark, data_dir("odd"))
    slots = found.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"), F.count("*").alias("n"))
    assert all(r["s"] == list(range(r["n"])) for r in slots.collect())


def _sources(spark):
    rows = spark.range(4000).withColumn("source", F.when(F.col("id") < 3000, "big").when(F.col("id") < 3800, "mid").otherwise("low"))
    return rows.select(F.col("id").alias("doc_id"), "source", F.lit("a b c d e").alias("text"))


def test_mix_keeps_the_repetition_limit_and_balances_blocks(spark):
    mixed = mixing.mix_sources(_sources(spark), max_repeats=3.0).cache()
    use = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    repeats = {"big": use["big"] / 15000, "mid": use["mid"] / 4000, "low": use["low"] / 1000}
    assert repeats["big"] == 1 and 1 < repeats["mid"] < repeats["low"] and 2.8 < repeats["low"] <= 3.0
    weights = {r["source"]: r["weight"] for r in mixed.select("source", "weight").distinct().collect()}
    assert all(abs(use[s] / sum(use.values()) - w) < 0.01 for s, w in weights.items())
    assert mixed.select("doc_id").distinct().count() == 4000
    blocks = [r["n"] for r in mixed.groupBy("block").agg(F.sum("tokens").alias("n")).collect()]
    assert len(blocks) == mixing.BLOCKS and max(blocks) < 1.5 * min(blocks)


def test_mix_reaches_a_target_entropy(spark):
    mixed = mixing.mix_sources(_sources(spark), entropy=1.0)
    weights = [r["weight"] for r in mixed.select("source", "weight").distinct().collect()]
    assert abs(-sum(w * math.log(w) for w in weights) - 1.0) < 1e-3


def test_an_insult_says_nothing_about_words_that_begin_alike(spark):
    # Made-up texts: one insult in the toxic ones, and filler that differs from text to text.
    rows = [(i, f"you are worthless a{i} b{i} c{i}" if i % 5 == 0 else f"fine day a{i} b{i} c{i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")))
    assert model.score("you are worthless") > 0.5
    assert model.word_weight("work") == model.word_weight("world") == 0
    assert model.score("This work is licensed under a public license.") < 0.1


def test_a_beginning_that_toxic_words_share_covers_further_ones(spark):
    # Made-up words with one beginning and many endings.
    rows = [(i, f"x{i} y{i} grumpf{'abcdefgh'[i // 5 % 8]}o z{i}" if i % 5 == 0 else f"x{i} y{i} mild z{i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")))
    assert model.score("he is a grumpfing") > 0.5 > model.score("he is a green thing")


def test_a_target_or_a_report_may_follow():
    # Made-up sentences.
    model = toxicity.ToxicityModel()

    def reading(text):
        return [i for i, weight in enumerate(model.features(text)[1:-2]) if weight]

    assert reading("I will kill you") == [3]  # a threat that is aimed at someone
    assert reading("the idiot") == [0]
    for text in ("He said: you idiot", "you idiot, he said"):
        assert reading(text) == [10]  # aimed and reported
        assert model.score(text) < model.score("you idiot")


def test_common_harmless_words_do_not_push_out_a_rare_insult(spark):
    # Made-up texts: every toxic one shares 900 words with a clean one, few hold the insult.
    filler = [" ".join(f"w{i % 90}x{j}" for j in range(900)) for i in range(180)]
    rows = [(i, f"{filler[i]} {'you snorkwit' if i < 60 and i % 3 == 0 else 'well'} t{i}") for i in range(180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    assert "snorkwit" in model.counts and not any(e.startswith("w1x") for e in model.counts)

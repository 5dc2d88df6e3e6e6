"""Every corpus operator over NULLs, empty and repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import (
    decontamination,
    mixing,
    nearest,
    private_data,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
    url_cascade,
)

LONG = "the quick brown fox jumps over the lazy dog and runs far away " * 400
#: Made-up rows: (doc_id, text).
ROWS = [
    (1, "one two three four five"),
    (1, "one two three four five"),
    (2, None),
    (None, "a row without an id"),
    (None, None),
    (3, ""),
    (4, LONG),
    (5, LONG + "x"),
    (6, "   \n\t "),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with columns whose names the operators use themselves."""
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    clashing = ["score", "row", "component", "tokens", "pass", "block", "items", "spans", "shard", "removed"]
    return rows.withColumns({c: F.lit("own") for c in clashing}).withColumns(
        {"source": F.lit(None).cast("string"), "lang": F.lit("en"), "n_chars": F.length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(
        [(1, "jumps over the lazy dog and runs far away the quick"), (2, None), (3, "")],
        "item_id long, text string",
    )


def _toxicity(docs, benchmark):
    labels = docs.sparkSession.createDataFrame([(1, 1), (4, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


OPERATORS = {
    "secrets": lambda docs, benchmark: secrets.find_secrets(docs),
    "shards": lambda docs, benchmark: sharding.assign_shards(docs, "doc_id", sharding.Topology.uniform(4)),
    "slots": lambda docs, benchmark: sharding.shard_slots(
        sharding.assign_shards(docs, "doc_id", sharding.Topology.uniform(4)), "shard", "doc_id"
    ),
    "repeats": lambda docs, benchmark: repeats.remove_repeats(docs),
    "toxicity": _toxicity,
    "private": lambda docs, benchmark: private_data.find_private_data(docs),
    "sanitise": lambda docs, benchmark: private_data.sanitise(docs),
    "contamination": decontamination.find_contamination,
    "near_duplicates": lambda docs, benchmark: simhash.near_duplicates(docs),
    "mixing": lambda docs, benchmark: mixing.mix_sources(docs).where("pass = 0"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_stays_whatever_it_holds(docs, benchmark, name):
    assert OPERATORS[name](docs, benchmark).count() == len(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(docs, benchmark, name):
    assert OPERATORS[name](docs.where("false"), benchmark.where("false")).count() == 0


def test_stages_take_odd_and_empty_tables(spark, docs, benchmark, tmp_path):
    spark.createDataFrame([(4, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    for rows in (docs.select(columns), docs.select(columns).where("false")):
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, str(tmp_path))
            assert set(columns) <= set(rows.columns)
        rows.collect()


def test_neighbours_leave_out_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0])]
    rows += [(6, [inf, 1.0]), (7, [None, 1.0]), (None, [1.0, 1.0]), (8, [1.0, 1.0]), (0, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 0.0), (2, 0.0), (8, 1.0)]
    assert nearest.nearest_neighbours(vectors.where("false"), F.lit(True)).count() == 0


def test_urls_without_host_or_rules(spark):
    rows = [(1, None), (2, ""), (3, "no-scheme/net/"), (4, "http://NET/x"), (5, "http://a.net"), (6, "x://é.Net/?q")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("path", F.lit("own"))
    found = url_cascade.judge_urls(pages, url_cascade.PAGE_RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["verdict"]) for r in found] == [
        ("", "", "allow"),
        ("", "", "allow"),
        ("", "", "allow"),
        ("net", "/x", "block"),
        ("a.net", "", "allow"),
        ("é.net", "/", "block"),
    ]
    assert url_cascade.judge_urls(pages, []).where("verdict = 'allow'").count() == len(rows)
    assert url_cascade.judge_urls(pages.where("false"), url_cascade.PAGE_RULES).count() == 0

"""A training corpus from raw documents, in five stages.

Toxic documents go, one document stays of each group of near copies, benchmark
passages are cut out, sources are mixed to flatter shares, and every document
gets its shard. Each stage takes the documents its predecessor kept.

    from corpus_pipeline import run
    corpus = run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table
from ledgerlake.llm.decontamination import cut_contamination
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.sharding import Topology, assign_shards
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.llm.toxicity import fit_toxicity, held_out, score_toxicity
from ledgerlake.workspace import fresh_dir

#: A document goes when it is more likely toxic than not.
TOXIC = 0.5
#: Most uses of one document in the mix, and shards of the corpus.
MAX_REPEATS, SHARDS = 2.0, 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs, model, column="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHash (3-word shingles, up to 3 bits apart)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    clean = cut_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and in the order that the mix of sources asks for."""
    mixed = mix_sources(docs, max_repeats=MAX_REPEATS)
    ordered = mixed.repartitionByRange("block", "position").sortWithinPartitions("block", "position")
    return ordered.select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the number of their ``shard``."""
    return assign_shards(docs, "doc_id", Topology.uniform(SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", cut_benchmarks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from the documents of a data folder.

    Every stage is written to shared storage before the next one reads it, so a
    lost executor costs at most one stage.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

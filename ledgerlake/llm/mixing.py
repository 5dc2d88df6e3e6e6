"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the natural mix, 0 makes all sources equal. The exponent is
bisected until the mix reaches a target entropy or the most repeated source
stays within a repetition limit. The output holds every document at least once:
the source that needs the fewest repetitions is passed over exactly once, and
the others as often as their weight asks.

The mix is laid out in blocks of equal budget. A pass over a source cuts its
documents, in hash order, into as many parts of equal token count as there are
blocks, and a permutation of its own deals the parts to the blocks. So each
block holds the target weights, and a reader may stop after any of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.common import read_table, saved

#: Halvings of the exponent's range; the last steps change no share visibly.
BISECTIONS = 20
#: Blocks of the mix (a power of two), and hash steps that order a source's documents.
BLOCKS, STEPS = 64, 1024
#: Rows of the plan (one per source and step) that may be sent to every task, under 50 MB.
BROADCAST_ROWS = 250_000


def token_count(text: Column) -> Column:
    """Words between ASCII white space, in proportion to tokens; none for NULL."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]++"), 0)).cast("long")


def _mix_at(totals: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy of the mix in nats, and repetitions of the most repeated source."""
    power = F.exp(F.col("log_share") * F.lit(exponent))
    mass, logs, low, high = totals.agg(
        F.sum(power), F.sum(power * F.col("log_share")), F.min("log_share"), F.max("log_share")
    ).first()
    return math.log(mass) - exponent * logs / mass, math.exp((high - low) * (1 - exponent))


def find_exponent(
    totals: DataFrame, max_repeats: float | None = None, entropy: float | None = None
) -> float:
    """The largest exponent from 0 to 1 whose mix has at least the target ``entropy``, or else
    the smallest that repeats no source more than ``max_repeats`` times.

    ``totals`` has the ``log_share`` of each source. If no exponent reaches the
    entropy, the result is near 0 (all sources equal).
    """
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        spread, repeats = _mix_at(totals, middle)
        raise_it = spread >= entropy if entropy is not None else repeats > max_repeats
        low, high = (middle, high) if raise_it else (low, middle)
    return low if entropy is not None else high


def _plan(steps: DataFrame, max_repeats: float, entropy: float | None) -> DataFrame:
    """For each source and hash step: weight, full passes, and its place in full and partial passes."""
    totals = steps.groupBy("__source").agg(F.sum("tokens").alias("total")).where("total > 0")
    everything, most = totals.agg(F.sum("total"), F.max("total")).first()
    totals = saved(totals.withColumn("log_share", F.ln(F.col("total") / F.lit(everything or 1))))
    exponent = find_exponent(totals, max_repeats, entropy) if everything else 1.0
    power = F.exp(F.col("log_share") * F.lit(exponent))
    mass = totals.agg(F.sum(power)).first()[0] or 1.0
    weights = totals.select(
        "__source",
        "total",
        (power / F.lit(mass)).alias("weight"),
        F.pow(F.lit(most or 1) / F.col("total"), F.lit(1 - exponent)).alias("repeats"),
    )
    upto = F.sum("tokens").over(Window.partitionBy("__source").orderBy("__step"))
    # The partial pass takes the steps that fit the rest of the source's budget.
    rest = F.floor((F.col("repeats") - F.floor("repeats")) * F.col("total"))
    middle = F.col("upto") - F.col("tokens") / 2
    return steps.withColumn("upto", upto).join(weights, "__source").select(
        "__source",
        "__step",
        "weight",
        F.floor("repeats").cast("int").alias("__full"),
        (F.col("upto") <= rest).alias("__again"),
        (middle / F.greatest("total", F.lit(1))).alias("__place"),
        (middle / F.greatest(rest, F.lit(1))).alias("__last_place"),
    )


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    max_repeats: float = 2.0,
    entropy: float | None = None,
) -> DataFrame:
    """One row for each use of a document, with ``tokens``, ``weight`` (the source's target
    share), ``pass`` (0, 1, ...), ``block`` and ``position`` (sort key within the block).

    Every document is used at least once. A NULL source is a source of its own; one
    without any token has weight 0 and is used once. Repeated rows count each time.
    Other columns stay; those of the new names are replaced.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    order = F.pmod(F.xxhash64(key, F.lit("order")), F.lit(STEPS)).cast("int")
    rows = docs.drop("weight", "pass", "block", "position").withColumns(
        {"tokens": token_count(F.col(text)), "__source": name, "__step": order}
    )
    # One row per source and hash step: hot sources collapse before the shuffle.
    steps = saved(rows.groupBy("__source", "__step").agg(F.sum("tokens").alias("tokens")))
    plan = saved(_plan(steps, max_repeats, entropy))
    small = plan.count() <= BROADCAST_ROWS
    planned = rows.join(F.broadcast(plan) if small else plan, ["__source", "__step"], "left")
    full = F.greatest(F.coalesce("__full", F.lit(1)), F.lit(1))
    uses = full + F.coalesce("__again", F.lit(False)).cast("int")
    part = F.floor(F.when(F.col("pass") < full, F.col("__place")).otherwise(F.col("__last_place")) * BLOCKS)
    # An odd factor and an offset permute the parts among the blocks.
    deal = F.xxhash64("__source", "pass")
    factor, offset = F.pmod(deal, F.lit(BLOCKS // 2)) * 2 + 1, F.pmod(F.shiftright(deal, 20), F.lit(BLOCKS))
    block = F.pmod(F.coalesce(part, F.lit(0)) * factor + offset, F.lit(BLOCKS))
    return (
        planned.withColumn("pass", F.explode(F.sequence(F.lit(0), uses - 1)))
        .withColumns(
            {
                "weight": F.coalesce("weight", F.lit(0.0)),
                "block": block.cast("int"),
                "position": F.xxhash64(key, "pass"),
            }
        )
        .drop("__source", "__step", "__full", "__again", "__place", "__last_place")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: each use of a document with its block and order there."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "source", "tokens", "weight", "pass", "block", "position"
    )

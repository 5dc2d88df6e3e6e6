"""The six sales summaries, kept up to date batch by batch.

Each summary is stored with what a later batch needs to continue it: totals per key, and
the distinct invoices and customers already counted for each key. A batch adds its own
totals and those invoices and customers that its keys have not had before. Sales lines of
earlier batches are never read again.

Every refresh writes a new folder and leaves the earlier one whole. Its list of sources is
written last, so a folder without one is an unfinished refresh.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import month_start, sale_date
from ledgerlake.functions.numeric import line_amount
from ledgerlake.plans.sales import with_mean_price, with_month_rank, with_top_label


Expression = str | Callable[[], Column]


def _column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression()


@dataclass(frozen=True)
class Summary:
    """How lines become a summary: keys, totals that add up, and columns whose values are counted once."""

    keys: dict[str, Expression]
    amount: str
    sums: dict[str, str] = field(default_factory=dict)
    spans: dict[str, Callable[[str], Column]] = field(default_factory=dict)
    distinct: dict[str, str] = field(default_factory=dict)
    only: str = "true"
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def keyed(self, lines: DataFrame) -> DataFrame:
        return lines.where(self.only).select("*", *(_column(c).alias(f"key_{k}") for k, c in self.keys.items()))

    @property
    def key_columns(self) -> list[str]:
        return [f"key_{k}" for k in self.keys]

    def totals(self, lines: DataFrame) -> DataFrame:
        """Totals of some lines; the distinct counts are left at 0."""
        measures = [F.sum(line_amount()).alias(self.amount)]
        measures += [F.sum(F.expr(c)).alias(name) for name, c in self.sums.items()]
        measures += [pick("invoice_date").alias(name) for name, pick in self.spans.items()]
        measures += [F.lit(0).cast("long").alias(name) for name in self.distinct]
        return self.keyed(lines).groupBy(self.key_columns).agg(*measures)

    def members(self, lines: DataFrame) -> DataFrame:
        """Each key's distinct values of the counted columns, as text."""
        values = F.array(*(F.struct(F.lit(n).alias("kind"), F.col(c).cast("string").alias("value")) for n, c in self.distinct.items()))
        exploded = self.keyed(lines).select(*self.key_columns, F.inline(values))
        return exploded.where("value IS NOT NULL").distinct()

    def merged(self, parts: list[DataFrame]) -> DataFrame:
        """Several sets of totals as one; every total keeps its type."""
        types = dict(parts[0].dtypes)
        added = [self.amount, *self.sums, *self.distinct]
        measures = [F.sum(name).cast(types[name]).alias(name) for name in added]
        measures += [pick(name).alias(name) for name, pick in self.spans.items()]
        return reduce(DataFrame.unionByName, parts).groupBy(self.key_columns).agg(*measures)


ORDERS, CUSTOMERS = "invoice", "customer_id"
PRODUCT = {"stock_code": "stock_code", "description": "description"}
SUMMARIES = {
    "daily_revenue": Summary(
        {"sale_date": sale_date}, "daily_revenue", distinct={"daily_orders": ORDERS, "daily_customers": CUSTOMERS}
    ),
    "customer_summary": Summary(
        {"customer_id": "customer_id", "country": "country"}, "total_spent", only="customer_id IS NOT NULL",
        spans={"first_purchase": F.min, "last_purchase": F.max}, distinct={"total_orders": ORDERS},
    ),
    "product_performance": Summary(
        PRODUCT, "total_revenue", distinct={"times_ordered": ORDERS}, finish=with_mean_price,
        sums={"total_quantity": "quantity", "_price_sum": "price", "_price_n": "int(price IS NOT NULL)"},
    ),
    "returns_analysis": Summary(
        PRODUCT, "total_refund_amount", only="quantity < 0",
        sums={"return_count": "1", "total_returned_quantity": "quantity"},
    ),
    "regional_performance": Summary(
        {"country": "country"}, "total_revenue", finish=with_top_label,
        distinct={"total_customers": CUSTOMERS, "total_orders": ORDERS},
    ),
    "monthly_regional_sales": Summary(
        {"country": "country", "sale_month": month_start}, "monthly_revenue", finish=with_month_rank
    ),
}


def _sources(spark: SparkSession, folder: str) -> list[str]:
    """The folders whose counted invoices and customers a state rests on."""
    return [r["folder"] for r in spark.read.parquet(f"{folder}/sources").collect()]


def _new_members(summary: Summary, batch: DataFrame, known: list[DataFrame]) -> DataFrame:
    """What the batch counts for the first time; NULL keys are keys like any other."""
    parts = [summary.members(batch).withColumn("known", F.lit(0)), *(k.withColumn("known", F.lit(1)) for k in known)]
    every = reduce(DataFrame.unionByName, parts).groupBy(*summary.key_columns, "kind", "value")
    return every.agg(F.max("known").alias("known")).where("known = 0").drop("known")


def update_summaries(batch: DataFrame, folder: str, earlier: str | None = None) -> None:
    """Store all six summaries in the new ``folder``: those of ``earlier`` continued by a batch of raw lines.

    Repeated lines count each time, within a batch and across batches. A refresh that
    stopped is repeated into another folder, from the same earlier one.
    """
    spark = batch.sparkSession
    sources = _sources(spark, earlier) if earlier else []

    def update(name: str) -> None:
        summary = SUMMARIES[name]
        parts = [summary.totals(batch)]
        if earlier:
            parts.append(spark.read.parquet(f"{earlier}/{name}/totals"))
        if summary.distinct:
            known = [spark.read.parquet(*(f"{s}/{name}/members" for s in sources))] if sources else []
            _new_members(summary, batch, known).write.parquet(f"{folder}/{name}/members")
            found = spark.read.parquet(f"{folder}/{name}/members").groupBy(summary.key_columns)
            counts = found.agg(*(F.count_if(F.col("kind") == n).alias(n) for n in summary.distinct))
            others = [F.lit(None).cast(t).alias(c) for c, t in parts[0].dtypes if c not in counts.columns]
            parts.append(counts.select("*", *others))
        summary.merged(parts).write.parquet(f"{folder}/{name}/totals")

    with ThreadPoolExecutor(max_workers=len(SUMMARIES)) as pool:  # independent jobs
        list(pool.map(update, SUMMARIES))
    rows = [(s,) for s in (*sources, folder)]
    spark.createDataFrame(rows, "folder string").coalesce(1).write.parquet(f"{folder}/sources")


def read_summary(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored summary, with the columns of the query of this name in ``plans.sales``."""
    summary = SUMMARIES[name]
    rows = spark.read.parquet(f"{folder}/{name}/totals")
    return summary.finish(rows.withColumnsRenamed({f"key_{k}": k for k in summary.keys}))


def _key_text(name: str) -> Column:
    return F.date_format(name, "yyyy-MM") if name == "sale_month" else F.col(name).cast("string")


def summary_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Every summary row that was added or in which any value changed between two stored states.

    Columns: ``summary``, ``key_1`` and ``key_2`` as text, ``change`` ('added' or 'changed'),
    and the row's revenue, spend or refund before and after.
    """
    changes = []
    for name, summary in SUMMARIES.items():
        keys = list(summary.keys)
        sides = []
        for side, folder in (("before", before), ("after", after)):
            rows = read_summary(spark, folder, name)
            values = F.struct(*sorted(c for c in rows.columns if c not in keys))
            sides.append(rows.select(*keys, F.lit(side).alias("side"), values.alias("row")))
        # A key has one row on either side, so each maximum is that row.
        both = sides[0].union(sides[1]).groupBy(keys).agg(
            *(F.max(F.when(F.col("side") == side, F.col("row"))).alias(side) for side in ("before", "after"))
        )
        changed = both.where(~F.col("before").eqNullSafe(F.col("after")))
        texts = [_key_text(k) for k in keys] + [F.lit(None).cast("string")]
        changes.append(
            changed.select(
                F.lit(name).alias("summary"),
                texts[0].alias("key_1"),
                texts[1].alias("key_2"),
                F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"),
                F.col(f"before.{summary.amount}").cast("decimal(31,2)").alias("amount_before"),
                F.col(f"after.{summary.amount}").cast("decimal(31,2)").alias("amount_after"),
            )
        )
    return reduce(DataFrame.unionByName, changes)

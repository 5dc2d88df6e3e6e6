"""Streaming sales lines: exactly-once staging appends and running daily measures.

Lines arrive as files in a landing folder, in arrival order (late invoices
and re-sent lines included). Nothing is dropped for lateness: aggregations
keep their state without a watermark, which is bounded here because their
keys are calendar days (and, for distinct counts, the day's invoices and
customers, spread across the state store by key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlake.functions.calendar import sale_date
from ledgerlake.functions.numeric import line_amount
from ledgerlake.streaming.changelog import changelog_writer, current_rows
from ledgerlake.tables import MARKETPLACE_SCHEMAS, STAGING_SCHEMA


def start(writer: DataStreamWriter, every: str | None, path: str | None = None):
    """Start a stream: with ``every`` (such as "1 minute") it keeps running and the
    query is returned; without, it processes what has arrived and stops."""
    if every:
        return writer.trigger(processingTime=every).start(path)
    query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    return query


def sales_stream(spark: SparkSession, landing: str, files_per_batch: int = 64) -> DataFrame:
    """Sales lines from Parquet files arriving in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(STAGING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def append_to_staging(
    spark: SparkSession, landing: str, staging_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the lines of arriving files to the staging folder.

    The Parquet sink's commit log and the checkpoint make a later run (a
    restart) continue with the files that arrived since, each applied once.
    """
    writer = (
        sales_stream(spark, landing)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, every, staging_path)


def daily_revenue_updates(lines: DataFrame) -> DataFrame:
    """Running net revenue per calendar date (every line counts, re-sent ones too)."""
    return lines.groupBy(sale_date().alias("sale_date")).agg(
        F.sum(line_amount()).alias("daily_revenue")
    )


def daily_distinct_updates(lines: DataFrame) -> DataFrame:
    """Running distinct invoices and customers per date: first-seen keys, then counts."""
    keys = lines.select(
        sale_date().alias("sale_date"),
        F.explode(F.array(
            F.struct(F.lit("orders").alias("kind"), F.col("invoice").alias("value")),
            F.struct(F.lit("customers").alias("kind"),
                     F.col("customer_id").cast("string").alias("value")),
        )).alias("k"),
    ).select("sale_date", "k.kind", "k.value").where(F.col("value").isNotNull())
    return keys.dropDuplicates(["sale_date", "kind", "value"]).groupBy("sale_date", "kind").agg(
        F.count(F.lit(1)).alias("n")
    )


def run_daily_revenue(
    spark: SparkSession, landing: str, out: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the two changelogs (revenue; distinct keys) from arriving lines."""
    lines = sales_stream(spark, landing)
    root = out.rstrip("/")
    queries = []
    for name, updates, keys in (("revenue", daily_revenue_updates(lines), ["sale_date"]),
                                ("distinct", daily_distinct_updates(lines), ["sale_date", "kind"])):
        writer = (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{root}/_checkpoints/{name}")
            .foreachBatch(changelog_writer(f"{root}/{name}", keys))
        )
        queries.append(start(writer, every))
    return queries


def daily_revenue_result(spark: SparkSession, out: str) -> DataFrame:
    """Current daily revenue, invoices and customers from the changelogs."""
    root = out.rstrip("/")
    revenue = current_rows(spark, f"{root}/revenue", ["sale_date"], "sale_date date, daily_revenue decimal(31,2)")
    distinct = current_rows(spark, f"{root}/distinct", ["sale_date", "kind"], "sale_date date, kind string, n long")
    counts = distinct.groupBy("sale_date").agg(
        F.sum(F.when(F.col("kind") == "orders", F.col("n"))).alias("daily_orders"),
        F.sum(F.when(F.col("kind") == "customers", F.col("n"))).alias("daily_customers"),
    )
    joined = revenue.join(counts, revenue["sale_date"].eqNullSafe(counts["sale_date"]), "left")
    return joined.select(
        revenue["sale_date"],
        revenue["daily_revenue"].cast("decimal(31,2)").alias("daily_revenue"),
        F.coalesce(counts["daily_orders"], F.lit(0)).cast("long").alias("daily_orders"),
        F.coalesce(counts["daily_customers"], F.lit(0)).cast("long").alias("daily_customers"),
    )


# --------------------------------------------------------------------------
# Orders
# --------------------------------------------------------------------------

def orders_stream(spark: SparkSession, landing: str, files_per_batch: int = 64) -> DataFrame:
    return (
        spark.readStream.schema(MARKETPLACE_SCHEMAS["mk_orders"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_daily_orders(
    spark: SparkSession, landing: str, out: str, every: str | None = None
) -> StreamingQuery:
    """Maintain running order counts per (purchase date, status) from arriving orders."""
    counts = orders_stream(spark, landing).groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status"
    ).agg(F.count(F.lit(1)).alias("orders"))
    root = out.rstrip("/")
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/orders")
        .foreachBatch(changelog_writer(f"{root}/orders", ["purchase_date", "order_status"]))
    )
    return start(writer, every)


def daily_orders_result(spark: SparkSession, out: str) -> DataFrame:
    keys = ["purchase_date", "order_status"]
    return current_rows(
        spark, f"{out.rstrip('/')}/orders", keys, "purchase_date date, order_status string, orders long"
    )

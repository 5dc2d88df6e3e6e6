"""Orders, items and payments stored for joining, and one summary row per order.

The stored tables are bucketed and sorted by order, all into as many buckets. Joins and
totals by order then read matching buckets side by side and move no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import days_between
from ledgerlake.functions.numeric import money
from ledgerlake.tables import Marketplace
from ledgerlake.workspace import fresh_dir

STORED = ("orders", "order_items", "order_payments")


def store_by_order(t: Marketplace, root: str, namespace: str, buckets: int) -> Marketplace:
    """Write orders, items and payments under ``root``, bucketed by order, as ``namespace.<table>``.

    Give as many ``buckets`` as a shuffle of the largest table would need partitions. Returns
    the marketplace with these tables in place of the given ones.
    """
    spark = t.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    stored = {}
    for table in STORED:
        rows = getattr(t, table).repartition(buckets, "order_id")
        writer = rows.write.bucketBy(buckets, "order_id").sortBy("order_id").option("path", f"{root}/{table}")
        writer.saveAsTable(f"{namespace}.{table}")
        stored[f"mk_{table}"] = spark.table(f"{namespace}.{table}")
    return Marketplace(spark, t.root, t.frames | stored)


def order_facts(t: Marketplace) -> DataFrame:
    """One row per order with its customer, items, payments, lowest review and delivery time.

    Every table is reduced to a row per order before it is joined, so rows of one never
    multiply those of another. Amounts are taken to whole cents first. Without rows, counts
    and sums are 0.
    """
    items = t.order_items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum(money("price")).alias("items_total"),
        F.sum(money("freight_value")).alias("freight_total"),
    )
    payments = t.order_payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum(money("payment_value")).alias("paid_total")
    )
    reviews = t.order_reviews.groupBy("order_id").agg(F.min("review_score").alias("lowest_review_score"))
    customers = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    by_order = t.orders.join(items, "order_id", "left").join(payments, "order_id", "left").join(reviews, "order_id", "left")

    def total(name: str, kind: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return by_order.join(customers, "customer_id", "left").select(
        "order_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_state",
        total("items", "long"), total("sellers", "long"),
        total("items_total", "decimal(20,2)"), total("freight_total", "decimal(20,2)"),
        total("payments", "long"), total("paid_total", "decimal(20,2)"),
        "lowest_review_score",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    )


def marketplace_order_facts_job(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_dir(spark, "by-order")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = store_by_order(Marketplace(spark, root), folder, f"by_order_{uuid.uuid4().hex[:12]}", buckets)
    order_facts(stored).write.parquet(f"{folder}/order_facts")
    return spark.read.parquet(f"{folder}/order_facts")

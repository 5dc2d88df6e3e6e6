"""What customers and products were like on the day of a sale.

The dimensions hold today's country and description. A history holds one row per key and
period: the value that the dimension would have given on any day of the period. Facts find
theirs by key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.calendar import sale_date
from ledgerlake.operators import dimensions as dims
from ledgerlake.operators.cleaning import clean_sales
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.tables import read_sales
from ledgerlake.workspace import fresh_dir


def attribute_history(clean: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``value``, ``valid_from`` and ``valid_to`` (exclusive, NULL while it lasts).

    A day's value is the latest non-NULL one up to that day, ties to the greatest text;
    undated lines are older than any day. Lines are first reduced to one row per key and
    day, so the windows hold a key's days, not its lines. Keys without dated lines have no
    periods, nor has a NULL key.
    """
    day = Window.partitionBy(key).orderBy(F.asc_nulls_first("day"))
    latest = F.max(F.when(F.col(value).isNotNull(), F.struct("invoice_date", value)))
    daily = (
        clean.where(F.col(key).isNotNull())
        .groupBy(key, sale_date().alias("day"))
        .agg(latest.alias("latest"))
        .select(key, "day", F.last(f"latest.{value}", ignorenulls=True).over(day).alias(value))
        .where("day IS NOT NULL")
    )
    changed = (F.row_number().over(day) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(day))
    starts = daily.withColumn("changed", changed).where("changed").select(key, value, F.col("day").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return starts.withColumn("valid_to", following)


def as_of(rows: DataFrame, history: DataFrame, key: str, day: str) -> DataFrame:
    """The rows with the value and ``valid_from`` that hold on ``day``; NULL where there is none.

    Distinct keys and days meet the periods first, so a key with very many rows joins them
    spread over its days.
    """
    held = F.col("h.valid_from") <= F.col(f"d.{day}")
    lasting = F.col("h.valid_to").isNull() | (F.col(f"d.{day}") < F.col("h.valid_to"))
    pairs = rows.select(key, day).where(F.col(key).isNotNull()).distinct().alias("d")
    found = pairs.join(history.alias("h"), (F.col(f"d.{key}") == F.col(f"h.{key}")) & held & lasting).select(
        f"d.{key}", f"d.{day}", *(f"h.{c}" for c in history.columns if c not in (key, "valid_to"))
    )
    return rows.join(found, [key, day], "left")


def facts_with_history(wh: Warehouse, clean: DataFrame) -> DataFrame:
    """Every fact with the customer's country and the product's description of its day."""
    customers = wh.save("analytics", "customer_history", attribute_history(clean, "customer_id", "country"))
    products = wh.save("analytics", "product_history", attribute_history(clean, "stock_code", "description"))
    days = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    facts = dims.fact_sales(clean).withColumn("day", days)
    placed = as_of(facts, customers, "customer_id", "day").withColumnsRenamed(
        {"country": "customer_country", "valid_from": "country_since"}
    )
    return as_of(placed, products, "stock_code", "day").select(
        "sales_id", "date_key", "customer_id", "customer_country", "country_since",
        "stock_code", "description", F.col("valid_from").alias("description_since"), "line_total",
    )


def fact_sales_with_history_job(spark: SparkSession, root: str) -> DataFrame:
    return facts_with_history(Warehouse(spark, fresh_dir(spark, "history")), clean_sales(read_sales(spark, root)))

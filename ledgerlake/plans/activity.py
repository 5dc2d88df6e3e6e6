"""Active customers and revenue over any span of days, from stored daily sketches.

Distinct customers of single days can't be added up, as most buy on several. A HyperLogLog
sketch per country and day can be merged instead, so sales lines are read once, when their
day is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.calendar import sale_date
from ledgerlake.functions.numeric import line_amount
from ledgerlake.tables import read_sales
from ledgerlake.workspace import fresh_dir

#: Sketches of 2^14 registers miss the true count by about 0.8% (one standard deviation).
REGISTERS = 14


def daily_activity(sales: DataFrame) -> DataFrame:
    """Per country and sale date: sketches of customers and orders, and the revenue."""
    return (
        sales.where("invoice_date IS NOT NULL")
        .groupBy("country", sale_date().alias("sale_date"))
        .agg(
            F.hll_sketch_agg(F.col("customer_id").cast("string"), REGISTERS).alias("customers"),
            F.hll_sketch_agg("invoice", REGISTERS).alias("orders"),
            F.sum(line_amount()).alias("revenue"),
        )
    )


def _measures(over=lambda column: column) -> dict[str, Column]:
    return {
        "approx_customers": F.hll_sketch_estimate(over(F.hll_union_agg("customers"))),
        "approx_orders": F.hll_sketch_estimate(over(F.hll_union_agg("orders"))),
        "revenue": over(F.sum("revenue")).cast("decimal(31,2)"),
    }


def active_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customers, orders and revenue per country from ``first`` to ``last``, from the stored days."""
    span = daily.where(F.col("sale_date").between(F.lit(first), F.lit(last)))
    return span.groupBy("country").agg(*(column.alias(name) for name, column in _measures().items()))


def rolling_activity(daily: DataFrame, days: int = 30) -> DataFrame:
    """The same for every country and stored date, over that date and the days before it."""
    number = F.unix_date("sale_date")
    span = Window.partitionBy("country").orderBy(number).rangeBetween(1 - days, 0)
    measures = _measures(lambda column: column.over(span))
    measures[f"revenue_{days}_days"] = measures.pop("revenue")
    return daily.select("country", "sale_date", *(column.alias(name) for name, column in measures.items()))


def rolling_active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_dir(spark, "activity")
    daily_activity(read_sales(spark, root)).write.parquet(folder)
    return rolling_activity(spark.read.parquet(folder))

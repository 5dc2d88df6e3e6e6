"""How far each month's prices and quantities have moved from all earlier months.

Every month keeps one quantile sketch per column. Sketches merge, so a month is compared
with all months before it without reading their sales lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.calendar import month_start
from ledgerlake.tables import read_sales

#: Size of a sketch (its ranks are then right to about 0.2%) and points at which two are compared.
SKETCH, POINTS = 2_000, 250


def monthly_sketches(sales: DataFrame, columns: tuple[str, ...] = ("price", "quantity")) -> DataFrame:
    """Per month and column: values, NULLs and a mergeable quantile sketch. Undated lines are left out."""
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("value_count"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH)).alias("sketch"),
        )
        for c in columns
    ]
    dated = sales.where("invoice_date IS NOT NULL").groupBy(month_start().alias("sale_month"))
    return dated.agg(F.array(*parts).alias("parts")).select("sale_month", F.inline("parts"))


def _points(sketch: str) -> Column:
    """Evenly spaced quantiles of a sketch, or NULL if it holds nothing."""
    ranks = F.array(*(F.lit((i + 0.5) / POINTS) for i in range(POINTS)))
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, ranks))


def _distance(left: str, right: str) -> Column:
    """The largest difference between the shares of two sets of points up to any value."""

    def share(points: str, limit: Column) -> Column:
        return F.size(F.filter(points, lambda p: p <= limit)) / POINTS

    gaps = F.transform(F.array_union(left, right), lambda x: F.abs(share(left, x) - share(right, x)))
    return F.when(F.col(left).isNotNull() & F.col(right).isNotNull(), F.array_max(gaps))


def monthly_drift(sketches: DataFrame, limit: float = 0.15) -> DataFrame:
    """Per month and column, the distance from all earlier months and whether it exceeds ``limit``.

    The distance is the largest difference between the two shares of values up to any number
    (from 0 to 1, right to within 0.02), NULL if either side has no values.
    """
    earlier = Window.partitionBy("column_name").orderBy("sale_month").rowsBetween(Window.unboundedPreceding, -1)
    compared = sketches.withColumn("before", F.kll_merge_agg_double("sketch").over(earlier)).select(
        "sale_month", "column_name", "value_count", "null_count",
        _points("sketch").alias("now"), _points("before").alias("earlier"),
    )
    return compared.select(
        "sale_month", "column_name", "value_count", "null_count", _distance("now", "earlier").alias("distance")
    ).withColumn("shifted", F.col("distance") > limit)


def monthly_sales_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_drift(monthly_sketches(read_sales(spark, root)))

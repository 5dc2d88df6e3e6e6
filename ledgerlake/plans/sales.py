"""Sales-line analytics over the uncleaned staging lines.

Revenue is ``sum(quantity x price)``: an exact decimal(31,2), unrounded and
net of returns (negative quantities) and refunds (negative prices); a line
with a NULL product is skipped and a group of only NULL products has NULL
revenue. Orders are distinct non-NULL invoices and customers distinct
non-NULL customer ids. Rows are never deduplicated: a re-sent line counts
each time it appears.

Sorting follows the warehouse convention: NULL is the largest value, so a
descending sort puts NULL first and an ascending one puts it last.

Plans at scale: every query is a single scan of the staging table followed
by partial (map-side) hash aggregation, so each shuffle carries at most one
row per group and task. Distinct counts are planned by Catalyst as an
Expand over (group, value) pairs, which spreads a hot group such as the
dominant country over many partitions. Windows only run over aggregated
rows (countries, months), never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import month_start, sale_date
from ledgerlake.functions.numeric import line_amount, percent_of
from ledgerlake.operators.ranking import top_k
from ledgerlake.tables import read_sales
from ledgerlake.workspace import checkpoint_root


def _revenue(alias: str):
    return F.sum(line_amount()).alias(alias)


def _orders(alias: str = "total_orders"):
    return F.count_distinct("invoice").alias(alias)


def _customers(alias: str = "total_customers"):
    return F.count_distinct("customer_id").alias(alias)


# --------------------------------------------------------------------------
# The six views
# --------------------------------------------------------------------------

def daily_revenue(sales: DataFrame, with_customers: bool = True) -> DataFrame:
    """Per calendar date: net revenue, distinct invoices, distinct customers.

    Undated lines form one row with a NULL date; dates without lines are absent.
    """
    measures = [_revenue("daily_revenue"), _orders("daily_orders")]
    if with_customers:
        measures.append(_customers("daily_customers"))
    return sales.groupBy(sale_date().alias("sale_date")).agg(*measures)


def customer_summary(sales: DataFrame) -> DataFrame:
    """Per (customer, exact country text): invoices, net spend, first and last purchase."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(
            _orders(),
            _revenue("total_spent"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
    )


def product_performance(sales: DataFrame) -> DataFrame:
    """Per (stock_code, description): invoices, net quantity, net revenue, mean price.

    ``avg_price`` is the unweighted mean of non-NULL prices: the exact
    decimal sum as a double divided by the count.
    """
    return with_mean_price(
        sales.groupBy("stock_code", "description").agg(
            _orders("times_ordered"),
            F.sum("quantity").alias("total_quantity"),
            _revenue("total_revenue"),
            F.sum("price").alias("_price_sum"),
            F.count("price").alias("_price_n"),
        )
    )


def with_mean_price(products: DataFrame) -> DataFrame:
    """``avg_price`` in place of the sum and number of prices."""
    mean = F.col("_price_sum").cast("double") / F.col("_price_n")
    return products.withColumn("avg_price", mean).drop("_price_sum", "_price_n")


def returns_analysis(sales: DataFrame) -> DataFrame:
    """Returned lines (quantity below zero) per (stock_code, description), signs kept."""
    return (
        sales.where(F.col("quantity") < 0)
        .groupBy("stock_code", "description")
        .agg(
            F.count(F.lit(1)).alias("return_count"),
            F.sum("quantity").alias("total_returned_quantity"),
            _revenue("total_refund_amount"),
        )
    )


def regional_performance(sales: DataFrame) -> DataFrame:
    """Per exact country text: customers, invoices, revenue and a top-performer label.

    Every country whose revenue equals the largest revenue is labelled
    ``TOP PERFORMING``; the maximum is a window over the aggregated
    countries, so the lines are scanned once.
    """
    per_country = sales.groupBy("country").agg(_customers(), _orders(), _revenue("total_revenue"))
    return with_top_label(per_country).orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("country"))


def with_top_label(per_country: DataFrame) -> DataFrame:
    """Countries with ``performance_rank``, the label of those at the largest revenue."""
    best = F.max("total_revenue").over(Window.partitionBy())
    label = F.when(F.col("total_revenue") == best, F.lit("TOP PERFORMING")).otherwise(F.lit("OTHER"))
    return per_country.withColumn("performance_rank", label)


def monthly_regional_sales(sales: DataFrame) -> DataFrame:
    """Net revenue per (country, month) and each country's rank within its month.

    NULL revenue ranks above every number; ties share a rank and leave gaps.
    """
    monthly = sales.groupBy("country", month_start().alias("sale_month")).agg(
        _revenue("monthly_revenue")
    )
    return with_month_rank(monthly)


def with_month_rank(monthly: DataFrame) -> DataFrame:
    """Countries and months with ``region_rank``, the country's rank within its month."""
    rank = F.rank().over(
        Window.partitionBy("sale_month").orderBy(F.desc_nulls_first("monthly_revenue"))
    )
    return monthly.withColumn("region_rank", rank.cast("int"))


# --------------------------------------------------------------------------
# Notebook reports
# --------------------------------------------------------------------------

def sales_summary(sales: DataFrame) -> DataFrame:
    """One row, even for empty input: customers, invoices, revenue, first and last sale."""
    return sales.agg(
        _customers(),
        _orders(),
        _revenue("total_revenue"),
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"),
    )


def top_customers(sales: DataFrame, k: int | None = 15) -> DataFrame:
    """The customer and country pairs with the highest lifetime net spend."""
    return top_k(
        customer_summary(sales).select("customer_id", "total_spent", "total_orders", "country"),
        k,
        F.desc_nulls_first("total_spent"),
        F.asc_nulls_first("customer_id"),
        F.asc_nulls_first("country"),
    )


def top_regions(sales: DataFrame, k: int | None = 10) -> DataFrame:
    """Countries by net revenue with customers and the label; k=1 is the leader, None lists all."""
    return top_k(
        regional_performance(sales).select(
            "country", "total_revenue", "total_customers", "performance_rank"
        ),
        k,
        F.desc_nulls_first("total_revenue"),
        F.asc_nulls_first("country"),
    )


def top_refunds(sales: DataFrame, k: int | None = 10, by_magnitude: bool = False) -> DataFrame:
    """Returned products by refund amount.

    Refunds are negative, so the default descending order lists the smallest
    refunds; ``by_magnitude`` lists the largest (most negative) first.
    """
    amount = (
        F.asc_nulls_last("total_refund_amount") if by_magnitude
        else F.desc_nulls_first("total_refund_amount")
    )
    return top_k(
        returns_analysis(sales),
        k,
        amount,
        F.asc_nulls_first("stock_code"),
        F.asc_nulls_first("description"),
    ).select("description", "return_count", "total_refund_amount")


def daily_trend(sales: DataFrame) -> DataFrame:
    """Daily net revenue and invoices in date order (undated row last)."""
    return daily_revenue(sales, with_customers=False).orderBy(F.asc_nulls_last("sale_date"))


def return_rates(sales: DataFrame) -> DataFrame:
    """Per stock code: units sold, units returned (both positive) and their ratio."""
    q = F.col("quantity")
    per_code = (
        sales.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).alias("units_sold"),
            F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).alias("units_returned"),
        )
    )
    rate = F.when(F.col("units_sold") != 0, F.col("units_returned") / F.col("units_sold"))
    return per_code.withColumn("return_rate", rate.cast("double"))


# --------------------------------------------------------------------------
# Approximate dashboards
# --------------------------------------------------------------------------

# HyperLogLog++ relative standard deviation: at 2% a 10% error band is five
# standard deviations wide, and each group's buffer stays about 3 KB.
APPROX_RSD = 0.02


def approx_daily_customers(sales: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact daily net revenue with HyperLogLog estimates of invoices and customers."""
    return sales.groupBy(sale_date().alias("sale_date")).agg(
        _revenue("daily_revenue"),
        F.approx_count_distinct("invoice", rsd).alias("approx_orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_regional_distinct_counts(sales: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per country: estimated distinct customers and invoices, exact net revenue."""
    return sales.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("invoice", rsd).alias("approx_orders"),
        _revenue("total_revenue"),
    )


# --------------------------------------------------------------------------
# Customer segmentation
# --------------------------------------------------------------------------

def customer_segmentation(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Recency / frequency / monetary segments of customers from their purchase history.

    Per non-NULL customer: ``recency_days`` since their last purchase, counted
    back from the last sale in the data; ``frequency`` distinct invoices;
    ``monetary`` net spend. Each measure is scored 1-3 against its tertiles
    (approximate percentiles, one small aggregate) and the scores map to
    segments: Champions, Loyal, New, At Risk, Big Spender,
    Hibernating, Potential.
    """
    per_customer = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        _orders("frequency"),
        F.coalesce(F.sum(line_amount()), F.lit(0)).alias("monetary"),
    )
    last_sale = sales.agg(F.max(F.to_date("invoice_date")).alias("d")).first()["d"]
    recency = F.datediff(F.lit(last_sale), F.to_date("last_purchase"))
    # The per-customer table feeds two actions (cut points, then scores);
    # checkpointing it keeps the lines from being aggregated twice.
    checkpoint_root(sales.sparkSession)
    scored = per_customer.withColumn("recency_days", recency.cast("int")).checkpoint(eager=True)
    probs = [1 / 3, 2 / 3]
    cuts = scored.agg(
        F.percentile_approx("recency_days", probs, accuracy).alias("r"),
        F.percentile_approx("frequency", probs, accuracy).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("m"),
    ).first()

    def score(col: str, bounds, higher_is_better: bool = True):
        low, high = (bounds or [None, None])
        c = F.col(col).cast("double")
        s = F.when(c <= F.lit(low), 1).when(c <= F.lit(high), 2).otherwise(3)
        return (4 - s if not higher_is_better else s).cast("int")

    r, f = F.col("r_score"), F.col("f_score")
    segment = (
        F.when((r == 3) & (f == 3), "Champions")
        .when(f == 3, "Loyal")
        .when((r == 3) & (f == 1), "New")
        .when((r == 1) & (f >= 2), "At Risk")
        .when(F.col("m_score") == 3, "Big Spender")
        .when((r == 1) & (f == 1), "Hibernating")
        .otherwise("Potential")
    )
    return (
        scored.withColumn("r_score", score("recency_days", cuts["r"], higher_is_better=False))
        .withColumn("f_score", score("frequency", cuts["f"]))
        .withColumn("m_score", score("monetary", cuts["m"]))
        .withColumn("segment", segment)
        .select("customer_id", "recency_days", "frequency", "monetary",
                "r_score", "f_score", "m_score", "segment")
    )


# --------------------------------------------------------------------------
# Cohorts
# --------------------------------------------------------------------------

def monthly_customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase, with the share
    still buying in each later month.

    A purchase is a line with a customer, a date and a positive quantity.
    Per (cohort_month, months_since): ``cohort_customers`` (customers whose
    first purchase month is the cohort), ``active_customers`` (those buying
    in that month) and ``retention_percentage`` (2 dp). The first month of a
    customer is a window over that customer's purchase months, which are at
    most the months of the data, so no task ever holds an unbounded group.
    """
    months = (
        sales.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
                    & (F.col("quantity") > 0))
        .select("customer_id", month_start().alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    index = F.year("month") * 12 + F.month("month")
    cohort_index = F.year("cohort_month") * 12 + F.month("cohort_month")
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", (index - cohort_index).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        percent_of(F.col("active_customers"), F.col("cohort_customers")).alias("retention_percentage"),
    )


# --------------------------------------------------------------------------
# Entry points over a folder of tables
# --------------------------------------------------------------------------

def _job(query):
    """The query over the raw sales lines of a folder of tables."""

    def run(spark: SparkSession, root: str) -> DataFrame:
        return query(read_sales(spark, root))

    run.__name__ = run.__qualname__ = f"{query.__name__}_job"
    run.__doc__ = query.__doc__
    return run


daily_revenue_job = _job(daily_revenue)
customer_summary_job = _job(customer_summary)
product_performance_job = _job(product_performance)
returns_analysis_job = _job(returns_analysis)
regional_performance_job = _job(regional_performance)
monthly_regional_sales_job = _job(monthly_regional_sales)
sales_summary_job = _job(sales_summary)
top_customers_job = _job(top_customers)
top_regions_job = _job(top_regions)
top_refunds_job = _job(top_refunds)
def top_refunds_by_magnitude_job(spark: SparkSession, root: str) -> DataFrame:
    """Top refunds by magnitude over the raw sales lines under ``root``."""
    return top_refunds(read_sales(spark, root), by_magnitude=True)


daily_trend_job = _job(daily_trend)
return_rates_job = _job(return_rates)
approx_daily_customers_job = _job(approx_daily_customers)
approx_regional_distinct_counts_job = _job(approx_regional_distinct_counts)
customer_segmentation_job = _job(customer_segmentation)
monthly_customer_cohorts_job = _job(monthly_customer_cohorts)
# --------------------------------------------------------------------------
# Expected results stated as SQL (DuckDB dialect), for the exact queries
# --------------------------------------------------------------------------

_AMOUNT_SQL = "quantity * price"

DAILY_REVENUE_SQL = f"""
SELECT CAST(invoice_date AS DATE) AS sale_date,
       CAST(SUM({_AMOUNT_SQL}) AS DECIMAL(31,2)) AS daily_revenue,
       CAST(COUNT(DISTINCT invoice) AS BIGINT) AS daily_orders,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS daily_customers
FROM retail_sales_raw GROUP BY 1
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, country,
       CAST(COUNT(DISTINCT invoice) AS BIGINT) AS total_orders,
       CAST(SUM({_AMOUNT_SQL}) AS DECIMAL(31,2)) AS total_spent,
       MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase
FROM retail_sales_raw WHERE customer_id IS NOT NULL GROUP BY customer_id, country
"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT stock_code, description,
       CAST(COUNT(DISTINCT invoice) AS BIGINT) AS times_ordered,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM({_AMOUNT_SQL}) AS DECIMAL(31,2)) AS total_revenue,
       CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price
FROM retail_sales_raw GROUP BY stock_code, description
"""

RETURNS_ANALYSIS_SQL = f"""
SELECT stock_code, description,
       CAST(COUNT(*) AS BIGINT) AS return_count,
       CAST(SUM(quantity) AS BIGINT) AS total_returned_quantity,
       CAST(SUM({_AMOUNT_SQL}) AS DECIMAL(31,2)) AS total_refund_amount
FROM retail_sales_raw WHERE quantity < 0 GROUP BY stock_code, description
"""

REGIONAL_PERFORMANCE_SQL = f"""
WITH c AS (
  SELECT country,
         CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers,
         CAST(COUNT(DISTINCT invoice) AS BIGINT) AS total_orders,
         CAST(SUM({_AMOUNT_SQL}) AS DECIMAL(31,2)) AS total_revenue
  FROM retail_sales_raw GROUP BY country)
SELECT country, total_customers, total_orders, total_revenue,
       CASE WHEN total_revenue = (SELECT MAX(total_revenue) FROM c)
            THEN 'TOP PERFORMING' ELSE 'OTHER' END AS performance_rank
FROM c ORDER BY total_revenue DESC NULLS FIRST, country ASC NULLS FIRST
"""

MONTHLY_REGIONAL_SALES_SQL = f"""
WITH m AS (
  SELECT country, CAST(date_trunc('month', invoice_date) AS TIMESTAMP) AS sale_month,
         CAST(SUM({_AMOUNT_SQL}) AS DECIMAL(31,2)) AS monthly_revenue
  FROM retail_sales_raw GROUP BY 1, 2)
SELECT country, sale_month, monthly_revenue,
       CAST(RANK() OVER (PARTITION BY sale_month ORDER BY monthly_revenue DESC NULLS FIRST)
            AS INTEGER) AS region_rank
FROM m
"""

SALES_SUMMARY_SQL = f"""
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(COUNT(DISTINCT invoice) AS BIGINT) AS total_orders,
       CAST(SUM({_AMOUNT_SQL}) AS DECIMAL(31,2)) AS total_revenue,
       MIN(invoice_date) AS first_sale, MAX(invoice_date) AS last_sale
FROM retail_sales_raw
"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, total_spent, total_orders, country FROM ({CUSTOMER_SUMMARY_SQL}) s
ORDER BY total_spent DESC NULLS FIRST, customer_id ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 15
"""

TOP_REGIONS_SQL = f"""
SELECT country, total_revenue, total_customers, performance_rank
FROM ({REGIONAL_PERFORMANCE_SQL}) r
ORDER BY total_revenue DESC NULLS FIRST, country ASC NULLS FIRST LIMIT 10
"""

TOP_REFUNDS_SQL = f"""
SELECT description, return_count, total_refund_amount FROM ({RETURNS_ANALYSIS_SQL}) r
ORDER BY total_refund_amount DESC NULLS FIRST, stock_code ASC NULLS FIRST,
         description ASC NULLS FIRST
LIMIT 10
"""

TOP_REFUNDS_BY_MAGNITUDE_SQL = f"""
SELECT description, return_count, total_refund_amount FROM ({RETURNS_ANALYSIS_SQL}) r
ORDER BY total_refund_amount ASC NULLS LAST, stock_code ASC NULLS FIRST,
         description ASC NULLS FIRST
LIMIT 10
"""

DAILY_TREND_SQL = f"""
SELECT sale_date, daily_revenue, daily_orders FROM ({DAILY_REVENUE_SQL}) d
ORDER BY sale_date ASC NULLS LAST
"""

RETURN_RATES_SQL = """
WITH s AS (
  SELECT stock_code,
         CAST(COALESCE(SUM(CASE WHEN quantity > 0 THEN quantity END), 0) AS BIGINT) AS units_sold,
         CAST(COALESCE(SUM(CASE WHEN quantity < 0 THEN -quantity END), 0) AS BIGINT)
           AS units_returned
  FROM retail_sales_raw WHERE stock_code IS NOT NULL GROUP BY stock_code)
SELECT stock_code, units_sold, units_returned,
       CASE WHEN units_sold <> 0 THEN CAST(units_returned AS DOUBLE) / units_sold END
         AS return_rate
FROM s
"""

MONTHLY_CUSTOMER_COHORTS_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS TIMESTAMP) AS m
  FROM retail_sales_raw
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0),
f AS (SELECT m, MIN(m) OVER (PARTITION BY customer_id) AS c FROM a),
g AS (
  SELECT c AS cohort_month,
         CAST((year(m) * 12 + month(m)) - (year(c) * 12 + month(c)) AS INTEGER) AS months_since,
         COUNT(*) AS active_customers
  FROM f GROUP BY 1, 2),
s AS (
  SELECT *, MAX(CASE WHEN months_since = 0 THEN active_customers END)
              OVER (PARTITION BY cohort_month) AS cohort_customers
  FROM g)
SELECT cohort_month, months_since, cohort_customers, active_customers,
       CAST((2 * active_customers * 10000 + cohort_customers) // (2 * cohort_customers) AS DOUBLE)
         / 100 AS retention_percentage
FROM s
"""

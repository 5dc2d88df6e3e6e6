"""Staging-table jobs: preview, export, snapshots, guarded and repeated loads,
the six sales views, and ad hoc SQL over registered tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerlake.operators.cleaning import clean_sales
from ledgerlake.plans import sales
from ledgerlake.sources import staging
from ledgerlake.sources.catalog import SqlRun, drop_definition, run_sql, run_statements
from ledgerlake.tables import MARKETPLACE_TABLES, SALES_TABLE, read_sales, read_table, table_path
from ledgerlake.workspace import fresh_dir

# The six analytics views over the raw staging lines, as Spark SQL. A view
# defined by SQL text is analysed afresh on every use, so it always reads the
# staging table as it is now. Each equals the DataFrame query of the same
# name in ledgerlake.plans.sales.
_AMOUNT = "quantity * price"
SALES_VIEW_SQL = {
    "vw_daily_revenue": f"""
        SELECT CAST(invoice_date AS DATE) AS sale_date, SUM({_AMOUNT}) AS daily_revenue,
               COUNT(DISTINCT invoice) AS daily_orders,
               COUNT(DISTINCT customer_id) AS daily_customers
        FROM {{staging}} GROUP BY CAST(invoice_date AS DATE)""",
    "vw_customer_summary": f"""
        SELECT customer_id, country, COUNT(DISTINCT invoice) AS total_orders,
               SUM({_AMOUNT}) AS total_spent, MIN(invoice_date) AS first_purchase,
               MAX(invoice_date) AS last_purchase
        FROM {{staging}} WHERE customer_id IS NOT NULL GROUP BY customer_id, country""",
    "vw_product_performance": f"""
        SELECT stock_code, description, COUNT(DISTINCT invoice) AS times_ordered,
               SUM(quantity) AS total_quantity, SUM({_AMOUNT}) AS total_revenue,
               CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price
        FROM {{staging}} GROUP BY stock_code, description""",
    "vw_returns_analysis": f"""
        SELECT stock_code, description, COUNT(1) AS return_count,
               SUM(quantity) AS total_returned_quantity, SUM({_AMOUNT}) AS total_refund_amount
        FROM {{staging}} WHERE quantity < 0 GROUP BY stock_code, description""",
    "vw_regional_performance": f"""
        SELECT country, total_customers, total_orders, total_revenue,
               CASE WHEN total_revenue = MAX(total_revenue) OVER ()
                    THEN 'TOP PERFORMING' ELSE 'OTHER' END AS performance_rank
        FROM (SELECT country, COUNT(DISTINCT customer_id) AS total_customers,
                     COUNT(DISTINCT invoice) AS total_orders, SUM({_AMOUNT}) AS total_revenue
              FROM {{staging}} GROUP BY country) c
        ORDER BY total_revenue DESC NULLS FIRST, country ASC NULLS FIRST""",
    "vw_monthly_regional_sales": f"""
        SELECT country, sale_month, monthly_revenue,
               CAST(RANK() OVER (PARTITION BY sale_month ORDER BY monthly_revenue DESC NULLS FIRST)
                    AS INT) AS region_rank
        FROM (SELECT country,
                     CAST(trunc(CAST(invoice_date AS DATE), 'MONTH') AS TIMESTAMP_NTZ) AS sale_month,
                     SUM({_AMOUNT}) AS monthly_revenue
              FROM {{staging}} GROUP BY 1, 2) m""",
}

# The DataFrame query each view equals.
SALES_VIEWS = {
    "vw_daily_revenue": sales.daily_revenue,
    "vw_customer_summary": sales.customer_summary,
    "vw_product_performance": sales.product_performance,
    "vw_returns_analysis": sales.returns_analysis,
    "vw_regional_performance": sales.regional_performance,
    "vw_monthly_regional_sales": sales.monthly_regional_sales,
}

VIEW_COLUMNS_SCHEMA = StructType([
    StructField("view_name", StringType()),
    StructField("column_position", IntegerType()),
    StructField("column_name", StringType()),
])


def register_sales_views(spark: SparkSession, staging_table: str) -> DataFrame:
    """Create or replace the six views over ``staging_table`` and list their columns."""
    rows = []
    for view, body in SALES_VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {body.format(staging=staging_table)}")
        rows += [(view, i, c) for i, c in enumerate(spark.table(view).columns, start=1)]
    return spark.createDataFrame(rows, VIEW_COLUMNS_SCHEMA)


def register_sales_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Register the raw lines in a namespace of their own and create the six views over them."""
    spark.sql("CREATE DATABASE IF NOT EXISTS sales_views")
    drop_definition(spark, "sales_views.sales_lines")
    spark.catalog.createTable("sales_views.sales_lines", path=table_path(root, SALES_TABLE), source="parquet")
    return register_sales_views(spark, "sales_views.sales_lines")


def preview_table_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return staging.preview(read_sales(spark, root), n)


def export_query_result_job(spark: SparkSession, root: str) -> DataFrame:
    """Export regional performance as headed CSV and read the export back."""
    result = sales.regional_performance(read_sales(spark, root))
    path = staging.export_result(result, fresh_dir(spark, "results"), "regional_performance")
    return staging.read_export(spark, path, result.schema)


def snapshot_raw_sales_job(
    spark: SparkSession, root: str, at: dt.datetime | None = None
) -> DataFrame:
    """Snapshot the raw lines at ``at`` (default: now, UTC) and read that snapshot back."""
    at = at or dt.datetime.now(dt.timezone.utc)
    store = fresh_dir(spark, "raw_snapshots")
    label = staging.snapshot_table(read_sales(spark, root), store, at)
    return staging.read_snapshot(spark, store, label)


def compare_sales_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """What cleaning changed: a snapshot of the raw lines against one of the cleaned lines."""
    store, lines = fresh_dir(spark, "raw_snapshots"), read_sales(spark, root)
    now = dt.datetime.now(dt.timezone.utc)
    versions = {now - dt.timedelta(hours=1): lines, now: clean_sales(lines)}
    labels = [staging.snapshot_table(rows, store, at) for at, rows in versions.items()]
    return staging.compare_snapshots(
        *(staging.read_snapshot(spark, store, label).drop(staging.SNAPSHOT_COLUMN) for label in labels)
    )


LOAD_RUNS_SCHEMA = StructType([
    StructField("run", IntegerType()),
    StructField("loaded", BooleanType()),
    StructField("staging_rows", LongType()),
])


def load_staging_if_empty_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the guarded load twice against a new staging location."""
    target = fresh_dir(spark, "staging_guarded")
    lines = read_sales(spark, root)
    runs = []
    for run in (1, 2):
        loaded = staging.load_if_empty(spark, lines, target)
        runs.append((run, loaded, staging.staging_rows(spark, target)))
    return spark.createDataFrame(runs, LOAD_RUNS_SCHEMA)


def append_sales_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the raw lines twice to an empty staging table; both copies stay."""
    target = fresh_dir(spark, "staging_appended")
    staging.create_staging_table(spark, target)
    batch = read_sales(spark, root)
    staging.append_table(batch, target)
    staging.append_table(batch, target)
    return staging.read_staging(spark, target)


# A query a dashboard user might type: paid value of delivered orders per state.
AD_HOC_EXAMPLE_SQL = """
SELECT c.customer_state, COUNT(DISTINCT o.order_id) AS orders, SUM(p.payment_value) AS paid
FROM mk_customers c JOIN mk_orders o ON c.customer_id = o.customer_id
JOIN mk_order_payments p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_state
"""


def register_marketplace_views(spark: SparkSession, root: str) -> None:
    for name in MARKETPLACE_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)


def run_ad_hoc_sql_job(spark: SparkSession, root: str, text: str = AD_HOC_EXAMPLE_SQL) -> DataFrame:
    """Run SQL text over the marketplace tables and return its report row."""
    register_marketplace_views(spark, root)
    run: SqlRun = run_sql(spark, text, results_dir=fresh_dir(spark, "sql_results"))
    return run.report


#: Statements a dashboard user might send together; one asks for a column that is not there.
AD_HOC_STATEMENTS = {
    "status": "SELECT order_status, count(*) AS orders FROM mk_orders GROUP BY order_status",
    "orders": "SELECT order_id, order_status, customer_id FROM mk_orders",
    "none": "SELECT order_id FROM mk_order_payments WHERE payment_sequential IS NULL",
    "broken": "SELECT no_such_column FROM mk_orders",
}


def ad_hoc_sql_results_job(
    spark: SparkSession, root: str, statements: dict[str, str] = AD_HOC_STATEMENTS
) -> DataFrame:
    """Run SQL statements over the marketplace tables and return all their rows."""
    register_marketplace_views(spark, root)
    return run_statements(spark, statements, fresh_dir(spark, "sql_results"))

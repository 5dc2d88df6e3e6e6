"""The marketplace business report: ten KPI queries materialised in one run.

Each query's result is written as headed CSV under
``<root>/results/<yyyyMMdd_HHmmss>/<query>/``. The row count comes from an
``Observation`` on the same pass that writes the file, so nothing is
computed twice. A failing query is recorded and the others still run; no
query is reported as success without its file.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.plans import marketplace as mk
from ledgerlake.sources.csv import write_csv
from ledgerlake.sources.errors import reason
from ledgerlake.tables import Marketplace
from ledgerlake.workspace import fresh_dir

REPORT_QUERIES = {
    "entity_counts": mk.entity_counts,
    "order_status_distribution": mk.order_status_distribution,
    "category_revenue": mk.category_revenue,
    "customer_state_share": mk.customer_state_share,
    "payment_performance": mk.payment_performance,
    "review_sentiment": mk.review_sentiment,
    "delivery_performance": mk.delivery_performance,
    "seller_state_revenue": mk.seller_state_revenue,
    "customer_retention": mk.customer_retention,
    "executive_dashboard_full": mk.executive_dashboard_full,
}

MANIFEST_SCHEMA = StructType([
    StructField("query_name", StringType()),
    StructField("status", StringType()),
    StructField("rows_written", LongType()),
    StructField("output_path", StringType()),
    StructField("error", StringType()),
])


def _materialise(name: str, query, t: Marketplace, path: str, run: str) -> tuple:
    try:
        obs = Observation(f"report_{name}_{run}")
        result = query(t).observe(obs, F.count(F.lit(1)).alias("rows"))
        write_csv(result, path)
        return (name, "success", int(obs.get["rows"]), path, None)
    except Exception as exc:  # recorded in the manifest; the run goes on
        return (name, "failed", None, path, reason(exc))


def business_report(
    spark: SparkSession,
    t: Marketplace,
    root: str,
    at: dt.datetime | None = None,
    queries=None,
    concurrency: int = 4,
) -> DataFrame:
    """Run the report queries, write each result, and return the run's manifest.

    The queries are independent, so up to ``concurrency`` of them are
    submitted at once from driver threads and share the cluster's slots.
    """
    run = (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")
    todo = list((queries or REPORT_QUERIES).items())
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [
            pool.submit(_materialise, name, query, t, f"{root.rstrip('/')}/results/{run}/{name}", run)
            for name, query in todo
        ]
        manifest = [f.result() for f in futures]
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def marketplace_business_report_job(spark: SparkSession, root: str) -> DataFrame:
    return business_report(spark, Marketplace(spark, root), fresh_dir(spark, "report"))

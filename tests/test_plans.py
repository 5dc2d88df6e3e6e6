"""Plan properties: results independent of partitioning, and no Python in query plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlake.operators import dimensions as dims
from ledgerlake.operators.cleaning import clean_sales
from ledgerlake.plans import marketplace as mk
from ledgerlake.plans import sales
from ledgerlake.plans import warehouse as wh
from ledgerlake.tables import Marketplace, read_sales

BATCH_QUERIES = [
    sales.daily_revenue_job, sales.customer_summary_job, sales.product_performance_job,
    sales.regional_performance_job, sales.monthly_regional_sales_job, sales.top_customers_job,
    sales.return_rates_job, sales.approx_daily_customers_job,
    mk.category_revenue_job, mk.state_revenue_job, mk.seller_ranking_job,
    mk.customer_retention_by_person_job, mk.executive_dashboard_full_job,
    wh.star_foreign_key_violations_job, wh.staging_quality_report_job, wh.null_profile_job,
]


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", BATCH_QUERIES, ids=[j.__name__ for j in BATCH_QUERIES])
def test_results_do_not_depend_on_partition_count(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, odd).repartition(5))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_fact_ids_do_not_depend_on_partition_count(spark, odd):
    clean = clean_sales(read_sales(spark, odd))
    a = _rows(dims.fact_sales(clean, start=1).select("sales_id", *dims.FACT_ORDER))
    b = _rows(dims.number_rows(dims.fact_lines(clean.repartition(11)), dims.FACT_ORDER, "sales_id",
                               partitions=3).select("sales_id", *dims.FACT_ORDER))
    assert a == b


@pytest.mark.parametrize("job", BATCH_QUERIES, ids=[j.__name__ for j in BATCH_QUERIES])
def test_no_python_runs_in_query_plans(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas",
                        "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_top_k_plans_as_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(mk.seller_ranking(Marketplace(spark, sf001)))


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_text(mk.delivery_performance(Marketplace(spark, sf001)))
    assert "EqualTo(order_status,delivered)" in plan
    assert "review" not in plan and "order_approved_at" not in plan

"""Marketplace queries against SQL stating their results, on generated tables and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import marketplace as mk
from tests.oracle import compare

CASES = [
    (mk.dataset_overview_job, mk.DATASET_OVERVIEW_SQL, False),
    (mk.entity_counts_job, mk.ENTITY_COUNTS_SQL, False),
    (mk.order_status_distribution_job, mk.ORDER_STATUS_DISTRIBUTION_SQL, True),
    (mk.top_customer_states_job, mk.TOP_CUSTOMER_STATES_SQL, True),
    (mk.customer_state_share_job, mk.CUSTOMER_STATE_SHARE_SQL, True),
    (mk.payment_type_totals_job, mk.PAYMENT_TYPE_TOTALS_SQL, True),
    (mk.payment_type_averages_job, mk.PAYMENT_TYPE_AVERAGES_SQL, True),
    (mk.payment_performance_job, mk.PAYMENT_PERFORMANCE_SQL, True),
    (mk.category_popularity_job, mk.CATEGORY_POPULARITY_SQL, True),
    (mk.category_revenue_job, mk.CATEGORY_REVENUE_SQL, True),
    (mk.category_revenue_brief_job, mk.CATEGORY_REVENUE_BRIEF_SQL, True),
    (mk.review_distribution_job, mk.REVIEW_DISTRIBUTION_SQL, True),
    (mk.review_sentiment_job, mk.REVIEW_SENTIMENT_SQL, True),
    (mk.delivery_performance_job, mk.DELIVERY_PERFORMANCE_SQL, False),
    (mk.delivery_performance_all_job, mk.DELIVERY_PERFORMANCE_ALL_SQL, False),
    (mk.customer_retention_job, mk.CUSTOMER_RETENTION_SQL, True),
    (mk.customer_retention_by_person_job, mk.CUSTOMER_RETENTION_BY_PERSON_SQL, True),
    (mk.seller_delivery_performance_job, mk.SELLER_DELIVERY_PERFORMANCE_SQL, True),
    (mk.review_response_times_job, mk.REVIEW_RESPONSE_TIMES_SQL, True),
    (mk.monthly_marketplace_kpis_job, mk.MONTHLY_MARKETPLACE_KPIS_SQL, True),
    (mk.freight_share_by_customer_state_job, mk.FREIGHT_SHARE_BY_CUSTOMER_STATE_SQL, True),
    (mk.basket_size_distribution_job, mk.BASKET_SIZE_DISTRIBUTION_SQL, True),
    (mk.repeat_purchase_interval_job, mk.REPEAT_PURCHASE_INTERVAL_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql, ordered):
    root = request.getfixturevalue(folder)
    compare(job(spark, root), sql, root, ordered=ordered)


DASHBOARDS = [
    (mk.executive_dashboard_job, mk.EXECUTIVE_DASHBOARD_SQL, 6),
    (mk.quick_stats_job, mk.QUICK_STATS_SQL, 7),
    (mk.executive_dashboard_full_job, mk.EXECUTIVE_DASHBOARD_FULL_SQL, 8),
]


@pytest.mark.parametrize("job,sql,n", DASHBOARDS, ids=[d[0].__name__ for d in DASHBOARDS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dashboard_values_parse_to_expected(spark, request, folder, job, sql, n):
    root = request.getfixturevalue(folder)
    df = job(spark, root)
    assert df.schema.simpleString() == "struct<metric:string,value:string>"
    assert df.count() == n
    compare(df.select("metric", F.col("value").cast("double")), sql, root)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_lines_wide_keeps_each_item_once(spark, request, folder):
    root = request.getfixturevalue(folder)
    compare(mk.order_lines_wide_job(spark, root), mk.ORDER_LINES_WIDE_SQL, root)

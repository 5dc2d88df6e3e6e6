"""Sales-line queries against SQL stating their results, on generated tables and odd rows."""

from __future__ import annotations

import pytest

from ledgerlake.plans import sales
from tests.oracle import compare

CASES = [
    (sales.daily_revenue_job, sales.DAILY_REVENUE_SQL, False),
    (sales.customer_summary_job, sales.CUSTOMER_SUMMARY_SQL, False),
    (sales.product_performance_job, sales.PRODUCT_PERFORMANCE_SQL, False),
    (sales.returns_analysis_job, sales.RETURNS_ANALYSIS_SQL, False),
    (sales.regional_performance_job, sales.REGIONAL_PERFORMANCE_SQL, True),
    (sales.monthly_regional_sales_job, sales.MONTHLY_REGIONAL_SALES_SQL, False),
    (sales.sales_summary_job, sales.SALES_SUMMARY_SQL, False),
    (sales.top_customers_job, sales.TOP_CUSTOMERS_SQL, True),
    (sales.top_regions_job, sales.TOP_REGIONS_SQL, True),
    (sales.top_refunds_job, sales.TOP_REFUNDS_SQL, True),
    (sales.top_refunds_by_magnitude_job, sales.TOP_REFUNDS_BY_MAGNITUDE_SQL, True),
    (sales.daily_trend_job, sales.DAILY_TREND_SQL, True),
    (sales.return_rates_job, sales.RETURN_RATES_SQL, False),
    (sales.monthly_customer_cohorts_job, sales.MONTHLY_CUSTOMER_COHORTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql, ordered):
    root = request.getfixturevalue(folder)
    compare(job(spark, root), sql, root, ordered=ordered)

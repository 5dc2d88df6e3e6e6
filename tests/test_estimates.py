"""Queries without an exact SQL statement of their result: error bounds, brute force and subsets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import loading, sales
from ledgerlake.tables import read_sales
from tests.oracle import duck


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.1 * exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_daily_counts_stay_in_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {r.sale_date: r for r in sales.daily_revenue_job(spark, root).collect()}
    approx = sales.approx_daily_customers_job(spark, root).collect()
    assert {r.sale_date for r in approx} == set(exact)
    for r in approx:
        e = exact[r.sale_date]
        assert r.daily_revenue == e.daily_revenue
        assert _within(r.approx_orders, e.daily_orders)
        assert _within(r.approx_customers, e.daily_customers)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_regional_counts_stay_in_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {r.country: r for r in sales.regional_performance_job(spark, root).collect()}
    approx = sales.approx_regional_distinct_counts_job(spark, root).collect()
    assert {r.country for r in approx} == set(exact)
    for r in approx:
        e = exact[r.country]
        assert r.total_revenue == e.total_revenue
        assert _within(r.approx_customers, e.total_customers)
        assert _within(r.approx_orders, e.total_orders)


def test_repeated_lines_never_raise_estimates(spark, sf001):
    lines = read_sales(spark, sf001)
    once = {r.sale_date: (r.approx_orders, r.approx_customers)
            for r in sales.approx_daily_customers(lines).collect()}
    twice = {r.sale_date: (r.approx_orders, r.approx_customers)
             for r in sales.approx_daily_customers(lines.unionByName(lines)).collect()}
    assert once == twice


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segmentation_measures_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r.customer_id: r for r in sales.customer_segmentation_job(spark, root).collect()}
    brute = duck(root).execute("""
        SELECT customer_id,
               date_diff('day', CAST(MAX(invoice_date) AS DATE),
                         (SELECT CAST(MAX(invoice_date) AS DATE) FROM retail_sales_raw)) AS recency,
               COUNT(DISTINCT invoice) AS frequency,
               COALESCE(SUM(quantity * price), 0) AS monetary
        FROM retail_sales_raw WHERE customer_id IS NOT NULL GROUP BY customer_id""").fetchall()
    assert set(got) == {b[0] for b in brute}
    for cid, recency, frequency, monetary in brute:
        r = got[cid]
        assert (r.recency_days, r.frequency, r.monetary) == (recency, frequency, monetary)
        assert {r.r_score, r.f_score, r.m_score} <= {1, 2, 3}
        expected = ("Champions" if r.r_score == 3 and r.f_score == 3 else
                    "Loyal" if r.f_score == 3 else
                    "New" if r.r_score == 3 and r.f_score == 1 else
                    "At Risk" if r.r_score == 1 and r.f_score >= 2 else
                    "Big Spender" if r.m_score == 3 else
                    "Hibernating" if r.r_score == 1 and r.f_score == 1 else "Potential")
        assert r.segment == expected


def test_segmentation_scores_follow_the_measures(spark, sf001):
    seg = sales.customer_segmentation_job(spark, sf001)
    # A higher frequency never gets a lower frequency score, and recency runs the other way.
    by_f = seg.groupBy("f_score").agg(F.min("frequency").alias("lo"), F.max("frequency").alias("hi"))
    bounds = sorted((r.f_score, r.lo, r.hi) for r in by_f.collect())
    assert all(a[2] <= b[1] for a, b in zip(bounds, bounds[1:]))
    by_r = seg.groupBy("r_score").agg(F.min("recency_days").alias("lo"),
                                      F.max("recency_days").alias("hi"))
    rb = sorted((r.r_score, r.lo, r.hi) for r in by_r.collect())
    assert all(a[1] >= b[2] for a, b in zip(rb, rb[1:]))


def test_ad_hoc_sql_report_counts_rows(spark, sf001):
    report = loading.run_ad_hoc_sql_job(spark, sf001).first()
    want = len(duck(sf001).execute(loading.AD_HOC_EXAMPLE_SQL).fetchall())
    assert report.status == "succeeded" and report.row_count == want and report.bytes_scanned > 0


def test_preview_rows_come_from_the_table(spark, odd):
    shown = loading.preview_table_job(spark, odd, n=25)
    assert shown.count() == 25
    assert shown.exceptAll(read_sales(spark, odd)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_zip_centroids_against_exact_medians(spark, request, folder):
    from ledgerlake.plans import marketplace as mk

    root = request.getfixturevalue(folder)
    got = {r.zip_prefix: r for r in mk.geolocation_zip_centroids_job(spark, root).collect()}
    exact = duck(root).execute("""
        WITH p AS (SELECT DISTINCT geolocation_zip_code_prefix AS z, geolocation_lat AS lat,
                          geolocation_lng AS lng FROM mk_geolocation),
             s AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS st, COUNT(*) AS n
                   FROM mk_geolocation GROUP BY 1, 2)
        SELECT z, (SELECT SUM(n) FROM s WHERE s.z = c.z) AS samples,
               (SELECT st FROM s WHERE s.z = c.z ORDER BY n DESC, st LIMIT 1) AS state,
               COUNT(*) AS pts, list(lat ORDER BY lat) AS lats, list(lng ORDER BY lng) AS lngs
        FROM p c GROUP BY z""").fetchall()
    assert set(got) == {e[0] for e in exact}
    for z, samples, state, pts, lats, lngs in exact:
        r = got[z]
        assert (r.samples, r.state, r.distinct_points) == (samples, state, pts)
        # Fewer distinct points than the accuracy: the estimate is a middle element.
        middle = {(pts - 1) // 2, pts // 2}
        assert r.latitude in {lats[i] for i in middle} and r.longitude in {lngs[i] for i in middle}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivery_distance_against_brute_force(spark, request, folder):
    import math

    from ledgerlake.plans import marketplace as mk

    root = request.getfixturevalue(folder)
    points = {r.zip_prefix: (r.latitude, r.longitude)
              for r in mk.geolocation_zip_centroids_job(spark, root).collect()}
    pairs = duck(root).execute("""
        SELECT DISTINCT i.order_id, i.seller_id, s.seller_state, s.seller_zip_code_prefix,
               c.customer_zip_code_prefix,
               o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
        FROM mk_order_items i JOIN mk_sellers s ON i.seller_id = s.seller_id
        JOIN mk_orders o ON i.order_id = o.order_id
        JOIN mk_customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
          AND o.order_estimated_delivery_date IS NOT NULL""").fetchall()

    def km(a, b):
        (la1, lo1), (la2, lo2) = a, b
        p1, p2 = math.radians(la1), math.radians(la2)
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    by_state: dict = {}
    for _, _, state, szip, czip, late in pairs:
        if szip in points and czip in points:
            by_state.setdefault(state, []).append((km(points[szip], points[czip]), late))
    got = {r.seller_state: r for r in mk.seller_state_delivery_distance_job(spark, root).collect()}
    assert set(got) == set(by_state)
    for state, rows in by_state.items():
        r = got[state]
        assert r.shipments == len(rows)
        assert abs(r.avg_distance_km - sum(d for d, _ in rows) / len(rows)) <= 0.05 + 1e-9
        assert abs(r.late_percentage - 100 * sum(1 for _, late in rows if late) / len(rows)) <= 0.005

"""Dimension history, rolling activity and order facts against plain restatements."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlake.operators.cleaning import clean_sales
from ledgerlake.plans import activity, history, order_facts
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.tables import MARKETPLACE_SCHEMAS, STAGING_SCHEMA, Marketplace, read_sales


def _latest(lines, key, value, last_day):
    """The value a dimension gives when no line is dated after ``last_day``."""
    seen = [
        (r.invoice_date or dt.datetime.min, r[value])
        for r in lines
        if r[value] is not None and (r.invoice_date is None or r.invoice_date.date() <= last_day)
    ]
    return max(seen)[1] if seen else None


def _plain_history(lines, key, value):
    """Value and first day of its run, per key and day."""
    grouped, out = defaultdict(list), {}
    for r in lines:
        if r[key] is not None:
            grouped[r[key]].append(r)
    for k, rows in grouped.items():
        since, before = None, object()
        for day in sorted({r.invoice_date.date() for r in rows if r.invoice_date}):
            now = _latest(rows, key, value, day)
            if now != before:
                since = day
            before = now
            out[k, day] = (now, since)
    return out


@pytest.mark.parametrize("made", [False, True])
def test_facts_carry_the_values_of_their_day(spark, odd, made):
    if made:  # made-up lines: changes there and back, ties, undated and missing values
        day = [None, *(dt.datetime(2024, 1, d, h) for d in (1, 2, 3, 5) for h in (9, 12))]
        texts = ["a", "b", None, "a", "A", "b "]
        rows = [
            (f"i{i}", "s1" if i % 3 else None, texts[i % 6], 1, day[i * 7 % 9], Decimal("1.00"), Decimal(i % 2), texts[i * 5 % 6])
            for i in range(60)
        ]
        clean = clean_sales(spark.createDataFrame(rows, STAGING_SCHEMA))
    else:
        clean = clean_sales(read_sales(spark, odd))
    lines = clean.collect()
    countries = _plain_history(lines, "customer_id", "country")
    products = _plain_history(lines, "stock_code", "description")
    found = history.facts_with_history(Warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-history-")), clean).collect()
    assert sorted(r.sales_id for r in found) == list(range(1, len(found) + 1))
    assert len(found) == sum(r.customer_id is not None and r.invoice_date is not None for r in lines)
    for r in found:
        day = dt.datetime.strptime(str(r.date_key), "%Y%m%d").date()
        assert (r.customer_country, r.country_since) == countries[r.customer_id, day]
        assert (r.description, r.description_since) == products.get((r.stock_code, day), (None, None))


def test_activity_of_any_span_comes_from_the_stored_days(spark, sf001):
    lines = [r for r in read_sales(spark, sf001).collect() if r.invoice_date]
    daily = activity.daily_activity(read_sales(spark, sf001))

    def exact(country, first, last):
        rows = [r for r in lines if r.country == country and first <= r.invoice_date.date() <= last]
        amounts = [r.quantity * r.price for r in rows if r.price is not None]
        people, orders = ({r[c] for r in rows} - {None} for c in ("customer_id", "invoice"))
        return len(people), len(orders), sum(amounts) if amounts else None

    def close(estimate, count):
        return abs(estimate - count) <= max(2, 0.05 * count)

    rolling = activity.rolling_activity(daily).collect()
    assert len(rolling) == len({(r.country, r.invoice_date.date()) for r in lines})
    for r in rolling[::97]:
        people, orders, revenue = exact(r.country, r.sale_date - dt.timedelta(days=29), r.sale_date)
        assert close(r.approx_customers, people) and close(r.approx_orders, orders) and r.revenue_30_days == revenue
    first, last = dt.date(2023, 3, 1), dt.date(2024, 2, 10)
    for r in activity.active_between(daily, first, last).collect():
        people, orders, revenue = exact(r.country, first, last)
        assert close(r.approx_customers, people) and close(r.approx_orders, orders) and r.revenue == revenue


def _cents(value) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_order_facts(spark, odd):
    t = Marketplace(spark, odd)
    rows = {n: getattr(t, n).collect() for n in ("orders", "customers", "order_items", "order_payments", "order_reviews")}
    of = {n: defaultdict(list) for n in rows}
    for name in ("order_items", "order_payments", "order_reviews"):
        for r in rows[name]:
            of[name][r.order_id].append(r)
    people = {r.customer_id: (r.customer_unique_id, r.customer_state) for r in rows["customers"]}
    wanted = []
    for o in rows["orders"]:
        items, paid, reviews = (of[n][o.order_id] for n in ("order_items", "order_payments", "order_reviews"))
        took = o.order_delivered_customer_date and o.order_delivered_customer_date - o.order_purchase_timestamp
        wanted.append((
            o.order_id, o.order_status, o.order_purchase_timestamp, *people.get(o.customer_id, (None, None)),
            len(items), len({r.seller_id for r in items}), sum(_cents(r.price) for r in items),
            sum(_cents(r.freight_value) for r in items), len(paid), sum(_cents(r.payment_value) for r in paid),
            min((r.review_score for r in reviews if r.review_score is not None), default=None),
            took / dt.timedelta(days=1) if took else None,
        ))
    found = sorted(map(tuple, order_facts.marketplace_order_facts_job(spark, odd).collect()))
    for a, b in zip(found, sorted(wanted), strict=True):
        assert a[:12] == b[:12] and a[12] == (pytest.approx(b[12], abs=1e-9) if b[12] is not None else None)


def test_stored_tables_join_by_order_without_a_shuffle(spark, odd):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = tempfile.mkdtemp(prefix="ledgerlake-by-order-")
        t = order_facts.store_by_order(Marketplace(spark, odd), root, "stored_by_order", 4)
        joined = t.orders.join(t.order_items, "order_id").join(t.order_payments, "order_id")
        totals = joined.groupBy("order_id").count()
        assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()
        raw = Marketplace(spark, odd)
        assert joined.count() == raw.orders.join(raw.order_items, "order_id").join(raw.order_payments, "order_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_clock_changes_do_not_count_as_delivery_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        order = dict.fromkeys(MARKETPLACE_SCHEMAS["mk_orders"].names)
        order |= {
            "order_id": "o", "order_purchase_timestamp": dt.datetime(2024, 3, 30, 12),
            "order_delivered_customer_date": dt.datetime(2024, 3, 31, 12),
        }
        orders = spark.createDataFrame([tuple(order.values())], MARKETPLACE_SCHEMAS["mk_orders"])
        row = order_facts.order_facts(Marketplace.from_frames(spark, orders=orders)).first()
        assert (row.delivery_days, row.items, row.paid_total, row.lowest_review_score) == (1.0, 0, 0, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

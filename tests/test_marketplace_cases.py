"""Marketplace edge cases on hand-sized, made-up rows."""

from __future__ import annotations

import datetime as dt

from ledgerlake.plans import marketplace as mk
from ledgerlake.tables import MARKETPLACE_SCHEMAS, Marketplace


def _frame(spark, table, rows):
    return spark.createDataFrame(rows, MARKETPLACE_SCHEMAS[table])


def _ts(*parts):
    return dt.datetime(*parts)


def test_delivery_after_midnight_of_estimate_is_late(spark):
    orders = _frame(spark, "mk_orders", [
        ("o1", "c1", "delivered", _ts(2024, 1, 1), None, None, _ts(2024, 1, 10, 0, 0), _ts(2024, 1, 10)),
        ("o2", "c2", "delivered", _ts(2024, 1, 1), None, None, _ts(2024, 1, 10, 0, 1), _ts(2024, 1, 10)),
        ("o3", "c3", "delivered", _ts(2024, 1, 1), None, None, None, _ts(2024, 1, 10)),
        ("o4", "c4", "shipped", _ts(2024, 1, 1), None, None, None, _ts(2024, 1, 10)),
    ])
    t = Marketplace.from_frames(spark, orders=orders)
    strict = {r.delivery_status: (r.order_count, r.percentage)
              for r in mk.delivery_performance(t).collect()}
    assert strict == {"On Time": (1, 50.0), "Late": (1, 50.0)}
    loose = {r.status: (r.orders, r.pct) for r in mk.delivery_performance_all(t).collect()}
    assert loose == {"On Time": (1, 33.33), "Late": (2, 66.67)}


def test_null_and_untranslated_categories_form_one_unknown(spark):
    items = _frame(spark, "mk_order_items", [
        ("o1", 1, "p1", "s1", _ts(2024, 1, 1), 10.005, 1.0),
        ("o2", 1, "p2", "s1", _ts(2024, 1, 1), 20.0, 0.0),
        ("o3", 1, "p3", "s1", _ts(2024, 1, 1), 1.10, 0.0),
        ("o3", 2, "p9", "s1", _ts(2024, 1, 1), 99.0, 0.0),
    ])
    products = _frame(spark, "mk_products", [
        ("p1", None, None, None, None, None, None, None, None),
        ("p2", "sem_traducao", 1, 1, 1, 1, 1, 1, 1),
        ("p3", "beleza", 1, 1, 1, 1, 1, 1, 1),
    ])
    names = _frame(spark, "mk_category_translation", [("beleza", "health_beauty")])
    t = Marketplace.from_frames(spark, order_items=items, products=products,
                                category_translation=names)
    rows = {r.category: tuple(r) for r in mk.category_revenue(t).collect()}
    # 10.005 is taken to cents first (10.01), so the mean 30.01 / 2 rounds to 15.01.
    assert rows == {"Unknown": ("Unknown", 2, 30.01, 15.01),
                    "health_beauty": ("health_beauty", 1, 1.1, 1.1)}
    brief = [tuple(r) for r in mk.category_revenue_brief(t).collect()]
    assert brief == [(None, 30.01, 2), ("health_beauty", 1.1, 1)]


def test_order_with_several_payments_counts_once_and_averages_per_row(spark):
    payments = _frame(spark, "mk_order_payments", [
        ("o1", 1, "credit_card", 1, 10.0),
        ("o1", 2, "credit_card", 3, 20.0),
        ("o1", 3, "voucher", 1, 5.005),
        ("o2", 1, "credit_card", 2, 0.01),
    ])
    t = Marketplace.from_frames(spark, order_payments=payments)
    perf = {r.payment_type: tuple(r) for r in mk.payment_performance(t).collect()}
    assert perf["credit_card"] == ("credit_card", 2, 30.01, 10.0, 2.0)
    assert perf["voucher"] == ("voucher", 1, 5.01, 5.01, 1.0)
    assert [r.payment_type for r in mk.payment_performance(t).collect()] == ["credit_card", "voucher"]


def test_retention_per_order_id_versus_per_person(spark):
    orders = _frame(spark, "mk_orders", [
        (f"o{i}", f"c{i}", "delivered", _ts(2024, 1, i + 1), None, None, None, None) for i in range(4)
    ])
    customers = _frame(spark, "mk_customers", [
        ("c0", "u1", "01000", "x", "SP"), ("c1", "u1", "01000", "x", "SP"),
        ("c2", "u1", "01000", "x", "SP"), ("c3", "u2", "01000", "x", "RJ"),
    ])
    t = Marketplace.from_frames(spark, orders=orders, customers=customers)
    assert [tuple(r) for r in mk.customer_retention(t).collect()] == [("1 order (New)", 4, 100.0)]
    person = {r.order_count_bucket: (r.customer_count, r.percentage)
              for r in mk.customer_retention_by_person(t).collect()}
    assert person == {"3+ orders (Loyal)": (1, 50.0), "1 order (New)": (1, 50.0)}


def test_wide_lines_keep_unmatched_items(spark):
    items = _frame(spark, "mk_order_items", [("o1", 1, "p?", "s?", _ts(2024, 1, 1), 1.0, 0.0)])
    wide = mk.order_lines_wide(Marketplace.from_frames(spark, order_items=items)).collect()
    assert len(wide) == 1 and wide[0].category == "Unknown" and wide[0].order_status is None


def test_late_delivery_counts_an_order_once_per_selling_state(spark):
    orders = _frame(spark, "mk_orders", [
        ("o1", "c1", "delivered", _ts(2024, 1, 1), None, None, _ts(2024, 1, 12, 12), _ts(2024, 1, 10)),
        ("o2", "c2", "delivered", _ts(2024, 1, 1), None, None, _ts(2024, 1, 9), _ts(2024, 1, 10)),
        ("o3", "c3", "shipped", _ts(2024, 1, 1), None, None, None, _ts(2024, 1, 10)),
    ])
    items = _frame(spark, "mk_order_items", [
        ("o1", 1, "p", "s1", _ts(2024, 1, 1), 1.0, 0.0), ("o1", 2, "p", "s1", _ts(2024, 1, 1), 1.0, 0.0),
        ("o1", 3, "p", "s2", _ts(2024, 1, 1), 1.0, 0.0), ("o2", 1, "p", "s1", _ts(2024, 1, 1), 1.0, 0.0),
        ("o3", 1, "p", "s2", _ts(2024, 1, 1), 1.0, 0.0),
    ])
    sellers = _frame(spark, "mk_sellers", [("s1", "01000", "a", "SP"), ("s2", "20000", "b", "RJ")])
    t = Marketplace.from_frames(spark, orders=orders, order_items=items, sellers=sellers)
    got = {r.seller_state: tuple(r)[1:] for r in mk.seller_delivery_performance(t).collect()}
    assert got == {"SP": (2, 1, 50.0, 2.5), "RJ": (1, 1, 100.0, 2.5)}


def test_review_response_times_round_away_from_zero(spark):
    reviews = _frame(spark, "mk_order_reviews", [
        ("r1", "o1", 5, None, None, _ts(2024, 1, 1), _ts(2024, 1, 1, 1, 0, 18)),   # 1.005 h
        ("r2", "o2", 5, None, None, _ts(2024, 1, 1), _ts(2024, 1, 1, 3)),
        ("r3", "o3", 1, None, None, _ts(2024, 1, 2), _ts(2024, 1, 1, 23, 59, 42)),  # -0.005 h
        ("r4", "o4", 1, None, None, _ts(2024, 1, 2), None),
    ])
    t = Marketplace.from_frames(spark, order_reviews=reviews)
    got = [tuple(r) for r in mk.review_response_times(t).collect()]
    assert got == [(5, 2, 2.0, 3.0), (1, 1, -0.01, -0.01)]


def test_repeat_purchase_interval_pools_gaps(spark):
    orders = _frame(spark, "mk_orders", [
        ("o1", "c1", "delivered", _ts(2024, 1, 1), None, None, None, None),
        ("o2", "c2", "delivered", _ts(2024, 1, 4), None, None, None, None),
        ("o3", "c3", "delivered", _ts(2024, 1, 10), None, None, None, None),
        ("o4", "c4", "delivered", _ts(2024, 2, 1), None, None, None, None),
        ("o5", "c5", "delivered", _ts(2024, 2, 2, 12), None, None, None, None),
        ("o6", "c6", "delivered", _ts(2024, 3, 1), None, None, None, None),
    ])
    customers = _frame(spark, "mk_customers", [
        ("c1", "u1", "01000", "x", "RJ"), ("c2", "u1", "01000", "x", "RJ"),
        ("c3", "u1", "01000", "x", "SP"), ("c4", "u2", "01000", "x", "SP"),
        ("c5", "u2", "01000", "x", "SP"), ("c6", "u3", "01000", "x", "MG"),
    ])
    t = Marketplace.from_frames(spark, orders=orders, customers=customers)
    got = [tuple(r) for r in mk.repeat_purchase_interval(t).collect()]
    # u1: gaps 3 and 6 days; u2: one gap of 1.5 days; both counted in SP (their latest order).
    assert got == [("SP", 2, 5, 3.5)]


def test_revenue_by_state_and_seller(spark):
    """Customers a, b (SP) and c (RJ); sellers s1, s2 (SP) and s3 (MG, no sales)."""
    when = _ts(2024, 1, 1)
    orders = [("o1", "a", "delivered"), ("o2", "b", "delivered"), ("o3", "c", "delivered"), ("o4", "c", "shipped")]
    t = Marketplace.from_frames(
        spark,
        orders=_frame(spark, "mk_orders", [(*o, when, None, None, None, None) for o in orders]),
        customers=_frame(spark, "mk_customers", [(c, c, "0", "x", s) for c, s in (("a", "SP"), ("b", "SP"), ("c", "RJ"))]),
        order_payments=_frame(spark, "mk_order_payments", [
            ("o1", 1, "voucher", 1, 10.0), ("o1", 2, "voucher", 1, 5.01), ("o2", 1, "boleto", 1, 20.0),
            ("o3", 1, "boleto", 1, 50.0), ("o4", 1, "boleto", 1, 900.0),
        ]),
        sellers=_frame(spark, "mk_sellers", [("s1", "0", "x", "SP"), ("s2", "0", None, "SP"), ("s3", "0", "y", "MG")]),
        order_items=_frame(spark, "mk_order_items", [
            ("o1", 1, "p", "s1", when, 3.0, 9.0), ("o1", 2, "p", "s1", when, 4.0, 9.0),
            ("o2", 1, "p", "s2", when, 10.0, 9.0), ("o4", 1, "p", "s1", when, 1.0, 9.0), ("o4", 2, "p", "gone", when, 99.0, 9.0),
        ]),
    )
    # SP: 35.01 over three payments; the order that was only shipped does not count.
    assert [tuple(r) for r in mk.state_revenue(t).collect()] == [("RJ", 1, 50.0, 50.0), ("SP", 2, 35.01, 11.67)]
    assert [tuple(r) for r in mk.seller_ranking(t).collect()] == [
        ("s2", "SP", None, 1, 1, 10.0, 10.0),
        ("s1", "SP", "x", 2, 3, 8.0, 2.67),
    ]
    by_state = mk.seller_state_revenue(t).first().asDict()
    assert by_state["seller_state"] == "SP" and 18.0 in by_state.values()
    assert mk.seller_state_volume(t).first()["seller_state"] == "SP"

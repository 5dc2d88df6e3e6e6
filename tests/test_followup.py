"""Follow-up questions over rows small enough to work out by hand (all made up)."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from types import SimpleNamespace

import pytest

from ledgerlake.plans import followup
from ledgerlake.tables import STAGING_SCHEMA, read_sales

D = dt.datetime


def _line(invoice, code, quantity, when, customer=1):
    return (invoice, code, None, quantity, when, Decimal("1.00"), customer and Decimal(customer), "N")


def test_links(spark):
    child = spark.createDataFrame([("a",), ("a",), ("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "p string")
    assert tuple(followup.link_report(child, "k", parent, "p").first()) == (1, 3, 2, 1)
    assert tuple(followup.link_report(child.where("false"), "k", parent, "p").first()) == (0, 0, 0, 2)


def test_returns_find_the_last_purchase(spark):
    lines = [
        _line("1", "s", 5, D(2024, 1, 1, 9)), _line("2", "s", 5, D(2024, 1, 3, 9)), _line("3", "s", 5, D(2024, 2, 1)),
        _line("r1", "s", -1, D(2024, 1, 3, 9)), _line("r2", "s", -1, D(2024, 1, 10)), _line("r3", "t", -1, D(2024, 1, 10)),
        _line("r4", "s", -1, D(2024, 1, 10), None), _line("r5", "s", -1, None), _line("r6", None, -1, D(2024, 1, 1)),
    ]
    rows = followup.returns_with_purchases(spark.createDataFrame(lines, STAGING_SCHEMA)).collect()
    assert {r.invoice: r.days_kept for r in rows} == {"r1": 0, "r2": 7, "r3": None, "r4": None, "r5": None, "r6": None}


def test_payments(spark):
    t = SimpleNamespace(
        orders=spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "order_id string, order_status string"),
        order_items=spark.createDataFrame(
            [("a", 1.1, 0.2), ("a", 2.0, 0.0), ("b", 1.0, 0.0), ("d", 5.0, 0.0)],
            "order_id string, price double, freight_value double",
        ),
        order_payments=spark.createDataFrame([("a", 3.0), ("a", 0.3), ("c", 1.0), ("d", 5.01)], "order_id string, payment_value double"),
    )
    found = {r.order_id: (r.order_status, str(r.difference), r.result) for r in followup.reconcile_payments(t).collect()}
    assert found == {
        "a": ("x", "0.00", "balanced"), "b": ("x", "-1.00", "no payment"),
        "c": ("x", "1.00", "no items"), "d": (None, "0.01", "overpaid"),
    }


@pytest.mark.parametrize("percent", [1, 3])
def test_product_pairs_match_counting(spark, odd, percent):
    baskets = defaultdict(set)
    for r in read_sales(spark, odd).where("quantity > 0").collect():
        if r.invoice is not None and r.stock_code is not None:
            baskets[r.invoice].add(r.stock_code)
    single = Counter(c for b in baskets.values() for c in b)
    pairs = Counter((a, b) for codes in baskets.values() for a in codes for b in codes if a < b)
    n = len(baskets)
    wanted = {p: (k, k / n, k / single[p[0]], k / single[p[1]]) for p, k in pairs.items() if k * 100 >= n * percent}
    rows = followup.product_pairs(read_sales(spark, odd), percent).collect()
    assert {(r[0], r[1]): tuple(r[2:6]) for r in rows} == wanted
    assert all(r.lift == pytest.approx(r.support / (single[r[0]] / n * single[r[1]] / n)) for r in rows)


def test_review_words(spark):
    rows = [(5, "Ótimo!", "ótimo bom-bom 12"), (5, None, "BOM"), (1, None, "ruim"), (None, "x", None), (3, None, None)]
    reviews = spark.createDataFrame(rows, "review_score long, review_comment_title string, review_comment_message string")
    found = {(r.word, r.sentiment): (r.review_count, r.percentage) for r in followup.review_words(reviews).collect()}
    assert found == {
        ("ótimo", "Positive"): (1, 50.0), ("bom", "Positive"): (2, 100.0),
        ("ruim", "Negative"): (1, 50.0), ("x", "Negative"): (1, 50.0),
    }


def test_answers(spark):
    t = SimpleNamespace(
        order_items=spark.createDataFrame([("a", "s"), ("a", "s"), ("a", "u"), ("b", "s"), ("c", "?")], "order_id string, seller_id string"),
        sellers=spark.createDataFrame([("s", "SP"), ("u", "SP")], "seller_id string, seller_state string"),
        order_reviews=spark.createDataFrame(
            [("a", 1, D(2024, 1, 1), D(2024, 1, 1, 6)), ("a", 2, D(2024, 1, 1), None), ("b", 5, D(2024, 1, 1), D(2024, 1, 9)), ("b", None, None, None)],
            "order_id string, review_score long, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz",
        ),
    )
    assert [tuple(r) for r in followup.answers_to_reviews(t).collect()] == [("SP", 2, 1, 50.0, 6.0)]


def test_weeks_without_sales_count(spark):
    lines = [_line("1", "s", 4, D(2024, 1, 7)), _line("2", "s", 2, D(2024, 1, 15)), _line("3", "t", 9, D(2024, 1, 22)), _line("4", "s", -9, D(2024, 1, 8))]
    rows = followup.weekly_demand(spark.createDataFrame(lines, STAGING_SCHEMA)).orderBy("stock_code", "week_start").collect()
    assert [(r[0], r[1].day, r[2], r[3]) for r in rows] == [
        ("s", 1, 4, 4.0), ("s", 8, 0, 2.0), ("s", 15, 2, 2.0), ("s", 22, 0, 1.5), ("t", 22, 9, 9.0),
    ]

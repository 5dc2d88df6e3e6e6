"""Cleaning, star schema and quality checks: expected-result SQL and hand-sized lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import dimensions as dims
from ledgerlake.operators import quality
from ledgerlake.operators.cleaning import clean_sales, flag_returns
from ledgerlake.operators.numbering import number_rows
from ledgerlake.plans import sales
from ledgerlake.plans import warehouse as wh
from ledgerlake.tables import STAGING_SCHEMA
from tests.oracle import compare

CASES = [
    (wh.clean_sales_lines_job, wh.CLEAN_SALES_LINES_SQL, False),
    (wh.flag_sales_returns_job, wh.FLAG_SALES_RETURNS_SQL, False),
    (wh.customer_country_pairs_job, wh.CUSTOMER_COUNTRY_PAIRS_SQL, False),
    (wh.dim_customer_job, wh.DIM_CUSTOMER_SQL, False),
    (wh.dim_date_job, wh.DIM_DATE_SQL, False),
    (wh.dim_product_job, wh.DIM_PRODUCT_SQL, False),
    (wh.dim_invoice_job, wh.DIM_INVOICE_SQL, False),
    (wh.fact_sales_job, wh.FACT_SALES_SQL, False),
    (wh.negative_values_check_job, wh.NEGATIVE_VALUES_CHECK_SQL, False),
    (wh.null_key_check_job, wh.NULL_KEY_CHECK_SQL, False),
    (wh.staging_type_violations_job, wh.STAGING_TYPE_VIOLATIONS_SQL, False),
    (wh.staging_quality_report_job, wh.STAGING_QUALITY_REPORT_SQL, False),
    (wh.reconcile_row_counts_job, wh.RECONCILE_ROW_COUNTS_SQL, False),
    (wh.orphan_fact_check_job, wh.ORPHAN_FACT_CHECK_SQL, False),
    (wh.null_profile_job, wh.NULL_PROFILE_SQL, False),
    (wh.table_profile_job, wh.TABLE_PROFILE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql, ordered):
    root = request.getfixturevalue(folder)
    compare(job(spark, root), sql, root, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_built_star_has_no_key_or_foreign_key_violations(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert wh.star_key_violations_job(spark, root).count() == 0
    fks = wh.star_foreign_key_violations_job(spark, root).collect()
    assert len(fks) == 6 and all(r.violations == 0 for r in fks)


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def _d(s):
    return Decimal(s) if s is not None else None


# Invented invoice lines covering returns, refunds, NULL keys and a customer in two countries.
HAND_ROWS = [
    ("A1", "X1", "mug", 2, "2024-01-06 10:00:00", "5.00", "1.0", "North"),
    ("A1", "X2", "lamp", 1, "2024-01-06 10:00:00", "20.00", "1.0", "North"),
    ("C2", "X1", "mug", -1, "2024-01-08 09:00:00", "5.00", "1.0", "North"),
    ("A3", "X2", "tall lamp", 1, "2024-01-08 12:00:00", "25.00", "1.0", "South"),
    ("A4", "X1", "mug", 3, "2024-01-09 08:00:00", "5.00", None, "West"),
    ("A5", "X3", None, 4, "2024-02-01 08:00:00", "0.00", "2.0", "West"),
    ("A6", "X4", "adjustment", 1, "2024-02-01 09:00:00", "-10.00", None, "West"),
    ("A7", "X1", "mug", 1, "2024-02-02 08:00:00", None, "3.0", "East"),
    (None, None, None, None, None, None, None, None),
    (None, "X1", "mug", 1, "2024-02-03 08:00:00", "5.00", "2.0", "West"),
]


@pytest.fixture(scope="module")
def hand(spark):
    rows = [(i, s, d, q, _ts(t), _d(p), _d(c), n) for i, s, d, q, t, p, c, n in HAND_ROWS]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def test_hand_quality_checks(hand):
    assert tuple(quality.negative_values(hand).first()) == (1, 1)
    assert quality.null_keys(hand).first()[0] == 2


def test_hand_cleaning_keeps_null_prices_and_one_null_key(hand):
    clean = clean_sales(hand)
    assert clean.count() == 7
    assert clean.where("quantity < 0").count() == 0
    assert clean.where("invoice = 'C2'").first().quantity == 1
    assert clean.where("invoice = 'A7'").first().price is None
    assert clean_sales(clean).exceptAll(clean).count() == 0


def test_hand_dimensions(hand):
    clean = clean_sales(hand)
    assert dims.customer_country_pairs(clean).count() == 4
    resolved = {r.customer_id: r.country for r in dims.dim_customer(clean).collect()}
    assert resolved == {Decimal("1.0"): "South", Decimal("2.0"): "West", Decimal("3.0"): "East"}
    fact = dims.fact_sales(clean)
    assert fact.count() == 6
    assert fact.agg(F.sum("line_total")).first()[0] == Decimal("65.00")
    assert sorted(r.sales_id for r in fact.collect()) == list(range(1, 7))


def test_hand_views(hand):
    ret = sales.returns_analysis(hand).collect()
    assert [tuple(r) for r in ret] == [("X1", "mug", 1, -1, Decimal("-5.00"))]
    region = {r.country: (r.total_revenue, r.performance_rank)
              for r in sales.regional_performance(hand).collect()}
    assert region["North"] == (Decimal("25.00"), "TOP PERFORMING")
    assert region["South"] == (Decimal("25.00"), "TOP PERFORMING")
    assert region["West"][0] == Decimal("10.00")
    assert region["East"] == (None, "OTHER") and region[None] == (None, "OTHER")
    ranks = {(r.country, r.sale_month.month if r.sale_month else None): r.region_rank
             for r in sales.monthly_regional_sales(hand).collect()}
    assert ranks[("North", 1)] == 1 and ranks[("South", 1)] == 1 and ranks[("West", 1)] == 3
    assert ranks[("East", 2)] == 1 and ranks[("West", 2)] == 2 and ranks[(None, None)] == 1
    s = sales.sales_summary(hand).first()
    assert (s.total_customers, s.total_orders, s.total_revenue) == (3, 7, Decimal("60.00"))


def test_flags_keep_every_row(hand):
    flagged = flag_returns(hand)
    assert flagged.count() == hand.count()
    row = flagged.where("invoice IS NULL AND stock_code IS NULL").first()
    assert row.is_return is None and row.is_refund is None


def test_number_rows_is_gapless_and_ordered_with_many_copies(spark):
    # One value repeated in a third of the rows: copies must still split and number consecutively.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 5).alias("v"),
    )
    out = number_rows(df, ["k", "v"], "rid", start=11, partitions=6).collect()
    ids = sorted(r.rid for r in out)
    assert ids == list(range(11, 3011))
    by_id = sorted(out, key=lambda r: r.rid)
    keys = [(r.k, r.v) for r in by_id]
    assert keys == sorted(keys)


def test_line_total_overflow_fails_the_build(spark):
    big = spark.createDataFrame(
        [("A1", "X1", "big", 99999, dt.datetime(2024, 1, 1), Decimal("99999.00"), Decimal("1.0"), "N")],
        STAGING_SCHEMA,
    )
    assert quality.type_violations(big).where("violation = 'overflow'").first().violating_rows == 1
    with pytest.raises(Exception):
        dims.fact_lines(clean_sales(big)).collect()


def test_number_rows_on_empty_input(spark):
    empty = spark.createDataFrame([], "k int")
    out = number_rows(empty, ["k"], "rid")
    assert out.count() == 0 and dict(out.dtypes)["rid"] == "bigint"

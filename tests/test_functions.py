"""Column expressions: integer rounding and calendar parts against Python's decimal arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import calendar, numeric


def _python_rounding(numer: int, denom: int, digits: int) -> float:
    exact = Decimal(numer) / Decimal(denom)
    return float(exact.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9),
                          st.sampled_from([0, 1, 2])), min_size=1, max_size=300))
def test_ratio_rounded_is_half_away_from_zero(spark, cases):
    df = spark.createDataFrame(cases, "n long, d long, k int")
    exprs = [numeric.ratio_rounded(F.col("n"), F.col("d"), k).alias(f"r{k}") for k in (0, 1, 2)]
    got = df.select("n", "d", "k", *exprs).collect()
    for row in got:
        assert row[f"r{row.k}"] == _python_rounding(row.n, row.d, row.k)


def test_ties_and_zero_denominator(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1005, 1000), (-1005, 1000), (7, 0)], "n long, d long")
    got = [r.r for r in df.select(numeric.ratio_rounded(F.col("n"), F.col("d"), 2).alias("r"))
           .collect()]
    assert got == [2.5, -2.5, 1.01, -1.01, None]
    assert [r.p for r in df.select(numeric.percent_of(F.lit(1), F.lit(3)).alias("p")).collect()][0] \
        == 33.33


def test_money_takes_two_decimal_doubles_exactly(spark):
    df = spark.createDataFrame([(0.1,), (1.005,), (2.675,), (19.99,)], "v double")
    assert [r.m for r in df.select(numeric.money("v").alias("m")).collect()] == [
        Decimal("0.10"), Decimal("1.01"), Decimal("2.68"), Decimal("19.99")]


def test_calendar_parts_use_sunday_zero(spark):
    days = [dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 1, 13), dt.date(2023, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(calendar.date_key("d").alias("key"), *calendar.calendar_parts("d")).collect()
    assert [(r.key, r.day_of_week, r.is_weekend, r.quarter) for r in rows] == [
        (20240107, 0, True, 1), (20240108, 1, False, 1), (20240113, 6, True, 1),
        (20231231, 0, True, 4)]


def test_month_start_stays_zone_less(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 59),)], "ts timestamp_ntz")
    row = df.select(calendar.month_start("ts").alias("m")).first()
    assert row.m == dt.datetime(2024, 3, 1) and dict(df.select(
        calendar.month_start("ts").alias("m")).dtypes)["m"] == "timestamp_ntz"

"""Snapshot differences, monthly drift, table keys and city spellings."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.operators.cleaning import clean_sales
from ledgerlake.plans import cities, drift, keys, loading
from ledgerlake.sources.staging import compare_snapshots
from ledgerlake.tables import MARKETPLACE_TABLES, STAGING_SCHEMA, Marketplace, read_sales, read_table


def test_snapshots_differ_where_copies_do(spark, odd):
    lines = read_sales(spark, odd)
    before, after = (Counter(map(tuple, rows.collect())) for rows in (lines, clean_sales(lines)))
    wanted = {line: (before[line], after[line]) for line in before | after if before[line] != after[line]}
    found = loading.compare_sales_snapshots_job(spark, odd).collect()
    assert {tuple(r)[:8]: tuple(r)[8:] for r in found} == wanted and len(found) == len(wanted)
    assert compare_snapshots(lines, read_sales(spark, odd)).count() == 0


def test_drift_is_close_to_the_exact_distance(spark, sf001):
    months = defaultdict(lambda: {"price": [], "quantity": []})
    for r in read_sales(spark, sf001).collect():
        if r.invoice_date:
            for column, values in months[r.invoice_date.replace(day=1, hour=0, minute=0, second=0)].items():
                values.append(r[column])
    found = {(r.sale_month, r.column_name): r for r in drift.monthly_sales_drift_job(spark, sf001).collect()}
    assert len(found) == 2 * len(months)
    for column in ("price", "quantity"):
        earlier: list[float] = []
        for month in sorted(months):
            now = [float(v) for v in months[month][column] if v is not None]
            row = found[month, column]
            assert (row.value_count, row.null_count) == (len(now), len(months[month][column]) - len(now))
            if now and earlier:
                at = np.union1d(now, earlier)
                shares = [np.searchsorted(np.sort(side), at, side="right") / len(side) for side in (now, earlier)]
                assert row.distance == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=0.02)
                assert row.shifted == (row.distance > 0.15)
            else:
                assert row.distance is None and row.shifted is None
            earlier += now


def test_a_month_with_other_prices_is_reported(spark):
    """Made-up lines: the third month's prices are in another currency, the fourth has none."""
    rows = [
        ("i", "s", None, i % 9, dt.datetime(2024, month, 1), None if month == 4 else Decimal(i % 50) * (9 if month == 3 else 1), None, "N")
        for month in (1, 2, 3, 4)
        for i in range(500)
    ]
    found = drift.monthly_drift(drift.monthly_sketches(spark.createDataFrame(rows, STAGING_SCHEMA)))
    prices = [r.shifted for r in found.where("column_name = 'price'").orderBy("sale_month").collect()]
    quantities = [r.shifted for r in found.where("column_name = 'quantity'").orderBy("sale_month").collect()]
    assert prices == [None, False, True, None] and quantities == [None, False, False, False]


def _plain_keys(table):
    rows, names, found = [tuple(r) for r in table.collect()], table.columns, []
    for size in range(1, len(names) + 1):
        for columns in combinations(range(len(names)), size):
            if any(set(k) <= set(columns) for k in found):
                continue
            values = [tuple(r[c] for c in columns) for r in rows]
            if len(set(values)) == len(rows) and not any(None in v for v in values):
                found.append(columns)
    return [tuple(names[c] for c in k) for k in found]


def test_keys_of_all_tables(spark, odd):
    wanted = {t: _plain_keys(read_table(spark, odd, t)) for t in MARKETPLACE_TABLES}
    found = defaultdict(list)
    for r in keys.find_table_keys_job(spark, odd).collect():
        if r.key_columns:
            assert r.column_count == len(r.key_columns.split(", "))
        found[r.table_name] += [tuple(r.key_columns.split(", "))] if r.key_columns else []
    assert {t: sorted(k) for t, k in found.items()} == {t: sorted(k) for t, k in wanted.items()}


def test_keys_of_several_columns(spark):
    rows = [(a, b, (a + b) % 3, None if a else 1, 7) for a in range(3) for b in range(3)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    assert keys.minimal_keys(table) == [("a", "b"), ("a", "c"), ("b", "c")]
    assert keys.minimal_keys(table.union(table)) == []
    assert keys.minimal_keys(table.where("false")) == [("a",), ("b",), ("c",), ("d",), ("e",)]


def test_keys_need_few_passes(spark, monkeypatch):
    passes, agreeing = [], keys._agreeing
    monkeypatch.setattr(keys, "_agreeing", lambda t, columns, others: passes.append((columns, others)) or agreeing(t, columns, others))
    table = spark.createDataFrame([(i % 2, i // 2, i) for i in range(40)], "side int, pair int, id int")
    assert keys.minimal_keys(table) == [("id",), ("side", "pair")]
    assert passes == [(("id",), ["side", "pair"]), (("pair",), ["side"]), (("side",), ["pair"]), (("pair", "side"), [])]


@pytest.mark.parametrize("rows", [
    [(1, 1, "x"), (1, 1, "x"), (1, 2, "y"), *((i, i, "z") for i in range(2, 30))],  # a repeated row beside a similar one
    [(1, 1, None), (1, 2, None), (2, 1, "x"), (2, 2, "x")],
    [(None, None, None)] * 2,
    [(i, 7, "x") for i in range(9)],
    [(0, i, "") for i in range(9)] + [(1, i, " ") for i in range(9)],
])
def test_keys_of_odd_rows(spark, rows):
    table = spark.createDataFrame(rows, "a int, b int, c string")
    assert keys.minimal_keys(table) == _plain_keys(table)


def test_city_spellings(spark, odd):
    t = Marketplace(spark, odd)
    counts = Counter(
        (r[0], r[1])
        for rows, s, c in ((t.customers, "customer_state", "customer_city"), (t.sellers, "seller_state", "seller_city"),
                           (t.geolocation, "geolocation_state", "geolocation_city"))
        for r in rows.select(s, c).collect() if r[1] is not None
    )

    def plain(name):
        return " ".join("".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c)).split())

    best: dict = {}
    for (state, name), n in counts.items():
        best[state, plain(name)] = min(best.get((state, plain(name)), (0, "\U0010ffff")), (-n, name))
    found = {(r.state, r.spelling): (r.row_count, r.city) for r in cities.standardise_city_names_job(spark, odd).collect()}
    assert found == {(s, c): (n, best[s, plain(c)][1]) for (s, c), n in counts.items()}


def test_names_without_case_accents_and_extra_blanks():
    assert cities.plain_name("  São \t PAULO ") == cities.plain_name("são paulo") == "sao paulo"

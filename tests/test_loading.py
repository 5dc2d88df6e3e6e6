"""Staging jobs: the six views, catalog appends, warehouse creation."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerlake.plans import loading
from ledgerlake.plans.warehouse import STAR_SCHEMAS, build_warehouse, create_warehouse
from ledgerlake.sources import staging
from ledgerlake.sources.catalog import scan
from ledgerlake.tables import STAGING_SCHEMA, read_sales


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("view", sorted(loading.SALES_VIEWS))
def test_each_view_equals_its_query(spark, odd, view):
    loading.register_sales_views_job(spark, odd)
    got = spark.table(view)
    want = loading.SALES_VIEWS[view](read_sales(spark, odd))
    assert got.dtypes == want.dtypes
    _same(got, want)


def test_views_reflect_later_staging_appends(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-views-")

    def line(inv):
        return (inv, "X", "d", 1, dt.datetime(2024, 1, 1), Decimal("2.00"), Decimal("1.0"), "N")

    spark.createDataFrame([line("A1")], STAGING_SCHEMA).write.parquet(f"{root}/stg")
    spark.sql("CREATE DATABASE IF NOT EXISTS staging")
    spark.sql("DROP TABLE IF EXISTS staging.view_probe")
    spark.catalog.createTable("staging.view_probe", path=f"{root}/stg", source="parquet")
    listed = loading.register_sales_views(spark, "staging.view_probe").collect()
    assert [r.view_name for r in listed if r.column_position == 1] == list(loading.SALES_VIEW_SQL)
    assert spark.table("vw_daily_revenue").first().daily_revenue == Decimal("2.00")
    staging.append_table(spark.createDataFrame([line("A2")], STAGING_SCHEMA), "staging.view_probe")
    day = spark.table("vw_daily_revenue").first()
    assert (day.daily_revenue, day.daily_orders) == (Decimal("4.00"), 2)
    assert scan(spark, "staging.view_probe").count() == 2


def test_create_warehouse_makes_empty_typed_tables(spark):
    create_warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-wh-"))
    for name, schema in STAR_SCHEMAS.items():
        table = spark.table(f"analytics.{name}")
        assert table.schema.simpleString() == schema.simpleString()
        assert not staging.has_rows(table)
    assert spark.table("staging.sales_lines").schema.simpleString() == STAGING_SCHEMA.simpleString()


# Made-up lines: a return and a refund that cleaning would turn or drop.
RAW_CSV = (
    "invoice,stock_code,description,quantity,invoice_date,price,customer_id,country\n"
    "A1,X1,mug,2,2024-01-06 10:00:00,5.00,1.0,North\n"
    "C2,X1,mug,-1,2024-01-08 09:00:00,5.00,1.0,North\n"
    ",,,1,2024-01-08 09:00:00,1.00,1.0,North\n"
)


@pytest.mark.parametrize("clean,expected_quantities", [(True, [1, 2]), (False, [-1, 2])])
def test_build_warehouse_with_and_without_cleaning(spark, clean, expected_quantities):
    root = tempfile.mkdtemp(prefix="ledgerlake-build-")
    source = os.path.join(root, "sales.csv")
    with open(source, "w") as fh:
        fh.write(RAW_CSV)
    steps = [tuple(r) for r in build_warehouse(spark, source, f"{root}/wh", clean=clean).collect()]
    assert steps[0] == ("Data Ingestion", "success", 3)
    assert steps[1] == ("Data Cleaning", "success", 2)
    assert [s[1] for s in steps] == ["success"] * 4
    quantities = sorted(r.quantity for r in spark.table("analytics.fact_sales").collect())
    assert quantities == expected_quantities


@pytest.mark.parametrize("price,kept", [("5.00", 2), ("0.00", 0)])
def test_build_counts_its_layers_while_writing_them(spark, monkeypatch, price, kept):
    root = tempfile.mkdtemp(prefix="ledgerlake-build-")
    source = os.path.join(root, "sales.csv")
    with open(source, "w") as fh:  # made-up lines; those without a price are dropped
        fh.write(RAW_CSV.replace("5.00", price).replace(",,,1,2024-01-08 09:00:00,1.00", ",,,1,,"))
    frame, counted = type(spark.range(1)), []
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda self: counted.append(self.columns) or count(self))
    steps = {r.step: (r.status, r.records) for r in build_warehouse(spark, source, f"{root}/wh").collect()}
    assert steps["Data Ingestion"] == ("success", 3)
    assert steps["Data Cleaning"] == steps["Fact Table Loading"] == ("success", kept)
    assert STAGING_SCHEMA.names not in counted and STAR_SCHEMAS["fact_sales"].names not in counted


def test_build_warehouse_stops_at_first_failure(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-build-")
    steps = build_warehouse(spark, os.path.join(root, "absent.csv"), f"{root}/wh").collect()
    assert [(s.status, s.records) for s in steps] == [
        ("failed", None), ("skipped", None), ("skipped", None), ("skipped", None)]


def _clean_line(inv, day, cust, country, qty=1, price="1.00"):
    return (inv, "X1", "mug", qty, dt.datetime(2024, 1, day, 9) if day else None, Decimal(price),
            Decimal(cust) if cust else None, country)


def test_fact_append_continues_ids_without_rewriting(spark):
    from ledgerlake.plans.warehouse import Warehouse, load_fact

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-fact-"))
    first = spark.createDataFrame([_clean_line("A2", 2, "1.0", "N"), _clean_line("A1", 1, "2.0", "N"),
                                   _clean_line("A0", None, "2.0", "N")], STAGING_SCHEMA)
    second = spark.createDataFrame([_clean_line("B1", 9, "1.0", "N"), _clean_line("B0", 9, "1.0", "N")],
                                   STAGING_SCHEMA)
    loaded = load_fact(wh, first)
    before = {r.sales_id: r.invoice_number for r in loaded.collect()}
    assert before == {1: "A1", 2: "A2"}
    after = {r.sales_id: r.invoice_number for r in load_fact(wh, second).collect()}
    assert after == {1: "A1", 2: "A2", 3: "B0", 4: "B1"}


def test_customer_upsert_equals_resolving_everything(spark):
    from ledgerlake.operators.dimensions import dim_customer
    from ledgerlake.plans.warehouse import Warehouse, upsert_customers

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-cust-"))
    first = [_clean_line("A1", 1, "1.0", "North"), _clean_line("A2", None, "2.0", "West"),
             _clean_line("A3", 3, "3.0", None)]
    second = [_clean_line("B1", 5, "1.0", "South"), _clean_line("B2", 5, "1.0", "East"),
              _clean_line("B3", 6, "4.0", "North"), _clean_line("B4", 7, "3.0", None)]
    upsert_customers(wh, spark.createDataFrame(first, STAGING_SCHEMA))
    merged = upsert_customers(wh, spark.createDataFrame(second, STAGING_SCHEMA))
    everything = dim_customer(spark.createDataFrame(first + second, STAGING_SCHEMA))
    _same(merged, everything)
    got = {r.customer_id: r.country for r in merged.collect()}
    assert got == {Decimal("1.0"): "South", Decimal("2.0"): "West", Decimal("3.0"): None,
                   Decimal("4.0"): "North"}


def test_build_rerun_replaces_every_layer(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-build-")
    source = os.path.join(root, "sales.csv")
    with open(source, "w") as fh:
        fh.write(RAW_CSV)
    first = [tuple(r) for r in build_warehouse(spark, source, f"{root}/wh").collect()]
    second = [tuple(r) for r in build_warehouse(spark, source, f"{root}/wh").collect()]
    assert first == second
    assert spark.table("staging.sales_lines").count() == 3
    assert spark.table("analytics.fact_sales").count() == 2


def test_failed_check_keeps_the_previous_version_registered(spark):
    from ledgerlake.plans.warehouse import Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-versions-"))
    good = spark.createDataFrame([(1,), (2,)], "k int")
    wh.save("analytics", "versioned_probe", good)

    def reject(written):
        raise ValueError("rejected")

    with pytest.raises(ValueError):
        wh.save("analytics", "versioned_probe", spark.createDataFrame([(9,)], "k int"), check=reject)
    assert sorted(r.k for r in spark.table("analytics.versioned_probe").collect()) == [1, 2]
    wh.save("analytics", "versioned_probe", spark.createDataFrame([(3,)], "k int"))
    assert [r.k for r in spark.table("analytics.versioned_probe").collect()] == [3]

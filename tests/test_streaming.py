"""Streaming jobs on small hand-made deliveries, with a restart between them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.plans import sales
from ledgerlake.streaming import landing as landing_jobs
from ledgerlake.streaming import sales as streams
from ledgerlake.tables import MARKETPLACE_SCHEMAS, STAGING_SCHEMA


def _line(inv, day, qty, price, cust, country="N"):
    ts = dt.datetime(2024, 1, day, 10) if day else None
    return (inv, "X1", "mug", qty, ts, Decimal(price) if price else None,
            Decimal(cust) if cust else None, country)


# Invented lines: the second delivery re-sends one line and carries a late invoice for day 1.
FIRST = [_line("A1", 1, 2, "5.00", "1.0"), _line("A2", 2, 1, "3.00", "2.0"),
         _line(None, None, 1, "1.00", None)]
SECOND = [_line("A1", 1, 2, "5.00", "1.0"), _line("A0", 1, -1, "5.00", "3.0"),
          _line("A3", 2, 4, None, "2.0")]


def _deliver(spark, landing, name, rows):
    spark.createDataFrame(rows, STAGING_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_revenue_stream_equals_batch_across_restart(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    landing, out = f"{root}/landing", f"{root}/out"
    _deliver(spark, landing, "d1", FIRST)
    streams.run_daily_revenue(spark, f"{landing}/*", out)
    _deliver(spark, landing, "d2", SECOND)
    streams.run_daily_revenue(spark, f"{landing}/*", out)
    streams.run_daily_revenue(spark, f"{landing}/*", out)  # nothing new: no change
    batch = sales.daily_revenue(spark.createDataFrame(FIRST + SECOND, STAGING_SCHEMA))
    _same(streams.daily_revenue_result(spark, out), batch)
    day1 = streams.daily_revenue_result(spark, out).where("sale_date = DATE'2024-01-01'").first()
    assert (day1.daily_revenue, day1.daily_orders, day1.daily_customers) == (Decimal("15.00"), 2, 2)


def test_staging_append_stream_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    landing, target, cp = f"{root}/landing", f"{root}/staging", f"{root}/cp"
    _deliver(spark, landing, "d1", FIRST)
    streams.append_to_staging(spark, f"{landing}/*", target, cp)
    _deliver(spark, landing, "d2", SECOND)
    streams.append_to_staging(spark, f"{landing}/*", target, cp)
    streams.append_to_staging(spark, f"{landing}/*", target, cp)
    _same(spark.read.schema(STAGING_SCHEMA).parquet(target),
          spark.createDataFrame(FIRST + SECOND, STAGING_SCHEMA))


def test_daily_orders_stream_counts_late_orders(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    landing, out = f"{root}/landing", f"{root}/out"
    schema = MARKETPLACE_SCHEMAS["mk_orders"]

    def order(oid, day, status):
        return (oid, "c", status, dt.datetime(2024, 1, day, 9), None, None, None, None)

    spark.createDataFrame([order("o1", 5, "delivered"), order("o2", 6, "shipped")], schema) \
        .write.parquet(f"{landing}/d1")
    streams.run_daily_orders(spark, f"{landing}/*", out)
    spark.createDataFrame([order("o3", 5, "delivered")], schema).write.parquet(f"{landing}/d2")
    streams.run_daily_orders(spark, f"{landing}/*", out)
    got = {(r.purchase_date.day, r.order_status): r.orders
           for r in streams.daily_orders_result(spark, out).collect()}
    assert got == {(5, "delivered"): 2, (6, "shipped"): 1}


def test_landing_conversion_applies_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    landing, lake = f"{root}/landing", f"{root}/lake"
    os.makedirs(landing)
    header = "product_category_name,product_category_name_english\r\n"
    tables = {"mk_category_translation": MARKETPLACE_SCHEMAS["mk_category_translation"]}
    with open(f"{landing}/mk_category_translation_0.csv", "w", newline="") as fh:
        fh.write(header + "beleza,beauty\r\ncasa,home\r\n")
    landing_jobs.convert_landing(spark, landing, lake, f"{lake}/_cp", tables)
    with open(f"{landing}/mk_category_translation_1.csv", "w", newline="") as fh:
        fh.write(header + "casa,home\r\n")
    landing_jobs.convert_landing(spark, landing, lake, f"{lake}/_cp", tables)
    landing_jobs.convert_landing(spark, landing, lake, f"{lake}/_cp", tables)
    counts = {r.table_name: r.row_count for r in landing_jobs.landed_counts(spark, lake, tables).collect()}
    assert counts == {"mk_category_translation": 3}
    landed = spark.read.parquet(f"{lake}/tables/mk_category_translation")
    assert landed.where(F.col("product_category_name") == "casa").count() == 2


def test_running_stream_picks_up_new_files(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    landing, target, cp = f"{root}/landing", f"{root}/staging", f"{root}/cp"
    _deliver(spark, landing, "d1", FIRST)
    query = streams.append_to_staging(spark, f"{landing}/*", target, cp, every="1 second")
    try:
        query.processAllAvailable()
        _deliver(spark, landing, "d2", SECOND)
        query.processAllAvailable()
    finally:
        query.stop()
    _same(spark.read.schema(STAGING_SCHEMA).parquet(target),
          spark.createDataFrame(FIRST + SECOND, STAGING_SCHEMA))


def test_changelog_reads_the_same_after_compaction(spark):
    from ledgerlake.sources.files import child_folders
    from ledgerlake.streaming.changelog import changelog_writer, current_rows

    path = tempfile.mkdtemp(prefix="ledgerlake-stream-") + "/log"
    write = changelog_writer(path, ["k"], compact_every=3)
    for batch in (0, 1, 2, 3, 4, 5, 6, 6, 7):  # batch 6 is replayed
        write(spark.createDataFrame([(batch % 4, batch), (9, batch)], "k long, v long"), batch)
    got = {r.k: r.v for r in current_rows(spark, path, ["k"], "k long, v long").collect()}
    assert got == {0: 4, 1: 5, 2: 6, 3: 7, 9: 7}
    assert [f.partition("=")[2] for f in child_folders(spark, f"{path}_snapshots")] == ["000000000003", "000000000006"]


def test_measures_are_empty_before_the_first_row(spark):
    out = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    landing = f"{out}/landing"
    assert streams.daily_orders_result(spark, out).count() == 0
    spark.createDataFrame([], STAGING_SCHEMA).write.parquet(f"{landing}/d1")
    streams.run_daily_revenue(spark, f"{landing}/*", out)
    assert streams.daily_revenue_result(spark, out).count() == 0

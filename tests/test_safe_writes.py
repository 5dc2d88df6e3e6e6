"""Loads and writes that must not lose data: failures, foreign tables, odd text, later batches."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import quality
from ledgerlake.operators.cleaning import clean_sales
from ledgerlake.operators.dimensions import dim_customer, dim_date, dim_invoice, dim_product
from ledgerlake.plans import loading, warehouse
from ledgerlake.sources import catalog, staging
from ledgerlake.sources.convert import convert_table
from ledgerlake.sources.csv import read_sales_csv, write_csv
from ledgerlake.streaming.landing import convert_landing
from ledgerlake.tables import MARKETPLACE_SCHEMAS, STAGING_SCHEMA, read_sales


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlake-safe-")


def _rows(df) -> list:
    return sorted(map(repr, map(tuple, df.collect())))


ODD_TEXT = ['6" ruler', '6" ruler, steel', " padded ", "two\nlines", "carriage\r\nreturn", "back\\slash", 'end\\"', ""]


def test_odd_text_survives_a_sales_load(spark):
    when = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [(f"i{i}", "s", t or None, 1, when, Decimal("1.00"), None, "N") for i, t in enumerate(ODD_TEXT)]
    lines, path = spark.createDataFrame(rows, STAGING_SCHEMA), f"{scratch()}/sales"
    write_csv(lines, path)
    assert _rows(read_sales_csv(spark, path, multi_line=True)) == _rows(lines)


def test_exports_are_plain_csv_and_read_back(spark):
    df = spark.createDataFrame([*enumerate(ODD_TEXT), (99, None)], "id long, text string")
    path = staging.export_result(df, scratch(), "texts")
    assert _rows(staging.read_export(spark, path, df.schema)) == _rows(df)
    found = []
    for part in glob.glob(f"{path}/part-*"):
        with open(part, newline="") as file:
            found += [r["text"] for r in csv.DictReader(file)]
    assert sorted(found) == sorted([*ODD_TEXT, ""])


def test_a_failed_rerun_leaves_the_earlier_table(spark):
    root = scratch()
    source = f"{root}/mk_order_items.csv"
    header = ",".join(f.name for f in MARKETPLACE_SCHEMAS["mk_order_items"])
    with open(source, "w") as file:
        file.write(f"{header}\no,1,p,s,2024-01-01 00:00:00,1.5,2.5\n")
    first = convert_table(spark, source, f"{root}/out")
    assert first.error is None
    with open(source, "w") as file:
        file.write(f"{header}\no,12x,p,s,2024-01-01 00:00:00,1.5,2.5\n")
    second = convert_table(spark, source, f"{root}/out")
    assert "12x" in second.error and second.rows_processed is None
    assert spark.read.parquet(first.output_path).count() == 1
    assert catalog.table_folders(spark, f"{root}/out/tables").keys() == {"mk_order_items"}


def test_a_managed_table_is_never_dropped(spark, odd):
    spark.sql("CREATE DATABASE IF NOT EXISTS staging")
    spark.sql(f"ALTER DATABASE staging SET LOCATION '{scratch()}'")  # no other table's files lie there
    if spark.catalog.tableExists("staging.sales_lines"):
        catalog.drop_definition(spark, "staging.sales_lines")
    spark.range(3).write.saveAsTable("staging.sales_lines")
    try:
        loading.register_sales_views_job(spark, odd)
        path = f"{scratch()}/sales"
        write_csv(read_sales(spark, odd).limit(5), path)
        status = warehouse.build_warehouse(spark, path, scratch()).collect()
        assert [r.status for r in status] == ["failed", "skipped", "skipped", "skipped"]
        assert spark.table("staging.sales_lines").count() == 3
    finally:
        spark.sql("DROP TABLE staging.sales_lines")  # made by this test


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_landing_takes_both_line_ends_and_sets_bad_records_aside(spark, end):
    """Made-up reviews: a good one with line breaks in its text, a bad number, a short record."""
    root, schema = scratch(), MARKETPLACE_SCHEMAS["mk_order_reviews"]
    os.makedirs(f"{root}/landing")
    lines = [
        ",".join(f.name for f in schema),
        'r1,o1,5,,"a\r\nb\nc",2024-01-01 00:00:00,2024-01-02 03:04:05.5',
        "r2,o2,12x,,,2024-01-01 00:00:00,",
        "r3,o3,4",
        "r4,o4,4,t,m,2024-01-01 00:00:00,2024-01-02 00:00:00",
    ]
    with open(f"{root}/landing/mk_order_reviews_0.csv", "w", newline="") as file:
        file.write(end.join(lines) + end)
    convert_landing(spark, f"{root}/landing", root, f"{root}/_progress", {"mk_order_reviews": schema})
    good = spark.read.parquet(f"{root}/tables/mk_order_reviews").orderBy("review_id").collect()
    assert [r.review_id for r in good] == ["r1", "r4"]
    assert good[0].review_comment_message == "a\r\nb\nc"
    assert good[0].review_answer_timestamp == dt.datetime(2024, 1, 2, 3, 4, 5, 500000)
    bad = spark.read.parquet(f"{root}/quarantine/mk_order_reviews").collect()
    assert sorted(r.review_id for r in bad) == ["r2", "r3"]


def test_a_later_batch_reaches_every_table_of_the_star(spark, odd):
    lines = read_sales(spark, odd)
    clean = clean_sales(lines)
    later = F.coalesce(F.col("invoice_date") >= F.lit(dt.datetime(2024, 1, 1)), F.lit(False))
    root, path = scratch(), f"{scratch()}/sales"
    write_csv(lines.where(~later), path)
    assert {r.status for r in warehouse.build_warehouse(spark, path, root).collect()} == {"success"}
    warehouse.load_batch(warehouse.Warehouse(spark, root), clean.where(later))
    expected = {
        "dim_customer": dim_customer(clean), "dim_product": dim_product(clean),
        "dim_invoice": dim_invoice(clean), "dim_date": dim_date(clean),
    }
    tables = {t: spark.table(f"analytics.{t}") for t in (*expected, "fact_sales")}
    for table, wanted in expected.items():
        assert _rows(tables[table].select(wanted.columns)) == _rows(wanted), table
    assert warehouse.star_foreign_key_violations(tables).agg(F.sum("violations")).first()[0] == 0
    assert warehouse.described_facts(spark).count() == clean.where("customer_id IS NOT NULL AND invoice_date IS NOT NULL").count()


def test_repeated_ids_with_a_gap_are_no_run(spark):
    with pytest.raises(ValueError):
        quality.assert_gapless(spark.createDataFrame([(1,), (2,), (2,), (4,)], "id long"), "id")
    quality.assert_gapless(spark.range(5, 9), "id", 5)


def test_statements_return_their_rows_or_a_reason(spark, odd):
    rows = loading.ad_hoc_sql_results_job(
        spark, odd, {"two": "SELECT 1 AS a, CAST(NULL AS INT) AS a", "none": "SELECT 1 AS x WHERE false", "bad": "SELECT nope"}
    )
    found = {r.query_id: r for r in rows.collect()}
    assert found["two"].column_names == ["a", "a"] and found["two"].cells == ["1", None]
    assert found["none"].cells is None and found["none"].error is None and found["none"].output_path
    assert "nope" in found["bad"].error and found["bad"].output_path is None


def test_fewer_columns_read_fewer_bytes(spark, odd):
    loading.register_marketplace_views(spark, odd)
    # Local files count plain reads only, not those of several ranges at once.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        one, all_ = (
            catalog.run_sql(spark, f"SELECT {c} FROM mk_orders", f"{scratch()}/r").report.first().bytes_scanned
            for c in ("order_status", "*")
        )
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    assert 0 < one < all_

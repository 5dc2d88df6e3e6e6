"""Sources and sinks on small files built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import tracemalloc
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources import catalog, staging
from ledgerlake.sources.convert import convert_all, convert_table
from ledgerlake.sources.csv import read_csv, read_sales_csv, split_malformed
from ledgerlake.sources.workbooks import _rows_of_first_sheet, read_workbooks
from ledgerlake.tables import MARKETPLACE_SCHEMAS, STAGING_SCHEMA


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlake-test-")


def write_bytes(path: str, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


# Made-up review rows: a quoted CRLF, a quoted comma and quote, padding blanks and an accent.
REVIEWS_CSV = (
    "﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\r\n"
    'r1,o1,5,,"Ótimo,\r\nchegou ""rápido""",2024-01-02 00:00:00,2024-01-03 10:11:12\r\n'
    "r2,o2,,  Bom  ,,2024-01-04 00:00:00,\r\n"
    "r2,o3,1,,,2024-01-05 00:00:00,2024-01-06 08:00:00"
).encode("utf-8")


def test_convert_table_keeps_quoted_crlf_and_reports_sizes(spark):
    root = scratch()
    source = write_bytes(os.path.join(root, "mk_order_reviews.csv"), REVIEWS_CSV)
    result = convert_table(spark, source, os.path.join(root, "out"))
    assert result.error is None and result.rows_processed == 3
    assert result.original_size_mb == 0.0 and result.parquet_size_mb >= 0.0
    rows = {r.order_id: r for r in spark.read.parquet(result.output_path).collect()}
    assert rows["o1"].review_comment_message == 'Ótimo,\r\nchegou "rápido"'
    assert rows["o2"].review_comment_title == "  Bom  " and rows["o2"].review_score is None
    assert rows["o3"].review_answer_timestamp == dt.datetime(2024, 1, 6, 8, 0)
    assert result.null_profile["review_comment_title"][0] == 2


def test_convert_all_reports_missing_file_and_goes_on(spark):
    root = scratch()
    good = write_bytes(os.path.join(root, "mk_order_reviews.csv"), REVIEWS_CSV)
    report = {r.source_file: r for r in convert_all(
        spark, [os.path.join(root, "missing.csv"), good], os.path.join(root, "out")).collect()}
    assert report["missing.csv"].error and report["missing.csv"].rows_processed is None
    assert report["mk_order_reviews.csv"].error is None
    assert report["mk_order_reviews.csv"].rows_processed == 3


def test_read_csv_infers_and_widens_integers(spark):
    root = scratch()
    path = write_bytes(os.path.join(root, "t.csv"), b"a,b,c\n1,x,NA\n2,,y\n")
    df = read_csv(spark, path, null_tokens=("NA",))
    assert dict(df.dtypes)["a"] == "bigint"
    assert [tuple(r) for r in df.orderBy("a").collect()] == [(1, "x", None), (2, None, "y")]


# Made-up sales lines; the header names differ from the columns on purpose.
SALES_CSV = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    "A1,X1, mug ,2,2024-01-06 10:00:00,5.00,1.0,North\n"
    "C2,X1,mug,-1,2024-01-08 09:00:00,5.00,,\" North\"\n"
    ",,,1,,,,West\n"
).encode("utf-8")


def test_read_sales_csv_binds_by_position_and_keeps_blanks(spark):
    root = scratch()
    path = write_bytes(os.path.join(root, "sales.csv"), SALES_CSV)
    rows = read_sales_csv(spark, path).orderBy(F.col("quantity").desc()).collect()
    assert rows[0].description == " mug " and rows[0].price == Decimal("5.00")
    assert rows[2].country == " North" and rows[2].customer_id is None
    assert rows[1].invoice is None and rows[1].invoice_date is None


def test_split_malformed_sets_bad_records_aside(spark):
    root = scratch()
    bad = SALES_CSV + b"A9,X9,short,1,2024-01-01 00:00:00,1.00,2.0\nA8,X8,qty,12x,2024-01-01 00:00:00,1.00,2.0,N\n"
    path = write_bytes(os.path.join(root, "sales.csv"), bad)
    out = split_malformed(spark, path)
    assert out.where("status = 'good'").count() == 3
    raw = sorted(r.raw_record for r in out.where("status = 'bad'").collect())
    assert raw == ["A8,X8,qty,12x,2024-01-01 00:00:00,1.00,2.0,N",
                   "A9,X9,short,1,2024-01-01 00:00:00,1.00,2.0"]
    assert out.where("status = 'bad' AND invoice IS NOT NULL").count() == 0


def _sheet_xml(rows: list[str]) -> str:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    return f'<worksheet {ns}><sheetData>{"".join(rows)}</sheetData></worksheet>'


def write_workbook(path: str, rows: list[str], strings: list[str]) -> str:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    rel_ns = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in strings)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets>'
                    '<sheet name="S" sheetId="1" r:id="rId7"/>'
                    '<sheet name="T" sheetId="2" r:id="rId8"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {rel_ns}>'
                    '<Relationship Id="rId8" Type="ws" Target="worksheets/other.xml"/>'
                    '<Relationship Id="rId7" Type="ws" Target="worksheets/first.xml"/>'
                    '</Relationships>')
        zf.writestr("xl/worksheets/first.xml", _sheet_xml(rows))
        zf.writestr("xl/worksheets/other.xml", _sheet_xml(['<row r="1"><c r="A1"><v>9</v></c></row>']))
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return path


def test_read_workbooks_first_sheet_by_position(spark):
    root = scratch()
    header = '<row r="1"><c r="A1" t="inlineStr"><is><t>whatever</t></is></c></row>'
    line = ('<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c>'
            '<c r="D2"><v>3</v></c><c r="E2" s="1"><v>45297.5</v></c><c r="F2"><v>2.48</v></c>'
            '<c r="G2"><v>100187</v></c><c r="H2" t="inlineStr"><is><t> Norland</t></is></c></row>')
    blank = '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" s="2"/></row>'
    write_workbook(os.path.join(root, "a.xlsx"), [header, line, blank], ["A1", "X1 "])
    write_workbook(os.path.join(root, "b.xlsx"), [header, blank], ["A2", "X2"])
    rows = read_workbooks(spark, root).orderBy("invoice", "quantity").collect()
    assert len(rows) == 3
    first = [r for r in rows if r.quantity == 3][0]
    assert tuple(first) == ("A1", "X1 ", None, 3, dt.datetime(2024, 1, 6, 12, 0),
                            Decimal("2.48"), Decimal("100187.0"), " Norland")
    assert all(r.stock_code is None for r in rows if r.quantity is None)


def test_workbook_memory_does_not_grow_with_its_rows():
    def peak(rows: int) -> int:
        line = '<row><c t="s"><v>0</v></c><c t="inlineStr"><is><t>X1</t></is></c><c/><c><v>3</v></c></row>'
        path = write_workbook(os.path.join(scratch(), "long.xlsx"), [line] * rows, ["A1"])
        with open(path, "rb") as file:
            tracemalloc.start()
            count = sum(1 for row in _rows_of_first_sheet(file, STAGING_SCHEMA, header=False) if row[3] == 3)
            most = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
        assert count == rows
        return most

    assert peak(40000) < 1.2 * peak(10000)


def test_catalog_discovery_and_refresh(spark):
    root = os.path.join(scratch(), "tables")
    orders = spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string")
    orders.write.parquet(f"{root}/orders")
    spark.createDataFrame([(1.5,)], "lat double").write.parquet(f"{root}/geo")
    cols = catalog.discover_tables(spark, root, "lake_test").collect()
    assert {(r.table_name, r.column_position, r.column_name, r.data_type) for r in cols} == {
        ("orders", 1, "order_id", "string"), ("orders", 2, "customer_id", "string"),
        ("geo", 1, "lat", "double")}
    assert catalog.discover_tables(spark, root, "lake_test").count() == 3
    orders.withColumn("channel", F.lit("web")).write.mode("append").parquet(f"{root}/orders")
    import shutil

    shutil.rmtree(f"{root}/geo")  # made by this test above
    changes = {(r.table_name, r.column_name): r.change
               for r in catalog.refresh_tables(spark, root, "lake_test").collect()}
    assert changes == {("orders", "order_id"): "unchanged", ("orders", "customer_id"): "unchanged",
                       ("orders", "channel"): "added", ("geo", "lat"): "table_vanished"}
    assert spark.table("lake_test.orders").where("channel IS NULL").count() == 1
    assert spark.catalog.tableExists("lake_test.geo")


def test_run_sql_reports_rows_bytes_or_failure(spark):
    root = scratch()
    spark.range(5).write.parquet(f"{root}/nums")
    spark.read.parquet(f"{root}/nums").createOrReplaceTempView("nums_view")
    ok = catalog.run_sql(spark, "SELECT id FROM nums_view WHERE id > 1").report.first()
    assert ok.status == "succeeded" and ok.row_count == 3 and ok.bytes_scanned > 0
    bad = catalog.run_sql(spark, "SELECT nope FROM nums_view").report.first()
    assert bad.status == "failed" and "nope" in bad.error


def _lines(spark, n: int):
    rows = [(f"A{i}", "X1", "mug", 1, dt.datetime(2024, 1, 1), Decimal("1.00"), None, "N")
            for i in range(n)]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def test_load_if_empty_loads_missing_and_empty_tables_once(spark):
    root = scratch()
    missing, empty = os.path.join(root, "missing"), os.path.join(root, "empty")
    staging.create_staging_table(spark, empty)
    assert staging.load_if_empty(spark, _lines(spark, 3), missing)
    assert not staging.load_if_empty(spark, _lines(spark, 3), missing)
    assert staging.staging_rows(spark, missing) == 3
    assert staging.load_if_empty(spark, _lines(spark, 2), empty)
    assert staging.staging_rows(spark, empty) == 2


def test_append_twice_keeps_both_copies(spark):
    path = os.path.join(scratch(), "staging")
    staging.create_staging_table(spark, path)
    staging.append_table(_lines(spark, 2), path)
    staging.append_table(_lines(spark, 2), path)
    assert staging.read_staging(spark, path).count() == 4


def test_snapshots_stay_apart(spark):
    root = scratch()
    first = staging.snapshot_table(_lines(spark, 2), root, dt.datetime(2024, 1, 1, 8, 0, 0))
    staging.snapshot_table(_lines(spark, 5), root, dt.datetime(2024, 1, 2, 9, 30, 15))
    assert first == "20240101_080000"
    assert staging.read_snapshot(spark, root, first).count() == 2
    assert staging.read_snapshot(spark, root, "20240102_093015").count() == 5
    assert spark.read.parquet(f"{root}/current").count() == 5


def test_export_round_trip_keeps_nulls_and_decimals(spark):
    df = spark.createDataFrame(
        [(None, Decimal("12345678901234.56"), "x"), ("", None, " y ")],
        "country string, total decimal(31,2), label string")
    path = staging.export_result(df, scratch(), "res")
    back = staging.read_export(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("n", [0, 3, 50])
def test_preview_returns_at_most_n_rows(spark, n):
    assert staging.preview(_lines(spark, 10), n).count() == min(n, 10)


def test_declared_marketplace_schemas_cover_nine_tables():
    assert len(MARKETPLACE_SCHEMAS) == 9


# Made-up customer rows: a leading-zero postcode, mixed quoting and an exact duplicate.
CUSTOMERS_CSV = (
    "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
    'c1,u1,01310,"são paulo",SP\n'
    "c2,u2,14409,franca,SP\n"
    "c2,u2,14409,franca,SP\n"
    '"c3","u3","08775","mogi das cruzes","SP"\n'
).encode("utf-8")


def test_convert_keeps_leading_zeros_quotes_and_duplicates(spark):
    root = scratch()
    source = write_bytes(os.path.join(root, "mk_customers.csv"), CUSTOMERS_CSV)
    result = convert_table(spark, source, os.path.join(root, "out"))
    assert result.error is None and result.rows_processed == 4
    rows = sorted(map(tuple, spark.read.parquet(result.output_path).collect()))
    assert rows == [("c1", "u1", "01310", "são paulo", "SP"), ("c2", "u2", "14409", "franca", "SP"),
                    ("c2", "u2", "14409", "franca", "SP"),
                    ("c3", "u3", "08775", "mogi das cruzes", "SP")]


def test_convert_twice_replaces_the_first_run(spark):
    root = scratch()
    source = write_bytes(os.path.join(root, "mk_customers.csv"), CUSTOMERS_CSV)
    out = os.path.join(root, "out")
    convert_table(spark, source, out)
    again = convert_table(spark, source, out)
    assert spark.read.parquet(again.output_path).count() == 4


def test_replacing_refuses_folders_spark_did_not_write(spark):
    root = scratch()
    mine = write_bytes(os.path.join(root, "res", "notes.txt"), b"kept")
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        staging.export_result(df, root, "res")
    assert open(mine, "rb").read() == b"kept"
    staging.export_result(df, root, "fresh")
    staging.export_result(df, root, "fresh")
    assert staging.read_export(spark, os.path.join(root, "fresh"), df.schema).count() == 1

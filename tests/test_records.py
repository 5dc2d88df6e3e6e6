"""CSV records with quoted line breaks, split over many tasks."""

from __future__ import annotations

import csv
import io
import random

import pytest

from ledgerlake.sources import staging
from ledgerlake.sources.csv import read_csv, read_sales_csv, split_malformed, write_csv
from ledgerlake.sources.records import csv_records, quote_open
from ledgerlake.tables import STAGING_SCHEMA


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of a few hundred bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _file(tmp_path, rows, end="\n") -> str:
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=end).writerows([["id", "first", "second"], *rows])
    path = tmp_path / "rows.csv"
    path.write_bytes(text.getvalue().encode())
    return str(path)


def _texts(n):
    random.seed(n)
    pieces = ["word", '"', ",", "\n", "\n\n", "é", '",', ',"', " ", '""', "12", "\r\n"]
    return ["".join(random.choices(pieces, k=random.choice([0, 1, 3, 9, 40]))) for _ in range(n)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_any_quoted_text_comes_back(spark, small_blocks, tmp_path, end):
    texts = _texts(600)
    # One field far longer than a block.
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(texts, reversed(texts), strict=True))] + [(600, "line\n" * 400, "x")]
    path = _file(tmp_path, rows, end)
    read = read_csv(spark, path, _schema(), multi_line=True, line_sep=end)
    assert read.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, read.collect())) == [(i, a or None, b or None) for i, a, b in rows]


def _schema():
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    return StructType([StructField("id", IntegerType()), StructField("first", StringType()), StructField("second", StringType())])


def test_files_without_line_breaks_are_left_to_spark(spark, tmp_path):
    path = _file(tmp_path, [(1, "a,b", 'say "hi"'), (2, "", "c")])
    read = read_csv(spark, path, _schema(), multi_line=None)
    assert "FileScan csv" in read._jdf.queryExecution().toString()
    assert sorted(map(tuple, read.collect())) == [(1, "a,b", 'say "hi"'), (2, None, "c")]


@pytest.mark.parametrize(
    "line, inside, after",
    [
        ("a,b", False, False),
        ("a,b", True, True),
        ('a,"b', False, True),
        ('a,12" pipe', False, False),
        ('"a ""b"" c",d', False, False),
        ('b",c', True, False),
        ('b",c,"d', True, True),
        ('b"",c', True, True),
        ('"', False, True),
        ('"', True, False),
        ('""', False, False),
        ('a,"",""', False, False),
    ],
)
def test_quotes(line, inside, after):
    assert quote_open(line, inside) is after


def test_empty_files_have_no_records(spark, tmp_path):
    (tmp_path / "none.csv").write_text("")
    (tmp_path / "header.csv").write_text("id,first,second\n\n")
    assert csv_records(spark, str(tmp_path)).count() == 0


def test_sales_lines_with_line_breaks(spark, small_blocks, tmp_path, sf001):
    lines = spark.read.schema(STAGING_SCHEMA).parquet(f"{sf001}/retail_sales_raw.parquet").limit(300)
    broken = lines.selectExpr(
        "invoice", "stock_code", "description || '\\nand \"more\",\\n' as description", "quantity", "invoice_date",
        "price", "customer_id", "country",
    )
    path = f"{tmp_path}/lines"
    write_csv(broken, path)
    assert sorted(map(repr, read_sales_csv(spark, path).collect())) == sorted(map(repr, broken.collect()))
    records, counts = staging.load_with_quarantine(spark, path, f"{tmp_path}/staging", f"{tmp_path}/bad")
    assert counts == {"good": 300, "bad": 0}
    assert staging.read_staging(spark, f"{tmp_path}/staging").exceptAll(broken).count() == 0


def test_bad_records_keep_their_line_breaks(spark, tmp_path):
    """Made-up records: one has too few fields, one a quantity that is no number."""
    good = '1,A,"two\nlines",3,2024-01-01 00:00:00,1.50,7.0,Norland'
    bad = ['2,B,"three\n\nlines"', '3,C,"x\ny",12x,2024-01-01 00:00:00,1.50,7.0,Norland']
    (tmp_path / "sales.csv").write_text("\n".join([",".join(STAGING_SCHEMA.fieldNames()), bad[0], good, bad[1]]) + "\n")
    found = split_malformed(spark, str(tmp_path / "sales.csv")).collect()
    assert sorted(r["raw_record"] for r in found if r["status"] == "bad") == bad
    assert [r["description"] for r in found if r["status"] == "good"] == ["two\nlines"]

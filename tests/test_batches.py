"""Loads that stop and are repeated, and readers that look on meanwhile."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading
from decimal import Decimal

import pytest

from ledgerlake.operators.cleaning import clean_sales
from ledgerlake.plans import warehouse
from ledgerlake.tables import STAGING_SCHEMA, read_sales

DIMENSIONS = [t for t in warehouse.STAR_SCHEMAS if t != "fact_sales"]


def _lines(spark, first, last):
    """Made-up lines, one per day and customer."""
    rows = [
        (f"i{i}", f"s{i % 3}", f"text {i}", 2, dt.datetime(2024, 1, i), Decimal("1.50"), Decimal(i % 4), "N")
        for i in range(first, last)
    ]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def _seen(spark):
    return {t: sorted(map(repr, spark.table(f"analytics.{t}").collect())) for t in warehouse.STAR_SCHEMAS}


@pytest.fixture
def wh(spark):
    made = warehouse.create_warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-batches-"))
    assert spark.table("analytics.fact_sales").count() == 0
    return made


def test_a_batch_stopped_anywhere_and_repeated_counts_once(spark, wh, monkeypatch):
    assert warehouse.load_batch(wh, _lines(spark, 1, 8), "first")
    before, second = _seen(spark), _lines(spark, 6, 15)
    for step in ("dimensions written", "facts written"):
        def stop(done, step=step):
            if done == step:
                raise KeyboardInterrupt

        with pytest.raises(KeyboardInterrupt):
            warehouse.load_batch(wh, second, "it's the second", stop)
        assert _seen(spark) == before
    # Even between the switches of single tables.
    for failing in (*DIMENSIONS, "fact_sales"):
        real = wh.register

        def register(namespace, table, path, failing=failing, real=real):
            if table == failing:
                raise KeyboardInterrupt
            return real(namespace, table, path)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(wh, "register", register)
            patch.setattr(wh, "add_facts", lambda *_: register("analytics", "fact_sales", ""))
            warehouse.load_batch(wh, second, "it's the second")
        assert _seen(spark)["fact_sales"] == before["fact_sales"]
    assert warehouse.load_batch(wh, second, "it's the second")
    assert not warehouse.load_batch(wh, second, "it's the second")
    once = _seen(spark)
    other = warehouse.create_warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-batches-"))
    for name, batch in (("a", _lines(spark, 1, 8)), ("b", second)):
        warehouse.load_batch(other, batch, name)
    assert _seen(spark) == once
    assert warehouse.load_batch(other, second, "the same lines under another name")
    assert len(_seen(spark)["fact_sales"]) == 7 + 9 + 9


def test_readers_find_every_table_while_it_is_replaced(spark, wh):
    warehouse.load_batch(wh, _lines(spark, 1, 8), "first")
    failures, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            for table in warehouse.STAR_SCHEMAS:
                try:
                    if spark.table(f"analytics.{table}").count() < 3:
                        failures.append(f"{table} is not whole")
                except Exception as error:  # any failure counts
                    failures.append(repr(error))

    reader = threading.Thread(target=read)
    reader.start()
    for _ in range(3):
        for table in DIMENSIONS:
            wh.save("analytics", table, spark.table(f"analytics.{table}"))
        wh.replace_facts({"again": wh.write("analytics", "fact_sales", spark.table("analytics.fact_sales"))})
    stop.set()
    reader.join()
    assert not failures


def test_lines_that_cannot_be_loaded_are_set_aside(spark, odd):
    raw = read_sales(spark, odd)
    too_large = (
        "big", None, None, -(2**31), dt.datetime(2024, 1, 1), Decimal("99.99"), Decimal(1), "N",
    )
    raw = raw.unionByName(spark.createDataFrame([too_large], STAGING_SCHEMA))
    wh = warehouse.Warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-rejects-"))
    rejected = warehouse.load_fact_with_rejects(wh, raw)
    reasons = dict(map(tuple, rejected.groupBy("reason").count().collect()))
    assert reasons["total too large"] == 1 and None not in reasons
    facts = spark.table("analytics.fact_sales")
    assert facts.count() + rejected.count() == raw.count()
    expected = clean_sales(raw.where("invoice IS NULL OR invoice <> 'big'"))
    assert facts.count() == expected.where("customer_id IS NOT NULL AND invoice_date IS NOT NULL").count()
    assert rejected.drop("reason").exceptAll(raw).count() == 0

"""Summaries continued batch by batch against summaries of all lines at once."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerlake.plans import sales, summaries
from ledgerlake.tables import read_sales


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_continued_summaries_equal_one_build(spark, odd):
    lines, root = read_sales(spark, odd), tempfile.mkdtemp(prefix="ledgerlake-summaries-")
    turn = F.coalesce(F.pmod(F.hash("invoice_date"), F.lit(2)), F.lit(0))
    # Keys, invoices and customers recur in all batches; the last one repeats the second.
    batches = [lines.where(turn == 0), lines.where(turn == 1), lines.where(turn == 1)]
    everything, before = lines.unionByName(batches[2]), None
    for i, batch in enumerate(batches):
        summaries.update_summaries(batch, f"{root}/{i}", before)
        before = f"{root}/{i}"
    for name in summaries.SUMMARIES:
        wanted = getattr(sales, name)(everything)
        assert _rows(summaries.read_summary(spark, before, name).select(wanted.columns)) == _rows(wanted), name


def test_every_changed_row_is_listed(spark, odd):
    lines, root = read_sales(spark, odd), tempfile.mkdtemp(prefix="ledgerlake-summaries-")
    later = F.coalesce(F.col("invoice_date") >= F.lit(dt.datetime(2024, 6, 15, 12)), F.lit(False))
    first = lines.where(~later)
    summaries.update_summaries(first, f"{root}/a")
    summaries.update_summaries(lines.where(later), f"{root}/b", f"{root}/a")
    found = summaries.summary_changes(spark, f"{root}/a", f"{root}/b").collect()
    wanted = []
    for name, summary in summaries.SUMMARIES.items():
        def keyed(rows, keys=tuple(summary.keys)):
            return {tuple(r[k] for k in keys): r.asDict() for r in rows.collect()}

        old, new = (keyed(getattr(sales, name)(rows)) for rows in (first, lines))
        for key, row in new.items():
            if old.get(key) != row:
                texts = [None if k is None else f"{k:%Y-%m}" if isinstance(k, dt.datetime) else str(k) for k in key]
                change = "changed" if key in old else "added"
                before = old[key][summary.amount] if key in old else None
                wanted.append((name, *(texts + [None])[:2], change, before, row[summary.amount]))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_an_empty_batch_changes_nothing(spark, odd):
    lines, root = read_sales(spark, odd), tempfile.mkdtemp(prefix="ledgerlake-summaries-")
    summaries.update_summaries(lines.where("false"), f"{root}/none")
    summaries.update_summaries(lines, f"{root}/a", f"{root}/none")
    summaries.update_summaries(lines.where("false"), f"{root}/b", f"{root}/a")
    assert summaries.summary_changes(spark, f"{root}/a", f"{root}/b").count() == 0
    assert summaries.summary_changes(spark, f"{root}/none", f"{root}/a").where("change = 'changed'").count() == 0

"""Calendar expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sale_date(ts: Column | str = "invoice_date") -> Column:
    """Calendar date of a timestamp without zone shift."""
    return F.to_date(_c(ts))


def month_start(ts: Column | str = "invoice_date") -> Column:
    """First instant of the timestamp's month, kept zone-less (timestamp_ntz)."""
    return F.trunc(F.to_date(_c(ts)), "month").cast("timestamp_ntz")


def date_key(d: Column | str) -> Column:
    """yyyyMMdd integer key of a date."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_parts(d: Column | str) -> list[Column]:
    """Day, month, year, quarter, weekday (Sunday 0 .. Saturday 6) and weekend flag."""
    d = _c(d)
    weekday = (F.dayofweek(d) - 1).cast("int")
    return [
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        weekday.alias("day_of_week"),
        weekday.isin(0, 6).alias("is_weekend"),
    ]


def days_between(start: str, end: str) -> Column:
    """Days from one zone-less timestamp to another, fractions kept; no clock change counts."""
    span = _c(end) - _c(start)
    seconds = F.extract(F.lit("SECOND"), span).cast("decimal(20,6)")
    for unit, length in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60)):
        seconds = seconds + F.extract(F.lit(unit), span) * F.lit(length).cast("long")
    return seconds.cast("double") / 86400

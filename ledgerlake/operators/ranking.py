"""Shares of a total and top-k reports over already-aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import percent_of


def share_of_total(part: str, digits: int = 2) -> Column:
    """A group's count as a percentage of all groups' counts.

    Use only on aggregated rows (one per group): the window spans the whole
    frame, which is small because it holds one row per group value.
    """
    whole = F.sum(F.col(part)).over(Window.partitionBy())
    return percent_of(F.col(part), whole, digits)


def top_k(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """Sort and keep ``k`` rows; ``k=None`` keeps all.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition
    keeps its own k best rows and only those are merged, so no full sort.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)

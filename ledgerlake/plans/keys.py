"""Find the minimal keys of tables: the smallest column sets that identify a row.

Sets are tried level by level, single columns first. Whatever holds a known key is no
minimal one. A set that fails gives two rows that share its values; every set of columns on
which these rows agree fails too, so few sets are counted. Columns with the most different
values come first: they are keys themselves, or few rows share a value and agree on much else.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.tables import MARKETPLACE_TABLES, read_table

#: Estimates of different values are within 15 % of the truth (three standard errors).
NEARLY = 0.85


def _agreeing(table: DataFrame, columns: tuple[str, ...], others: list[str]) -> set[str] | None:
    """Columns on which some rows agree that share ``columns``; None if no two rows do."""
    same = [F.min(c).eqNullSafe(F.max(c)).alias(c) for c in others]
    groups = table.groupBy(*columns).agg(F.count("*").alias("__rows"), *same).where("__rows > 1")
    most = F.size(F.filter(F.array(F.lit(False), *(F.col(c) for c in others)), lambda x: x))
    found = groups.orderBy(F.desc(most)).first()
    return None if found is None else {*columns, *(c for c in others if found[c])}


def minimal_keys(table: DataFrame) -> list[tuple[str, ...]]:
    """Every minimal key, smallest first; columns stay in the table's order.

    Key columns are NULL in no row. In an empty table every column is a key; a table that
    repeats a row has none.
    """
    names = table.columns
    counted = table.agg(
        *(F.count_if(F.col(c).isNull()).alias(c) for c in names),
        F.count("*").alias("__rows"),
        F.array(*(F.approx_count_distinct(c) for c in names)).alias("__values"),
    ).first()
    values = dict(zip(names, counted["__values"], strict=True))
    filled = [c for c in names if not counted[c]]
    if not filled:
        return []
    # A column that may be a key is tried first, as a key also tells that no row repeats.
    if max(map(values.get, filled)) < NEARLY * counted["__rows"] and _agreeing(table, tuple(filled), []) is not None:
        return []
    keys: list[tuple[str, ...]] = []
    shared: list[set[str]] = []

    def holds_key(columns: set[str]) -> bool:
        return any(columns >= set(k) for k in keys)

    for size in range(1, len(filled) + 1):
        for columns in combinations(sorted(filled, key=values.get, reverse=True), size):
            if holds_key(set(columns)) or any(set(columns) <= s for s in shared):
                continue
            # Rows that share these values never agree on a column that would complete a key.
            others = [c for c in filled if c not in columns and not holds_key({*columns, c})]
            agreeing = _agreeing(table, columns, others)
            if agreeing is None:
                keys.append(columns)
            else:
                shared.append(agreeing)
    in_order = [tuple(c for c in names if c in k) for k in keys]
    return sorted(in_order, key=lambda k: (len(k), [names.index(c) for c in k]))


def table_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and minimal key; a table without one gives a row of NULLs."""
    with ThreadPoolExecutor(max_workers=4) as pool:  # independent jobs
        found = dict(zip(tables, pool.map(minimal_keys, tables.values()), strict=True))
    rows = [(t, ", ".join(k), len(k)) for t, keys in found.items() for k in keys]
    rows += [(t, None, None) for t, keys in found.items() if not keys]
    return spark.createDataFrame(rows, "table_name string, key_columns string, column_count int")


def find_table_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return table_keys(spark, {t: read_table(spark, root, t) for t in MARKETPLACE_TABLES})

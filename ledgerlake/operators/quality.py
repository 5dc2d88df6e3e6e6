"""Data-quality checks. They report; none of them blocks a load unless asked.

Every check is one aggregate per table (conditional counts in a single
scan), so the cost is one pass however many measures are gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerlake.functions.numeric import line_amount, percent_of
from ledgerlake.operators.dimensions import LINE_TOTAL_LIMIT
from ledgerlake.tables import TEXT_LIMITS


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing-value counts and percentages (1 dp) for every column that has any.

    A value is missing when NULL, or NaN in a floating column; an empty
    string is a value. One aggregate per table, unpivoted to long form.
    """
    frames = []
    for table, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        long = counts.select(
            F.lit(table).alias("table_name"),
            F.col("__rows"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ])).alias("p"),
        )
        frames.append(long.where(F.col("p.null_count") > 0).select(
            "table_name",
            F.col("p.column_name").alias("column_name"),
            F.col("p.null_count").alias("null_count"),
            percent_of(F.col("p.null_count"), F.col("__rows"), 1).alias("null_percent"),
        ))
    return _stack(frames)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names (in table order) of each table."""
    return _stack([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
        )
        for table, df in tables.items()
    ])


def negative_values(sales: DataFrame) -> DataFrame:
    """Lines with a price, and with a quantity, strictly below zero (0 when none)."""
    return sales.agg(
        F.count_if(F.col("price") < 0).alias("negative_prices"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantities"),
    )


def null_keys(sales: DataFrame) -> DataFrame:
    """Lines missing an invoice or a stock code (either one)."""
    missing = F.col("invoice").isNull() | F.col("stock_code").isNull()
    return sales.agg(F.count_if(missing).alias("null_key_rows"))


def orphan_facts(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose customer is absent from the customer dimension (NULL counts)."""
    # One row per customer goes into the join, however many facts it has.
    counted = fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    orphans = counted.join(customers.select("customer_id"), "customer_id", "left_anti")
    total = F.coalesce(F.sum("rows"), F.lit(0)).cast("long")
    return orphans.agg(total.alias("orphan_count")).withColumn(
        "passed", F.col("orphan_count") == 0
    )


def reconcile_counts(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """(table_name, row_count) for staging and the fact."""
    return _stack([
        staging.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("staging").alias("table_name"), "row_count"),
        fact.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("fact_sales").alias("table_name"), "row_count"),
    ])


def assert_reconciled(counts: DataFrame) -> DataFrame:
    """Fail when the fact holds more rows than staging; returns the counts otherwise."""
    got = dict(counts.select("table_name", "row_count").collect())
    if got.get("fact_sales", 0) > got.get("staging", 0):
        raise ValueError(f"fact_sales has more rows than staging: {got}")
    return counts


def key_violations(table: str, df: DataFrame, key: str) -> DataFrame:
    """Repeated or NULL values of a key column, one row per violating value."""
    counted = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counted.where(F.col("k").isNull() | (F.col("row_count") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col("k").cast("string").alias("key_value"),
        F.when(F.col("k").isNull(), "null").otherwise("duplicate").alias("violation"),
        "row_count",
    )


def assert_gapless(df: DataFrame, column: str, start: int | None = None) -> None:
    """Fail unless ``column`` holds ids forming one run without gaps (from ``start``).

    One aggregate, so no rows are shuffled: count, sum and sum of squares of the ids
    must be those of a run from the smallest to the largest.
    """
    exact = F.col(column).cast("decimal(19,0)")
    row = df.agg(
        F.count(column).alias("n"), F.count(F.lit(1)).alias("rows"),
        F.min(column).alias("lo"), F.max(column).alias("hi"),
        F.sum(exact).alias("total"), F.sum((exact * exact).cast("decimal(38,0)")).alias("squares"),
    ).first()
    if row.rows == 0:
        return
    lo, hi = int(row.lo or 0), int(row.hi or 0)
    squares = (hi * (hi + 1) * (2 * hi + 1) - (lo - 1) * lo * (2 * lo - 1)) // 6
    complete = row.n == row.rows == hi - lo + 1 and row.total == (lo + hi) * row.n // 2
    if not complete or row.squares != squares or (start is not None and lo != start):
        raise ValueError(f"{column} is not a gapless run: {row.asDict()}")


def foreign_key_violations(
    child_table: str, child: DataFrame, child_column: str,
    parent_table: str, parent: DataFrame, parent_column: str,
) -> DataFrame:
    """Child rows with a non-NULL key matching no parent row (NULL keys are allowed)."""
    keys = child.groupBy(F.col(child_column).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
    missing = keys.where(F.col("k").isNotNull()).join(
        parent.select(F.col(parent_column).alias("k")), "k", "left_anti"
    )
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.lit(parent_column).alias("parent_column"),
        "violations",
    )


def type_violations(sales: DataFrame) -> DataFrame:
    """Values breaking the declared limits: over-long text (characters, blanks
    included) and line totals too large for decimal(10,2). Always four rows."""
    checks = [(c, "too_long", F.length(c) > n) for c, n in TEXT_LIMITS.items()]
    checks.append(("line_total", "overflow", F.abs(line_amount()) >= LINE_TOTAL_LIMIT))
    counts = sales.agg(*[F.count_if(p).alias(f"v{i}") for i, (_, _, p) in enumerate(checks)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("violation"),
                 F.col(f"v{i}").alias("violating_rows"))
        for i, (c, v, _) in enumerate(checks)
    ])).alias("r")).select("r.*")


def staging_quality_report(sales: DataFrame) -> DataFrame:
    """All staging checks in one aggregate, as (check_name, value) rows.

    ``duplicate_rows`` is rows minus distinct rows over all columns, NULLs
    equal; it is a distinct count inside the same aggregate.
    """
    invoice, code, price = F.col("invoice"), F.col("stock_code"), F.col("price")
    too_long = reduce(lambda a, b: a | b, [F.length(c) > n for c, n in TEXT_LIMITS.items()])
    measures = [
        ("total_rows", F.count(F.lit(1))),
        ("negative_prices", F.count_if(price < 0)),
        ("zero_prices", F.count_if(price == 0)),
        ("null_prices", F.count_if(price.isNull())),
        ("negative_quantities", F.count_if(F.col("quantity") < 0)),
        ("null_key_rows", F.count_if(invoice.isNull() | code.isNull())),
        ("keyless_rows", F.count_if(invoice.isNull() & code.isNull())),
        ("null_customer_rows", F.count_if(F.col("customer_id").isNull())),
        ("too_long_values", F.count_if(F.coalesce(too_long, F.lit(False)))),
    ]
    distinct_rows = F.count_distinct(F.struct(*[F.col(c) for c in sales.columns]))
    agg = sales.agg(*[m.alias(n) for n, m in measures], distinct_rows.alias("_distinct"))
    agg = agg.withColumn("duplicate_rows", F.col("total_rows") - F.col("_distinct"))
    names = [n for n, _ in measures] + ["duplicate_rows"]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("value")) for n in names
    ])).alias("r")).select("r.*")

"""Cleaning rules for staging sales lines; each returns a new DataFrame.

The raw table is never changed: cleaning produces a new layer. The three
rules are narrow filters and projections, so Catalyst fuses them into one
scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def blank_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exactly the empty string becomes NULL in text columns; nothing is trimmed."""
    text = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})


def drop_keyless(sales: DataFrame) -> DataFrame:
    """Drop lines whose invoice and stock code are both NULL (one NULL key is kept)."""
    return sales.dropna(how="all", subset=["invoice", "stock_code"])


def absolute_quantities(sales: DataFrame) -> DataFrame:
    """Replace a negative quantity by its absolute value."""
    return sales.withColumn("quantity", F.abs(F.col("quantity")))


def drop_nonpositive_prices(sales: DataFrame) -> DataFrame:
    """Drop lines priced at zero or below; a NULL price is kept."""
    price = F.col("price")
    return sales.where(price.isNull() | (price > 0))


def clean_sales(sales: DataFrame) -> DataFrame:
    """The three cleaning rules as one unit; idempotent, and duplicates stay."""
    return sales.transform(drop_keyless).transform(absolute_quantities).transform(
        drop_nonpositive_prices
    )


def flag_returns(sales: DataFrame) -> DataFrame:
    """Keep every line and add is_return (quantity < 0) and is_refund (price < 0).

    Each flag is NULL when its input is NULL.
    """
    return sales.withColumns({
        "is_return": F.col("quantity") < 0,
        "is_refund": F.col("price") < 0,
    })

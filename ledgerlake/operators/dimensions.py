"""Star-schema builders over cleaned sales lines.

Each dimension resolves conflicting attributes deterministically with one
grouped ``max``/``min`` over a struct, which Spark aggregates partially on
the map side, so a hot customer or stock code never gathers its rows in one
task:

* customers and products take the attribute of their latest dated line
  (undated lines are oldest), ties going to the greatest text;
* invoices take the smallest (date, customer, country) triple, NULL first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import calendar_parts, date_key
from ledgerlake.functions.numeric import line_amount
from ledgerlake.operators.numbering import number_rows

FACT_ORDER = ["date_key", "invoice_number", "stock_code", "customer_id", "quantity", "unit_price"]
FACT_COLUMNS = [
    "sales_id", "invoice_number", "stock_code", "customer_id", "date_key", "quantity",
    "unit_price", "line_total",
]
LINE_TOTAL_LIMIT = 10 ** 8  # decimal(10,2) holds magnitudes below this


def _latest(value: str, seen_at: str = "invoice_date"):
    """The non-NULL ``value`` of the latest line; NULL dates are oldest, ties to the greatest."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(seen_at), F.col(value))))


def customer_country_state(clean: DataFrame) -> DataFrame:
    """Per customer: resolved country and when it was last seen (kept for later merges)."""
    latest = _latest("country")
    return (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(latest.alias("_l"))
        .select(
            "customer_id",
            F.col("_l.country").alias("country"),
            F.col("_l.invoice_date").alias("country_seen_at"),
        )
    )


def dim_customer(clean: DataFrame, resolve: bool = True) -> DataFrame:
    """One row per customer with a single resolved country.

    ``resolve=False`` gives the literal distinct (customer, country) pairs,
    which repeats a customer seen in several countries.
    """
    if not resolve:
        return customer_country_pairs(clean)
    return customer_country_state(clean).select("customer_id", "country")


def customer_country_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (customer, country) pairs of lines with a customer; NULL country is a pair."""
    return clean.where(F.col("customer_id").isNotNull()).select("customer_id", "country").distinct()


def merge_customer_state(existing: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """Merge a new batch into a customer state: new customers are inserted and a
    customer's country is replaced when the batch holds a later (or, at the same
    time, greater) country. Equals resolving both batches together."""
    incoming = customer_country_state(batch_clean)
    both = existing.select("customer_id", "country", "country_seen_at").unionByName(incoming)
    latest = _latest("country", "country_seen_at")
    return both.groupBy("customer_id").agg(latest.alias("_l")).select(
        "customer_id",
        F.col("_l.country").alias("country"),
        F.col("_l.country_seen_at").alias("country_seen_at"),
    )


def product_state(clean: DataFrame) -> DataFrame:
    """Per stock code: resolved description and when it was last seen (kept for later merges)."""
    return (
        clean.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(_latest("description").alias("_l"))
        .select(
            "stock_code",
            F.col("_l.description").alias("description"),
            F.col("_l.invoice_date").alias("description_seen_at"),
        )
    )


def merge_product_state(existing: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """Merge a new batch into a product state; equals resolving both batches together."""
    both = existing.select("stock_code", "description", "description_seen_at").unionByName(
        product_state(batch_clean)
    )
    latest = _latest("description", "description_seen_at")
    return both.groupBy("stock_code").agg(latest.alias("_l")).select(
        "stock_code",
        F.col("_l.description").alias("description"),
        F.col("_l.description_seen_at").alias("description_seen_at"),
    )


def merge_invoices(existing: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """Merge a new batch into the invoice dimension: the smallest triple of both stays."""
    smallest = F.min(F.struct("invoice_date", "customer_id", "country"))
    both = existing.unionByName(dim_invoice(batch_clean))
    return both.groupBy("invoice_number").agg(smallest.alias("_s")).select(
        "invoice_number", "_s.customer_id", "_s.invoice_date", "_s.country"
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per sale date with a yyyyMMdd key and calendar parts."""
    days = clean.where(F.col("invoice_date").isNotNull()).select(
        F.to_date("invoice_date").alias("invoice_date")
    ).distinct()
    return days.select(date_key("invoice_date").alias("date_key"), "invoice_date",
                       *calendar_parts("invoice_date"))


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per stock code with the description of its latest line."""
    return product_state(clean).select("stock_code", "description")


def dim_invoice(clean: DataFrame) -> DataFrame:
    """One row per invoice with the smallest (date, customer, country) of its lines."""
    smallest = F.min(F.struct(
        F.to_date("invoice_date").alias("invoice_date"), F.col("customer_id"), F.col("country")
    ))
    return (
        clean.where(F.col("invoice").isNotNull())
        .groupBy(F.col("invoice").alias("invoice_number"))
        .agg(smallest.alias("_s"))
        .select(
            "invoice_number",
            F.col("_s.customer_id").alias("customer_id"),
            F.col("_s.invoice_date").alias("invoice_date"),
            F.col("_s.country").alias("country"),
        )
    )


def fact_lines(clean: DataFrame) -> DataFrame:
    """Fact rows without ids: lines with a customer and a date, shaped for the fact.

    ``line_total`` must fit decimal(10,2); a larger total fails the job rather
    than being changed.
    """
    amount = line_amount()
    line_total = (
        F.when(amount.isNull(), F.lit(None).cast("decimal(10,2)"))
        .when(F.abs(amount) < LINE_TOTAL_LIMIT, amount.cast("decimal(10,2)"))
        .otherwise(F.raise_error(F.concat(
            F.lit("line_total does not fit decimal(10,2): "), amount.cast("string")
        )).cast("decimal(10,2)"))
    )
    return clean.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()).select(
        F.col("invoice").alias("invoice_number"),
        "stock_code",
        "customer_id",
        date_key(F.to_date("invoice_date")).alias("date_key"),
        "quantity",
        F.col("price").alias("unit_price"),
        line_total.alias("line_total"),
    )


def fact_sales(clean: DataFrame, start: int = 1) -> DataFrame:
    """The sales fact with gapless ids from ``start`` in fact order (NULL first)."""
    numbered = number_rows(fact_lines(clean), FACT_ORDER, "sales_id", start=start)
    return numbered.select(*FACT_COLUMNS)

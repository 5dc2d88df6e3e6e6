"""Questions that follow from the reports: broken links, returns, payments, baskets, demand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.numeric import money, percent_of
from ledgerlake.tables import Marketplace, read_sales, read_table

#: Links between the marketplace tables: child table and column, parent table and column.
MARKETPLACE_LINKS = (
    ("mk_orders", "customer_id", "mk_customers", "customer_id"),
    ("mk_order_items", "order_id", "mk_orders", "order_id"),
    ("mk_order_payments", "order_id", "mk_orders", "order_id"),
    ("mk_order_reviews", "order_id", "mk_orders", "order_id"),
    ("mk_order_items", "product_id", "mk_products", "product_id"),
    ("mk_order_items", "seller_id", "mk_sellers", "seller_id"),
    ("mk_products", "product_category_name", "mk_category_translation", "product_category_name"),
    ("mk_customers", "customer_zip_code_prefix", "mk_geolocation", "geolocation_zip_code_prefix"),
    ("mk_sellers", "seller_zip_code_prefix", "mk_geolocation", "geolocation_zip_code_prefix"),
)


def link_report(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: NULL, orphaned and unused keys of a link. Both sides meet as one row per key."""
    used = child.groupBy(F.col(column).alias("k")).agg(F.count("*").alias("rows"))
    known = parent.select(F.col(key).alias("k")).where("k IS NOT NULL").distinct().withColumn("known", F.lit(True))
    both = used.join(known, "k", "full_outer")
    orphan = F.col("k").isNotNull() & F.col("known").isNull()

    def total(rows) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("rows"))), F.lit(0)).cast("long")

    return both.agg(
        total(F.col("k").isNull()).alias("null_rows"),
        total(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.count_if(F.col("rows").isNull()).alias("unused_parent_keys"),
    )


def marketplace_orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """For every link between marketplace tables, the rows that joins would silently lose."""
    parts = [
        link_report(read_table(spark, root, child), column, read_table(spark, root, parent), key).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            F.lit(key).alias("parent_column"),
            "null_rows",
            "orphan_rows",
            "orphan_keys",
            "unused_parent_keys",
        )
        for child, column, parent, key in MARKETPLACE_LINKS
    ]
    return reduce(DataFrame.unionByName, parts)


def returns_with_purchases(sales: DataFrame) -> DataFrame:
    """Every returned line with the customer's last purchase of the product up to then.

    Lines without customer or product cannot match; they stay out of the window, where
    they would all share one key.
    """
    columns = ["invoice", "stock_code", "customer_id", "quantity", "invoice_date"]
    keyed = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull()
    # Lines of the same moment count as earlier: the frame takes in all of them.
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date")
    bought = F.max(F.when(F.col("quantity") > 0, F.col("invoice_date"))).over(so_far)
    lines = sales.select(columns)
    matched = lines.where(keyed).withColumn("purchase_date", bought).where("quantity < 0")
    others = lines.where(~keyed & (F.col("quantity") < 0))
    rows = matched.unionByName(others.withColumn("purchase_date", F.lit(None).cast("timestamp_ntz")))
    return rows.withColumn("days_kept", F.datediff(F.to_date("invoice_date"), F.to_date("purchase_date")))


def match_returns_to_purchases(spark: SparkSession, root: str) -> DataFrame:
    """How long returned goods were kept, for every returned line."""
    return returns_with_purchases(read_sales(spark, root))


def reconcile_payments(t: Marketplace) -> DataFrame:
    """Per order, the cost of its items against what was paid.

    The three tables are stacked and summed by order in one shuffle, so an order's
    items and payments never multiply each other.
    """
    nothing, no_status = F.lit(None).cast("decimal(20,2)"), F.lit(None).cast("string")
    cost = money(F.col("price")) + money(F.col("freight_value"))
    stacked = (
        t.orders.select("order_id", "order_status", nothing.alias("cost"), nothing.alias("paid"), F.lit(0).alias("part"))
        .union(t.order_items.select("order_id", no_status, cost, nothing, F.lit(1)))
        .union(t.order_payments.select("order_id", no_status, nothing, money(F.col("payment_value")), F.lit(2)))
    )

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,2)")

    sums = stacked.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"),
        total("cost").alias("items_total"),
        total("paid").alias("paid_total"),
        F.count_if(F.col("part") == 1).alias("items"),
        F.count_if(F.col("part") == 2).alias("payments"),
    )
    difference = (F.col("paid_total") - F.col("items_total")).cast("decimal(20,2)")
    result = (
        F.when(F.col("items") == 0, "no items")
        .when(F.col("payments") == 0, "no payment")
        .when(difference == 0, "balanced")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return sums.select(
        "order_id", "order_status", "items_total", "paid_total",
        difference.alias("difference"), result.alias("result"),
    )


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders that are unpaid, underpaid or overpaid, and those that balance."""
    return reconcile_payments(Marketplace(spark, root))


def product_pairs(sales: DataFrame, min_support_percent: int = 1) -> DataFrame:
    """Pairs of products that at least the given percentage of all baskets hold together.

    Both products of such a pair reach that support alone, so only those enter the
    pairing: at most as many as fit the baskets 100 / ``min_support_percent`` times.
    """
    held = sales.where("quantity > 0 AND invoice IS NOT NULL AND stock_code IS NOT NULL")
    held = held.select("invoice", "stock_code").distinct()
    baskets = held.agg(F.count_distinct("invoice")).first()[0]
    support = F.count("*") * 100 >= F.lit(baskets * min_support_percent)
    common = held.groupBy("stock_code").agg(F.count("*").alias("n"), support.alias("kept")).where("kept").drop("kept")
    lists = held.join(common, "stock_code").groupBy("invoice").agg(F.collect_set("stock_code").alias("codes"))
    firsts = lists.select("codes", F.explode("codes").alias("product_a"))
    later = F.filter("codes", lambda code: code > F.col("product_a"))
    together = (
        firsts.select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets_together"))
        .where(F.col("baskets_together") * 100 >= baskets * min_support_percent)
    )
    a, b = (common.select(F.col("stock_code").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    both = F.col("baskets_together")
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a",
        "product_b",
        "baskets_together",
        (both / F.lit(baskets)).alias("support"),
        (both / F.col("n_a")).alias("confidence_a_to_b"),
        (both / F.col("n_b")).alias("confidence_b_to_a"),
        (both * F.lit(float(baskets)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs for cross-selling and shelf placement."""
    return product_pairs(read_sales(spark, root))


def review_words(reviews: DataFrame) -> DataFrame:
    """How many negative, neutral and positive reviews use each word."""
    score = F.col("review_score")
    sentiment = F.when(score >= 4, "Positive").when(score == 3, "Neutral").otherwise("Negative")
    written = reviews.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL").select(
        sentiment.alias("sentiment"),
        F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message")).alias("text"),
    )
    sizes = written.groupBy("sentiment").agg(F.count("*").alias("reviews"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), 0))
    counts = written.select("sentiment", F.explode(words).alias("word")).groupBy("word", "sentiment").agg(
        F.count("*").alias("review_count")
    )
    return counts.join(F.broadcast(sizes), "sentiment").select(  # three rows at most
        "word", "sentiment", "review_count", percent_of(F.col("review_count"), F.col("reviews")).alias("percentage")
    )


def review_words_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """What complaints and praise are about."""
    return review_words(read_table(spark, root, "mk_order_reviews"))


def answers_to_reviews(t: Marketplace) -> DataFrame:
    """Per seller state, the share of orders reviewed at 1 or 2 and the hours to answer these."""
    states = t.order_items.select("order_id", "seller_id").distinct().join(
        t.sellers.select("seller_id", "seller_state"), "seller_id"
    )
    rated = t.order_reviews.where("review_score IS NOT NULL").select(
        "order_id",
        (F.col("review_score") <= 2).alias("low"),
        F.expr("timestampdiff(MICROSECOND, review_creation_date, review_answer_timestamp)").alias("waited"),
    )
    per_state = (
        states.select("order_id", "seller_state")
        .distinct()
        .join(rated, "order_id")
        .groupBy("seller_state")
        .agg(
            F.count_distinct("order_id").alias("reviewed_orders"),
            F.count_distinct(F.when(F.col("low"), F.col("order_id"))).alias("low_orders"),
            (F.avg(F.when(F.col("low"), F.col("waited"))) / 3.6e9).alias("mean_answer_hours"),
        )
    )
    share = percent_of(F.col("low_orders"), F.col("reviewed_orders")).alias("low_percentage")
    return per_state.select("seller_state", "reviewed_orders", "low_orders", share, "mean_answer_hours")


def seller_response_to_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Low reviews and their answers per seller state, for seller follow-up."""
    return answers_to_reviews(Marketplace(spark, root))


def weekly_demand(sales: DataFrame) -> DataFrame:
    """Units sold per product and week without gaps, with the mean of up to four weeks."""
    week = F.to_date(F.date_trunc("week", F.to_date("invoice_date")))
    sold = (
        sales.where("quantity > 0 AND stock_code IS NOT NULL AND invoice_date IS NOT NULL")
        .groupBy("stock_code", week.alias("week_start"))
        .agg(F.sum("quantity").alias("units"))
    )
    last = sold.agg(F.max("week_start")).first()[0]
    every_week = F.sequence(F.min("week_start"), F.lit(last), F.expr("interval 7 days"))
    weeks = sold.groupBy("stock_code").agg(every_week.alias("weeks")).select("stock_code", F.explode("weeks").alias("week_start"))
    recent = Window.partitionBy("stock_code").orderBy("week_start").rowsBetween(-3, 0)
    return (
        weeks.join(sold, ["stock_code", "week_start"], "left")
        .withColumn("units_sold", F.coalesce("units", F.lit(0)).cast("long"))
        .withColumn("mean_units_4_weeks", F.avg("units_sold").over(recent))
        .select("stock_code", "week_start", "units_sold", "mean_units_4_weeks")
    )


def weekly_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Weekly demand per product, for inventory planning."""
    return weekly_demand(read_sales(spark, root))

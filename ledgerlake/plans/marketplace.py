"""Marketplace KPI queries over the nine marketplace tables.

Formulas follow the marketplace reports exactly, including their quirks:
"revenue" is the item price (freight excluded) in category and seller
queries but the paid value in payment and state queries, and "average order
value" is the mean over payment rows, not over orders. Money arrives as
two-decimal doubles; sums run on exact decimals and every rounding is half
away from zero on integers (``ledgerlake.functions.numeric``), so results do
not depend on row order or partitioning.

Plans at scale: item and payment tables are pre-aggregated to one row per
seller, order or product before they meet a dimension table, so the hot
sellers and products collapse map-side and joins carry one row per key.
Joins are left to Catalyst and adaptive execution: a dimension small enough
by measured size is broadcast, otherwise a sort-merge join with skew splits.
Top-k reports plan as TakeOrderedAndProject; share-of-total windows run only
over the handful of aggregated groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import (
    mean_rounded,
    money,
    percent_of,
    ratio_rounded,
    round_money,
)
from ledgerlake.functions.calendar import month_start
from ledgerlake.operators.ranking import share_of_total, top_k
from ledgerlake.tables import Marketplace


def _count_rows(df: DataFrame, label: str, label_col: str, value_col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(value_col)).select(
        F.lit(label).alias(label_col), F.col(value_col)
    )


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --------------------------------------------------------------------------
# Row counts
# --------------------------------------------------------------------------

def dataset_overview(t: Marketplace) -> DataFrame:
    """Row counts of orders, customers, products and sellers as (metric, value)."""
    return _stack([
        _count_rows(t.orders, "Orders", "metric", "value"),
        _count_rows(t.customers, "Customers", "metric", "value"),
        _count_rows(t.products, "Products", "metric", "value"),
        _count_rows(t.sellers, "Sellers", "metric", "value"),
    ])


def entity_counts(t: Marketplace) -> DataFrame:
    """Row counts of the six main entities as (entity, count)."""
    return _stack([
        _count_rows(t.orders, "Orders", "entity", "count"),
        _count_rows(t.customers, "Customers", "entity", "count"),
        _count_rows(t.products, "Products", "entity", "count"),
        _count_rows(t.sellers, "Sellers", "entity", "count"),
        _count_rows(t.order_items, "Order Items", "entity", "count"),
        _count_rows(t.order_reviews, "Reviews", "entity", "count"),
    ])


# --------------------------------------------------------------------------
# Distributions
# --------------------------------------------------------------------------

def order_status_distribution(t: Marketplace) -> DataFrame:
    """Orders per exact status text and their share of all orders."""
    per_status = t.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return per_status.withColumn("percentage", share_of_total("order_count")).orderBy(
        F.desc("order_count"), F.asc_nulls_first("order_status")
    )


def _state_counts(t: Marketplace) -> DataFrame:
    return t.customers.groupBy("customer_state").agg(F.count(F.lit(1)).alias("customer_count"))


def top_customer_states(t: Marketplace, k: int = 10) -> DataFrame:
    """States with the most customer records (per-order customer ids)."""
    return top_k(_state_counts(t), k, F.desc("customer_count"), F.asc_nulls_first("customer_state"))


def customer_state_share(t: Marketplace, k: int = 10) -> DataFrame:
    """Top states by customer records with each one's share of all customer records."""
    shares = _state_counts(t).withColumn("percentage", share_of_total("customer_count"))
    return top_k(shares, k, F.desc("customer_count"), F.asc_nulls_first("customer_state"))


def _payment_measures(t: Marketplace) -> DataFrame:
    value = money("payment_value")
    return t.order_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("order_id").alias("_orders"),
        F.sum(value).alias("_value_sum"),
        F.count(value).alias("_value_n"),
        F.sum("payment_installments").alias("_inst_sum"),
        F.count("payment_installments").alias("_inst_n"),
    )


def payment_type_totals(t: Marketplace) -> DataFrame:
    """Payment rows and total paid value per payment type."""
    return (
        t.order_payments.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            round_money(F.sum(money("payment_value"))).alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("payment_type"))
    )


def payment_type_averages(t: Marketplace) -> DataFrame:
    """Distinct orders, mean payment value and mean instalments per payment type."""
    m = _payment_measures(t)
    return m.select(
        "payment_type",
        F.col("_orders").alias("orders"),
        mean_rounded(F.col("_value_sum"), F.col("_value_n"), 2).alias("avg_value"),
        mean_rounded(F.col("_inst_sum"), F.col("_inst_n"), 1).alias("avg_installments"),
    ).orderBy(F.desc_nulls_last("avg_value"), F.asc_nulls_first("payment_type"))


def payment_performance(t: Marketplace) -> DataFrame:
    """Distinct orders, total paid, mean value per payment row and mean instalments."""
    m = _payment_measures(t)
    return m.select(
        "payment_type",
        F.col("_orders").alias("total_orders"),
        round_money(F.col("_value_sum")).alias("total_revenue"),
        mean_rounded(F.col("_value_sum"), F.col("_value_n"), 2).alias("avg_order_value"),
        mean_rounded(F.col("_inst_sum"), F.col("_inst_n"), 1).alias("avg_installments"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("payment_type"))


def category_popularity(t: Marketplace, k: int = 10) -> DataFrame:
    """Categories (source language) with the most listed products; counts products, not sales."""
    per_category = (
        t.products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    return top_k(per_category, k, F.desc("product_count"), F.asc("product_category_name"))


def _items_by_english_category(t: Marketplace) -> DataFrame:
    """Item revenue measures grouped by English category (NULL for missing or untranslated).

    Items are first reduced to one row per (product, order), then joined to
    products and the translation, so the hot products never fan out a join.
    """
    price = money("price")
    per_product_order = t.order_items.groupBy("product_id", "order_id").agg(
        F.sum(price).alias("_sum"), F.count(price).alias("_n")
    )
    with_category = per_product_order.join(
        t.products.select("product_id", "product_category_name"), "product_id", "inner"
    ).join(t.category_translation, "product_category_name", "left")
    return with_category.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
    )


def category_revenue(t: Marketplace, k: int = 10) -> DataFrame:
    """English categories by item revenue (freight excluded); NULL and untranslated are 'Unknown'."""
    g = _items_by_english_category(t)
    result = g.select(
        F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
        "total_orders",
        round_money(F.col("_sum")).alias("total_revenue"),
        mean_rounded(F.col("_sum"), F.col("_n"), 2).alias("avg_price"),
    )
    return top_k(result, k, F.desc_nulls_last("total_revenue"), F.asc_nulls_first("category"))


def category_revenue_brief(t: Marketplace, k: int = 10) -> DataFrame:
    """Short category revenue: English name (NULL kept), rounded revenue, distinct orders."""
    g = _items_by_english_category(t)
    result = g.select(
        "category",
        round_money(F.col("_sum")).alias("revenue"),
        F.col("total_orders").alias("orders"),
    )
    return top_k(result, k, F.desc_nulls_last("revenue"), F.asc_nulls_first("category"))


def _review_counts(t: Marketplace) -> DataFrame:
    per_score = t.order_reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count"))
    return per_score.withColumn("percentage", share_of_total("review_count"))


def review_distribution(t: Marketplace) -> DataFrame:
    """Reviews per score, every row counted, with each score's share."""
    return _review_counts(t).orderBy(F.desc_nulls_last("review_score"))


def sentiment_of(score: Column) -> Column:
    """Positive at 4 or more, Neutral at 3, otherwise (NULL included) Negative."""
    return F.when(score >= 4, "Positive").when(score == 3, "Neutral").otherwise("Negative")


def review_sentiment(t: Marketplace) -> DataFrame:
    """Review score distribution with a sentiment label per score."""
    return (
        _review_counts(t)
        .withColumn("sentiment", sentiment_of(F.col("review_score")))
        .orderBy(F.desc_nulls_last("review_score"))
    )


def _on_time(delivered: Column, estimate: Column) -> Column:
    """Full timestamps compare: delivery after midnight of the estimated day is late."""
    return F.when(delivered <= estimate, "On Time").otherwise("Late")


def delivery_performance(t: Marketplace) -> DataFrame:
    """On-time versus late among delivered orders having both dates."""
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    orders = t.orders.where(
        (F.col("order_status") == "delivered") & delivered.isNotNull() & estimate.isNotNull()
    )
    per_status = orders.groupBy(_on_time(delivered, estimate).alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return per_status.withColumn("percentage", share_of_total("order_count"))


def delivery_performance_all(t: Marketplace) -> DataFrame:
    """On-time versus late among all delivered orders; a missing date counts as late."""
    orders = t.orders.where(F.col("order_status") == "delivered")
    status = _on_time(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    per_status = orders.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("orders"))
    return per_status.withColumn("pct", share_of_total("orders"))


# --------------------------------------------------------------------------
# Revenue by state and seller
# --------------------------------------------------------------------------

def state_revenue(t: Marketplace, k: int = 10) -> DataFrame:
    """Customer states by paid value on delivered orders, with orders and mean payment."""
    value = money("payment_value")
    per_order = t.order_payments.groupBy("order_id").agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_n")
    )
    delivered = t.orders.where(F.col("order_status") == "delivered").select("order_id", "customer_id")
    joined = (
        t.customers.select("customer_id", "customer_state")
        .join(delivered, "customer_id", "inner")
        .join(per_order, "order_id", "inner")
    )
    per_state = joined.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
    )
    result = per_state.select(
        "customer_state",
        "total_orders",
        round_money(F.col("_sum")).alias("total_revenue"),
        mean_rounded(F.col("_sum"), F.col("_n"), 2).alias("avg_order_value"),
    )
    return top_k(result, k, F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_state"))


def seller_state_volume(t: Marketplace, k: int = 10) -> DataFrame:
    """Seller states by items sold, with the number of sellers that sold."""
    per_seller = t.order_items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_items"))
    joined = t.sellers.select("seller_id", "seller_state").join(per_seller, "seller_id", "inner")
    per_state = joined.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("_items").alias("items_sold"),
    )
    return top_k(per_state, k, F.desc("items_sold"), F.asc_nulls_first("seller_state"))


def seller_state_revenue(t: Marketplace, k: int = 10) -> DataFrame:
    """Seller states by item revenue, with distinct sellers and orders."""
    per_seller_order = t.order_items.groupBy("seller_id", "order_id").agg(
        F.sum(money("price")).alias("_sum")
    )
    joined = t.sellers.select("seller_id", "seller_state").join(per_seller_order, "seller_id", "inner")
    per_state = joined.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("seller_count"),
        F.count_distinct("order_id").alias("total_orders"),
        round_money(F.sum("_sum")).alias("total_revenue"),
    )
    return top_k(per_state, k, F.desc_nulls_last("total_revenue"), F.asc_nulls_first("seller_state"))


def seller_ranking(t: Marketplace, k: int = 20) -> DataFrame:
    """Sellers by item revenue with orders, items sold and mean item price.

    Items are aggregated per seller before the join; seller ids are unique,
    so each seller maps to exactly one (state, city) group.
    """
    price = money("price")
    per_seller = t.order_items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("items_sold"),
        F.sum(price).alias("_sum"),
        F.count(price).alias("_n"),
    )
    joined = t.sellers.select("seller_id", "seller_state", "seller_city").join(
        per_seller, "seller_id", "inner"
    )
    per_group = joined.groupBy("seller_id", "seller_state", "seller_city").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("items_sold").alias("items_sold"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
    )
    result = per_group.select(
        "seller_id", "seller_state", "seller_city", "total_orders", "items_sold",
        round_money(F.col("_sum")).alias("total_revenue"),
        mean_rounded(F.col("_sum"), F.col("_n"), 2).alias("avg_item_price"),
    )
    return top_k(
        result, k, F.desc_nulls_last("total_revenue"), F.asc_nulls_first("seller_id"),
        F.asc_nulls_first("seller_state"), F.asc_nulls_first("seller_city"),
    )


# --------------------------------------------------------------------------
# Retention
# --------------------------------------------------------------------------

def _bucket(n: Column) -> Column:
    return (
        F.when(n == 1, "1 order (New)")
        .when(n == 2, "2 orders (Returning)")
        .when(n >= 3, "3+ orders (Loyal)")
    )


def _retention(orders_per_key: DataFrame) -> DataFrame:
    buckets = orders_per_key.groupBy(_bucket(F.col("_n")).alias("order_count_bucket")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    return buckets.withColumn("percentage", share_of_total("customer_count")).orderBy(
        F.desc("customer_count"), F.asc_nulls_first("order_count_bucket")
    )


def customer_retention(t: Marketplace) -> DataFrame:
    """Customer ids by number of orders, on the per-order customer id (mostly 'New')."""
    per_key = t.orders.groupBy("customer_id").agg(F.count("order_id").alias("_n"))
    return _retention(per_key)


def customer_retention_by_person(t: Marketplace) -> DataFrame:
    """People (customer_unique_id) by number of orders, via the customer table."""
    joined = t.orders.select("order_id", "customer_id").join(
        t.customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"
    )
    per_person = joined.groupBy("customer_unique_id").agg(F.count("order_id").alias("_n"))
    return _retention(per_person)


# --------------------------------------------------------------------------
# Dashboards: (metric, value-as-text) rows, one aggregate per table
# --------------------------------------------------------------------------

def _kpi_rows(frame: DataFrame, pairs: list[tuple[str, Column]]) -> DataFrame:
    """One scan and one aggregate for all metrics of a table."""
    metrics = [
        F.struct(F.lit(label).alias("metric"), c.cast("string").alias("value")) for label, c in pairs
    ]
    return frame.agg(F.array(*metrics).alias("metrics")).select(F.inline("metrics"))


def _dashboard(t: Marketplace, short: bool, products: bool, delivered_label: str | None):
    avg = "Avg" if short else "Average"
    value = money("payment_value")
    orders_kpis = [("Total Orders", F.count(F.lit(1)))]
    if delivered_label:
        delivered = F.count_if(F.col("order_status") == "delivered")
        orders_kpis.append((delivered_label, percent_of(delivered, F.count(F.lit(1)))))
    frames = [
        _kpi_rows(t.orders, orders_kpis),
        _kpi_rows(t.order_payments, [
            ("Total Revenue (BRL)", F.round(F.sum(value), 2)),
            (f"{avg} Order Value (BRL)", mean_rounded(F.sum(value), F.count(value), 2)),
        ]),
        _kpi_rows(t.customers, [("Unique Customers", F.count_distinct("customer_id"))]),
        _kpi_rows(t.sellers, [("Unique Sellers", F.count(F.lit(1)))]),
        _kpi_rows(t.order_reviews, [(
            f"{avg} Review Score",
            mean_rounded(F.sum("review_score"), F.count("review_score"), 2),
        )]),
    ]
    if products:
        frames.append(_kpi_rows(t.products, [("Total Products", F.count(F.lit(1)))]))
    return _stack(frames)


def executive_dashboard(t: Marketplace) -> DataFrame:
    """Six headline KPIs: orders, revenue, mean payment, customers, sellers, review score."""
    return _dashboard(t, short=False, products=False, delivered_label=None)


def quick_stats(t: Marketplace) -> DataFrame:
    """Seven quick KPIs, adding the share of delivered orders."""
    return _dashboard(t, short=True, products=False, delivered_label="Delivered Orders %")


def executive_dashboard_full(t: Marketplace) -> DataFrame:
    """Eight KPIs, adding total products and the delivery success rate."""
    return _dashboard(t, short=False, products=True, delivered_label="Delivery Success Rate %")


# --------------------------------------------------------------------------
# Delivery and review follow-up
# --------------------------------------------------------------------------

def _seconds_between(start: str, end: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def seller_delivery_performance(t: Marketplace) -> DataFrame:
    """Late deliveries per seller state, for carrier and seller follow-up.

    Over delivered orders having both a delivery and an estimated date, each
    order counts once for every seller state that sold an item in it.
    ``late_percentage`` is late orders x 100 / orders (2 dp) and
    ``avg_days_late`` the mean delay of late orders in days (2 dp; NULL
    without late orders). Items are reduced to distinct (order, state) pairs
    before meeting the orders.
    """
    delivered, estimate = "order_delivered_customer_date", "order_estimated_delivery_date"
    orders = t.orders.where(
        (F.col("order_status") == "delivered") & F.col(delivered).isNotNull()
        & F.col(estimate).isNotNull()
    ).select("order_id", delivered, estimate)
    order_states = (
        t.order_items.select("order_id", "seller_id")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "inner")
        .select("order_id", "seller_state")
        .distinct()
    )
    late = F.col(delivered) > F.col(estimate)
    per_state = order_states.join(orders, "order_id", "inner").groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, _seconds_between(estimate, delivered))).alias("_late_seconds"),
    )
    return per_state.select(
        "seller_state", "delivered_orders", "late_orders",
        percent_of(F.col("late_orders"), F.col("delivered_orders")).alias("late_percentage"),
        ratio_rounded(F.col("_late_seconds"), F.col("late_orders") * 86400, 2).alias("avg_days_late"),
    ).orderBy(F.desc("late_percentage"), F.asc_nulls_first("seller_state"))


def review_response_times(t: Marketplace) -> DataFrame:
    """Per review score: answered reviews and the mean and longest hours to answer (2 dp)."""
    answered = t.order_reviews.where(
        F.col("review_answer_timestamp").isNotNull() & F.col("review_creation_date").isNotNull()
    )
    seconds = _seconds_between("review_creation_date", "review_answer_timestamp")
    per_score = answered.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("answered_reviews"),
        F.sum(seconds).alias("_sum"),
        F.max(seconds).alias("_max"),
    )
    return per_score.select(
        "review_score", "answered_reviews",
        ratio_rounded(F.col("_sum"), F.col("answered_reviews") * 3600, 2).alias("avg_hours_to_answer"),
        ratio_rounded(F.col("_max"), F.lit(3600), 2).alias("max_hours_to_answer"),
    ).orderBy(F.desc_nulls_last("review_score"))


def monthly_marketplace_kpis(t: Marketplace) -> DataFrame:
    """Per purchase month: orders, delivered orders, orders with a payment and paid value.

    Payments are first reduced to one exact sum per order, then joined to the
    orders (each order once); ``paid_value`` is rounded half away from zero to
    2 decimals. Orders without a purchase time form the NULL month.
    """
    paid = t.order_payments.groupBy("order_id").agg(F.sum(money("payment_value")).alias("_paid"))
    orders = t.orders.select(
        "order_id", "order_status", month_start("order_purchase_timestamp").alias("purchase_month")
    )
    per_month = orders.join(paid, "order_id", "left").groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count("_paid").alias("paying_orders"),
        round_money(F.sum("_paid")).alias("paid_value"),
    )
    return per_month.orderBy(F.asc_nulls_last("purchase_month"))


# --------------------------------------------------------------------------
# Geolocation
# --------------------------------------------------------------------------

def geolocation_zip_centroids(t: Marketplace, accuracy: int = 10000) -> DataFrame:
    """One point per zip prefix, for joining customers and sellers to a place.

    Exact copies of a sample count once. ``latitude`` and ``longitude`` are
    medians of the prefix's distinct points, so the few points far outside
    the country do not drag the centre; they are approximate percentiles
    (bounded memory per prefix, exact up to ``accuracy`` distinct points).
    ``state`` is the state most samples name, ties to the smaller code;
    ``samples`` counts rows and ``distinct_points`` distinct coordinates.
    """
    geo = t.geolocation
    prefix = "geolocation_zip_code_prefix"
    points = geo.select(prefix, "geolocation_lat", "geolocation_lng").distinct()
    centres = points.groupBy(prefix).agg(
        F.count(F.lit(1)).alias("distinct_points"),
        F.percentile_approx("geolocation_lat", 0.5, accuracy).alias("latitude"),
        F.percentile_approx("geolocation_lng", 0.5, accuracy).alias("longitude"),
    )
    per_state = geo.groupBy(prefix, "geolocation_state").agg(F.count(F.lit(1)).alias("n"))
    best = F.row_number().over(
        Window.partitionBy(prefix).orderBy(F.desc("n"), F.asc_nulls_last("geolocation_state")))
    states = per_state.withColumn("_r", best).where(F.col("_r") == 1).select(
        prefix, F.col("geolocation_state").alias("state"))
    samples = per_state.groupBy(prefix).agg(F.sum("n").alias("samples"))
    return (
        samples.join(states, prefix).join(centres, prefix)
        .select(F.col(prefix).alias("zip_prefix"), "state", "samples", "distinct_points",
                "latitude", "longitude")
    )


EARTH_RADIUS_KM = 6371.0  # mean Earth radius used for great-circle distances


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def seller_state_delivery_distance(t: Marketplace) -> DataFrame:
    """Per seller state: shipments, mean seller-to-customer distance and late share.

    A shipment is a distinct (order, seller) pair of a delivered order with
    both a delivery and an estimated date, whose seller and customer zip
    prefixes both have a point in ``geolocation_zip_centroids``. The
    distance is the great-circle distance between the two points, averaged
    per state (km, 1 dp); ``late_percentage`` is late shipments x 100 /
    shipments (2 dp). The centroid table has one row per zip prefix, so the
    joins never multiply shipments.
    """
    delivered, estimate = "order_delivered_customer_date", "order_estimated_delivery_date"
    points = geolocation_zip_centroids(t).select("zip_prefix", "latitude", "longitude")
    seller_pt = points.select(F.col("zip_prefix").alias("seller_zip_code_prefix"),
                              F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    customer_pt = points.select(F.col("zip_prefix").alias("customer_zip_code_prefix"),
                                F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng"))
    orders = t.orders.where(
        (F.col("order_status") == "delivered") & F.col(delivered).isNotNull()
        & F.col(estimate).isNotNull()
    ).select("order_id", "customer_id", (F.col(delivered) > F.col(estimate)).alias("late"))
    # Points are attached to sellers and customers first, so the far more numerous
    # shipments are never shuffled by zip prefix, where a large city is one key.
    sellers = t.sellers.select("seller_id", "seller_state", "seller_zip_code_prefix").join(
        seller_pt, "seller_zip_code_prefix")
    customers = t.customers.select("customer_id", "customer_zip_code_prefix").join(
        customer_pt, "customer_zip_code_prefix")
    shipments = (
        t.order_items.select("order_id", "seller_id").distinct()
        .join(sellers, "seller_id")
        .join(orders.join(customers, "customer_id"), "order_id")
    )
    distance = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    per_state = shipments.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(distance).alias("_km"),
        F.count_if(F.col("late")).alias("_late"),
    )
    return per_state.select(
        "seller_state", "shipments",
        F.round("_km", 1).alias("avg_distance_km"),
        percent_of(F.col("_late"), F.col("shipments")).alias("late_percentage"),
    ).orderBy(F.desc("avg_distance_km"), F.asc_nulls_first("seller_state"))


# --------------------------------------------------------------------------
# Baskets and freight
# --------------------------------------------------------------------------

def _as_cents(total: Column) -> Column:
    """An exact two-decimal sum as integer cents."""
    return (total * 100).cast("decimal(38,0)")


def _per_order_items(t: Marketplace) -> DataFrame:
    return t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum(money("price")).alias("price"),
        F.sum(money("freight_value")).alias("freight"),
    )


def freight_share_by_customer_state(t: Marketplace) -> DataFrame:
    """Per customer state, over items of delivered orders: item count, price and
    freight totals (2 dp) and freight as a percentage of price plus freight (2 dp).

    Items are reduced to one row per order before meeting orders and customers.
    """
    delivered = t.orders.where(F.col("order_status") == "delivered").select("order_id", "customer_id")
    joined = (
        _per_order_items(t).join(delivered, "order_id")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
    )
    per_state = joined.groupBy("customer_state").agg(
        F.sum("items").alias("items"), F.sum("price").alias("_price"), F.sum("freight").alias("_freight"),
    )
    return per_state.select(
        "customer_state", "items",
        round_money(F.col("_price")).alias("total_price"),
        round_money(F.col("_freight")).alias("total_freight"),
        ratio_rounded(_as_cents(F.col("_freight")) * 100,
                      _as_cents(F.col("_price") + F.col("_freight")), 2)
        .alias("freight_share_percentage"),
    ).orderBy(F.desc_nulls_last("freight_share_percentage"), F.asc_nulls_first("customer_state"))


def basket_size_distribution(t: Marketplace) -> DataFrame:
    """Orders (with items) by number of items: count, share of such orders,
    mean order value (item prices, 2 dp) and orders sold by several sellers."""
    baskets = _per_order_items(t).groupBy(F.col("items").alias("items_per_order")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").alias("_value"),
        F.count_if(F.col("sellers") > 1).alias("multi_seller_orders"),
    )
    return baskets.select(
        "items_per_order", "orders",
        share_of_total("orders").alias("percentage"),
        mean_rounded(F.col("_value"), F.col("orders"), 2).alias("avg_order_value"),
        "multi_seller_orders",
    ).orderBy("items_per_order")


def repeat_purchase_interval(t: Marketplace) -> DataFrame:
    """Per customer state: people with two or more orders, their orders, and the
    mean days between a person's consecutive purchases (2 dp).

    A person's consecutive gaps add up to their last purchase minus their
    first, so the mean over all gaps of a state is the sum of those spans
    over the sum of (orders - 1): plain partial aggregates, no window, so a
    person with very many orders never gathers in one task. A person counts
    in the state of their latest order, ties to the greater state code.
    """
    purchases = t.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        t.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    per_person = purchases.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first"),
        F.max("order_purchase_timestamp").alias("last"),
        F.max(F.struct("order_purchase_timestamp", "customer_state")).alias("_latest"),
    ).where(F.col("orders") >= 2)
    per_state = per_person.groupBy(F.col("_latest.customer_state").alias("customer_state")).agg(
        F.count(F.lit(1)).alias("repeat_customers"),
        F.sum("orders").alias("repeat_orders"),
        F.sum(_seconds_between("first", "last")).alias("_span"),
        F.sum(F.col("orders") - 1).alias("_gaps"),
    )
    return per_state.select(
        "customer_state", "repeat_customers", "repeat_orders",
        ratio_rounded(F.col("_span"), F.col("_gaps") * 86400, 2).alias("avg_days_between_orders"),
    ).orderBy(F.desc("repeat_customers"), F.asc_nulls_first("customer_state"))


# --------------------------------------------------------------------------
# Wide order lines for downstream reporting
# --------------------------------------------------------------------------

WIDE_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
    "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "customer_unique_id", "customer_state",
    "product_category_name", "category", "seller_state",
)


def order_lines_wide(t: Marketplace) -> DataFrame:
    """One row per order item with its order, customer, category and seller attributes.

    Every lookup is a left join on a unique key, so each item is kept exactly
    once and gets NULL where nothing matches; the category is 'Unknown' when
    missing or untranslated. Dimensions are joined to each other first
    (orders with customers, products with category names), so the item table
    meets one lookup per key it carries.
    """
    order_attrs = t.orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ).join(t.customers.select("customer_id", "customer_unique_id", "customer_state"),
           "customer_id", "left").drop("customer_id")
    product_attrs = t.products.select("product_id", "product_category_name").join(
        t.category_translation, "product_category_name", "left")
    wide = (
        t.order_items.select(
            "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
        )
        .join(order_attrs, "order_id", "left")
        .join(product_attrs, "product_id", "left")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .withColumn(
            "category", F.coalesce(F.col("product_category_name_english"), F.lit("Unknown"))
        )
    )
    return wide.select(*WIDE_COLUMNS)


# --------------------------------------------------------------------------
# Entry points over a folder of tables
# --------------------------------------------------------------------------

def _job(query):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return query(Marketplace(spark, root))

    run.__name__ = f"{query.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = query.__doc__
    return run


dataset_overview_job = _job(dataset_overview)
entity_counts_job = _job(entity_counts)
order_status_distribution_job = _job(order_status_distribution)
top_customer_states_job = _job(top_customer_states)
customer_state_share_job = _job(customer_state_share)
payment_type_totals_job = _job(payment_type_totals)
payment_type_averages_job = _job(payment_type_averages)
payment_performance_job = _job(payment_performance)
category_popularity_job = _job(category_popularity)
category_revenue_job = _job(category_revenue)
category_revenue_brief_job = _job(category_revenue_brief)
review_distribution_job = _job(review_distribution)
review_sentiment_job = _job(review_sentiment)
delivery_performance_job = _job(delivery_performance)
delivery_performance_all_job = _job(delivery_performance_all)
state_revenue_job = _job(state_revenue)
seller_state_volume_job = _job(seller_state_volume)
seller_state_revenue_job = _job(seller_state_revenue)
seller_ranking_job = _job(seller_ranking)
customer_retention_job = _job(customer_retention)
customer_retention_by_person_job = _job(customer_retention_by_person)
executive_dashboard_job = _job(executive_dashboard)
quick_stats_job = _job(quick_stats)
executive_dashboard_full_job = _job(executive_dashboard_full)
seller_delivery_performance_job = _job(seller_delivery_performance)
review_response_times_job = _job(review_response_times)
monthly_marketplace_kpis_job = _job(monthly_marketplace_kpis)
geolocation_zip_centroids_job = _job(geolocation_zip_centroids)
seller_state_delivery_distance_job = _job(seller_state_delivery_distance)
freight_share_by_customer_state_job = _job(freight_share_by_customer_state)
basket_size_distribution_job = _job(basket_size_distribution)
repeat_purchase_interval_job = _job(repeat_purchase_interval)


def order_lines_wide_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the wide order-line table, write it as Parquet and return it read back."""
    from ledgerlake.workspace import fresh_dir

    target = out or fresh_dir(spark, "order_lines_wide")
    order_lines_wide(Marketplace(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --------------------------------------------------------------------------
# Expected results stated as SQL (DuckDB dialect)
# --------------------------------------------------------------------------

def _cents(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(18,2)) * 100 AS HUGEINT)"


def _rounded_ratio_sql(numer: str, denom: str, digits: int) -> str:
    """Half-up rounding of a non-negative integral ratio, scaled to ``digits``."""
    return f"CAST((2 * ({numer}) + ({denom})) // (2 * ({denom})) AS DOUBLE) / {10 ** digits}"


def _pct_sql(part: str, whole: str) -> str:
    return _rounded_ratio_sql(f"CAST({part} AS HUGEINT) * 10000", whole, 2)


def _money_sum_sql(expr: str) -> str:
    return f"CAST(ROUND(SUM(CAST({expr} AS DECIMAL(18,2))), 2) AS DOUBLE)"


def _money_mean_sql(expr: str) -> str:
    return _rounded_ratio_sql(f"SUM({_cents(expr)})", f"COUNT({expr})", 2)


DATASET_OVERVIEW_SQL = """
SELECT 'Orders' AS metric, COUNT(*) AS value FROM mk_orders
UNION ALL SELECT 'Customers', COUNT(*) FROM mk_customers
UNION ALL SELECT 'Products', COUNT(*) FROM mk_products
UNION ALL SELECT 'Sellers', COUNT(*) FROM mk_sellers
"""

ENTITY_COUNTS_SQL = """
SELECT 'Orders' AS entity, COUNT(*) AS count FROM mk_orders
UNION ALL SELECT 'Customers', COUNT(*) FROM mk_customers
UNION ALL SELECT 'Products', COUNT(*) FROM mk_products
UNION ALL SELECT 'Sellers', COUNT(*) FROM mk_sellers
UNION ALL SELECT 'Order Items', COUNT(*) FROM mk_order_items
UNION ALL SELECT 'Reviews', COUNT(*) FROM mk_order_reviews
"""

ORDER_STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, COUNT(*) AS order_count,
       {_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM mk_orders)')} AS percentage
FROM mk_orders GROUP BY order_status ORDER BY order_count DESC, order_status NULLS FIRST
"""

TOP_CUSTOMER_STATES_SQL = """
SELECT customer_state, COUNT(*) AS customer_count FROM mk_customers
GROUP BY customer_state ORDER BY customer_count DESC, customer_state NULLS FIRST LIMIT 10
"""

CUSTOMER_STATE_SHARE_SQL = f"""
SELECT customer_state, COUNT(*) AS customer_count,
       {_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM mk_customers)')} AS percentage
FROM mk_customers GROUP BY customer_state
ORDER BY customer_count DESC, customer_state NULLS FIRST LIMIT 10
"""

PAYMENT_TYPE_TOTALS_SQL = f"""
SELECT payment_type, COUNT(*) AS transactions, {_money_sum_sql('payment_value')} AS total_revenue
FROM mk_order_payments GROUP BY payment_type
ORDER BY total_revenue DESC NULLS LAST, payment_type NULLS FIRST
"""

PAYMENT_TYPE_AVERAGES_SQL = f"""
SELECT payment_type, COUNT(DISTINCT order_id) AS orders,
       {_money_mean_sql('payment_value')} AS avg_value,
       {_rounded_ratio_sql('SUM(payment_installments) * 10', 'COUNT(payment_installments)', 1)}
         AS avg_installments
FROM mk_order_payments GROUP BY payment_type
ORDER BY avg_value DESC NULLS LAST, payment_type NULLS FIRST
"""

PAYMENT_PERFORMANCE_SQL = f"""
SELECT payment_type, COUNT(DISTINCT order_id) AS total_orders,
       {_money_sum_sql('payment_value')} AS total_revenue,
       {_money_mean_sql('payment_value')} AS avg_order_value,
       {_rounded_ratio_sql('SUM(payment_installments) * 10', 'COUNT(payment_installments)', 1)}
         AS avg_installments
FROM mk_order_payments GROUP BY payment_type
ORDER BY total_revenue DESC NULLS LAST, payment_type NULLS FIRST
"""

CATEGORY_POPULARITY_SQL = """
SELECT product_category_name, COUNT(*) AS product_count FROM mk_products
WHERE product_category_name IS NOT NULL GROUP BY product_category_name
ORDER BY product_count DESC, product_category_name LIMIT 10
"""

_ITEMS_BY_CATEGORY_SQL = """
SELECT t.product_category_name_english AS category, i.order_id, i.price
FROM mk_order_items i JOIN mk_products p ON i.product_id = p.product_id
LEFT JOIN mk_category_translation t ON p.product_category_name = t.product_category_name
"""

CATEGORY_REVENUE_SQL = f"""
SELECT COALESCE(category, 'Unknown') AS category, COUNT(DISTINCT order_id) AS total_orders,
       {_money_sum_sql('price')} AS total_revenue, {_money_mean_sql('price')} AS avg_price
FROM ({_ITEMS_BY_CATEGORY_SQL}) x GROUP BY x.category
ORDER BY total_revenue DESC NULLS LAST, 1 NULLS FIRST LIMIT 10
"""

CATEGORY_REVENUE_BRIEF_SQL = f"""
SELECT category, {_money_sum_sql('price')} AS revenue, COUNT(DISTINCT order_id) AS orders
FROM ({_ITEMS_BY_CATEGORY_SQL}) x GROUP BY category
ORDER BY revenue DESC NULLS LAST, category NULLS FIRST LIMIT 10
"""

REVIEW_DISTRIBUTION_SQL = f"""
SELECT review_score, COUNT(*) AS review_count,
       {_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM mk_order_reviews)')} AS percentage
FROM mk_order_reviews GROUP BY review_score ORDER BY review_score DESC NULLS LAST
"""

REVIEW_SENTIMENT_SQL = f"""
SELECT review_score, COUNT(*) AS review_count,
       {_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM mk_order_reviews)')} AS percentage,
       CASE WHEN review_score >= 4 THEN 'Positive' WHEN review_score = 3 THEN 'Neutral'
            ELSE 'Negative' END AS sentiment
FROM mk_order_reviews GROUP BY review_score ORDER BY review_score DESC NULLS LAST
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH d AS (
  SELECT CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date
              THEN 'On Time' ELSE 'Late' END AS delivery_status
  FROM mk_orders WHERE order_status = 'delivered'
    AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT delivery_status, COUNT(*) AS order_count,
       {_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM d)')} AS percentage
FROM d GROUP BY delivery_status
"""

DELIVERY_PERFORMANCE_ALL_SQL = f"""
WITH d AS (
  SELECT CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date
              THEN 'On Time' ELSE 'Late' END AS status
  FROM mk_orders WHERE order_status = 'delivered')
SELECT status, COUNT(*) AS orders, {_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM d)')} AS pct
FROM d GROUP BY status
"""

_BUCKET_SQL = """CASE WHEN n = 1 THEN '1 order (New)' WHEN n = 2 THEN '2 orders (Returning)'
                 WHEN n >= 3 THEN '3+ orders (Loyal)' END"""

CUSTOMER_RETENTION_SQL = f"""
WITH per AS (SELECT customer_id, COUNT(order_id) AS n FROM mk_orders GROUP BY customer_id)
SELECT {_BUCKET_SQL} AS order_count_bucket, COUNT(*) AS customer_count,
       {_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM per)')} AS percentage
FROM per GROUP BY 1 ORDER BY customer_count DESC, 1 NULLS FIRST
"""

CUSTOMER_RETENTION_BY_PERSON_SQL = f"""
WITH per AS (
  SELECT c.customer_unique_id, COUNT(o.order_id) AS n
  FROM mk_orders o JOIN mk_customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_unique_id)
SELECT {_BUCKET_SQL} AS order_count_bucket, COUNT(*) AS customer_count,
       {_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM per)')} AS percentage
FROM per GROUP BY 1 ORDER BY customer_count DESC, 1 NULLS FIRST
"""


def _dashboard_sql(short: bool, products: bool, delivered_label: str | None) -> str:
    avg = "Avg" if short else "Average"
    parts = [
        "SELECT 'Total Orders' AS metric, CAST(COUNT(*) AS DOUBLE) AS value FROM mk_orders",
        "SELECT 'Total Revenue (BRL)', "
        "CAST(ROUND(SUM(CAST(payment_value AS DECIMAL(18,2))), 2) AS DOUBLE) FROM mk_order_payments",
        f"SELECT '{avg} Order Value (BRL)', {_money_mean_sql('payment_value')} FROM mk_order_payments",
        "SELECT 'Unique Customers', CAST(COUNT(DISTINCT customer_id) AS DOUBLE) FROM mk_customers",
        "SELECT 'Unique Sellers', CAST(COUNT(*) AS DOUBLE) FROM mk_sellers",
        f"SELECT '{avg} Review Score', "
        f"{_rounded_ratio_sql('SUM(review_score) * 100', 'COUNT(review_score)', 2)} "
        "FROM mk_order_reviews",
    ]
    if products:
        parts.append("SELECT 'Total Products', CAST(COUNT(*) AS DOUBLE) FROM mk_products")
    if delivered_label:
        pct = _pct_sql("COUNT(*) FILTER (WHERE order_status = 'delivered')", "COUNT(*)")
        parts.append(f"SELECT '{delivered_label}', {pct} FROM mk_orders")
    return "\nUNION ALL ".join(parts)


# Dashboard values are text; these return them as numbers (compare after parsing).
EXECUTIVE_DASHBOARD_SQL = _dashboard_sql(False, False, None)
QUICK_STATS_SQL = _dashboard_sql(True, False, "Delivered Orders %")
EXECUTIVE_DASHBOARD_FULL_SQL = _dashboard_sql(False, True, "Delivery Success Rate %")

ORDER_LINES_WIDE_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, c.customer_unique_id, c.customer_state,
       p.product_category_name, COALESCE(t.product_category_name_english, 'Unknown') AS category,
       s.seller_state
FROM mk_order_items i
LEFT JOIN mk_orders o ON i.order_id = o.order_id
LEFT JOIN mk_customers c ON o.customer_id = c.customer_id
LEFT JOIN mk_products p ON i.product_id = p.product_id
LEFT JOIN mk_category_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN mk_sellers s ON i.seller_id = s.seller_id
"""


def _signed_ratio_sql(numer: str, denom: str, digits: int) -> str:
    """Half-away-from-zero rounding of an integral ratio with a positive denominator."""
    return (f"SIGN({numer}) * CAST((2 * ABS({numer}) * {10 ** digits} + ({denom})) // (2 * ({denom}))"
            f" AS DOUBLE) / {10 ** digits}")


SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH os AS (
  SELECT DISTINCT i.order_id, s.seller_state
  FROM mk_order_items i JOIN mk_sellers s ON i.seller_id = s.seller_id),
d AS (
  SELECT os.seller_state,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
         date_diff('second', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS secs
  FROM os JOIN mk_orders o ON os.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL),
g AS (
  SELECT seller_state, COUNT(*) AS delivered_orders, COUNT(*) FILTER (WHERE late) AS late_orders,
         SUM(secs) FILTER (WHERE late) AS late_secs
  FROM d GROUP BY seller_state)
SELECT seller_state, delivered_orders, late_orders,
       {_pct_sql('late_orders', 'delivered_orders')} AS late_percentage,
       CASE WHEN late_orders > 0 THEN {_signed_ratio_sql('late_secs', 'late_orders * 86400', 2)} END
         AS avg_days_late
FROM g ORDER BY late_percentage DESC, seller_state NULLS FIRST
"""

REVIEW_RESPONSE_TIMES_SQL = f"""
WITH r AS (
  SELECT review_score, date_diff('second', review_creation_date, review_answer_timestamp) AS secs
  FROM mk_order_reviews
  WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL),
g AS (SELECT review_score, COUNT(*) AS n, SUM(secs) AS s, MAX(secs) AS m FROM r GROUP BY review_score)
SELECT review_score, n AS answered_reviews,
       {_signed_ratio_sql('s', 'n * 3600', 2)} AS avg_hours_to_answer,
       {_signed_ratio_sql('m', '3600', 2)} AS max_hours_to_answer
FROM g ORDER BY review_score DESC NULLS LAST
"""

MONTHLY_MARKETPLACE_KPIS_SQL = """
WITH paid AS (
  SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS p
  FROM mk_order_payments GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS purchase_month,
       COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE o.order_status = 'delivered') AS delivered_orders,
       COUNT(paid.p) AS paying_orders,
       CAST(ROUND(SUM(paid.p), 2) AS DOUBLE) AS paid_value
FROM mk_orders o LEFT JOIN paid ON o.order_id = paid.order_id
GROUP BY 1 ORDER BY 1 NULLS LAST
"""

FREIGHT_SHARE_BY_CUSTOMER_STATE_SQL = """
WITH per_order AS (
  SELECT order_id, COUNT(*) AS items, SUM(CAST(price AS DECIMAL(18,2))) AS price,
         SUM(CAST(freight_value AS DECIMAL(18,2))) AS freight
  FROM mk_order_items GROUP BY order_id),
s AS (
  SELECT c.customer_state, SUM(p.items) AS items, SUM(p.price) AS price, SUM(p.freight) AS freight
  FROM per_order p JOIN mk_orders o ON p.order_id = o.order_id
  JOIN mk_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' GROUP BY c.customer_state)
SELECT customer_state, items, CAST(price AS DOUBLE) AS total_price,
       CAST(freight AS DOUBLE) AS total_freight,
       CASE WHEN price + freight <> 0 THEN
         CAST((2 * CAST(freight * 100 AS HUGEINT) * 10000 + CAST((price + freight) * 100 AS HUGEINT))
              // (2 * CAST((price + freight) * 100 AS HUGEINT)) AS DOUBLE) / 100 END
         AS freight_share_percentage
FROM s ORDER BY freight_share_percentage DESC NULLS LAST, customer_state NULLS FIRST
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH per_order AS (
  SELECT order_id, COUNT(*) AS items, COUNT(DISTINCT seller_id) AS sellers,
         SUM(CAST(price AS DECIMAL(18,2))) AS value
  FROM mk_order_items GROUP BY order_id)
SELECT items AS items_per_order, COUNT(*) AS orders,
       {_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM per_order)')} AS percentage,
       {_rounded_ratio_sql('CAST(SUM(value) * 100 AS HUGEINT)', 'COUNT(*)', 2)} AS avg_order_value,
       COUNT(*) FILTER (WHERE sellers > 1) AS multi_seller_orders
FROM per_order GROUP BY items ORDER BY items
"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH p AS (
  SELECT c.customer_unique_id AS person, COUNT(o.order_id) AS orders,
         date_diff('second', MIN(o.order_purchase_timestamp), MAX(o.order_purchase_timestamp)) AS span,
         arg_max(c.customer_state, (o.order_purchase_timestamp, c.customer_state)) AS state
  FROM mk_orders o JOIN mk_customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_unique_id HAVING COUNT(o.order_id) >= 2),
s AS (
  SELECT state AS customer_state, COUNT(*) AS repeat_customers, SUM(orders) AS repeat_orders,
         SUM(span) AS span, SUM(orders - 1) AS gaps
  FROM p GROUP BY state)
SELECT customer_state, repeat_customers, CAST(repeat_orders AS BIGINT) AS repeat_orders,
       {_signed_ratio_sql('span', 'gaps * 86400', 2)} AS avg_days_between_orders
FROM s ORDER BY repeat_customers DESC, customer_state NULLS FIRST
"""

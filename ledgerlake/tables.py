"""Declared schemas of the raw tables and helpers to read them from a folder.

A folder of tables holds one Parquet file or directory per table, named
``<table>.parquet``. The schemas below are the declared ones: postcodes stay
text, timestamps carry no zone, and money in the staging table is an exact
decimal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampNTZType()

MARKETPLACE_SCHEMAS: dict[str, StructType] = {
    "mk_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", T), ("order_approved_at", T),
        ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T),
    ),
    "mk_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "mk_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", T), ("price", D), ("freight_value", D),
    ),
    "mk_order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "mk_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", T), ("review_answer_timestamp", T),
    ),
    "mk_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L),
        ("product_weight_g", L), ("product_length_cm", L), ("product_height_cm", L),
        ("product_width_cm", L),
    ),
    "mk_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S),
    ),
    "mk_category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "mk_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S),
    ),
}

MARKETPLACE_TABLES: tuple[str, ...] = tuple(MARKETPLACE_SCHEMAS)

# Staging table of invoice lines, in load order: fields bind by this position.
STAGING_SCHEMA = _schema(
    ("invoice", S), ("stock_code", S), ("description", S), ("quantity", IntegerType()),
    ("invoice_date", T), ("price", DecimalType(10, 2)), ("customer_id", DecimalType(10, 1)),
    ("country", S),
)
STAGING_COLUMNS: tuple[str, ...] = tuple(STAGING_SCHEMA.fieldNames())
SALES_TABLE = "retail_sales_raw"

# Declared text limits of the staging table (characters).
TEXT_LIMITS = {"invoice": 20, "stock_code": 20, "country": 100}

ALL_SCHEMAS: dict[str, StructType] = {**MARKETPLACE_SCHEMAS, SALES_TABLE: STAGING_SCHEMA}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from a folder of tables.

    Known tables are read with their declared schema: the types the queries
    rely on are fixed, and no file footer is consulted to plan the read.
    """
    reader = spark.read
    if name in ALL_SCHEMAS:
        reader = reader.schema(ALL_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The raw staging sales lines, uncleaned."""
    return read_table(spark, root, SALES_TABLE)


class Marketplace:
    """Lazy accessors for the marketplace tables, ``t.orders`` for ``mk_orders``.

    Tables come from a folder of tables, or from DataFrames given by name.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark, self.root, self.frames = spark, root, dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Marketplace":
        """Tables given as DataFrames, keyed by short name (``orders=...``)."""
        return cls(spark, None, {f"mk_{k}": v for k, v in frames.items()})

    def __getattr__(self, short: str) -> DataFrame:
        name = f"mk_{short}"
        if name not in MARKETPLACE_SCHEMAS:
            raise AttributeError(short)
        if name in self.frames:
            return self.frames[name]
        if self.root is None:
            return self.spark.createDataFrame([], MARKETPLACE_SCHEMAS[name])
        return read_table(self.spark, self.root, name)

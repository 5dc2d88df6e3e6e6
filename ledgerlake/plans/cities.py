"""One common spelling for every city of the marketplace tables."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from ledgerlake.tables import Marketplace
from ledgerlake.workspace import fresh_dir


def plain_name(text: str) -> str:
    """A name without case, accents and extra white space."""
    letters = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def city_spellings(t: Marketplace) -> DataFrame:
    """Every spelling of a city in its state, its rows, and the commonest spelling of that city.

    Ties go to the smallest spelling by code point. Rows are counted per spelling first, so
    names are compared once each. Rows without a city are left out.
    """
    columns = (
        (t.customers, "customer_state", "customer_city"),
        (t.sellers, "seller_state", "seller_city"),
        (t.geolocation, "geolocation_state", "geolocation_city"),
    )
    named = [rows.select(F.col(s).alias("state"), F.col(c).alias("spelling")) for rows, s, c in columns]
    counted = (
        reduce(DataFrame.union, named)
        .where("spelling IS NOT NULL")
        .groupBy("state", "spelling")
        .agg(F.count("*").alias("row_count"))
    )
    commonest = Window.partitionBy("state", "plain").orderBy(F.desc("row_count"), "spelling")
    return counted.withColumn("plain", _plain("spelling")).select(
        "state", "spelling", "row_count", F.first("spelling").over(commonest).alias("city")
    )


def standardise_city_names_job(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_dir(spark, "cities")
    city_spellings(Marketplace(spark, root)).write.parquet(folder)
    return spark.read.parquet(folder)

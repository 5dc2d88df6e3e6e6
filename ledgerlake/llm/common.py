"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.workspace import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, with their lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; NULL counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_identity(key: Column, text: Column) -> list[Column]:
    """A row's key and text as two sums, ``row`` and ``text_sum``: equal rows share them."""
    return [F.xxhash64(key, text).alias("row"), F.crc32(text).alias("text_sum")]

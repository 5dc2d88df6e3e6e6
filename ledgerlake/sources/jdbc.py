"""Relational database transfer through Spark's JDBC source.

Writes go in batches from every partition in parallel; reads are split
into ranges of a numeric column so each range is its own task. The driver
class and URL come from the caller; nothing here starts a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    partitions: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Write all rows to ``table`` in batches, replacing its contents by default."""
    out = df if partitions is None else df.repartition(partitions)
    writer = (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", True)
        .mode(mode)
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of the numeric ``column``.

    Rows outside [lower, upper] still land in the first or last range, so
    the bounds only shape the split, never filter.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", partitions)
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()

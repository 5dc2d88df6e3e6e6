"""Staging-table writes: create, append, load-if-empty, snapshots, exports, previews.

Staging is a Parquet folder with the declared staging schema. Appends never
deduplicate (appending a batch twice keeps both copies), matching a plain
INSERT. Snapshots are partitions of one folder, labelled ``yyyyMMdd_HHmmss``,
so reading one back prunes to its partition.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.sources.csv import TIMESTAMP_FORMAT, split_malformed, write_csv
from ledgerlake.sources.files import exists, replace_folder
from ledgerlake.tables import STAGING_COLUMNS, STAGING_SCHEMA

SNAPSHOT_COLUMN = "snapshot_ts"

log = logging.getLogger(__name__)


def create_staging_table(spark: SparkSession, path: str, schema: StructType = STAGING_SCHEMA) -> None:
    """An empty staging table with the declared schema."""
    replace_folder(spark, path, spark.createDataFrame([], schema).write.parquet)


def has_rows(df: DataFrame) -> bool:
    """The table is not empty (stops at the first row found)."""
    return not df.isEmpty()


def read_staging(spark: SparkSession, path: str, schema: StructType = STAGING_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def append_table(df: DataFrame, target: str) -> None:
    """Append rows as they are: no deduplication and no key check.

    ``target`` is a folder, or the name of a catalog table (columns bind by
    position, as an INSERT does, and the table's cached listing is refreshed).
    """
    spark = df.sparkSession
    if "/" not in target and spark.catalog.tableExists(target):
        df.write.insertInto(target)
    else:
        df.write.mode("append").parquet(target)


def staging_rows(spark: SparkSession, path: str) -> int | None:
    """Row count of a staging folder, or None when it holds no table."""
    if not exists(spark, path):
        return None
    return read_staging(spark, path).count()


def load_if_empty(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Append ``df`` only when the staging table is missing or has no rows.

    An existing empty table counts as empty and is loaded. Returns whether
    rows were written.
    """
    if exists(spark, path) and not read_staging(spark, path).isEmpty():
        return False
    append_table(df, path)
    return True


def snapshot_label(at: dt.datetime) -> str:
    return at.strftime("%Y%m%d_%H%M%S")


def snapshot_table(df: DataFrame, root: str, at: dt.datetime) -> str:
    """Store ``df`` as the snapshot labelled by ``at`` and replace the current copy.

    Earlier snapshots stay unchanged: only this label's partition is
    (over)written. Returns the label.
    """
    label = snapshot_label(at)
    (
        df.withColumn(SNAPSHOT_COLUMN, F.lit(label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COLUMN)
        .parquet(f"{root.rstrip('/')}/snapshots")
    )
    replace_folder(df.sparkSession, f"{root.rstrip('/')}/current", df.write.parquet)
    return label


def read_snapshot(
    spark: SparkSession, root: str, label: str, schema: StructType = STAGING_SCHEMA
) -> DataFrame:
    """One snapshot by its label; the partition filter prunes the others."""
    full = StructType([*schema.fields, StructField(SNAPSHOT_COLUMN, StringType())])
    snaps = spark.read.schema(full).parquet(f"{root.rstrip('/')}/snapshots")
    return snaps.where(F.col(SNAPSHOT_COLUMN) == label)


def compare_snapshots(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Lines whose number of copies differs, with ``copies_earlier`` and ``copies_later``.

    Lines are the same if all columns are equal, NULL equal to NULL. One grouping counts
    both sides, so equal lines are reduced before they are moved.
    """
    sides = {"copies_earlier": earlier, "copies_later": later}
    marked = [
        rows.withColumns({side: F.lit(int(rows is own)).cast("long") for side, own in sides.items()})
        for rows in sides.values()
    ]
    counts = marked[0].unionByName(marked[1]).groupBy(earlier.columns).agg(*(F.sum(s).alias(s) for s in sides))
    return counts.where("copies_earlier <> copies_later")


def export_result(df: DataFrame, root: str, name: str) -> str:
    """Write a result as headed CSV under ``<root>/<name>/``, replacing an earlier export.

    NULL is written as an empty field and an empty string as ``""``, so the
    two stay apart when read back. A failed export leaves the earlier one.
    """
    path = f"{root.rstrip('/')}/{name}"
    replace_folder(df.sparkSession, path, lambda fresh: write_csv(df, fresh))
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with the result's column names and types.

    An unquoted empty field is NULL and a quoted ``""`` an empty string: the
    reader's NULL token is set to a character that never occurs in text, so
    only the parser's own empty-field marker maps to NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows for a quick look (fewer when the table is smaller)."""
    return df.limit(n)


def load_with_quarantine(
    spark: SparkSession, path: str | list[str], staging_path: str, quarantine_path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Load a sales CSV continuing past malformed records.

    Good rows are appended to staging, bad records (raw text) to the
    quarantine table; returns every record with its status, and the good
    and bad counts. A bad record never fails the load.
    """
    records = split_malformed(spark, path)
    append_table(records.where(F.col("status") == "good").select(*STAGING_COLUMNS), staging_path)
    records.where(F.col("status") == "bad").select("raw_record").write.mode("append").parquet(
        quarantine_path
    )
    counts = {"good": 0, "bad": 0}
    counts.update(dict(records.groupBy("status").count().collect()))
    log.info("%s: %d good and %d bad records", path, counts["good"], counts["bad"])
    return records, counts

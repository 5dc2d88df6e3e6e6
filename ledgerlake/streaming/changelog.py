"""An exactly-once result table for streaming aggregations in update mode.

Each micro-batch's updated rows are written to the partition
``batch_id=<id>`` of a changelog folder, replacing that partition if the
batch is replayed after a restart, so a batch never lands twice. The current
result keeps, per key, the row of the latest batch: an update-mode
aggregation emits the full new value of every key it changed.

Every ``COMPACT_EVERY`` batches the current rows are written as a snapshot
beside the changelog. A read takes the newest snapshot and the batches since, so
it stays as small as the result however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.files import child_folders, exists, replace_folder

BATCH = "batch_id"
COMPACT_EVERY = 50


def changelog_writer(path: str, keys: list[str], compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function appending each batch's updates idempotently."""

    def write(updates: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in updates.schema)
            compact(updates.sparkSession, path, keys, columns, batch_id)
        (
            updates.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def compact(spark: SparkSession, path: str, keys: list[str], columns: str, before: int) -> None:
    """Write the latest row per key of all batches before ``before`` as a snapshot."""
    if not exists(spark, path):
        return
    rows = _latest(_log(spark, path, columns).where(F.col(BATCH) < before), keys)
    replace_folder(spark, f"{path}_snapshots/before={before:012d}", rows.write.parquet)


def _log(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The newest snapshot and the batches that came after it."""
    reader = spark.read.schema(f"{columns}, {BATCH} long")
    log, snapshots = reader.parquet(path), f"{path}_snapshots"
    found = child_folders(spark, snapshots) if exists(spark, snapshots) else []
    if not found:
        return log
    since = int(found[-1].partition("=")[2])
    return log.where(F.col(BATCH) >= since).unionByName(reader.parquet(f"{snapshots}/{found[-1]}"))


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = F.max_by(F.struct(*values, F.col(BATCH).cast("long").alias(BATCH)), F.col(BATCH))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def current_rows(spark: SparkSession, path: str, keys: list[str], columns: str) -> DataFrame:
    """The latest row per key (a grouped max_by, no window).

    ``columns`` declares the rows, so a stream that has not seen any gives an empty result.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], columns)
    return _latest(_log(spark, path, columns), keys).drop(BATCH)

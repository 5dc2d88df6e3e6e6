"""Gapless sequential ids over a distributed table, without a single-task sort.

A global ``row_number()`` with no partition moves every row into one task.
Instead rows are range-partitioned on the ordering columns plus a per-row
tiebreak (so even a block of identical rows is split across partitions),
sorted within partitions, and checkpointed to the shared checkpoint
directory, which pins each partition's contents and order. One small job
counts rows per partition; the id of a row is the count of all earlier
partitions plus its position within its own partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.workspace import checkpoint_root

_TIE = "__row_tiebreak"


def number_rows(
    df: DataFrame,
    order_columns: list[str],
    id_column: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_column`` numbering rows ``start, start+1, ...`` in ascending
    ``order_columns`` order, NULL first; identical rows take consecutive ids."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc_nulls_first(c) for c in order_columns] + [F.col(_TIE)]
    ranged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
    )
    sizes = dict(
        ranged.groupBy(F.spark_partition_id().alias("p")).count().select("p", "count").collect()
    )
    # One count per partition holding rows (at most the partition count, a
    # setting, not the data size); empty partitions in between count 0.
    width = max(sizes) + 1 if sizes else 0
    counts = [sizes.get(p, 0) for p in range(width)]
    offsets = [0, *accumulate(counts)][:width]
    partition = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(partition.cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), partition + 1)
    return ranged.withColumn(id_column, offset + position + F.lit(start).cast("long")).drop(_TIE)

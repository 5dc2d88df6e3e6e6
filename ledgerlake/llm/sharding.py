"""Shard assignment by a hierarchical weighted hash tree.

Shards stand in racks and racks in regions. A key descends the tree: at each
level every child draws a waiting time from a hash of the key and the child's
name, exponential with the child's weight as its rate, and the shortest wait
wins. A child's chance is thus its share of the weight, and a change of weights
moves keys only into or out of the subtrees whose weights changed. A shard
added in a region of its own takes keys from everywhere but sends none
elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table, saved
from ledgerlake.operators.numbering import number_rows


@dataclass(frozen=True)
class Node:
    """A shard (no children, with a weight of its own) or a group of nodes."""

    name: str
    own_weight: float = 1.0
    children: tuple[Node, ...] = ()

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


@dataclass(frozen=True)
class Topology:
    """Regions of racks of shards; shards are numbered from 0 in tree order."""

    regions: tuple[Node, ...]

    @classmethod
    def uniform(cls, shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Topology:
        """Equal shards, filled rack by rack and region by region."""
        leaves = [Node(f"shard-{i}") for i in range(shards)]
        racks = [
            Node(f"rack-{i // per_rack}", children=tuple(leaves[i : i + per_rack]))
            for i in range(0, shards, per_rack)
        ]
        return cls(
            tuple(
                Node(f"region-{i // racks_per_region}", children=tuple(racks[i : i + racks_per_region]))
                for i in range(0, len(racks), racks_per_region)
            )
        )

    def with_shard(self, weight: float = 1.0) -> Topology:
        """One more shard, in a new region, so that keys move only into it."""
        n, at = self.shard_count, len(self.regions)
        rack = Node(f"rack-of-shard-{n}", children=(Node(f"shard-{n}", weight),))
        return Topology((*self.regions, Node(f"region-{at}-of-shard-{n}", children=(rack,))))

    @classmethod
    def grown(cls, shards: int, first: int = 16) -> Topology:
        """``shards`` shards: the first ones at once, every further one as ``with_shard`` adds it.

        So the number of shards alone decides where a key lies, however it was reached.
        """
        topology = cls.uniform(min(shards, first))
        for _ in range(first, shards):
            topology = topology.with_shard()
        return topology

    @property
    def shard_count(self) -> int:
        return sum(len(rack.children) for region in self.regions for rack in region.children)


def _draw(key: Column, nodes: tuple[Node, ...]) -> Column:
    """Index of the node with the shortest weighted wait; ties go to the first."""
    if len(nodes) == 1:
        return F.lit(0)
    waits = []
    for i, node in enumerate(nodes):
        # 52 hash bits, centred in their step so that the logarithm is finite.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 12).cast("double")
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**52))
        waits.append(F.struct((-F.ln(uniform) / F.lit(node.weight)).alias("wait"), F.lit(i).alias("i")))
    return F.array_min(F.array(*waits))["i"]


def _by_case(at: Column, branches: list[Column]) -> Column:
    if len(branches) == 1:
        return branches[0]
    chosen = F.when(at == 0, branches[0])
    for i, branch in enumerate(branches[1:], 1):
        chosen = chosen.when(at == i, branch)
    return chosen


def assign_shards(
    df: DataFrame, key: str, topology: Topology, column: str = "shard"
) -> DataFrame:
    """Add ``column``, the shard number of each row's ``key``.

    No row moves: the draw is an expression. Equal keys always share a shard,
    NULL keys share one too, and an existing column of that name is replaced.
    """
    region, rack = f"__{column}_region", f"__{column}_rack"
    racks = [r.children for r in topology.regions]
    shards, first = [], 0
    for group in racks:
        inner = []
        for node in group:
            inner.append(_draw(F.col(key), node.children) + F.lit(first))
            first += len(node.children)
        shards.append(_by_case(F.col(rack), inner))
    return (
        df.withColumn(region, _draw(F.col(key), topology.regions))
        .withColumn(rack, _by_case(F.col(region), [_draw(F.col(key), g) for g in racks]))
        .withColumn(column, _by_case(F.col(region), shards).cast("int"))
        .drop(region, rack)
    )


def shard_slots(df: DataFrame, shard: str, order: str, column: str = "slot") -> DataFrame:
    """Number the rows of each shard 0, 1, ... in ``order``, however large a shard is.

    Rows are numbered over range partitions and each shard's first number is
    taken off, so that no shard has to fit one task.
    """
    numbered = number_rows(df, [shard, order], column, start=0)
    first = F.create_map(
        *(
            F.lit(v)
            for row in numbered.groupBy(shard).agg(F.min(column).alias("first")).collect()
            for v in (row[shard], row["first"])
        )
    )
    if not numbered.take(1):
        return numbered
    return numbered.withColumn(column, F.col(column) - first[F.col(shard)])


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Every document's shard, its slot there, and its shard if one more were added.

    Size is the text's UTF-8 length plus one; a NULL text counts as empty.
    """
    topology = Topology.grown(shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(docs, "doc_id", topology)
    placed = assign_shards(placed, "doc_id", topology.with_shard(), "grown_shard")
    return shard_slots(saved(placed), "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )

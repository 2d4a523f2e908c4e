"""Placing rows in shards with a hierarchical weighted hash tree.

A topology is a tree of regions, racks and shards. A row descends it level by level:
every child draws a number from the row's key and the child's name, scaled by the
child's weight, and the smallest draw wins. A changed weight therefore moves
rows only into or out of the subtrees whose weight changed, and a new region with one
new shard takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.common import stored
from vigil.sources.tables import read_table

#: Rows of one numbering block: a block of one shard is sorted by one task.
BLOCK_ROWS = 200_000


class Leaf(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_topology(regions: int, racks: int, shards: int) -> list[Leaf]:
    """Equal shards, numbered from 0: so many per rack, racks per region, regions."""
    return [Leaf(f"r{i // (racks * shards)}", f"r{i // (racks * shards)}-k{i // shards % racks}", i)
            for i in range(regions * racks * shards)]


def _draw(key: Column, names_and_weights: dict[str, float]) -> Column:
    """The child with the smallest exponential draw; weight sets its share."""
    def score(name: str, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(unit) / F.lit(weight)).alias("draw"), F.lit(name).alias("name"))

    return F.array_min(F.array(*(score(n, w) for n, w in names_and_weights.items() if w > 0)))["name"]


def _totals(leaves: Sequence[Leaf], level: str) -> dict[str, float]:
    out: dict[str, float] = {}
    for leaf in leaves:
        name = str(getattr(leaf, level))
        out[name] = out.get(name, 0.0) + leaf.weight
    return out


def shard_of(key: Column, topology: Sequence[Leaf]) -> Column:
    """The shard (int) of a key; a null key is a key like any other."""
    def descend(leaves: Sequence[Leaf], levels: Sequence[str]) -> Column:
        totals = _totals(leaves, levels[0])
        if len(levels) == 1:
            return _draw(key, totals).cast("int")
        if len(totals) == 1:
            return descend(leaves, levels[1:])
        drawn = _draw(key, totals)
        inner = None
        for name, weight in totals.items():
            if weight > 0:
                below = descend([x for x in leaves if str(getattr(x, levels[0])) == name], levels[1:])
                inner = F.when(drawn == name, below) if inner is None else inner.when(drawn == name, below)
        return inner

    return descend(topology, ("region", "rack", "shard"))


def numbered(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    Rows fall into hash blocks that grow in number with the table; each block is sorted
    on its own and starts where the blocks before it end. Rows that are equal in ``order``
    take their slots in any order.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = rows.groupBy(shard, "_block").count()
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(shard, "_block").orderBy(*order)
    return (rows.withColumn("_row", F.row_number().over(within)).join(offsets, [shard, "_block"])
            .withColumn(slot, F.col("_offset") + F.col("_row") - 1).drop("_block", "_offset", "_row"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 24 shards by its id.

    ``size`` is the text's UTF-8 bytes plus 8. ``law`` is ``key``: the id and the number
    of shards decide. ``grown_shard`` is the shard once a 25th is added as a region of its own.
    """
    topology = even_topology(2, 3, 4)
    grown = [*topology, Leaf("r2", "r2-k0", len(topology))]
    docs = read_table(spark, root, "documents")
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), topology).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"))
    out = numbered(stored(placed, "placed-documents"), "shard", ["doc_id", "size", "text_crc32"])
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

"""Near-duplicate groups by SimHash fingerprints and BK-trees.

Two fingerprints within a few bits agree on most of their blocks of 16 bits.
Distinct fingerprints therefore meet in groups that share all blocks but as many as may
differ, and each group is searched with a BK-tree: children hang at their Hamming distance to the
parent, and a search follows only distances within the radius. A group that outgrows one
task is linked without gathering it, through the values one bit away from its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import ASCII_LOWER, free_name, small_batches, stored
from vigil.llm.components import connected_components
from vigil.sources.tables import read_table

#: Words per shingle and most differing bits between linked fingerprints.
SHINGLE_WORDS, MAX_BITS = 3, 2

#: Largest group that one BK-tree holds; larger ones are linked bit by bit, with the same result.
TREE_MEMBERS = 1_000

_SEED, _BLOCKS = 42, 4


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:max(0, len(words) - shingle)]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], _SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:], strict=True)]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        part = np.array(hashes[i:i + 4096], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


class BkTree:
    """64-bit values under their Hamming distance."""

    def __init__(self) -> None:
        self._root: tuple[int, dict] | None = None

    def add(self, value: int, radius: int) -> list[int]:
        """Insert a value and return those already inside within the radius."""
        near, stack = [], [self._root] if self._root else []
        while stack:
            other, children = stack.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                near.append(other)
            stack += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        node = self._root
        if node is None:
            self._root = (value, {})
        while node is not None:
            distance = (value ^ node[0]).bit_count()
            if distance not in node[1]:
                node[1][distance] = (value, {})
                break
            node = node[1][distance]
        return near


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links within the radius, each value linked to the root of its group."""
    parent = {v: v for v in values}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    tree = BkTree()
    for v in parent:
        for other in tree.add(v, radius):
            parent[root(other)] = root(v)
    return [(v, r) for v in parent if (r := root(v)) != v]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _group_keys(value: Column, radius: int) -> Column:
    """What remains of a fingerprint after leaving out any ``radius`` of its blocks."""
    width = 64 // _BLOCKS
    keys = []
    for kept in combinations(range(_BLOCKS), _BLOCKS - radius):
        mask = sum(((1 << width) - 1) << (width * b) for b in kept)
        keys.append(F.struct(F.lit(len(keys)).alias("blocks"), value.bitwiseAND(F.lit(_signed(mask))).alias("rest")))
    return F.array(*keys)


def near_links(values: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct 64-bit values within ``radius`` (0 to 2) bits of each other.

    Not every pair is listed: values of one group are linked through a common member
    or, in large groups, through a value one bit away that both reach.
    """
    value = values.columns[0]
    keyed = stored(values.select(F.col(value).alias("value")).distinct()
                   .select("value", F.explode(_group_keys(F.col("value"), radius)).alias("key")), "fingerprint-groups")
    sizes = keyed.groupBy("key").count().filter("count > 1")

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def linked(groups: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in groups:
            yield pd.Series([[{"a": a, "b": b} for a, b in tree_links([int(v) for v in g], radius)] for g in batch])

    small = keyed.join(sizes.filter(F.col("count") <= TREE_MEMBERS), "key")
    trees = (small.groupBy("key").agg(F.collect_list("value").alias("values"))
             .select(F.explode(linked("values")).alias("link")).select("link.a", "link.b"))
    if radius == 0:
        return trees.distinct()
    large = keyed.join(sizes.filter(F.col("count") > TREE_MEMBERS), "key").select("value").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << b)) for b in range(64)))
    reached = large.select("value", F.explode(flips).alias("flip")).select(
        "value", F.col("value").bitwiseXOR(F.col("flip")).alias("reached"))
    if radius == 1:
        reached = reached.join(large.select(F.col("value").alias("reached")), "reached")
    low = reached.groupBy("reached").agg(F.min("value").alias("low"), F.count("*").alias("n")).filter("n > 1")
    bits = reached.join(low, "reached").filter("value <> low").select(F.col("value").alias("a"), F.col("low").alias("b"))
    return trees.union(bits).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    radius: int = MAX_BITS) -> DataFrame:
    """``key, fingerprint (long), component_id`` for every document: the smallest key reachable over
    links between fingerprints.

    Documents without words (a null text too) have fingerprint 0. Copies share a
    fingerprint and take part once in the search. Rows that repeat a key keep their number.
    """
    @F.pandas_udf("long")
    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    small_batches(docs.sparkSession)
    marked = stored(docs.select(F.col(key), marks.asNondeterministic()(F.col(text)).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("low"))
    groups = connected_components(near_links(distinct.select("fingerprint"), radius))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    lows = joined.groupBy("component").agg(F.min("low").alias("component_id"))
    members = joined.select("fingerprint", "component").join(lows, "component").select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select(key, "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, with its own columns.

    The row with the smallest ``doc_id`` stays; rows without one go first, and of equal ids any one row stays.
    """
    row = free_name(docs, "_row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("place"))
    numbered = stored(docs.withColumn(row, order), "numbered-documents")
    copies = near_duplicates(numbered, row).filter(F.col(row) != F.col("component_id")).select(F.col(f"{row}.place").alias("_copy"))
    return numbered.join(copies, F.col(f"{row}.place") == F.col("_copy"), "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

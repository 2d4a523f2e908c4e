"""Groups of documents whose sets of word shingles overlap almost entirely (Jaccard similarity).

Sets of similar size share a band, and the hash range of a band is cut into more segments than two
linked sets can differ in. Linked sets therefore agree in whole segments, and meet in the tile of such a
segment. In a tile, bitmaps of the sets come first: the bits in which two of them differ bound the overlap from
above. Only pairs that the bound allows are decided, by intersecting their sorted hashes. Tiles whose members are
known to belong together already are done, so a large group of near copies never has all its pairs compared.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import ASCII_LOWER, small_batches, stored
from vigil.llm.components import connected_components
from vigil.llm.perfect_hash import mixed
from vigil.sources.tables import read_table

#: Words per shingle, and the least percentage of the union that the intersection of linked sets has.
SHINGLE_WORDS, LEAST_PERCENT = 3, 90

#: Bits of a bitmap, held in long columns.
BITMAP_BITS = 512

#: Documents in shared tiles whose places are broadcast at most, some 30 MB; beyond, the texts are shuffled to them.
BROADCAST_ROWS = 500_000

#: A segment with fewer shingles than this says too little about a set to make a tile.
_SOLID = 3

_LONGS = [f"bits{i}" for i in range(BITMAP_BITS // 64)]
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class _WordHashes(dict):
    """Hashes of words, remembered because most words are common."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_HASHES = _WordHashes()


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; fewer words than ``size`` are one shingle, no words none."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    joined = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        joined = (joined ^ hashes[k:len(hashes) - size + 1 + k]) * _FACTORS[k % 2]
        joined ^= joined >> np.uint64(31)
    return np.unique(joined)


@cache
def _band(band: int, percent: int) -> tuple[int, np.ndarray]:
    """Most elements in which two linked sets of a band differ, and where its segments begin and end."""
    largest = int((100 / percent) ** (band + 1)) + 1
    apart = 2 * largest * (100 - percent) // (100 + percent)
    spare = round(0.018 * apart + 2.5 * math.sqrt(0.018 * apart)) if apart > 4 else 0
    segments = apart + 1 + spare
    return apart, np.array([(k << 64) // segments for k in range(1, segments)], dtype=np.uint64)


def tile_keys(hashes: np.ndarray, percent: int = LEAST_PERCENT) -> np.ndarray:
    """Keys of which two different linked sets share at least one.

    A set belongs to the band of its size and to the next, so that it meets larger ones. Linked sets agree in more segments
    than the band has to spare. If that many hold too few shingles, the smallest hashes are combined instead: linked
    sets share as many of them as a combination has.
    """
    if not len(hashes):
        return hashes
    own = math.floor(math.log(len(hashes)) / math.log(100 / percent) + 1e-9)
    running = np.append(np.zeros(1, np.uint64), np.add.accumulate(hashes))
    found = []
    for band in (own, own + 1):
        apart, cuts = _band(band, percent)
        if not apart:
            continue
        ends = np.concatenate([[0], np.searchsorted(hashes, cuts), [len(hashes)]])
        solid = np.flatnonzero(np.diff(ends) >= _SOLID)
        sums = running[ends[solid + 1]] - running[ends[solid]]
        found.append(mixed(sums ^ mixed(solid + (band << 32))))
        if len(solid) <= apart:
            taken = min(len(hashes), 3 if apart <= 5 else 2 if apart <= 20 else 1)
            sets = [sum(c) for c in combinations(map(int, hashes[:apart + taken]), taken)]
            found.append(mixed(np.array([s % (1 << 64) for s in sets], np.uint64) ^ mixed([-1 - band])))
    return np.unique(np.concatenate(found)) if found else hashes[:0]


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Every shingle flips one bit; two sets differ in at least as many elements as their bitmaps in bits."""
    flips = np.bincount((hashes >> np.uint64(64 - (BITMAP_BITS - 1).bit_length())).astype(np.int64), minlength=BITMAP_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``key, copy, size, node, keys`` and the bitmap of every document; ``node`` is a hash of its set, null if that is empty."""
    @F.pandas_udf(f"size long, node long, keys array<long>, {', '.join(f'{c} long' for c in _LONGS)}")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_set(text, size)
            node = xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None
            rows.append((len(hashes), node, _signed(tile_keys(hashes, percent)), *bitmap(hashes)))
        return pd.DataFrame(rows, columns=["size", "node", "keys", *_LONGS]).astype({"node": "Int64"})

    return stored(docs.select("key", F.xxhash64("text").alias("copy"), sketch.asNondeterministic()("text").alias("s"))
                  .select("key", "copy", "s.*"), "shingle-sketches")


def _possible(percent: int) -> Column:
    """Whether sizes and bitmaps of sides ``l`` and ``r`` allow a link."""
    total = F.col("l.size") + F.col("r.size")
    differing = sum((F.bit_count(F.col(f"l.{c}").bitwiseXOR(F.col(f"r.{c}"))) for c in _LONGS), F.lit(0))
    overlap = F.floor((total - F.greatest(differing, F.abs(F.col("l.size") - F.col("r.size")))) / 2)  # at most
    return 100 * overlap >= percent * (total - overlap)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets overlap enough."""
    @F.pandas_udf("boolean")
    def enough(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(found, dtype=bool)

    left, right = (sets.select(F.col("node").alias(n), F.col("hashes").alias(f"{n}_hashes")) for n in "ab")
    return pairs.join(left, "a").join(right, "b").filter(enough.asNondeterministic()("a_hashes", "b_hashes")).select("a", "b")


def _links(sketches: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between different sets that connect all sets which chains of links connect."""
    keys = sketches.filter("node is not null").select("node", F.explode("keys").alias("tile"))
    tiles = stored(keys.groupBy("tile").agg(F.min("node").alias("hub"), F.max("node").alias("other")).filter("hub <> other")
                   .select("tile", "hub"), "shared-tiles")
    members = stored(keys.join(tiles, "tile").distinct(), "tile-members")
    about = sketches.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("size").alias("size"), F.min(F.struct("key", "copy")).alias("at"), *(F.first(c).alias(c) for c in _LONGS))
    about = stored(about, "tile-sets")

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, size).tobytes() for t in texts], dtype=object)

    places = about.select("node", F.col("at.key").alias("_key"), F.col("at.copy").alias("_copy"))
    if about.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    sets = stored(docs.join(places, F.xxhash64("text").eqNullSafe(F.col("_copy")) & F.col("key").eqNullSafe(F.col("_key")))
                  .select("node", hashed.asNondeterministic()("text").alias("hashes")).dropDuplicates(["node"]), "tile-hashes")
    sizes = about.drop("at")
    hubs = members.filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    tried = hubs.join(sizes.alias("l"), F.col("a") == F.col("l.node")).join(sizes.alias("r"), F.col("b") == F.col("r.node"))
    first = stored(_linked(tried.filter(_possible(percent)).select("a", "b"), sets, percent), "links-to-hubs")

    # Where a tile still holds several groups, their members are compared across groups.
    groups = connected_components(first)
    grouped = members.join(groups, "node", "left").select("tile", "node", F.coalesce("component", "node").alias("part"))
    open_tiles = grouped.groupBy("tile").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low <> high").select("tile")
    rest = stored(grouped.join(open_tiles, "tile", "left_semi").join(sizes, "node"), "open-tiles")
    across = rest.alias("l").join(rest.alias("r"), (F.col("l.tile") == F.col("r.tile")) & (F.col("l.part") < F.col("r.part")) & _possible(percent))
    pairs = stored(across.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct(), "pairs-across")
    return first.union(_linked(pairs, sets, percent))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                      percent: int = LEAST_PERCENT) -> DataFrame:
    """``key, n_shingles, component_id`` for every document: the smallest key that links reach.

    Two documents link when the intersection of their sets is at least ``percent`` (80 to 99) of the union. Documents without
    words (a null text too) link with nothing. Rows that repeat a key keep their number.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sketches = _sketches(docs, size, percent)
    groups = connected_components(_links(sketches, docs, size, percent))
    nodes = sketches.filter("node is not null").groupBy("node").agg(F.min("key").alias("low")).join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lows = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    named = nodes.select("node", "component").join(lows, "component").select("node", "component_id")
    return sketches.select("key", "node", "size").join(named, "node", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def similar_shingle_sets(spark: SparkSession, root: str) -> DataFrame:
    """Size of the shingle set and group of similar documents for every document."""
    return similar_documents(read_table(spark, root, "documents"))

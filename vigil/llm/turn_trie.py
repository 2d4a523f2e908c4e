"""A trie of conversations that share their first turns.

Conversations may begin with the opening of another one: the head of a base conversation, followed
by their own turns. Such rebuilt conversations are never written out. Every list of turns has a
fingerprint and a power; those of two lists combine into the fingerprint of the joined
list, so a rebuilt prefix costs one multiplication. Prefixes with equal fingerprints form a node of the trie, and
the turns they end in are looked up again, by conversation and place, to verify that they are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.common import stored
from vigil.sources.tables import read_table

#: Conversations per base: the first of each such block lends its head to the others.
BLOCK = 20

#: Most turns that a head has.
LONGEST_HEAD = 3

#: Odd multipliers of the two lanes of a fingerprint.
_LANES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_WORD = r"[^\x20\x09-\x0D]+"

_PREFIXES = ("array<struct<depth: int, node: struct<a: long, b: long>, parent: struct<a: long, b: long>, "
             "words: long, source: long, place: int, last: boolean>>")


def block_head(conv: Column) -> tuple[Column, Column]:
    """The base conversation of each conversation, and how many turns it lends."""
    return conv - F.pmod(conv, F.lit(BLOCK)), F.pmod(F.crc32(conv.cast("string").cast("binary")), F.lit(LONGEST_HEAD + 1)).cast("int")


def placed_turns(conversations: DataFrame, seed: int = 0) -> DataFrame:
    """``conv_id, place, role, text, words, a, b``: turns numbered from 1, with the two lanes of their hashes.

    A null turn number comes first; turns with the same number are ordered by role and text. Null roles and texts count
    as empty, rows without a ``conv_id`` are left out.
    """
    said = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return said.select("conv_id", F.row_number().over(order).alias("place"), "role", "text",
                       F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"),
                       *(F.xxhash64(F.lit(seed + k), F.length("role"), "role", "text").alias(lane) for k, lane in enumerate("ab")))


def _running(hashes: np.ndarray, lane: int) -> np.ndarray:
    """Fingerprints of the first 0, 1, 2 ... turns: each turn's hash times the multiplier to the power of its place."""
    powers = np.multiply.accumulate(np.full(len(hashes), np.uint64(_LANES[lane])))
    return np.append(np.zeros(1, np.uint64), np.add.accumulate(hashes * powers))


def _joined(head: np.ndarray, own: np.ndarray, skipped: int, lane: int) -> np.ndarray:
    """Fingerprints of all prefixes of a head followed by the own turns after the first ``skipped``."""
    start, tail = _running(head, lane), _running(own, lane)
    shift = np.uint64(pow(_LANES[lane], len(head) - skipped, 1 << 64))
    return np.append(start, start[-1] + (tail[skipped + 1:] - tail[min(skipped, len(own))]) * shift)


def rebuilt_prefixes(turns: DataFrame) -> DataFrame:
    """One row for every prefix of every rebuilt conversation, the empty one included.

    ``node`` and ``parent`` are the fingerprints of the prefix and of the one a turn shorter. ``source`` and ``place``
    say where its last turn is stored, ``words`` counts that turn's words, and ``last`` marks the whole conversation. The hashes of
    one conversation's turns, without their texts, meet in one row.
    """
    @F.pandas_udf(_PREFIXES)
    def prefixes(rows: pd.DataFrame) -> pd.Series:
        found = []
        for conv, base, skipped, head, own in zip(*(rows[c] for c in ("conv_id", "base", "taken", "head", "own")), strict=True):
            head, own = [] if head is None else list(head)[:skipped], list(own)
            lanes = [_joined(*(np.array([t[lane] for t in part], dtype=np.int64).view(np.uint64) for part in (head, own)), skipped, k).view(np.int64).tolist()
                     for k, lane in enumerate("ab")]
            nodes = [{"a": a, "b": b} for a, b in zip(*lanes, strict=True)]
            last = [(0, None, None), *((t["words"], base, t["place"]) for t in head), *((t["words"], conv, t["place"]) for t in own[skipped:])]
            found.append([{"depth": d, "node": nodes[d], "parent": nodes[d - 1] if d else None, "words": w, "source": source,
                           "place": place, "last": d == len(nodes) - 1} for d, (w, source, place) in enumerate(last)])
        return pd.Series(found)

    turn = F.struct("place", "a", "b", "words")
    lists = stored(turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("own")), "turn-hashes")
    base, taken = block_head(F.col("conv_id"))
    heads = lists.select(F.col("conv_id").alias("base"), F.slice("own", 1, LONGEST_HEAD).alias("head"))
    joined = lists.select("conv_id", base.alias("base"), taken.alias("taken"), "own").join(heads, "base", "left")
    packed = F.struct("conv_id", "base", "taken", "head", "own")
    return joined.select("conv_id", F.explode(prefixes.asNondeterministic()(packed)).alias("p")).select("conv_id", "p.*")


def _differing(prefixes: DataFrame, turns: DataFrame) -> bool:
    """Whether prefixes of one fingerprint end in different turns or continue different prefixes."""
    ends = prefixes.filter("depth > 0").groupBy("node", "source", "place").agg(F.min("parent").alias("low"), F.max("parent").alias("high"))
    said = ends.join(turns.select(F.col("conv_id").alias("source"), "place", F.struct("role", "text").alias("turn")), ["source", "place"])
    mixed = said.groupBy("node").agg(*(f(c).alias(n) for n, f, c in (
        ("a", F.min, "low"), ("b", F.max, "high"), ("c", F.min, "turn"), ("d", F.max, "turn")))).filter("a <> b or c <> d")
    return not mixed.isEmpty()


def _digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from ``node, conv_id``: the digest of each node's ids, ascending and comma-joined.

    Ids are sorted over all tasks and joined in pieces, so a node in which very many conversations end is hashed from few rows.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                runs = batch.groupby(["a", "b"], sort=False)["conv_id"]
                yield runs.agg([("first", "first"), ("ids", lambda ids: ",".join(map(str, ids)))]).reset_index()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    flat = ends.select("node.a", "node.b", "conv_id")
    joined = flat.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInPandas(
        pieces, "a long, b long, first long, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInPandas(
        hashed, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def turn_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of rebuilt conversations.

    Each is named by its smallest member and its depth. ``n_leaves`` and ``saved_tokens`` (words that need not be
    stored or computed again) sum over the node's subtree. Without conversations there are no nodes.
    """
    for seed in range(0, 10, 2):
        turns = stored(placed_turns(conversations, seed), "placed-turns")
        prefixes = stored(rebuilt_prefixes(turns), "prefixes")
        if not _differing(prefixes, turns):
            break
    else:
        raise RuntimeError("different turns keep sharing their fingerprints")
    nodes = stored(prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.sum(F.col("last").cast("long")).alias("n_ends"), F.first("words").alias("words")), "nodes")
    # A node's subtree is met by following its members: what a node adds stands at its smallest member and counts for
    # all shorter prefixes of that conversation.
    added = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                         (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = prefixes.select("conv_id", "depth", "node").join(added, ["conv_id", "depth"], "left").select(
        "node", *(F.sum(F.coalesce(c, F.lit(0))).over(deeper).alias(c) for c in ("saved", "leaf")))
    sums = below.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _digests(prefixes.filter("last").select("node", "conv_id"))
    return nodes.join(sums, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations, each begun with the head of its block's first one."""
    return turn_trie(read_table(spark, root, "conversations"))

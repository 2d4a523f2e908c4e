"""Removing passages that already occurred earlier, byte by byte.

Comparing every suffix of a corpus is out of reach, so suffixes are sampled: of each ``length``
bytes the short string with the smallest hash is an anchor. Equal passages have equal anchors, which
brings their surroundings together. Surroundings that are equal as a whole repeat the first of them.
Where they differ, an enhanced suffix array of the surroundings is scanned with a stack: each
interval of common prefixes, split by how far its members agree to the left, is a
maximal repeat with all its occurrences, and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import small_batches, stored
from vigil.llm.perfect_hash import mixed
from vigil.sources.tables import read_table

#: Bytes of a passage that counts as repeated, and bytes of an anchor.
LENGTH, ANCHOR = 100, 32

#: Most different surroundings of one anchor that one suffix array holds. Those of a more common anchor
#: are compared passage by passage, with the same result.
ARRAY_MEMBERS = 500

#: Bytes of text hashed at once; longer texts are taken in overlapping parts.
_PART = 1 << 20

#: Base of the rolling hash, odd and therefore invertible, and a random-looking value for each byte.
_BASE = 0x9E3779B97F4A7C15
_BYTES = mixed(np.arange(256))


class Occurrence(NamedTuple):
    """Where an anchor stands and the text on both sides of its start."""

    doc: int
    at: int
    left: bytes
    right: bytes


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _PART + 4 * LENGTH)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _PART + 4 * LENGTH)


def _extreme(x: np.ndarray, width: int, of) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x, span = of(x[:-span], x[span:]), 2 * span
    return x if span == width else of(x[:len(x) - (width - span)], x[width - span:])


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the anchors of a text, their hashes and the hashes of their surroundings."""
    width, n = length - ANCHOR + 1, len(text)
    found = []
    for begin in range(0, max(1, n - ANCHOR + 1), _PART):
        low, high = max(0, begin - length), min(n, begin + _PART + 2 * length)
        values = np.frombuffer(text, dtype=np.uint8, count=high - low, offset=low)
        if len(values) < length:
            continue
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[values] * _UP[:len(values)], dtype=np.uint64)])

        def hashed(start, end, sums=sums):
            return mixed((sums[end] - sums[start]) * _DOWN[start])

        starts = np.arange(len(values) - ANCHOR + 1)
        h = hashed(starts, starts + ANCHOR)
        least = _extreme(h, width, np.minimum)
        padded = np.concatenate([np.zeros(width - 1, dtype=np.uint64), least, np.zeros(width - 1, dtype=np.uint64)])
        at = np.flatnonzero(_extreme(padded, width, np.maximum) == h)
        at = at[(at + low >= begin) & (at + low < begin + _PART)]
        left, right = np.minimum(at + low, width - 1), np.minimum(n - low - at, length)
        around = hashed(at - left, at + right) ^ mixed(left * 2 * length + right)
        found.append((at + low, h[at], around))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")).bit_length() + 7) // 8


def _intervals(texts: Sequence[bytes], members: Sequence[int], least: int) -> Iterator[tuple[int, list[int]]]:
    """Sort members by their texts and yield every maximal interval that shares a prefix of at least ``least`` bytes."""
    order = sorted(members, key=texts.__getitem__)
    stack: list[tuple[int, int]] = []  # depth and first position of the open intervals
    for i in range(1, len(order) + 1):
        depth = _common(texts[order[i - 1]], texts[order[i]]) if i < len(order) else -1
        first = i - 1
        while stack and stack[-1][0] > depth:
            shared, first = stack.pop()
            yield shared, order[first:i]
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def maximal_repeats(found: Sequence[Occurrence], length: int = LENGTH) -> Iterator[tuple[int, int, list[int]]]:
    """All repeats of at least ``length`` bytes through one anchor: bytes before it, bytes from it on, members.

    The intervals of the right-hand texts are split by the left-hand ones, read backwards, so members with
    diverse bytes before them end up in different repeats, each extended as far as its members agree.
    """
    rights, lefts = [x.right for x in found], [x.left[::-1] for x in found]
    for right, members in _intervals(rights, range(len(found)), 1):
        for left, group in _intervals(lefts, members, max(0, length - right)):
            yield left, right, group


def repeated_spans(found: Sequence[Occurrence], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """``doc, start, end`` of every occurrence of a maximal repeat but the earliest."""
    if len(found) == 2:  # most anchors: one interval, without sorting
        one, other = sorted(found)
        right, left = _common(one.right, other.right), _common(one.left[::-1], other.left[::-1])
        repeats = right and left + right >= length and one[:2] != other[:2]
        return [(other.doc, other.at - left, other.at + right)] if repeats else []
    spans = set()
    for left, right, group in maximal_repeats(found, length):
        first = min((found[i].doc, found[i].at) for i in group)
        spans.update((found[i].doc, found[i].at - left, found[i].at + right) for i in group if (found[i].doc, found[i].at) != first)
    return list(spans)


_MARK = "anchor long, around long, doc long, at long, known boolean"


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of every document. Equal surroundings within a batch leave one row to compare; the others are
    known repeats already and get keys of their own, so that no key gathers many rows."""
    for batch in batches:
        parts = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            at, h, around = anchors((text or "").encode("utf-8", "surrogatepass"))
            parts.append((h, around, np.full(len(at), doc, dtype=np.int64), at))
        if not parts:
            continue
        h, around, doc, at = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((at, doc, around, h))
        h, around, doc, at = h[order], around[order], doc[order], at[order]
        again = np.zeros(len(h), dtype=bool)
        again[1:] = (h[1:] == h[:-1]) & (around[1:] == around[:-1]) & ((doc[1:] != doc[:-1]) | (at[1:] != at[:-1]))
        h = np.where(again, mixed(h ^ mixed(doc) ^ mixed(at + 1)), h)
        yield pa.RecordBatch.from_arrays([h.view(np.int64), around.view(np.int64), doc, at, again],
                                         names=["anchor", "around", "doc", "at", "known"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read anchors in order and tell repeats of equal surroundings (``known``) from the first of several different ones.

    Of equal surroundings all but the first are repeats. An anchor with one kind of surroundings is dropped,
    except at a partition's edges, where others may lie in the next partition.
    """
    last = None  # anchor, around, doc, at of the latest first occurrence, and whether it was passed on
    for batch in batches:
        h, around, doc, at, known = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(h):
            continue
        start = np.ones(len(h), dtype=bool)
        start[1:] = (h[1:] != h[:-1]) | (around[1:] != around[:-1])
        if last:
            start[0] = (h[0], around[0]) != last[:2]
        firsts = np.flatnonzero(start & ~known)
        owner = np.cumsum(start) - 1
        docs, places = doc[start], at[start]
        if not start[0]:
            owner, docs, places = owner + 1, np.insert(docs, 0, last[2]), np.insert(places, 0, last[3])
        repeats = known | (~start & ((doc != docs[owner]) | (at != places[owner])))
        rows = [(h[repeats], doc[repeats], at[repeats], np.ones(repeats.sum(), dtype=bool))]
        keep = np.zeros(len(firsts), dtype=bool)
        if len(firsts):
            same = h[firsts[1:]] == h[firsts[:-1]]
            keep[1:] |= same
            keep[:-1] |= same
            if last is None:
                keep[0] = True
            elif last[0] == h[firsts[0]]:
                keep[0] = True
                if not last[4]:
                    rows.append(tuple(np.array([v]) for v in (last[0], last[2], last[3], False)))
            rows.append((h[firsts[keep]], doc[firsts[keep]], at[firsts[keep]], np.zeros(keep.sum(), dtype=bool)))
            k = firsts[-1]
            last = (h[k], around[k], doc[k], at[k], bool(keep[-1]))
        anchor, d, a, r = (np.concatenate(x) for x in zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays([anchor, d, a, r], names=["anchor", "doc", "at", "known"])
    if last and not last[4]:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (last[0], last[2], last[3], False)], names=["anchor", "doc", "at", "known"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text on both sides of each listed anchor of a document."""
    for batch in batches:
        marks = batch.column(1).flatten()
        sizes, places = batch.column(1).value_lengths().to_pylist(), iter(marks.field("at").to_pylist())
        lefts, rights = [], []
        for text, n in zip(batch.column(0).to_pylist(), sizes, strict=True):
            raw = text.encode("utf-8", "surrogatepass")
            for at in islice(places, n):
                lefts.append(raw[max(0, at - LENGTH + ANCHOR):at])
                rights.append(raw[at:at + LENGTH])
        yield pa.RecordBatch.from_arrays([*(marks.field(c) for c in ("anchor", "doc", "at")), pa.array(lefts, pa.binary()), pa.array(rights, pa.binary())],
                                         names=["anchor", "doc", "at", "left", "right"])


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated spans among the surroundings of each anchor."""
    for batch in batches:
        members = batch.column(0).flatten()
        found = map(Occurrence, *(members.field(c).to_pylist() for c in Occurrence._fields))
        spans = [span for n in batch.column(0).value_lengths().to_pylist() for span in repeated_spans(list(islice(found, n)))]
        yield pa.RecordBatch.from_arrays(list(np.array(spans, dtype=np.int64).reshape(-1, 3).T.copy()), names=["doc", "start", "end"])


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))


def repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, spans``: the byte ranges of each document that repeat earlier text, unordered and overlapping.

    Earlier means a smaller key, or an earlier start in the same document. Documents without repeats have no
    row. Those without a key are left alone; rows that repeat a key count as one document.
    """
    small_batches(docs.sparkSession)
    texts = _keyed(docs, key, text).filter("doc is not null")
    marks = stored(texts.mapInArrow(_sampled, _MARK).repartition("anchor")
                   .sortWithinPartitions("anchor", "around", "doc", "at")
                   .mapInArrow(_compared, "anchor long, doc long, at long, known boolean"), "anchors")

    different = marks.filter("not known").drop("known")
    sizes = different.groupBy("anchor").count().filter("count > 1")

    def around(limit) -> DataFrame:
        chosen = different.join(sizes.filter(limit), "anchor", "left_semi")
        listed = chosen.groupBy("doc").agg(F.collect_list(F.struct("anchor", "doc", "at")).alias("marks"))
        return texts.join(listed, "doc").select("text", "marks").mapInArrow(
            _surroundings, "anchor long, doc long, at long, left binary, right binary")

    few = around(F.col("count") <= ARRAY_MEMBERS).groupBy("anchor").agg(
        F.collect_list(F.struct("doc", "at", "left", "right")).alias("found"))
    spans = few.select("found").mapInArrow(_resolved, "doc long, start long, end long")
    whole = marks.filter("known").select("doc", F.greatest(F.lit(0), F.col("at") - LENGTH + ANCHOR).alias("start"),
                                         (F.col("at") + LENGTH).alias("end"))
    spans = spans.union(whole)
    if not sizes.filter(F.col("count") > ARRAY_MEMBERS).isEmpty():
        spans = spans.union(_passage_by_passage(around(F.col("count") > ARRAY_MEMBERS)))
    return spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _passage_by_passage(around: DataFrame) -> DataFrame:
    """Repeats among the surroundings of very common anchors, by the digest of each passage in them."""
    both = around.select("doc", (F.col("at") - F.octet_length("left")).alias("from"), F.concat("left", "right").alias("raw"))
    passages = both.filter(F.octet_length("raw") >= LENGTH).select(
        "doc", "from", "raw", F.explode(F.sequence(F.lit(0), F.octet_length("raw") - LENGTH)).alias("i")).select(
        "doc", (F.col("from") + F.col("i")).alias("start"), F.md5(F.expr(f"substring(raw, i + 1, {LENGTH})")).alias("passage"))
    first = passages.groupBy("passage").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return passages.join(first, "passage").filter("doc <> first.doc or start <> first.start").select(
        "doc", "start", (F.col("start") + LENGTH).alias("end"))


def _merged(starts: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The maximal ranges that spans of a text of that size cover, ascending."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(np.minimum(ends[order], size))
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist(), strict=True))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, removed, kept`` of every document: its size, the byte ranges removed (maximal, ascending) and
    the remaining bytes, which may begin or end inside a character. A null text is empty."""
    spans = repeated(docs, key, text)
    texts = _keyed(docs, key, text)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, value, starts, ends in zip(batch["doc"].astype("Int64"), batch["text"], batch["starts"], batch["ends"], strict=True):
                raw = (value or "").encode("utf-8", "surrogatepass")
                removed = _merged(starts, ends, len(raw)) if starts is not None else []
                edges = [0, *(x for span in removed for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc, len(raw), [{"start": a, "end": b} for a, b in removed], kept))
            yield pd.DataFrame(rows, columns=["key", "n_bytes", "removed", "kept"])

    # The same selection of texts as in the search, so that Spark shuffles them once for both.
    found = texts.filter("doc is not null").join(spans, "doc", "left").select("doc", "text", "spans")
    alone = texts.filter("doc is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    listed = found.union(alone).select("doc", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    return listed.mapInPandas(
        cut, "key long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("key", key)


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text: bytes and runs removed, and a digest of what stays."""
    found = without_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))

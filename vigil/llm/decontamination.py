"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

Texts become lower-case words. The patterns are all windows of consecutive words of
every benchmark item (an item of fewer words is one shorter pattern). Patterns of one
length share a table that says, for a block of two words, how far the search may jump;
only where a block ends a pattern are the patterns in its bucket compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import ASCII_LOWER, free_name, small_batches
from vigil.sources.tables import read_table

#: Consecutive words that must agree.
WINDOW_WORDS = 10

#: Words of benchmark text that one pass over the documents looks for; a larger benchmark takes more passes.
WORDS_PER_PASS = 2_000_000

#: ASCII letters in lower case, digits and all bytes beyond ASCII are kept; other ASCII ends a word.
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in ASCII_LOWER)

_FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSearch:
    """Search tables for the windows of some items, built once and read by every task."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        by_length: dict[int, dict[tuple[bytes, ...], set[str | None]]] = {}
        for item, text in items:
            w = words(text)
            m = min(window, len(w))
            for i in range(len(w) - m + 1 if m else 0):
                by_length.setdefault(m, {}).setdefault(tuple(w[i:i + m]), set()).add(item)
        self._tables = [(m, *self._table(m, patterns)) for m, patterns in sorted(by_length.items())]

    @staticmethod
    def _table(m: int, patterns: dict) -> tuple[int, dict, dict]:
        block = min(2, m)
        shift: dict[tuple[bytes, ...], int] = {}
        buckets: dict[tuple[bytes, ...], dict] = {}
        for pattern, items in patterns.items():
            for end in range(block, m + 1):
                at = pattern[end - block:end]
                shift[at] = min(m - end, shift.get(at, m))
            buckets.setdefault(pattern[m - block:], {})[pattern] = items
        return block, shift, buckets

    def find(self, w: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word ranges that occurrences cover, merged and ascending, and the items they belong to."""
        spans, found = [], set()
        for m, block, shift, buckets in self._tables:
            end, far = m, m - block + 1
            while end <= len(w):
                at = tuple(w[end - block:end])
                jump = shift.get(at, far)
                if not jump:
                    items = buckets[at].get(tuple(w[end - m:end]))
                    if items:
                        spans.append((end - m, end))
                        found |= items
                end += jump or 1
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, found


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark in parts of bounded size."""
    part, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        part.append((row[0], row[1]))
        size += len(words(row[1]))
        if size >= WORDS_PER_PASS:
            yield part
            part, size = [], 0
    yield part


def _searcher(search: Broadcast):
    """A column function that searches texts with broadcast tables."""
    @F.pandas_udf(_FOUND)
    def occurrences(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            w = words(t)
            spans, items = search.value.find(w)
            rows.append((len(w), [{"start": a, "end": b} for a, b in spans], sorted(i for i in items if i is not None)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return occurrences.asNondeterministic()


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", found: str = "found", window: int = WINDOW_WORDS) -> DataFrame:
    """Add a struct with ``n_words``, ``spans`` (word ranges that occurrences cover, each from ``start`` to
    before ``end``; ranges of different passes may overlap) and ``items`` to each document.

    It replaces a column named ``found``. A null or wordless text has no words and no spans;
    repeated items count once per id, and an item without an id occurs without being listed.
    """
    spark = docs.sparkSession
    small_batches(spark)
    parts = []
    for k, part in enumerate(_passes(benchmark, item, item_text)):
        search = spark.sparkContext.broadcast(WindowSearch(part, window))

        parts.append(f"_found{k}")
        docs = docs.withColumn(parts[-1], _searcher(search)(docs[text]))
    if len(parts) == 1:
        return docs.withColumn(found, F.col(parts[0])).drop(*parts)
    return docs.withColumn(found, F.struct(
        F.col(parts[0]).n_words.alias("n_words"),
        F.array_sort(F.flatten(F.array(*(F.col(p).spans for p in parts)))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(p)["items"] for p in parts))))).alias("items"),
    )).drop(*parts)


def covered_words(spans: str) -> F.Column:
    """Number of words in ascending ranges that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.col(spans), start, lambda a, s: F.struct(
        (a.n + F.greatest(s.end - F.greatest(s.start, a.upto), F.lit(0))).alias("n"),
        F.greatest(a.upto, s.end).alias("upto")), lambda a: a.n)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their own columns."""
    found = free_name(docs, "_passages")
    return find_passages(docs, benchmark, found=found).filter(F.size(f"{found}.spans") == 0).drop(found)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark text, and of which items.

    ``n_hit`` counts words inside any shared run of ten words, ``items_sha256`` digests
    the comma-joined ids of the items found.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, root, "benchmark")).select("doc_id", "found.*")
    return found.select(
        "doc_id", "n_words", covered_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))

"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into pre-tokens by the vocabulary's split pattern. A minimal perfect
hash over the vocabulary resolves pre-tokens that are tokens themselves; any other
is merged pair by pair, lowest rank first, with a heap over linked bytes, so that a
very long pre-token costs n log n. Token ids travel as little-endian unsigned
32-bit integers in one binary column.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import small_batches, tokenizer_file
from vigil.llm.perfect_hash import PerfectHash
from vigil.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most pieces of text whose ids a worker remembers.
REMEMBERED_PIECES = 200_000

#: A space that a text's next word does not follow; elsewhere a text can be cut before each space.
_LOOSE_SPACE = re.compile(r" (?!\S)")


class _Remembered(dict):
    """Results of a function by argument, forgotten together when there are too many."""

    def __init__(self, function, most: int):
        super().__init__()
        self._function, self._most = function, most

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= self._most:
            self.clear()
        self[key] = value
        return value


class ByteBpe:
    """One vocabulary: ``{token bytes: id}``, where the id is also the merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        hashes = [xxhash.xxh64_intdigest(t) for t in ranks]
        self._index = PerfectHash.build(np.array(hashes, dtype=np.uint64))
        self._slots: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for h, item in zip(hashes, ranks.items(), strict=True):
            self._slots[self._index.slot(h)] = item
        self._words = _Remembered(self._encode_word, REMEMBERED_PIECES)
        self._after_space = _Remembered(lambda piece: self._encode_piece(" " + piece), REMEMBERED_PIECES)

    @classmethod
    def from_rank_file(cls, content: bytes) -> "ByteBpe":
        """From lines of a base64 token and its rank."""
        return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines()) if t})

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if _LOOSE_SPACE.search(text):
            return self._encode_piece(text)
        first, *rest = text.split(" ")
        return self._encode_piece(first) + b"".join(map(self._after_space.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._words.__getitem__, self._split(piece)))

    def _encode_word(self, word: str) -> bytes:
        raw = word.encode("utf-8", "surrogatepass")
        token, rank = self._slots[self._index.slot(xxhash.xxh64_intdigest(raw))]
        return np.array([rank] if token == raw else self._merge(raw), dtype="<u4").tobytes()

    def _merge(self, word: bytes) -> list[int]:
        """Merge neighbours by rank, leftmost first among equals.

        Symbol i spans ``word[i:end[i]]`` and the next one starts at ``end[i]``; an
        absorbed symbol's end is 0. A heap entry holds where the merged pair starts and ends and is
        stale once those are no longer two neighbours.
        """
        n, ranks = len(word), self._ranks
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle], before[stop] = stop, 0, i
            if stop < n and (r := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
            if (p := before[i]) >= 0 and (r := ranks.get(word[p:stop])) is not None:
                heapq.heappush(heap, (r, p, stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i:end[i]]])
            i = end[i]
        return out


_codecs: dict[int, ByteBpe] = {}


def _codec(shared) -> ByteBpe:
    """The worker's codec for a broadcast rank file, built once."""
    if shared.id not in _codecs:
        _codecs[shared.id] = ByteBpe.from_rank_file(shared.value)
    return _codecs[shared.id]


class Tokenizer:
    """Encodes and decodes columns with the vocabulary of a rank file."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as f:
            shared = spark.sparkContext.broadcast(SharedRanks(f.read()))

        @F.pandas_udf("binary")
        def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(shared.value)
            for batch in texts:
                yield pd.Series([codec.encode(t or "") for t in batch], dtype=object)

        @F.pandas_udf("binary")
        def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(shared.value)
            for batch in ids:
                yield pd.Series([codec.decode(i or b"") for i in batch], dtype=object)

        @F.pandas_udf("ids binary, raw binary")
        def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codec = _codec(shared.value)
            for batch in texts:
                ids = [codec.encode(t or "") for t in batch]
                yield pd.DataFrame({"ids": ids, "raw": [codec.decode(i) for i in ids]}, dtype=object)

        small_batches(spark)
        self._encode, self._decode, self._both = (u.asNondeterministic() for u in (encode, decode, both))

    def encode(self, docs: DataFrame, text: str = "text", ids: str = "token_ids") -> DataFrame:
        """Add the ids of each whole text, replacing a column of that name; a null text has none."""
        return docs.withColumn(ids, self._encode(docs[text]))

    def decode(self, docs: DataFrame, ids: str = "token_ids", raw: str = "decoded") -> DataFrame:
        """Add the bytes that the ids stand for, replacing a column of that name."""
        return docs.withColumn(raw, self._decode(docs[ids]))

    def round_trip(self, docs: DataFrame, text: str = "text", ids: str = "token_ids", raw: str = "decoded") -> DataFrame:
        """Add the ids and what they decode to, in one pass over the texts."""
        return (docs.withColumn("_both", self._both(docs[text]))
                .withColumns({ids: F.col("_both.ids"), raw: F.col("_both.raw")}).drop("_both"))


class SharedRanks:
    """Content of a rank file with a stable identity."""

    def __init__(self, content: bytes):
        self.value, self.id = content, xxhash.xxh64_intdigest(content)


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again and return digests of both.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (the decoded bytes, equal to the text's).
    """
    tokenizer = Tokenizer(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return tokenizer.round_trip(docs).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

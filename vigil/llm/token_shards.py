"""Token ids of a corpus in binary shard files with keyed access.

Layout of a folder: ``<shard>.ids`` holds nothing but token ids, document after
document in key order, two bytes each where the vocabulary allows and four
otherwise. ``<shard>.index`` holds the shard's keys, where each document starts, and
a minimal perfect hash from key to document with a stored fingerprint, so that one
key is found in constant time and a foreign key is refused. The manifest has one
row per shard with its range of keys and the number of ids in all shards before it.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.common import small_batches, stored, tokenizer_file
from vigil.llm.perfect_hash import PerfectHash, mixed
from vigil.session import new_work_dir
from vigil.sources.tables import read_table

#: Most pieces of text whose ids a worker remembers.
REMEMBERED_PIECES = 500_000

#: Pieces handed to the tokenizer at once.
_PIECES_AT_ONCE = 20_000

#: How a byte-level vocabulary writes a space.
_SPACE = "\u0120"

_MANIFEST = "shard string, first_key long, last_key long, documents long, tokens long"


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word of a batch once.

    Such a tokenizer never merges across a space that a word follows, so a text can
    be cut there; texts with other white space after a space are encoded whole.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if max(self._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self._end = np.array([end_id], dtype=self.dtype).tobytes()
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=self.dtype).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_after_space(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with a space before it, from one text of them all: only a piece's
        first token begins with a space."""
        ids = np.array(self._tokenizer.encode_batch_fast([" " + " ".join(pieces)], add_special_tokens=False)[0].ids, dtype=self.dtype)
        edges = [*np.flatnonzero(self._opens[ids]).tolist(), len(ids)]
        return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text with the end id appended, as raw bytes."""
        from vigil.llm.byte_bpe import _LOOSE_SPACE

        for text in texts:
            if _LOOSE_SPACE.search(text):
                yield self._ids([text])[0] + self._end
                continue
            first, *rest = text.split(" ")
            new = list(set(rest).difference(self._known))
            if new and len(self._known) + len(new) > REMEMBERED_PIECES:
                self._known.clear()
                new = list(set(rest))
            for i in range(0, len(new), _PIECES_AT_ONCE):
                part = new[i:i + _PIECES_AT_ONCE]
                self._known.update(zip(part, self._ids_after_space(part), strict=True))
            yield self._ids([first])[0] + b"".join(map(self._known.__getitem__, rest)) + self._end


_encoders: dict[tuple[int, int], PieceEncoder] = {}


def _encoder(definition: str, end_id: int) -> PieceEncoder:
    """The worker's encoder for a tokenizer, built once."""
    key = (hash(definition), end_id)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(definition, end_id)
    return _encoders[key]


class ShardIndex:
    """Keys, document starts and the key lookup of one shard."""

    def __init__(self, keys: np.ndarray, starts: np.ndarray, nulls: int, itemsize: int,
                 displacements: np.ndarray, documents: np.ndarray, fingerprints: np.ndarray):
        self.keys, self.starts, self.nulls, self.itemsize = keys, starts, int(nulls), int(itemsize)
        self._hash = PerfectHash(len(documents), displacements)
        self._documents, self._fingerprints = documents, fingerprints

    @classmethod
    def build(cls, keys: np.ndarray, starts: np.ndarray, nulls: int, itemsize: int) -> "ShardIndex":
        """keys ascending, the first ``nulls`` of them missing; a repeated key leads to its first document."""
        distinct, first = np.unique(keys[nulls:], return_index=True)
        h = mixed(distinct)
        table = PerfectHash.build(h)
        documents, fingerprints = np.zeros(len(h), dtype=np.uint32), np.zeros(len(h), dtype=np.uint32)
        if len(h):
            at = table.slots(h)
            documents[at], fingerprints[at] = first + nulls, h >> np.uint64(32)
        return cls(keys, starts, nulls, itemsize, table.displacements, documents, fingerprints)

    def save(self, stream) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, keys=self.keys, starts=self.starts, nulls=self.nulls, itemsize=self.itemsize,
                 displacements=self._hash.displacements, documents=self._documents, fingerprints=self._fingerprints)
        stream.write(buffer.getvalue())

    @classmethod
    def load(cls, content: bytes) -> "ShardIndex":
        with np.load(io.BytesIO(content)) as z:
            return cls(**{k: z[k] for k in z.files})

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key's (first) document in the shard, -1 for a key that is not there."""
        if not len(self._documents):
            return np.full(len(keys), -1)
        h = mixed(keys)
        at = self._hash.slots(h)
        return np.where(self._fingerprints[at] == (h >> np.uint64(32)), self._documents[at].astype(np.int64), -1)


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, write the shards into ``folder`` and return the manifest.

    Documents are ranged over shards by key, so shards and their contents ascend; missing
    keys come first, repeated keys keep all their documents, a null text holds the end id
    alone. A task that runs twice writes twice under different names; the manifest names
    the files of the run that counted. The folder is reached with pyarrow's file systems.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, files, shard = None, None, uuid.uuid4().hex
        keys, sizes, nulls = [], [], 0
        payload = None
        for batch in batches:
            if payload is None:
                encoder = _encoder(definition.value, end_id)
                files, path = FileSystem.from_uri(folder)
                files.create_dir(path, recursive=True)
                payload = files.open_output_stream(f"{path}/{shard}.ids")
            nulls += batch.column(0).null_count
            keys.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            for ids in encoder.encode([t or "" for t in batch.column(1).to_pylist()]):
                payload.write(ids)
                sizes.append(len(ids) // encoder.dtype.itemsize)
        if payload is None:
            return
        payload.close()
        all_keys, starts = np.concatenate(keys), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        with files.open_output_stream(f"{path}/{shard}.index") as f:
            ShardIndex.build(all_keys, starts, nulls, encoder.dtype.itemsize).save(f)
        known = all_keys[nulls:]
        yield pa.RecordBatch.from_pydict({
            "shard": [shard], "first_key": pa.array([int(known[0]) if len(known) else None], pa.int64()),
            "last_key": pa.array([int(known[-1]) if len(known) else None], pa.int64()),
            "documents": [len(sizes)], "tokens": [int(starts[-1])]})

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    manifest = stored(ordered.mapInArrow(write, _MANIFEST), "token-manifest")
    before = Window.orderBy(F.col("first_key").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_shards(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the shards: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``token_ids`` as little-endian unsigned 32-bit integers.

    Each key is looked up through the shard's perfect hash; documents without a key, or
    after the first of a repeated key, are found by their position.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.itertuples():
                with files.open_input_stream(f"{path}/{row.shard}.index") as f:
                    index = ShardIndex.load(f.read())
                at = index.find(index.keys)
                at[:index.nulls] = 0
                repeated = np.concatenate([[False], np.diff(index.keys) == 0]) | (np.arange(len(at)) < index.nulls)
                at = np.where(repeated, np.arange(len(at)), at)
                sizes = np.diff(index.starts)
                with files.open_input_file(f"{path}/{row.shard}.ids") as f:
                    for i in range(0, len(at), 1000):
                        part = at[i:i + 1000]
                        ids = [np.frombuffer(f.read_at(int(sizes[d]) * index.itemsize, int(index.starts[d]) * index.itemsize),
                                             dtype=f"<u{index.itemsize}").astype("<u4").tobytes() for d in part]
                        keys = pd.Series(index.keys[part], dtype="Int64").mask(part < index.nulls)
                        yield pd.DataFrame({"key": keys, "start": row.start + index.starts[part],
                                            "n_tokens": sizes[part], "token_ids": ids})

    shards = manifest.select("shard", "start").repartition(F.col("shard"))
    return shards.mapInPandas(read, "key long, start long, n_tokens long, token_ids binary")


def token_file_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to shard files and report what the files hold.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end
    id, 2) and ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers.
    """
    folder = new_work_dir(spark, "token-shards")
    manifest = write_token_shards(read_table(spark, root, "documents"), folder,
                                  tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return read_token_shards(manifest, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))

"""Token files: whole round trip against the tokenizer itself, and keyed access."""

import os

import numpy as np
from tokenizers import Tokenizer

from vigil.llm.perfect_hash import mixed
from vigil.llm.token_shards import ShardIndex, read_token_shards, write_token_shards
from vigil.session import new_work_dir

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_every_document_in_order(spark):
    texts = [None, "", " ", "It's a test.", "a  b \n c ", "<|endoftext|>", "mot été 北京 " * 500, "same", "same"]
    rows = [(i * 10 - 30, t, 1) for i, t in enumerate(texts)] + [(None, "no key", 1), (None, "nor here", 1), (20, "same key", 1)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, key int")
    folder = new_work_dir(spark, "test-shards")
    got = read_token_shards(write_token_shards(docs, folder, JSON, end_id=2), folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(JSON)
    tokenizer.encode_special_tokens = True
    want = sorted((-(10**9) if k is None else k, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for k, t, _ in rows)
    have = [(-(10**9) if r.key is None else r.key, np.frombuffer(r.token_ids, dtype="<u4").tolist()) for r in got]
    assert sorted(have) == want and [k for k, _ in have] == [k for k, _ in want]
    assert [r.start for r in got] == np.concatenate([[0], np.cumsum([len(i) for _, i in have])[:-1]]).tolist()
    assert all(r.n_tokens == len(i) for r, (_, i) in zip(got, have, strict=True))


def test_no_documents_no_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = new_work_dir(spark, "test-shards")
    assert read_token_shards(write_token_shards(docs, folder, JSON, end_id=2), folder).count() == 0


def test_index_refuses_foreign_keys():
    keys = np.arange(0, 5000, 5)
    index = ShardIndex.build(keys, np.arange(len(keys) + 1), 0, 2)
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(np.arange(1, 5000, 5)) == -1).all()
    assert len(np.unique(mixed(keys))) == len(keys)

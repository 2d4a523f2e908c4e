"""Byte-level BPE against the tiktoken library and as an exact round trip."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Tokenizer
from vigil.llm.perfect_hash import PerfectHash, mixed

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

# Texts made up for the test: contractions, runs of white space, long words, several scripts.
ODD = ["", " ", "  a", "a  ", "a \n b", "a\n b\n\n  c ", "it's we'll 's '", "ab" * 3000, "x" * 5000, "été 北京 123٣ 😀‍👩",
       "a  b  c", "tab\t tab", "<|endoftext|>", "\x1c x \x1f", "don't\r\n stop"]


@pytest.fixture(scope="module")
def both():
    with open(RANKS, "rb") as f:
        content = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    return ByteBpe(ranks), tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids(codec, text):
    return np.frombuffer(codec.encode(text), dtype="<u4").tolist()


@pytest.mark.parametrize("text", ODD)
def test_ids_of_odd_texts(both, text):
    assert ids(both[0], text) == both[1].encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abthein '\n\t.!1é北 ")), max_size=60))
def test_ids_of_random_texts(both, text):
    assert ids(both[0], text) == both[1].encode_ordinary(text)
    assert both[0].decode(both[0].encode(text)) == text.encode()


def test_column_round_trip_with_nulls_and_clashing_names(spark):
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, None, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").withColumnRenamed("token_ids", "other")
    tokenizer = Tokenizer(spark, RANKS)
    out = tokenizer.decode(tokenizer.encode(docs, ids="other"), ids="other").collect()
    assert {r.doc_id: bytes(r.decoded) for r in out} == {i: (t or "").encode() for i, t, _ in rows}
    both = tokenizer.round_trip(docs).collect()
    assert {r.doc_id: bytes(r.decoded) for r in both} == {i: (t or "").encode() for i, t, _ in rows}
    assert tokenizer.encode(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 5, 1000, 20000])
def test_perfect_hash_fills_every_slot_once(n):
    keys = mixed(np.arange(n) * 7 - 3)
    index = PerfectHash.build(keys)
    if n:
        assert sorted(index.slots(keys)) == list(range(n))
        assert [index.slot(int(k)) for k in keys[:50]] == index.slots(keys[:50]).tolist()

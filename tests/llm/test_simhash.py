"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import pytest
import xxhash

from vigil.llm import simhash
from vigil.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def slow_groups(values, radius):
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius:
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("text", [None, "", " \t", "One", "One TWO", "a b c", "a b c d " * 40, "É é x y z"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2])
@pytest.mark.parametrize("members", [2, 1000])
def test_links_connect_exactly_the_near_values(spark, monkeypatch, radius, members):
    monkeypatch.setattr(simhash, "TREE_MEMBERS", members)
    rng = random.Random(radius)
    values = set()
    for _ in range(12):
        v = rng.getrandbits(64)
        for _ in range(4):
            values.add(v)
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    values = [simhash._signed(v) for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "v long"), radius)
    got = {v: v for v in values} | {r.node: r.component for r in connected_components(links).collect()}
    masked = {v: v & (1 << 64) - 1 for v in values}
    want = slow_groups(list(masked.values()), radius)
    same = lambda g, a, b: g[a] == g[b]
    assert all(same(got, a, b) == same(want, masked[a], masked[b]) for a in values for b in values)


def test_groups_of_odd_documents(spark):
    rows = [(5, None), (3, ""), (9, "a b c d e"), (7, "A b  c\nd e"), (8, "something else here"), (8, "something else here"),
            (None, "no id at all, alone")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, -1), (3, 3), (5, 3), (7, 7), (8, 8), (8, 8), (9, 7)]
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {900: 900, 901: 900}


def test_one_row_stays_of_each_group(spark):
    rows = [(None, "a b c d"), (1, "a b c d"), (None, "e f g h"), (None, "E f g h"), (5, "i j k l"), (5, "i j k l"), (5, "m n o p")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, _row int")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [(0, "e f g h"), (1, "a b c d"), (5, "i j k l"), (5, "m n o p")]

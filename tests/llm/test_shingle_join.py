"""Similar shingle sets against a comparison of all pairs."""

import random

import numpy as np
import pytest

from vigil.llm import shingle_join


def slow_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def similar(a, b, percent=90):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def test_sets():
    for text in (None, "", " \n", "One", "one two", "a b c", "A b c a b c a", "é É x y"):
        assert len(shingle_join.shingle_set(text)) == len(slow_set(text))
    hashes = shingle_join.shingle_set
    assert list(hashes("One two")) == list(hashes("one\tTWO")) != list(hashes("two one"))
    assert set(hashes("a b c d")) & set(hashes("b c d")) and not set(hashes("b c")) & set(hashes("b c d"))


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("n", [9, 10, 19, 20, 37, 60, 300, 3000])
def test_linked_sets_share_a_tile(n, percent):
    rng = np.random.default_rng(n + percent)
    for _ in range(150):
        a = rng.integers(0, 1 << 64, n, dtype=np.uint64)
        union = n + int(rng.integers(0, n * (100 - percent) // percent + 1))
        shared = min(n, -(-percent * union // 100))  # just enough
        b = np.unique(np.concatenate([a[:shared], rng.integers(0, 1 << 64, union - n, dtype=np.uint64)]))
        a = np.unique(a)
        assert similar(set(a.tolist()), set(b.tolist()), percent)
        assert len(a) == len(b) == shared or set(shingle_join.tile_keys(a, percent)) & set(shingle_join.tile_keys(b, percent))
        differing = int(np.bitwise_count((shingle_join.bitmap(a) ^ shingle_join.bitmap(b)).view(np.uint64)).sum())
        assert differing <= len(set(a.tolist()) ^ set(b.tolist()))


@pytest.mark.parametrize("broadcast", [0, 500_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, broadcast):
    monkeypatch.setattr(shingle_join, "BROADCAST_ROWS", broadcast)
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "one", "One", "one two", "one two three"]
    for length in (12, 25, 60, 200):
        for _ in range(3):
            words = rng.choices(vocabulary, k=length)
            for _ in range(14):  # a drifting chain, whose ends are not similar
                texts.append(" ".join(words))
                words = list(words)
                for _ in range(rng.choice([0, 1, 1, length // 60 + 1])):
                    words[rng.randrange(length)] = rng.choice(vocabulary)
                words += rng.choices(vocabulary, k=rng.choice([0, 0, 1]))
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string, node int")).collect()
    sets = [slow_set(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        before = list(group)
        for i, a in enumerate(sets):
            for j in range(i):
                if group[i] != group[j] and similar(a, sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if before == group:
            break
    assert sorted(map(tuple, got)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]
    assert len(set(group)) < len(group) - 20


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "x y z"), (4, "x y z"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or -1), r.n_shingles, r.component_id or -1) for r in shingle_join.similar_documents(docs).collect())
    assert got == [(-1, 0, -1), (-1, 2, 4), (4, 1, 4), (4, 1, 4), (4, 2, 4)]
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0

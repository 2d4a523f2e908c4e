"""Wu-Manber search against a plain comparison of all windows."""

import random
import re

from vigil.llm import decontamination as d


def slow(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    w, hit, found = split(text), set(), set()
    for item, item_text in items:
        v = split(item_text)
        m = min(window, len(v))
        for i in range(len(v) - m + 1 if m else 0):
            for j in range(len(w) - m + 1):
                if w[j:j + m] == v[i:i + m]:
                    hit |= set(range(j, j + m))
                    found.add(item)
    return len(w), len(hit), sorted(x for x in found if x is not None)


def test_search_matches_plain_comparison(spark, monkeypatch):
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choice(["a", "b", "É", "d9"]) for _ in range(n))
    items = [("i1", some(14)), ("i2", some(30)), ("i2", some(11)), ("i3", "a B"), ("i4", None), ("i5", "!?"), (None, some(12)),
             ("i6", some(5)), ("i1", None)]
    texts = [None, "", "...", "a-b", "a", *(some(rng.randrange(60)) + rng.choice([" ", ", "]) + rng.choice(items[:3])[1].upper().replace("É", "É")
                                          for _ in range(40)), some(3000)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for limit in (2_000_000, 20):  # one pass, and several
        monkeypatch.setattr(d, "WORDS_PER_PASS", limit)
        got = d.find_passages(docs, benchmark).select("doc_id", "found.*", d.covered_words("found.spans").alias("n_hit")).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: slow(t, items) for i, t in enumerate(texts)}
    clean = d.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(texts) if not slow(t, items)[1]}
    assert d.clean_documents(docs, benchmark.limit(0)).count() == len(texts)
    assert d.clean_documents(docs.limit(0), benchmark).count() == 0

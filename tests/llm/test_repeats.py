"""Removal of repeated passages against a comparison of all passages."""

import random

import pytest

from vigil.llm import repeats


def slow(docs, length=repeats.LENGTH):
    seen, out = set(), {}
    for doc, text in sorted((d, t or "") for d, t in docs if d is not None):
        raw = text.encode()
        gone = set()
        for i in range(len(raw) - length + 1):
            part = raw[i:i + length]
            if part in seen:
                gone |= set(range(i, i + length))
            seen.add(part)
        out[doc] = len(gone), bytes(b for i, b in enumerate(raw) if i not in gone)
    return out


def corpus(rng):
    """Made-up texts that share passages at all kinds of edges, with periodic and very similar ones."""
    some = lambda n, letters="abcdé \n": "".join(rng.choice(letters) for _ in range(n))
    shared = [some(n) for n in (99, 100, 101, 150, 400, 1500)]
    docs = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, some(2000), *shared]
    for _ in range(60):
        docs.append(some(rng.randrange(150)) + rng.choice(shared) + some(rng.randrange(150)) + rng.choice(shared)[rng.randrange(30):])
    for _ in range(30):  # near copies
        t = list(shared[5])
        for _ in range(rng.randrange(4)):
            t[rng.randrange(len(t))] = "#"
        docs.append("".join(t))
    docs += [docs[20], docs[20]]
    rng.shuffle(docs)
    return [(7 * i - 50, t) for i, t in enumerate(docs)]


@pytest.mark.parametrize("members", [500, 3])
def test_removes_exactly_the_repeated_bytes(spark, monkeypatch, members):
    monkeypatch.setattr(repeats, "ARRAY_MEMBERS", members)
    docs = corpus(random.Random(members))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, doc string").repartition(5)
    got = {r.doc_id: (sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in repeats.without_repeats(df).collect()}
    want = slow(docs)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert got == want


def test_repeated_rows_and_missing_keys_lose_nothing(spark):
    text = "".join(random.Random(3).choices("abc ", k=500))
    df = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert all(bytes(r.kept).decode() == text for r in repeats.without_repeats(df).collect())
    assert repeats.without_repeats(df.limit(0)).count() == 0


def test_long_texts_are_taken_in_parts(monkeypatch):
    rng = random.Random(5)
    text = bytes(rng.choice(b"abcd") for _ in range(5000))
    whole = repeats.anchors(text)
    monkeypatch.setattr(repeats, "_PART", 700)
    assert all((a == b).all() for a, b in zip(whole, repeats.anchors(text), strict=True))


def test_anchors_at_the_end_of_the_last_part(monkeypatch):
    rng = random.Random(6)
    text = bytes(rng.choice(b"abcd") for _ in range(1600))
    whole = {n: repeats.anchors(text[:n]) for n in range(650, 1600)}
    monkeypatch.setattr(repeats, "_PART", 700)
    for n, expected in whole.items():
        assert all(a.tolist() == b.tolist() for a, b in zip(expected, repeats.anchors(text[:n]), strict=True))


def test_texts_are_searched_for_anchors_once(spark, monkeypatch):
    seen, search = spark.sparkContext.accumulator(0), repeats._sampled

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield from search([batch])

    monkeypatch.setattr(repeats, "_sampled", counted)
    text = "".join(random.Random(4).choices("abc ", k=300))
    df = spark.createDataFrame([(i, text + str(i)) for i in range(20)], "doc_id long, text string").repartition(3)
    assert repeats.repeated(df).count() == 19
    assert seen.value == 20

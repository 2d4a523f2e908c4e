"""The weak-label classifier on held-out made-up documents."""

import random

from vigil.llm import quality


def test_posterior_follows_the_better_voters():
    patterns = {(-1, -1, -1): 800, (1, -1, 1): 60, (-1, 1, 1): 60, (-1, -1, 1): 5, (1, -1, 0): 40, (0, 0, 0): 10}
    found = quality.posterior_labels(patterns)
    assert found[(-1, -1, -1)] < 0.05 < 0.5 < min(found[(1, -1, 1)], found[(-1, 1, 1)])
    assert quality.posterior_labels({}) == {}


def test_held_out_documents(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "len", "su"]) for _ in range(rng.randrange(1, 4)))
    prose = lambda: " ".join(word() for _ in range(80))
    kinds = [prose, prose, lambda: prose().upper().replace(" ", "!! "), lambda: " ".join([word()] * 80),
             lambda: prose() + " xenofoul " + word()]  # a made-up insult that only annotations know
    docs = [(i, kinds[i % 5]()) for i in range(600)]
    labels = [(i, int(i % 5 not in (2, 3)), int(i % 5 == 4)) for i in range(300)]
    odd = [(900, None), (901, ""), (902, "word"), (None, prose())]
    df = spark.createDataFrame([(*d, "own") for d in docs + odd], "doc_id long, text string, quality string")
    marks = spark.createDataFrame(labels + [(5, None, None), (7, 1, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.unfit for r in quality.scored(df, marks).collect()}
    wrong = [i for i in range(300, 600) if (got[i] >= quality.REJECT_FROM) != (i % 5 > 1)]
    assert len(wrong) <= 6 and len(got) == 604
    kept = quality.fit_documents(df, marks.limit(0))  # the heuristics alone tell shouting and repetition
    left = [r.doc_id for r in kept.select("doc_id").collect() if r.doc_id is not None and r.doc_id < 600]
    assert kept.columns == df.columns
    assert sum(i % 5 in (2, 3) for i in left) <= 6 and sum(i % 5 in (0, 1, 4) for i in left) >= 354


def test_words_count_whole_and_in_scripts_without_spaces(spark):
    # Made-up texts: insults that begin like harmless words, and one in the middle of Chinese clauses.
    rng = random.Random(4)
    latin = lambda word: " ".join([*rng.choices(["tari", "molen", "sur", "lenta", "rimo"], k=20), word, "tari"])
    han = lambda word: "".join(rng.choices("天地山水火木金土日月", k=12)) + word + "".join(rng.choices("天地山水火木金土日月", k=5)) + "。"
    bad = lambda: [latin("pathetic"), latin("worthless"), han("笨蛋")]
    good = lambda: [latin("path"), latin("worth"), han("")]
    rows = [(t, u, 1.0) for _ in range(20) for texts, u in ((bad(), 1.0), (good(), 0.0)) for t in texts]
    scorer = quality.Scorer.train(spark.createDataFrame(rows, "text string, unfit double, weight double"))
    assert min(map(scorer.score, bad())) > 0.5 > max(map(scorer.score, good()))

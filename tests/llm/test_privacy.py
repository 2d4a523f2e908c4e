"""Personal data by pattern against plain regular expressions, and words that disclose an entity."""

import random
import re

from pyspark.sql import functions as F

from vigil.llm import privacy

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

# Addresses and numbers made up for the test.
TEXTS = [None, "", "no data", "a@b.c@d.e x_y@h.org.", "é é me@x.io, 1.2.3.4.5.6.7.8 300.1.1.1 00255.0.0.1", "+1 (555) 010-9999 +12 34",
         "4111 1111 1111 1111 and 4111-1111-1111-1112", "a@b.c" * 50, "1" * 20000, "a" * 20000 + "@", "😀 z@z.zz 😀 q@q.qq",
         "+4111111111111111", "x@y", "1.2.3", "-@-.-"]


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_spans_and_replacement(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    got = privacy.with_private_spans(docs).withColumn("clean", privacy.sanitised(F.col("text"), F.col("spans"))).collect()
    for r in got:
        want = sorted((m.start(), list(BASE).index(k), k, m.end()) for k, p in BASE.items()
                      for m in re.finditer(p, r.text or "") if valid(k, m[0]))
        assert [(s.start, s["rank"], s.kind, s.end) for s in r.spans] == want
    clean = {r.doc_id: r.clean for r in got}
    assert clean[0] is None and clean[2] == "no data" and clean[10] == "😀 <EMAIL> 😀 <EMAIL>"
    assert privacy.sanitised_documents(docs).columns == docs.columns
    assert privacy.sanitised_documents(docs.limit(0)).count() == 0


def test_words_around_long_runs_without_letters(spark):
    # Made-up texts with long runs of digits, signs and letters of a script without spaces.
    docs = spark.createDataFrame([("One " + run * 20000 + " two",) for run in ("7", "=-", " ")] + [("One " + "漢、" * 3000 + " two",)], "text string")
    assert [r[0] for r in docs.select(privacy._words(F.col("text"))).collect()] == [["one", "two"]] * 4


def test_words_beside_one_entity_only_are_disclosive(spark):
    # A made-up nickname that always stands near one made-up address, in different surroundings.
    near = [f"the {w} Zorblax wrote from zb@x.org about {w}" for w in ("red", "green", "blue", "old")]
    other = [f"the {w} plan of somebody" for w in ("red", "green", "blue", "old", "new", "big")]
    copies = ["unique words qwerty near cc@x.org here"] * 5
    docs = spark.createDataFrame(list(enumerate([*near, *other, *copies, "Then ZORBLAX left."])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised_documents(docs).collect()}
    assert clean[15] == "Then <TERM> left."
    assert "<TERM>" in clean[0] and "the" in clean[0] and clean[4] == other[0]
    assert clean[10] == "unique words qwerty near <EMAIL> here"


def test_a_name_far_from_the_address_is_disclosive(spark):
    # A made-up name in the body of texts that a made-up address signs, with unrelated words between them.
    fill = lambda i: " ".join(f"{a}{b}" for a in ("ka", "lo", "mi", "ne")[i:] + ("ka", "lo", "mi", "ne")[:i] for b in ("ra", "su", "to", "vi", "we"))
    signed = [f"Quenlor met us. {fill(i)} {i} {fill(i)} qq@x.org" for i in range(4)]
    other = [f"We met them. {fill(i % 4)} us {i}" for i in range(9)]
    docs = spark.createDataFrame(list(enumerate([*signed, *other, "Ask Quenlor."])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised_documents(docs).collect()}
    assert clean[13] == "Ask <TERM>." and clean[4] == other[0]
    assert all(clean[i] == signed[i].replace("Quenlor", "<TERM>").replace("qq@x.org", "<EMAIL>") for i in range(4))


def test_a_shared_address_leaves_common_words_alone(spark):
    # Made-up texts that nearly all share one made-up address; only one made-up name belongs to the other address.
    common = [f"the plan and team notes {w} ask hi@x.org" for w in ("red", "green", "blue", "old", "new", "big", "odd")]
    plain = [f"ask the plan and team notes {w}" for w in ("tall", "wide", "deep", "low", "high")]
    named = [f"Ly sent the {w} team notes ly@x.org" for w in ("first", "second", "third")]
    chinese = [f"请问{w}王小明在吗 wang@x.org" for w in ("今天", "昨日", "明早")] + [f"请问{w}有人在吗" for w in "东西南北中"]
    docs = spark.createDataFrame(list(enumerate([*common, *plain, *named, *chinese])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised_documents(docs).collect()}
    assert [clean[i] for i in range(12)] == [t.replace("hi@x.org", "<EMAIL>") for t in (*common, *plain)]
    assert clean[12] == "<TERM> <TERM> the first team notes <EMAIL>"  # "sent" stands in no other text either
    assert "王" not in clean[15] and "明在" not in clean[15] and "请问" in clean[15] and clean[18] == chinese[3]


def slow_terms(docs):
    """Disclosive words by their definition, for texts without scripts that lack spaces."""
    texts = {t: set(re.findall(r"[^\W\d_]+", t.lower())) for t in docs}
    entities = {t: set(re.findall(r"[a-z]+@[a-z]+\.[a-z]+", t)) for t in texts}
    found = set()
    for e in set().union(*entities.values()):
        with_e = [t for t in texts if e in entities[t]]
        for w in set().union(*(set(re.findall(r"[^\W\d_]+", re.sub(r"\S+@\S+", " ", t))) for t in with_e)):
            both, with_w = sum(w in re.sub(r"\S+@\S+", " ", t).split() for t in with_e), sum(w in s for s in texts.values())
            if both >= 3 and with_w <= 2 * both and len(texts) * both >= 2 * with_w * len(with_e):
                found.add(w)
    return found


def test_terms_equal_a_plain_recount(spark):
    rng = random.Random(2)
    names, people = [f"{a}{b}" for a in "klmnp" for b in ("a", "eo", "i")], [f"{c}@site.org" for c in "abcd"]
    texts = []
    for _ in range(60):
        person = rng.choice(people)
        chosen = rng.sample(names[:3 * people.index(person) + 4], 3)
        texts.append(" ".join([*chosen, rng.choice([person, "", ""])]))
    texts += texts[:20]  # copies count once
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_spans", privacy.personal_spans(F.col("text")))
    assert {r.term for r in privacy.disclosive_terms(docs).collect()} == slow_terms(texts)


def test_many_matches_in_one_text(spark):
    text = " ".join(f"u{i}@x.org" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = docs.select(F.size(privacy.personal_spans(F.col("text"))).alias("n"),
                      privacy.sanitised(F.col("text"), privacy.personal_spans(F.col("text"))).alias("clean")).first()
    assert row.n == 20_000 and row.clean == " ".join(["<EMAIL>"] * 20_000)


def test_many_disclosive_words_in_one_text(spark):
    # Made-up words and one made-up name without spaces, in three texts with one made-up address.
    words = [f"{a}{b}{c}" for a in "KLMNPRST" for b in "aeiouäöü" for c in ("nd", "RK", "ß", "mmel", "σος")]
    signed = [f"{' '.join(words)} 王小明 {i} ww@x.org" for i in range(3)]
    other = [f"plain text {i}" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate([*signed, *other, f"{words[0]}x {words[1]}-{words[0]}王小明王小"])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised_documents(docs).collect()}
    assert [clean[i] for i in range(3)] == [f"{'<TERM> ' * (len(words) + 1)}{i} <EMAIL>" for i in range(3)]
    assert [clean[i] for i in range(3, 9)] == other
    assert clean[9] == f"{words[0]}x <TERM>-{words[0]}<TERM><TERM>"

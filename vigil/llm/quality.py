"""Rejecting unfit documents with a classifier trained from weak labels.

Several heuristics and any human annotations each vote on a document, or abstain.
Expectation-maximisation over the counts of all vote patterns in the corpus
estimates how often each voter is right, without knowing the truth. The
resulting posterior labels train one linear scorer over hashed features, which
then judges every document, annotated or not.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import free_name, small_batches, stored
from vigil.llm.perfect_hash import mixed
from vigil.sources.tables import read_table

#: About how many annotated documents the scorer is trained on at most, and how many others, chosen by a hash.
TRAINING_ROWS = 20_000

#: What a document counts in training when nobody judged or accused it of abuse: insults that only annotators
#: know stand in such documents too.
SILENCE = 0.1

#: A document goes when its probability of being unfit reaches this. Above one half, so that clean documents stay.
REJECT_FROM = 0.7

#: English insults; a document that holds one gets an "abusive" vote.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

#: Examples that one task learns from.
TASK_ROWS = 10_000

#: Passes over the examples, the penalty on large weights, and how many features a long text has, which bounds the steps.
_PASSES, _SMALLNESS, _MOST_FEATURES = 10, 1e-2, 2_000

_BUCKETS, _TO_BUCKET = 1 << 18, np.uint64(64 - 18)
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_INSULT = re.compile(rf"\b(?:{'|'.join(INSULTS)})\b", re.IGNORECASE)

#: Base of the hashes of words and n-grams. Its powers tell the places in a word apart and repeat after this many letters.
_BASE, _CYCLE = np.uint64(0x9E3779B97F4A7C15), 256
_POWERS = np.multiply.accumulate(np.full(_CYCLE, _BASE))

#: What each voter measures (a share from 0 to 1), and from where it votes "unfit" and "fit".
FORM_VOTERS = {"shouting": (0.5, 0.2), "symbols": (0.15, 0.05), "repetition": (0.3, 0.05), "fragments": (0.2, 0.03)}


def form(text: str) -> dict[str, float]:
    """Shares that tell shouting, symbol noise, repeated words and word lists from prose."""
    raw, words = text.encode("utf-8", "surrogatepass"), text.split()
    upper, lower = (len(raw) - len(raw.translate(None, x)) for x in (_UPPER, _LOWER))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    n = max(1, len(words))
    return {"shouting": upper / max(1, upper + lower), "symbols": symbols / max(1, len(raw)),
            "repetition": sum(map(eq, words, words[1:])) / n, "fragments": sum(len(w) == 1 and not w.isalnum() for w in words) / n}


def heuristic_votes(text: str) -> list[int]:
    """One vote per heuristic: 1 unfit, -1 fit, 0 none. The last is about abuse."""
    shares = form(text)
    votes = [1 if shares[k] >= bad else -1 if shares[k] < good else 0 for k, (bad, good) in FORM_VOTERS.items()]
    return [*votes, 1 if _INSULT.search(text) else -1]


@cache
def _letters() -> np.ndarray:
    """A hash for every code point that is a letter or a mark on one, 0 for all others."""
    known = np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(0x110000)])
    return np.where(known, mixed(np.arange(1, 0x110001)), np.uint64(0))


def features(text: str) -> np.ndarray:
    """Distinct buckets of all whole words, of all pairs and fours of characters, and of the form in steps of a twentieth.

    Pairs stand for the words of scripts without spaces; fours recognise a word in a form not seen before. Whatever
    is not a letter counts as a space.
    """
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    pairs = codes[:-1] * _BASE + codes[1:]
    fours = pairs[:-2] * _POWERS[1] + pairs[2:]
    inside = codes != 0
    letters, begins = codes[inside], np.flatnonzero((inside & ~np.append(False, inside[:-1]))[inside])
    place = np.arange(len(letters)) - np.repeat(begins, np.diff(begins, append=len(letters)))
    words = np.add.reduceat(letters * _POWERS[place % _CYCLE], begins) if len(begins) else letters
    shares = mixed([100 * i + int(20 * v) for i, v in enumerate(form(text).values())])
    seen = np.zeros(_BUCKETS, dtype=bool)
    for hashes in (pairs, fours, words, shares):
        seen[hashes >> _TO_BUCKET] = True
    return np.flatnonzero(seen)


#: First beliefs about a heuristic and about an annotation: how often it accuses fit and unfit documents. Heuristics
#: look for different faults, so each notices only some of the unfit documents, and accuse only where a fault is plain.
HEURISTIC, ANNOTATION = (0.002, 0.3), (0.01, 0.95)


def posterior_labels(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a document with given votes is unfit; the last voter is the annotation.

    Voters are taken as independent given the truth; an abstention says nothing. At first one in five documents
    counts as unfit. The belief about annotations stays as it is: it holds the classes in place, so that they
    mean what annotators mean, while the accuracy of every heuristic is estimated. False accusations are counted on
    annotated documents only; elsewhere a fault that a single heuristic looks for would pass for its error.
    """
    if not patterns:
        return {}
    votes = np.array(list(patterns), dtype=np.int64)
    counts = np.array(list(patterns.values()), dtype=float)
    first = np.array([HEURISTIC] * (votes.shape[1] - 1) + [ANNOTATION]).T
    prior, said = 0.2, first
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + np.where(
            votes > 0, np.log(said[1] / said[0]), np.where(votes < 0, np.log((1 - said[1]) / (1 - said[0])), 0)).sum(axis=1)
        unfit = 1 / (1 + np.exp(-odds))
        prior = ((unfit * counts).sum() + 1) / (counts.sum() + 5)
        shares = np.stack([(1 - unfit) * (votes[:, -1] != 0), unfit]) * counts
        said = (shares @ (votes > 0) + 5 * first) / (shares @ (votes != 0) + 5)
        said[:, -1] = first[:, -1]
    return dict(zip(patterns, unfit.tolist(), strict=True))


def training_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, unfit, weight``: documents with their posterior probability, up to about ``rows`` annotated and as many others.

    Votes are counted over all documents. Form and abuse are two questions with their own voters; a
    document is unfit if either answer is. An annotation may be missing; of several for one document the worst counts.
    """
    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([heuristic_votes(t or "") for t in texts])

    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("_quality"), F.max("toxic").alias("_toxic"))
    said = lambda column, bad: F.when(F.col(column).isNull(), 0).when(F.col(column) == bad, 1).otherwise(-1)
    key = F.xxhash64("doc_id", "text")
    heard = docs.select("doc_id", key.alias("key"), vote.asNondeterministic()("text").alias("votes")).join(marks, "doc_id", "left")
    voted = stored(heard.select(
        "key", F.concat(F.slice("votes", 1, len(FORM_VOTERS)), F.array(said("_quality", 0))).alias("form"),
        F.concat(F.slice("votes", len(FORM_VOTERS) + 1, 1), F.array(said("_toxic", 1))).alias("abuse"),
        (F.col("_quality").isNotNull() | F.col("_toxic").isNotNull()).alias("annotated")), "votes")
    learned = []
    for question in ("form", "abuse"):
        patterns = {tuple(r[0]): r[1] for r in voted.groupBy(question).count().collect()}  # at most 3 ** voters
        pairs = [(list(k), p) for k, p in posterior_labels(patterns).items()] if patterns else []
        learned.append(docs.sparkSession.createDataFrame(pairs, f"{question} array<int>, _{question} double"))
    shares = {r[0]: int(min(1.0, rows / r[1]) * (1 << 20)) for r in voted.groupBy("annotated").count().collect()}
    chosen = voted.filter(F.pmod("key", F.lit(1 << 20)) < F.when(F.col("annotated"), shares.get(True, 0)).otherwise(shares.get(False, 0)))
    judged = chosen.dropDuplicates(["key"]).join(F.broadcast(learned[0]), "form").join(F.broadcast(learned[1]), "abuse")
    silent = (F.element_at("abuse", -1) == 0) & ~F.array_contains("abuse", 1) & (F.col("_form") < 0.5)
    return docs.select(key.alias("key"), "text").join(F.broadcast(judged.select(
        "key", (1 - (1 - F.col("_form")) * (1 - F.col("_abuse"))).alias("unfit"),
        F.when(silent, SILENCE).otherwise(1.0).alias("weight"))), "key").select("text", "unfit", "weight")


def _learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A logistic model from all examples of a task, by stochastic gradient descent.

    The weights are kept small enough that words shared by many examples count, and not those that single out one example.
    """
    found, aims, counts = [], [], []
    for batch in batches:
        found += [features(t or "").astype(np.int32) for t in batch["text"]]
        aims += batch["unfit"].tolist()
        counts += batch["weight"].tolist()
    if not found:
        return
    mean = sum(counts) / len(counts)
    weights, intercept, scale, step = np.zeros(_BUCKETS), 0.0, 1.0, 0
    kept, kept_intercept, order = np.zeros(_BUCKETS), 0.0, np.random.default_rng(0)
    for passed in range(_PASSES):
        for i in order.permutation(len(found)):
            seen = found[i]
            odds = intercept + scale * weights[seen].sum()
            rate = 1 / (_SMALLNESS * step + 0.25 * _MOST_FEATURES)
            pull = rate * counts[i] / mean * (aims[i] - 1 / (1 + np.exp(-odds)))
            scale *= 1 - rate * _SMALLNESS
            weights[seen] += pull / scale
            intercept += pull
            step += 1
        if passed >= _PASSES // 2:  # the mean of the later passes varies less than any of them
            kept += scale * weights / (_PASSES - _PASSES // 2)
            kept_intercept += intercept / (_PASSES - _PASSES // 2)
    yield pd.DataFrame({"n": [len(found)], "weights": [kept.astype(np.float32).tobytes()], "intercept": [kept_intercept]})


class Scorer:
    """A linear model over hashed features: the probability that a text is unfit."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self._weights, self._intercept = weights, intercept

    @classmethod
    def train(cls, examples: DataFrame) -> "Scorer":
        """From ``text, unfit, weight``; every example counts for both classes by its probability.

        Tasks learn from shares of about ``TASK_ROWS`` examples, and their models are averaged. Without examples of both
        classes nothing is known to be unfit, and the scorer keeps everything.
        """
        examples = stored(examples, "training")
        n, low, high = examples.agg(F.count("*"), F.min("unfit"), F.max("unfit")).first()
        if not n or low > 0.5 or high <= 0.5:
            return cls(np.zeros(_BUCKETS), -10.0)
        tasks = -(-n // TASK_ROWS)
        models = examples.repartition(tasks).mapInPandas(_learned, "n long, weights binary, intercept double").collect()
        mean = lambda values: sum(v * (m.n / n) for v, m in zip(values, models, strict=True))
        return cls(mean([np.frombuffer(m.weights, np.float32).astype(float) for m in models]), mean([m.intercept for m in models]))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self._intercept - self._weights[features(text)].sum())))


def scored(docs: DataFrame, labels: DataFrame, column: str = "unfit") -> DataFrame:
    """Add the probability that each whole text is unfit, replacing a column of that name; null texts count as empty."""
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(Scorer.train(training_labels(docs, labels)))

    @F.pandas_udf("double")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value
        for batch in texts:
            yield pd.Series([scorer.score(t or "") for t in batch], dtype=float)

    return docs.withColumn(column, judge.asNondeterministic()(docs["text"]))


def fit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with their own columns."""
    column = free_name(docs, "_unfit")
    return scored(docs, labels, column).filter(F.col(column) < REJECT_FROM).drop(column)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being unfit and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return scored(docs, read_table(spark, root, "labels")).select(
        "doc_id", "unfit", (F.col("unfit") < REJECT_FROM).alias("keep"))

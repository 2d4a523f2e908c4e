"""Finding and replacing personal data, and terms that would give it away.

Patterns find e-mail addresses, IP addresses, card and telephone numbers. Beyond them,
corpus statistics estimate how much a word discloses: a word that keeps appearing in texts with one
person's data and hardly anywhere else identifies that person even when
the data itself is gone. Words whose disclosure reaches a threshold are replaced too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import free_name, stored
from vigil.sources.tables import read_table

_MAIL = "[A-Za-z0-9._%+-]"

#: Kinds in order, with patterns that begin only where the leftmost match can: at the start of a run of
#: their first characters, or where the previous match ended. Repetitions never give characters back.
PATTERNS = {
    "email": rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A word is disclosive when this many different texts hold it together with the same entity. It can't be for an entity
#: in fewer texts: nothing tells a name from the other words of a single text.
LEAST_TEXTS = 3

#: The word leaves at most this many bits of the entity's information open: log2(texts with the word / texts with both) ...
MOST_OPEN_BITS = 1.0

#: ... and has at least this pointwise mutual information with it, in bits, so that common words beside a common entity stay.
LEAST_SHARED_BITS = 1.0

#: Letters of scripts that are written without spaces; every two or three of them in a row count as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"

#: A whole word in letters of other scripts.
_WORD = rf"(?<!\p{{L}})[\p{{L}}&&[^{_UNSPACED}]]++(?!\p{{L}})"

#: Steps that are gathered before they join a long list, which each addition copies.
_BLOCK = 256


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _in_blocks(items: Column, start: Column, of: str, step: Callable[[Column, Column], Column], empty: Column,
               add: Callable[[Column, Column], Column]) -> Column:
    """Fold ``items`` with ``step`` into a state with fields ``at`` and ``of``; returns the list of each block's ``of``.

    ``of`` starts from ``empty`` in each block, ``at`` goes on.
    """
    cut = lambda listed: F.transform(F.sequence(F.lit(0), F.floor((F.size(listed) - 1) / _BLOCK).cast("int")),
                                     lambda i: F.slice(listed, i * _BLOCK + 1, _BLOCK))
    blocks = F.transform(F.array(items), cut)[0]  # binds the list, which each block would compute anew

    def whole(state: Column, block: Column) -> Column:
        part = F.aggregate(block, F.struct(state.at.alias("at"), empty.alias(of)), step)
        return F.transform(F.array(part), lambda p: F.struct(p.at.alias("at"), add(state[of], p[of]).alias(of)))[0]

    return F.aggregate(blocks, start, whole)


def spans_of(text: Column, kind: str, pattern: Column, valid: Callable[[Column], Column] | None = None) -> Column:
    """All valid matches of a pattern: ``start, rank, kind, end, value``, in code points, end exclusive.

    ``valid`` judges a match; by default its kind does.
    """
    valid = valid or (lambda found: _valid(kind, found))
    ranks = [*PATTERNS, "term"]
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    span_type = "struct<start:int,rank:int,kind:string,end:int,value:string>"
    empty = F.array().cast(f"array<{span_type}>")

    def step(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair["0"])
        end = start + F.length(pair["1"])
        span = F.struct(start.alias("start"), F.lit(ranks.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), pair["1"].alias("value"))
        return F.struct(end.alias("at"), F.when(valid(pair["1"]), F.array_append(state.spans, span))
                        .otherwise(state.spans).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("0"), found.alias("1"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span_type}>>").alias("spans"))
    blocks = _in_blocks(pairs, start, "spans", step, empty, F.array_append)
    return F.when(F.regexp_like(text, pattern), F.flatten(blocks.spans)).otherwise(empty)


def personal_spans(text: Column) -> Column:
    """Spans of all pattern kinds, by start and then kind; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(spans_of(text, kind, F.lit(p)) for kind, p in PATTERNS.items())))


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    text = F.lower(text)
    runs = F.regexp_extract_all(text, F.lit(f"[{_UNSPACED}]{{2,}}"), F.lit(0))

    def rows_of(n: int) -> Column:
        starts = lambda run: F.when(F.length(run) >= n, F.sequence(F.lit(1), F.length(run) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(runs, lambda run: F.transform(starts(run), lambda i: F.substr(run, i, F.lit(n)))))

    spaced = F.array_remove(F.split(text, rf"[[^\p{{L}}]{_UNSPACED}]+"), "")
    return F.array_distinct(F.when(F.regexp_like(text, F.lit(f"[{_UNSPACED}]")), F.concat(spaced, rows_of(2), rows_of(3))).otherwise(spaced))


def disclosive_terms(docs: DataFrame, spans: str = "_spans") -> DataFrame:
    """``doc_id, term``: every document's words whose disclosure reaches the thresholds, in lower case.

    Whole texts are compared, and each counts once however often it was copied. Where no entity occurs in enough
    texts, the corpus is not counted any further.
    """
    none = docs.select("doc_id", F.lit("").alias("term")).limit(0)
    place = F.xxhash64("text").alias("place")
    entities = docs.filter(F.size(spans) > 0).select(
        place, F.explode(F.array_distinct(F.transform(spans, lambda s: F.lower(s.value)))).alias("entity")).distinct()
    recurring = entities.groupBy("entity").agg(F.count("*").alias("entity_texts")).filter(F.col("entity_texts") >= LEAST_TEXTS)
    known = stored(entities.join(recurring, "entity"), "recurring-entities")
    if known.isEmpty():
        return none
    texts = docs.select(place, "text", spans).join(known.select("place").distinct(), "place", "left_semi").dropDuplicates(["place"])
    rest = F.regexp_replace(sanitised(F.col("text"), F.col(spans)), f"<(?:{'|'.join(PATTERNS).upper()})>", " ")
    pairs = texts.select("place", F.explode(_words(rest)).alias("term")).join(known, "place").groupBy("entity", "term").agg(
        F.count("*").alias("together"), F.first("entity_texts").alias("entity_texts"))
    candidates = stored(pairs.filter(F.col("together") >= LEAST_TEXTS), "words-with-entities")
    if candidates.isEmpty():
        return none
    # Each row of a copied text counts as its share, so that partial counts per word are all that is shuffled.
    copies = stored(docs.groupBy(place).count(), "text-copies")
    total = copies.count()
    shared = copies.filter("count > 1").withColumnRenamed("place", "_place")
    counted = docs.select("text", place).join(shared, F.col("place") == F.col("_place"), "left").select(
        F.explode(_words(F.col("text"))).alias("term"), (1 / F.coalesce("count", F.lit(1))).alias("share"))
    known_words = counted.groupBy("term").agg(F.round(F.sum("share")).alias("texts"))
    together, texts = F.col("together"), F.col("texts")
    telling = stored(candidates.join(known_words, "term").filter(
        (F.log2(texts / together) <= MOST_OPEN_BITS)
        & (F.log2(total * together / (texts * F.col("entity_texts"))) >= LEAST_SHARED_BITS)).select("term").distinct(), "disclosive-terms")
    if telling.isEmpty():
        return none
    return docs.select("doc_id", F.explode(_words(F.col("text"))).alias("term")).join(telling, "term", "left_semi")


def with_private_spans(docs: DataFrame, spans: str = "spans") -> DataFrame:
    """Add an array of all spans, patterns and disclosive terms, by start and then kind.

    It replaces a column of that name. Rows that repeat a ``doc_id`` are searched for each other's terms as well.
    """
    found = docs.withColumn(spans, personal_spans(F.col("text")))
    unspaced = lambda term: F.regexp_like(term, F.lit(f"[{_UNSPACED}]"))
    listed = F.array_sort(F.collect_set("term"))
    terms = stored(disclosive_terms(docs.select("doc_id", "text").withColumn("_spans", personal_spans(F.col("text"))))
                   .groupBy("doc_id").agg(listed.alias("_terms")).select(
                       "doc_id", F.concat(F.lit(" "), F.array_join(F.filter("_terms", lambda term: ~unspaced(term)), " "), F.lit(" ")).alias("_terms"),
                       F.array_join(F.reverse(F.filter("_terms", unspaced)), "|").alias("_parts")), "terms")
    if terms.isEmpty():
        return found
    # Words are looked up among the terms: an alternative for each term would be tried at every place of the text.
    text = F.coalesce("text", F.lit(""))
    words = spans_of(text, "term", F.lit(_WORD), lambda word: F.contains("_terms", F.concat(F.lit(" "), F.lower(word), F.lit(" "))))
    # Parts of unspaced text are listed as a pattern, the longer ones first.
    parts = F.when(F.col("_parts") != "", spans_of(text, "term", F.col("_parts"))).otherwise(F.array())
    joined = found.join(terms.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left")
    return joined.withColumn(spans, F.when(F.col("_terms").isNull(), F.col(spans)).otherwise(
        F.array_sort(F.concat(spans, words, parts)))).drop("_doc", "_terms", "_parts")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    def step(state: Column, span: Column) -> Column:
        kept = F.substr(text, state.at + 1, span.start - state.at)
        return F.struct(F.greatest(state.at, span.end).alias("at"),
                        F.when(span.start < state.at, state.out)
                        .otherwise(F.concat(state.out, kept, F.lit("<"), F.upper(span.kind), F.lit(">"))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.transform(F.array(_in_blocks(spans, start, "out", step, F.lit(""), F.array_append)),
                       lambda s: F.concat(F.array_join(s.out, ""), F.substr(text, s.at + 1)))[0]
    return F.when(F.size(spans) == 0, text).otherwise(done)


def sanitised_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data and disclosive terms replaced, in their own columns."""
    spans = free_name(docs, "_spans")
    found = with_private_spans(docs, spans)
    return found.withColumn("text", sanitised(F.col("text"), F.col(spans))).select(*docs.columns)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s.kind == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts per kind and the place of all personal data in every document.

    ``base_sha256`` digests the spans that patterns found, ``spans`` lists them with the disclosive terms.
    """
    found = with_private_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [F.size(_of_kind(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.filter("spans", lambda s: s.kind != "term")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))

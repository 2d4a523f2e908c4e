"""Merkle trees over sections and paragraphs."""

from pyspark.sql import functions as F

from vigil.llm import text_tree as t

OLD = "Title\n\nFirst paragraph, unchanged.\nSecond one.\n\n\nLast section " + "with a long line " * 20
TEXTS = [None, "", "\n", "\n\n", "a", "a\n", "a\n\nb", "a\n\n\nb", "a\nb", OLD, OLD, OLD.replace("Second", "Changed")]


def test_roots_are_equal_for_equal_texts_only(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    roots = {r.i: r.root for r in df.select("i", t.text_tree(F.col("text")).root.alias("root")).collect()}
    assert all((roots[i] == roots[j]) == ((a or "") == (b or "")) for i, a in enumerate(TEXTS) for j, b in enumerate(TEXTS))


def test_edits_are_located_and_likeness_is_high(spark):
    df = spark.createDataFrame([(OLD, TEXTS[-1])], "old string, new string").select(
        t.text_tree(F.col("old")).alias("a"), t.text_tree(F.col("new")).alias("b"))
    r = df.select(t.edited_paragraphs(F.col("a"), F.col("b")).alias("edits"),
                  t.likeness(F.col("a.root"), t.pieces(F.col("a")), F.col("b.root"), t.pieces(F.col("b"))).alias("like")).first()
    assert [tuple(e) for e in r.edits] == [(1, 1)] and 0.8 < r.like < 1

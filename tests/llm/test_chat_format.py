"""Chat formatting: layouts, escaping and reading back."""

import pytest
from pyspark.sql import functions as F

from vigil.llm import chat_format as c

# Turns made up for the test; some hold control strings.
TURNS = [(1, 2, "assistant", "<|end|>\\<|turn|>"), (1, 1, "user", "[INST] \\ </s>\n"), (1, 3, "assistant", None), (2, 1, None, "é😀"),
         (2, None, "assistant", "first"), (3, 1, "assistant", "x"), (3, 1, "assistant", "x"), (4, 1, "<|text|>", "<<|end|>|end|>")]


def test_round_trip(spark):
    table = spark.createDataFrame([(*t, "own") for t in TURNS], "conv_id long, turn int, role string, text string, formatted string")
    out = c.formatted(c.canonical_turns(table, "conv_id"))
    got = {r.key: r for r in out.select("key", "formatted", c.parsed_turns(F.col("formatted")).alias("turns"),
                                        c.learned_texts(F.col("formatted"), F.col("learned")).alias("texts")).collect()}
    for key in (1, 2, 3, 4):
        rows = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == key)
        assert [tuple(t) for t in got[key].turns] == [r[1:] for r in rows]
        assert got[key].texts == [text for _, role, text in rows if role == "assistant"]
        assert got[key].formatted.count(c.END) == len(rows) and "</s>" not in got[key].formatted
    assert c.formatted(c.canonical_turns(table.limit(0), "conv_id")).count() == 0


@pytest.mark.parametrize(("schema", "row"), [
    ("id int, messages array<struct<role:string,content:string>>", (1, [("user", "q"), ("assistant", "a")])),
    ("id int, conversations array<struct<from:string,value:string>>", (1, [("human", "q"), ("gpt", "a")])),
    ("id int, instruction string, input string, output string, text string", (1, "q", "", "a", "other")),
    ("id int, prompt string, response string, role string", (1, "q", "a", "other")),
    ("id int, system string, prompt string, response string", (1, None, "q", "a")),
])
def test_layouts_give_the_same_turns(spark, schema, row):
    turns = c.canonical_turns(spark.createDataFrame([row], schema), "id").orderBy("turn").collect()
    assert [(t.role, t.text) for t in turns] == [("user", "q"), ("assistant", "a")]


def test_unknown_layout_is_refused(spark):
    with pytest.raises(ValueError):
        c.canonical_turns(spark.createDataFrame([(1, "x")], "id int, body string"), "id")

"""Formatting conversations of any common layout into one chat template.

A table's field paths are hashed into a fingerprint that selects a declarative
mapping to canonical turns, one row each. The template marks where a turn, its text and
its end are; control strings that occur inside roles and texts are escaped, so
that the formatted string can be read back exactly and cannot forge a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Control strings of this template and of other widespread ones.
CONTROL = (TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

#: The role whose texts are learned.
LEARNED_ROLE = "assistant"


class Layout(NamedTuple):
    """How a table holds turns.

    ``parts`` are pairs of a role and the columns whose texts make up that turn. With
    ``each`` the turns are the elements of that array and ``parts`` names the element's role and
    text fields; without both, every row is a turn with the columns ``turn, role, text``.
    """

    paths: tuple[str, ...]
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    each: str = ""


LAYOUTS = (
    Layout(("turn", "role", "text")),
    Layout(("messages[].role", "messages[].content"), (("role", ("content",)),), "messages"),
    Layout(("conversations[].from", "conversations[].value"), (("from", ("value",)),), "conversations"),
    Layout(("instruction", "input", "output"), (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("instruction", "output"), (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("system", "prompt", "response"), (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("prompt", "response"), (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("prompt", "completion"), (("user", ("prompt",)), ("assistant", ("completion",)))),
)

#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all leaf fields of a schema; ``[]`` stands for an array's elements."""
    if isinstance(kind, T.StructType):
        return {p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def layout_of(schema: T.StructType) -> Layout:
    """The most specific known layout whose fingerprint the table's own fields give; other fields don't matter."""
    paths = field_paths(schema)
    known = {fingerprint(x.paths): x for x in LAYOUTS}
    found = [known[f] for x in LAYOUTS if (f := fingerprint(paths.intersection(x.paths))) in known]
    if not found:
        raise ValueError(f"no known conversation layout in the fields {sorted(paths)}")
    return max(found, key=lambda x: len(x.paths))


def canonical_turns(table: DataFrame, key: str) -> DataFrame:
    """``key, turn, role, text`` of any known layout, one row per turn; null texts and roles become empty.

    Parts of one turn are joined by a blank line, empty ones left out; an empty system text makes no turn.
    """
    layout = layout_of(table.schema)
    if not layout.parts:
        turns = table.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"), "role", "text")
    elif layout.each:
        role, (text,) = layout.parts[0]
        turns = table.select(F.col(key).alias("key"), F.posexplode(layout.each).alias("turn", "_each")).select(
            "key", F.col("turn").cast("long").alias("turn"), F.col("_each")[role].alias("role"), F.col("_each")[text].alias("text"))
    else:
        parts = [F.struct(F.lit(role).alias("role"),
                          F.array_join(F.filter(F.array(*columns), lambda c: c != ""), "\n\n").alias("text"))
                 for role, columns in layout.parts]
        turns = table.select(F.col(key).alias("key"), F.posexplode(F.array(*parts)).alias("turn", "_part")).select(
            "key", F.col("turn").cast("long").alias("turn"), "_part.role", "_part.text").filter("role <> 'system' or text <> ''")
    role = F.coalesce("role", F.lit(""))
    for other, name in ROLES.items() if layout.parts else ():
        role = F.when(F.col("role") == other, name).otherwise(role)
    return turns.select("key", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    """Double each backslash, and put one after the first character of each control string."""
    first = sorted({c[0] for c in CONTROL})
    rest = "|".join(f"{re.escape(f)}(?={'|'.join(re.escape(c[1:]) for c in CONTROL if c[0] == f)})" for f in first)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({rest})", "$1\\\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted(turns: DataFrame) -> DataFrame:
    """``key, formatted, learned``: one string per conversation and the spans under its loss mask.

    Turns follow ``turn``, equal ones role and text. A span runs from ``start`` to before ``end``, in
    code points, and holds one text of the assistant as it stands in the string, escapes included.
    """
    order = Window.partitionBy("key").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    rows = turns.select("key", "turn", "role", "text", head.alias("head"), escaped(F.col("text")).alias("body"))
    rows = rows.withColumn("size", F.length("head") + F.length("body") + len(END))
    placed = rows.withColumns({"at": F.row_number().over(order), "from": F.coalesce(F.sum("size").over(before), F.lit(0))})
    start = F.col("from") + F.length("head")
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), (start + F.length("body")).alias("end")))
    return placed.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("at", F.concat("head", "body", F.lit(END)).alias("part")))).alias("parts"),
        F.array_sort(F.collect_list(learned)).alias("learned"),
    ).select("key", F.array_join(F.col("parts.part"), "").alias("formatted"), "learned")


def parsed_turns(text: Column) -> Column:
    """Read the turns (``role, text``) back from a formatted string."""
    parts = F.filter(F.split(text, re.escape(END)), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(p, TEXT, -1)).alias("text")))


def learned_texts(text: Column, spans: Column) -> Column:
    """The unescaped texts under the loss mask of a formatted string, in order."""
    return F.transform(spans, lambda s: unescaped(F.substr(text, (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))

"""Label rewriting: ordered relabel rules, keep filters and attached labels.

A rule joins the values of its source labels with a separator (a missing
label joins as ``''``), matches the result against a regular expression that
must cover the whole text, and on a match writes the expanded replacement
(``$1`` ...) to the target label; an empty result removes the target. Rules
apply in order and see earlier results; labels starting with ``__`` are
dropped at the end. Each rule is one ``select`` so the plan grows linearly
with the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    source_labels: tuple[str, ...] = ()
    target_label: str = ""
    regex: str = "(.*)"
    replacement: str = "$1"
    separator: str = ";"


def joined_sources(labels: Column, names, separator: str = ";") -> Column:
    return F.concat_ws(separator, *[F.coalesce(F.try_element_at(labels, F.lit(n)), F.lit("")) for n in names])


def apply_rule(labels: Column, rule: Rule) -> Column:
    src = joined_sources(labels, rule.source_labels, rule.separator)
    anchored = f"^(?:{rule.regex})$"
    value = F.regexp_replace(src, anchored, rule.replacement)
    without = F.map_filter(labels, lambda k, v: k != F.lit(rule.target_label))
    written = F.when(value == F.lit(""), without).otherwise(
        F.map_concat(without, F.create_map(F.lit(rule.target_label), value)))
    return F.when(src.rlike(anchored), written).otherwise(labels)


def relabel(df: DataFrame, rules: list[Rule], labels: str = "labels") -> DataFrame:
    """Apply ``rules`` in order to the ``labels`` map, then drop ``__`` labels."""
    out = df
    for rule in rules:
        out = out.withColumn(labels, apply_rule(F.col(labels), rule))
    return out.withColumn(labels, F.map_filter(labels, lambda k, v: ~k.startswith("__")))


def relabel_keep(df: DataFrame, source_labels, regex: str, separator: str = ";",
                 labels: str = "labels") -> DataFrame:
    """Rows whose joined source labels match ``regex`` over the whole text."""
    return df.filter(joined_sources(F.col(labels), source_labels, separator).rlike(f"^(?:{regex})$"))


def attach_labels(labels: Column, extra: dict[str, str | Column], honor: bool = False) -> Column:
    """Adds labels, each a constant or a column; a null value adds nothing.

    With ``honor`` an existing label of the same name wins; otherwise it moves to ``exported_<name>``. Labels without
    a value are dropped; a null map is empty.
    """
    out = _with_values(F.coalesce(labels, F.create_map().cast("map<string,string>")))
    for name, value in extra.items():
        value = value if isinstance(value, Column) else F.lit(value)
        has = F.array_contains(F.map_keys(out), F.lit(name))
        if honor:
            value = F.when(~has, value)
        else:
            out = _exported(out, name, has & value.isNotNull())
        out = F.map_concat(out, _with_values(F.create_map(F.lit(name), value)))
    return out


def _with_values(labels: Column) -> Column:
    return F.map_filter(labels, lambda _, value: value.isNotNull())


def _exported(labels: Column, name: str, taken: Column) -> Column:
    """Where ``taken``, the label moves to ``exported_<name>`` and replaces one already there."""
    exported = F.lit(f"exported_{name}")
    kept = F.map_filter(labels, lambda key, _: ~(taken & (key == exported)))
    return F.transform_keys(kept, lambda key, _: F.when(taken & (key == F.lit(name)), exported).otherwise(key))

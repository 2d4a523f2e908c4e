"""Label-set expressions.

A label set is a ``map<string,string>``. Spark can group by a map but cannot
join on one, partition a window by one or take ``distinct`` of one, so every job
keys series and log streams by a canonical text form of the set: the entries
with a non-empty value, sorted by key, as compact JSON
``[{"key":k,"value":v},...]``. Sets that differ only in key order or in
empty-valued labels therefore name the same series.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_key(labels="labels") -> Column:
    """Canonical series (or stream) key of a label map."""
    kept = F.map_filter(_col(labels), lambda k, v: v != F.lit(""))
    return F.to_json(F.array_sort(F.map_entries(kept)))


def full_labels_key(labels="labels") -> Column:
    """Canonical text of the whole map, empty values included.

    Two rows with equal keys carry identical label sets whatever the map's
    internal order, which is what row-level deduplication needs.
    """
    return F.to_json(F.array_sort(F.map_entries(_col(labels))))


def label(labels, name: str) -> Column:
    """Value of one label; null when the label is absent or empty."""
    return F.nullif(F.try_element_at(_col(labels), F.lit(name)), F.lit(""))


def label_or_empty(labels, name: str) -> Column:
    """Value of one label, ``''`` when absent: how matchers read a missing label."""
    return F.coalesce(F.try_element_at(_col(labels), F.lit(name)), F.lit(""))

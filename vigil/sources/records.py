"""Small record formats: TCP probe records and agent line protocol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATENCY_KEYS = ["measurement_timestamp", "host_ip", "host_name", "target_ip", "target_name",
                "tcp_latency"]


def key_value_pairs(text: Column, sep: str, kv: str) -> Column:
    """``k<kv>v<sep>k<kv>v...`` to an array of (key, value) structs.

    The key is the text before the first ``kv`` and the value the rest, so an
    IPv6 address survives as a value. No map is built, so repeated keys never
    raise; lookups take the first occurrence.
    """
    parts = F.split(text, sep, -1)
    return F.transform(parts, lambda p: F.struct(
        F.substring_index(p, kv, 1).alias("key"),
        F.when(F.locate(kv, p) > 0, F.substring(p, F.locate(kv, p) + F.lit(len(kv)), F.lit(1 << 30)))
        .alias("value")))


def pair_value(pairs: Column, key: str) -> Column:
    return F.get(F.filter(pairs, lambda p: p["key"] == F.lit(key)), 0)["value"]


def latency_table(records: DataFrame, value: str = "value") -> DataFrame:
    """Probe records to six typed columns.

    ``measurement_timestamp`` is fractional epoch seconds; ``tcp_latency`` is
    milliseconds, ``None`` or empty giving null.
    """
    records = records.withColumn("_pairs", key_value_pairs(F.col(value), ",", ":"))
    pairs = F.col("_pairs")
    raw = {k: F.nullif(pair_value(pairs, k), F.lit("")) for k in LATENCY_KEYS}
    seconds = raw["measurement_timestamp"].try_cast("decimal(24,6)")
    return records.select(
        "*",
        F.timestamp_micros((seconds * F.lit(1_000_000)).cast("long")).alias("measurement_timestamp"),
        raw["host_ip"].alias("host_ip"), raw["host_name"].alias("host_name"),
        raw["target_ip"].alias("target_ip"), raw["target_name"].alias("target_name"),
        raw["tcp_latency"].try_cast("double").alias("tcp_latency")).drop("_pairs")


_INT_FIELD = r"^[0-9]+i\z"


def line_protocol_table(lines: DataFrame, line: str = "line") -> DataFrame:
    """Line protocol to ``measurement, series_text, tags, fields, time_ns`` and ``_ok``.

    ``<measurement>[,tag=v...] <field=v>[,field=v...] [<time ns>]`` split on
    single spaces; tags and fields are comma-separated ``key=value`` pairs.
    Field values stay text (``5i``, ``2.5``, ``"s"``). Escaped spaces and
    commas are not supported.
    """
    lines = (lines.withColumn("_parts", F.split(F.col(line), " ", -1))
             .withColumn("_head", F.split(F.get(F.col("_parts"), 0), ",", -1)))
    parts = F.col("_parts")
    head = F.get(parts, 0)
    head_items = F.col("_head")
    tag_items = F.slice(head_items, 2, F.greatest(F.size(head_items), F.lit(1)))
    field_items = F.split(F.get(parts, 1), ",", -1)

    def pairs(items):
        return F.transform(items, lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("key"),
            F.when(F.locate("=", p) > 0, F.substring(p, F.locate("=", p) + F.lit(1), F.lit(1 << 30)))
            .alias("value")))

    def well_formed(items):
        return F.forall(items, lambda p: (F.locate("=", p) > 1))

    time_txt = F.get(parts, 2)
    ok = ((F.size(parts) >= 2) & (F.size(parts) <= 3)
          & (F.length(F.get(head_items, 0)) > 0)
          & well_formed(tag_items) & well_formed(field_items)
          & (time_txt.isNull() | time_txt.rlike("^-?[0-9]+$")))
    return lines.select(
        "*",
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        F.get(head_items, 0).alias("measurement"),
        head.alias("series_text"),
        pairs(tag_items).alias("tags"),
        pairs(field_items).alias("fields"),
        time_txt.try_cast("long").alias("time_ns")).drop("_parts", "_head")


def integer_field(fields: Column, key: str) -> Column:
    """An integer field's value (``<digits>i``), else null (floats and strings)."""
    v = pair_value(fields, key)
    return F.when(v.rlike(_INT_FIELD), F.regexp_replace(v, "i$", "").try_cast("long"))

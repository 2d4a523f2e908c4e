"""Span sources decoded into one flat ``spans`` shape.

``spans``: ``trace_id, span_id, parent_span_id, service, operation, start_ts,
duration_us, tags, process_tags, log_events, kind, received_at``. The last two are known for mesh
spans only, where the client and the server side of a call share their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.upsert import latest_by

SPAN_SCHEMA = ("trace_id string, span_id string, parent_span_id string, service string, operation string, "
               "start_ts timestamp, duration_us bigint, tags map<string,string>, "
               "process_tags map<string,string>, log_events int, kind string, received_at timestamp")

DOCUMENT_COLUMNS = ["trace_id", "span_id", "parent_span_id", "service", "operation", "start_ts",
                    "duration_us", "tags", "process_tags", "log_events"]

SPAN_COLUMNS = [*DOCUMENT_COLUMNS, "kind", "received_at"]

#: What tells one span from another.
SPAN_KEY = ["trace_id", "span_id", "kind"]

# Of a span sent again the latest copy is kept. Among documents of one span it is the
# longest, then the largest operation name; the rest only make the choice total.
SPAN_PREFERENCE = ["received_at", "duration_us", "operation", "start_ts", "parent_span_id", "service"]


def kv_map(entries) -> Column:
    """``array<struct<key, value, ...>>`` to a map; a repeated key keeps its last value."""
    arr = F.col(entries) if isinstance(entries, str) else entries
    kept = F.filter(arr, lambda x, i: x["key"].isNotNull() & ~F.exists(
        F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))), lambda y: y["key"] == x["key"]))
    return F.map_from_entries(F.transform(
        kept, lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value"))))


def span_table(docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Stored span documents to ``spans``, one row per ``(trace_id, span_id)``.

    The parent is ``parentSpanID`` when non-empty, else the first ``CHILD_OF``
    reference (``FOLLOWS_FROM`` is not a parent). Start time is ``startTime``
    in epoch microseconds.
    """
    child_of = F.filter("references", lambda r: r["refType"] == F.lit("CHILD_OF"))
    parent = F.coalesce(F.nullif(F.col("parentSpanID"), F.lit("")),
                        F.nullif(F.get(child_of, 0)["spanID"], F.lit("")))
    flat = docs.select(
        F.col("traceID").alias("trace_id"), F.col("spanID").alias("span_id"),
        parent.alias("parent_span_id"), F.col("process.serviceName").alias("service"),
        F.col("operationName").alias("operation"),
        F.timestamp_micros("startTime").alias("start_ts"),
        F.col("duration").alias("duration_us"),
        kv_map("tags").alias("tags"), kv_map("process.tags").alias("process_tags"),
        F.size("logs").alias("log_events"),
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("timestamp").alias("received_at"))
    return dedupe_spans(flat) if dedupe else flat


def dedupe_spans(spans: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``SPAN_KEY`` by the span preference order.

    ``columns`` narrows the rows first (the preference columns are always
    kept), so a job that needs no tag maps does not carry them through the
    deduplication. Few spans repeat, so they are dealt out before they are
    compared: a task that reads a large part of the table holds none of it.
    """
    cols = columns or SPAN_COLUMNS
    keep = list(dict.fromkeys([*SPAN_KEY, *SPAN_PREFERENCE, *cols]))
    return latest_by(spans.select(*keep).repartition(*SPAN_KEY), SPAN_KEY, SPAN_PREFERENCE).select(*cols)


ZIPKIN_SCHEMA = (
    "array<struct<traceId:string, id:string, parentId:string, kind:string, name:string, "
    "timestamp:bigint, duration:bigint, localEndpoint:struct<serviceName:string, ipv4:string>, "
    "tags:map<string,string>, annotations:array<struct<timestamp:bigint, value:string>>>>")


def _batch_spans() -> Column:
    """The spans of a body that is exactly one JSON array of objects, else null."""
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<{ZIPKIN_SCHEMA}>", {"mode": "PERMISSIVE"})
    spans = F.when(F.size(whole) == 1, F.get(whole, 0))
    return F.when(~F.exists(spans, lambda s: s.isNull()), spans)


def malformed_batches(batches: DataFrame) -> DataFrame:
    """``batch_id, received_at`` of every batch whose body is not a JSON array of span objects."""
    return batches.filter(_batch_spans().isNull()).select("batch_id", "received_at")


def zipkin_span_table(batches: DataFrame, dedupe: bool = True) -> DataFrame:
    """Zipkin v2 JSON span arrays to ``spans``.

    Malformed or truncated bodies decode to nothing; ids are lower-cased; a
    span re-sent in a later batch appears once, as the latest batch has it.
    """
    spans = batches.select("received_at", F.explode(_batch_spans()).alias("z")).filter(
        F.col("z.traceId").isNotNull() & F.col("z.id").isNotNull())
    flat = spans.select(
        F.lower("z.traceId").alias("trace_id"), F.lower("z.id").alias("span_id"),
        F.nullif(F.lower("z.parentId"), F.lit("")).alias("parent_span_id"),
        F.col("z.localEndpoint.serviceName").alias("service"),
        F.col("z.name").alias("operation"),
        F.timestamp_micros("z.timestamp").alias("start_ts"),
        F.col("z.duration").alias("duration_us"),
        F.col("z.tags").alias("tags"),
        F.when(F.col("z.localEndpoint.ipv4").isNotNull(),
               F.create_map(F.lit("ip"), F.col("z.localEndpoint.ipv4")))
        .otherwise(F.create_map().cast("map<string,string>")).alias("process_tags"),
        F.coalesce(F.size("z.annotations"), F.lit(0)).cast("int").alias("log_events"),
        F.col("z.kind").alias("kind"), "received_at")
    return dedupe_spans(flat) if dedupe else flat

"""Jobs over spans: the two span sources, search, sampling, service graph,
span metrics, quantiles, root resolution and links to logs and metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.labels import label
from vigil.functions.timegrid import Grid, duration_micros, to_micros
from vigil.operators import logs as L
from vigil.operators import series as S
from vigil.operators import traces as T
from vigil.operators.series import ts_literal
from vigil.operators.upsert import latest_by, merge_into_store
from vigil.session import new_work_dir, path_exists
from vigil.sources import spans as SP
from vigil.sources.tables import read_table
from vigil.sources.textlogs import trace_id_in_text

SAMPLE_COLUMNS = ["trace_id", "span_id", "service", "start_ts", "duration_us"]


def span_documents_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored span documents as one flat span table, each span once."""
    return SP.span_table(read_table(spark, root, "span_docs")).select(*SP.DOCUMENT_COLUMNS)


def stored_spans(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Stored spans deduplicated like ``span_documents_table`` but narrowed to
    ``columns`` first, so jobs that need no tag maps do not shuffle them."""
    return SP.dedupe_spans(SP.span_table(read_table(spark, root, "span_docs"), dedupe=False), columns)


def zipkin_span_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mesh span batches (Zipkin JSON arrays) as a flat span table.

    Batches with a malformed body are reported by id as JSON under ``out``.
    """
    batches = read_table(spark, root, "zipkin_batches")
    SP.malformed_batches(batches).write.mode("overwrite").json(f"{out or new_work_dir(spark, 'zipkin')}/malformed")
    return SP.zipkin_span_table(batches).select(
        "trace_id", "span_id", "parent_span_id", "kind", "service", "operation", "start_ts", "duration_us", "tags")


def all_spans(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Spans of both sources, one row per span, deduplicated once
    over the union (optionally narrowed to ``columns``)."""
    docs = SP.span_table(read_table(spark, root, "span_docs"), dedupe=False)
    mesh = SP.zipkin_span_table(read_table(spark, root, "zipkin_batches"), dedupe=False)
    return SP.dedupe_spans(docs.unionByName(mesh), columns)


def service_operations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (service, operation) pairs, as the service index lists them."""
    return (stored_spans(spark, root, ["service", "operation"]).filter(F.col("service").isNotNull())
            .distinct())


def service_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Daily parent-to-child service call counts."""
    return T.service_dependencies(stored_spans(
        spark, root, ["trace_id", "span_id", "parent_span_id", "service", "start_ts"]))


def span_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute calls, errors, duration sum and latency buckets per service and operation."""
    spans = SP.span_table(read_table(spark, root, "span_docs"), dedupe=False).withColumn("failed", T.is_failed())
    narrow = SP.dedupe_spans(spans, ["service", "operation", "start_ts", "duration_us", "failed"])
    return T.span_metrics(narrow, failed=F.col("failed"))


def slow_trace_sampling(spark: SparkSession, root: str, threshold_ms: int = 20) -> DataFrame:
    """Every span of traces lasting at least ``threshold_ms``."""
    spans = stored_spans(spark, root, SAMPLE_COLUMNS)
    return T.slow_traces(spans, dt.timedelta(milliseconds=threshold_ms)).select(*SAMPLE_COLUMNS)


def probabilistic_trace_sampling(spark: SparkSession, root: str, percent: float = 10.0) -> DataFrame:
    """Every span of a fixed, hash-chosen share of traces."""
    return T.sampled_traces(stored_spans(spark, root, SAMPLE_COLUMNS), percent)


def span_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile span duration per service."""
    return T.latency_quantiles(stored_spans(spark, root, ["service", "duration_us"]))


def trace_search(spark: SparkSession, root: str, service: str = "ingest-api",
                 start="2026-05-04T06:00:00Z", end="2026-05-04T12:00:00Z", limit: int = 20) -> DataFrame:
    """The newest traces with a span of ``service`` starting from ``start`` to ``end``, both included.

    One row per trace, ranked from 1: its root span's service and operation, first start,
    extent and span count. The root is the earliest span without a parent, or else the
    earliest span; among equals the smallest span id.
    """
    spans = stored_spans(spark, root, ["trace_id", "span_id", "parent_span_id", "service", "operation",
                                       "start_ts", "duration_us"])
    hits = spans.filter((F.col("service") == F.lit(service))
                        & F.col("start_ts").between(ts_literal(to_micros(start)), ts_literal(to_micros(end)))
                        ).select("trace_id").distinct()
    found = spans.join(hits, "trace_id", "left_semi")
    first = F.struct(F.col("parent_span_id").isNotNull(), "start_ts", "span_id")
    newest = found.groupBy("trace_id").agg(
        F.min_by(F.struct("service", "operation"), first).alias("root"), F.min("start_ts").alias("start_ts"),
        (F.max(T.end_us(found)) - F.min(F.unix_micros("start_ts"))).alias("duration_us"),
        F.count(F.lit(1)).alias("span_count")).orderBy(F.col("start_ts").desc(), "trace_id").limit(limit)
    rank = F.row_number().over(Window.orderBy(F.col("start_ts").desc(), "trace_id"))  # over at most ``limit`` rows
    return newest.select(rank.alias("rank"), "trace_id", F.col("root.service").alias("root_service"),
                         F.col("root.operation").alias("root_operation"), "start_ts", "duration_us", "span_count")


def span_index_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge span documents into a daily span store keyed by trace and span id."""
    store = store or new_work_dir(spark, "span-store")
    merge_spans(spark, store, SP.span_table(read_table(spark, root, "span_docs")))
    return spark.read.parquet(store).select(
        "day", "trace_id", "span_id", "parent_span_id", "service", "operation", "start_ts", "duration_us")


def stored_versions(spark: SparkSession, store: str, spans: DataFrame) -> DataFrame:
    """``day, start_ts`` of every stored span that ``spans`` holds again; only key columns of other days are read."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], "day date, start_ts timestamp")
    schema = spans.select(*SP.SPAN_KEY, "start_ts").schema.add("day", "date")
    known = spark.read.schema(schema).parquet(store).select(F.struct(*SP.SPAN_KEY).alias("key"), "day", "start_ts")  # keys may hold nulls
    return known.join(spans.select(F.struct(*SP.SPAN_KEY).alias("key")).distinct(), "key", "left_semi").select("day", "start_ts")


def merge_spans(spark: SparkSession, store: str, spans: DataFrame) -> None:
    """Idempotent merge of spans into the store partitioned by start day.

    A span has one row in the whole store: where versions of it start on different days, the days that hold an earlier
    one are merged as well.
    """
    def reduce(df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c != "day"]
        return (latest_by(df.select(*cols), SP.SPAN_KEY, SP.SPAN_PREFERENCE)
                .withColumn("day", F.to_date("start_ts")))
    days = [r.day for r in stored_versions(spark, store, spans).select("day").distinct().collect()]
    merge_into_store(spark, store, spans.select(*SP.SPAN_COLUMNS), "day", reduce, days)


def trace_depth_resolution(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Root span and depth of every stored span; orphans hang from a missing parent."""
    work = work or new_work_dir(spark, "trace-roots")
    return T.resolve_roots(spark, stored_spans(spark, root, ["trace_id", "span_id", "parent_span_id"]), work)


def logs_to_traces(spark: SparkSession, root: str) -> DataFrame:
    """Log entries that name a known trace, with the trace's start, extent and span count."""
    logs = L.distinct_entries(read_table(spark, root, "log_entries"), keep_line=False,
                              extra={"trace_id": trace_id_in_text(F.col("line"))})
    linked = logs.filter(F.col("trace_id").isNotNull()).select("ts", "stream", "trace_id")
    summaries = T.trace_summaries(all_spans(spark, root, ["trace_id", "span_id", "start_ts", "duration_us"]))
    return linked.join(summaries, "trace_id").select(
        "ts", "stream", "trace_id", "trace_start", "trace_duration_us", "span_count")


def failing(spans: DataFrame) -> DataFrame:
    """Spans tagged ``error=true``."""
    return spans.filter(F.try_element_at("tags", F.lit("error")) == F.lit("true"))


def trace_to_logs(spark: SparkSession, root: str, service: str = "file-server",
                  before=dt.timedelta(hours=1), after=dt.timedelta(hours=1),
                  by_trace_id: bool = False, by_span_id: bool = False) -> DataFrame:
    """Log lines of a failing span's own pod and namespace, from ``before`` the
    span starts to ``after`` it ends; optionally only lines that contain the
    span's trace id and/or span id.

    An interval join: both sides are keyed by namespace, pod and hour bucket
    (a span is copied to the few buckets its widened interval touches), and the
    exact time test is a residual filter.
    """
    bucket = 3_600_000_000
    b_us, a_us = duration_micros(before), duration_micros(after)
    spans = failing(span_documents_table(spark, root).filter(F.col("service") == F.lit(service)))
    s = spans.select(
        "trace_id", "span_id", (F.unix_micros("start_ts") - F.lit(b_us)).alias("_lo"),
        (T.end_us(spans) + F.lit(a_us)).alias("_hi"),
        F.try_element_at("process_tags", F.lit("k8s.namespace.name")).alias("namespace"),
        F.try_element_at("process_tags", F.lit("hostname")).alias("pod"))
    s = s.withColumn("_b", F.explode(F.sequence(F.floor(F.col("_lo") / bucket).cast("long"),
                                                F.floor(F.col("_hi") / bucket).cast("long"))))
    logs = L.distinct_entries(read_table(spark, root, "log_entries"), extra={
        "namespace": label("labels", "namespace"), "pod": label("labels", "pod")})
    lg = logs.select("ts", "line", "stream", "namespace", "pod",
                     F.floor(F.unix_micros("ts") / bucket).cast("long").alias("_b"))
    j = s.join(lg, ["namespace", "pod", "_b"]).filter(
        (F.unix_micros("ts") >= F.col("_lo")) & (F.unix_micros("ts") <= F.col("_hi")))
    if by_trace_id:
        j = j.filter(F.col("line").contains(F.col("trace_id")))
    if by_span_id:
        j = j.filter(F.col("line").contains(F.col("span_id")))
    return j.select("trace_id", "span_id", "ts", "stream", "line")


def trace_to_metrics(spark: SparkSession, root: str,
                     grid=("2026-05-04T06:00:00Z", "2026-05-04T12:00:00Z", 60),
                     range_=dt.timedelta(seconds=70)) -> DataFrame:
    """Each span that starts within the grid with its own pod's network transmit rate at the last
    grid step at or before its start (summed over the pod's series; null when the pod has no rate there)."""
    g = Grid.of(*grid)
    tx = S.carry_labels(S.select_series(read_table(spark, root, "metric_samples"),
                                        "kubernetes_pod_network_tx_bytes"), ("pod_name",))
    rates = S.counter_rate(tx, g, range_, carry=("pod_name",))
    per_pod = rates.groupBy(F.col("pod_name").alias("pod"), F.col("ts").alias("step_ts")).agg(F.sum("value").alias("tx_rate"))
    rel = F.unix_micros("start_ts") - F.lit(g.start)
    k = F.floor(rel / F.lit(g.step)).cast("long")
    spans = span_documents_table(spark, root).filter(
        F.col("start_ts").between(ts_literal(to_micros(grid[0])), ts_literal(to_micros(grid[1]))))
    sp = spans.select("trace_id", "span_id", "service", F.try_element_at("process_tags", F.lit("hostname")).alias("pod"),
                      g.step_ts(k).alias("step_ts"))
    return sp.join(per_pod, ["pod", "step_ts"], "left").select("trace_id", "span_id", "service", "step_ts", "tx_rate")


def tail_sample(spans: DataFrame, decision_wait=dt.timedelta(seconds=10),
                threshold=dt.timedelta(milliseconds=20), percent: float = 10.0) -> DataFrame:
    """Tail sampling: keep whole traces that are slow or in the hash share.

    The decision looks only at spans starting within ``decision_wait`` of the
    trace's first span (as a collector buffering a trace would); spans arriving
    later inherit it. Two per-trace aggregates and semi-joins, no window.
    """
    wait = duration_micros(decision_wait)
    limit = duration_micros(threshold)
    first = spans.groupBy("trace_id").agg(F.min(F.unix_micros("start_ts")).alias("_first"))
    early = spans.join(first, "trace_id").filter(F.unix_micros("start_ts") <= F.col("_first") + F.lit(wait))
    extent = early.groupBy("trace_id").agg(
        (F.max(T.end_us(early)) - F.min(F.unix_micros("start_ts"))).alias("_ext"))
    keep = extent.filter((F.col("_ext") >= F.lit(limit)) | T.in_share("trace_id", percent)).select("trace_id")
    return spans.join(keep, "trace_id", "left_semi")


def trace_tail_sampling_batch(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Batch form of the tail-sampling ingest: spans of both sources, tail-sampled
    (slow or 10% share, decided 10 s after a trace starts) and merged into the
    daily span store."""
    store = store or new_work_dir(spark, "sampled-spans")
    kept = tail_sample(all_spans(spark, root))
    merge_spans(spark, store, kept)
    return spark.read.parquet(store).select(*SAMPLE_COLUMNS)

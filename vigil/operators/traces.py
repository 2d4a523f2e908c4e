"""Trace operators over the flat ``spans`` table: summaries, sampling,
service graph, span metrics, quantiles and root resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.hashing import in_share
from vigil.functions.timegrid import duration_micros

#: Cumulative latency bucket bounds, in milliseconds.
LATENCY_BOUNDS_MS = [2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192, 16384]


def end_us(spans: DataFrame):
    return F.unix_micros("start_ts") + F.coalesce(F.col("duration_us"), F.lit(0))


def trace_summaries(spans: DataFrame) -> DataFrame:
    """Per trace: first start, extent in microseconds and distinct span count."""
    return (spans.groupBy("trace_id").agg(
        F.min("start_ts").alias("trace_start"),
        (F.max(end_us(spans)) - F.min(F.unix_micros("start_ts"))).alias("trace_duration_us"),
        F.count_distinct("span_id").alias("span_count")))


def slow_traces(spans: DataFrame, threshold=dt.timedelta(milliseconds=20)) -> DataFrame:
    """Every span of each trace whose extent (last end - first start) reaches the threshold.

    The extent is a per-trace aggregate with partial aggregation; spans are then
    kept by a semi-join, so whole traces are kept or dropped.
    """
    limit = duration_micros(threshold)
    extent = (spans.groupBy("trace_id")
              .agg((F.max(end_us(spans)) - F.min(F.unix_micros("start_ts"))).alias("_ext"))
              .filter(F.col("_ext") >= F.lit(limit)).select("trace_id"))
    return spans.join(extent, "trace_id", "left_semi")


def sampled_traces(spans: DataFrame, percent: float = 10.0) -> DataFrame:
    """Every span of the traces in a fixed, hash-chosen share; no shuffle."""
    return spans.filter(in_share("trace_id", percent))


def service_dependencies(spans: DataFrame) -> DataFrame:
    """Daily calls from parent service to child service (self-calls left out)."""
    child = spans.select("trace_id", "parent_span_id", F.col("service").alias("child"),
                         F.to_date("start_ts").alias("day")).filter(F.col("parent_span_id").isNotNull())
    parent = spans.select("trace_id", F.col("span_id").alias("parent_span_id"),
                          F.col("service").alias("parent"))
    calls = child.join(parent, ["trace_id", "parent_span_id"])
    calls = calls.filter(F.col("parent").isNotNull() & F.col("child").isNotNull()
                         & (F.col("parent") != F.col("child")))
    return calls.groupBy("day", "parent", "child").agg(F.count(F.lit(1)).alias("call_count"))


def is_failed(tags: str = "tags") -> Column:
    """Whether a span is tagged as an error."""
    return F.coalesce(F.try_element_at(tags, F.lit("error")) == F.lit("true"), F.lit(False))


def span_metrics(spans: DataFrame, period_s: int = 60, bounds_ms=LATENCY_BOUNDS_MS, failed: Column | None = None) -> DataFrame:
    """Calls, errors, duration sum and cumulative latency buckets per service,
    operation and tumbling window of ``start_ts``. ``failed`` tells errors; by default the tags do."""
    df = spans.filter(F.col("service").isNotNull())
    buckets = [F.count_if(F.col("duration_us") <= F.lit(b * 1000)).cast("long") for b in bounds_ms]
    return (df.groupBy("service", "operation", F.window("start_ts", f"{period_s} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(is_failed() if failed is None else failed).alias("errors"),
                 F.sum("duration_us").cast("long").alias("duration_sum_us"),
                 F.array(*buckets).alias("bucket_counts"))
            .select("service", "operation", F.col("w.start").alias("window_start"),
                    "calls", "errors", "duration_sum_us", "bucket_counts"))


def latency_quantiles(spans: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per service: span count and duration quantiles, with a rank error of at most n / accuracy."""
    df = spans.filter(F.col("service").isNotNull() & F.col("duration_us").isNotNull())
    found = df.groupBy("service").agg(F.count(F.lit(1)).alias("spans"),
                                      F.percentile_approx("duration_us", list(quantiles), accuracy).alias("_q"))
    return found.select("service", "spans", *[
        F.get("_q", i).cast("double").alias(f"p{int(round(q * 100))}_us") for i, q in enumerate(quantiles)])


def resolve_roots(spark: SparkSession, spans: DataFrame, work: str) -> DataFrame:
    """Root and depth of every span by pointer jumping over parent links.

    Each round joins every unresolved span's current ancestor pointer with that
    ancestor's own pointer, doubling the hops covered, so a chain of length d
    resolves in about log2(d) rounds of an equi-join on ``(trace_id, span_id)``.
    Every round's state is written under ``work`` to cut the lineage. A parent
    that is not in the trace ends the chain and makes its spans ``orphan``. What is still
    unresolved once the hops exceed the largest trace leads into a cycle and has no root.

    Returns ``trace_id, span_id, root_span_id, depth, orphan``.
    """
    nodes = spans.select("trace_id", "span_id", "parent_span_id").dropDuplicates(["trace_id", "span_id"])
    known = nodes.select("trace_id", F.col("span_id").alias("parent_span_id"), F.lit(True).alias("_has"))
    has_parent = F.coalesce(F.col("_has"), F.lit(False))
    state = nodes.join(known, ["trace_id", "parent_span_id"], "left").select(
        "trace_id", "span_id", F.when(has_parent, F.col("parent_span_id")).otherwise(F.col("span_id")).alias("anc"),
        has_parent.cast("long").alias("depth"), (~has_parent).alias("fin"),
        (~has_parent & F.col("parent_span_id").isNotNull()).alias("orphan"))
    path, hops = f"{work}/round-0", 1
    state.write.mode("overwrite").parquet(path)
    state = spark.read.parquet(path)
    largest = state.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 0
    while hops <= largest and not state.filter(~F.col("fin")).isEmpty():
        # An unresolved row's ancestor pointer is always another span that
        # exists, so the inner join keeps every unresolved row.
        ptr = state.select("trace_id", F.col("span_id").alias("anc"), F.col("anc").alias("anc2"),
                           F.col("depth").alias("d2"), F.col("fin").alias("fin2"), F.col("orphan").alias("orphan2"))
        stepped = state.filter(~F.col("fin")).join(ptr, ["trace_id", "anc"]).select(
            "trace_id", "span_id", F.col("anc2").alias("anc"), (F.col("depth") + F.col("d2")).alias("depth"),
            F.col("fin2").alias("fin"), F.col("orphan2").alias("orphan"))
        hops *= 2
        path = f"{work}/hops-{hops}"
        state.filter("fin").unionByName(stepped).write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
    return state.select("trace_id", "span_id", F.when(F.col("fin"), F.col("anc")).alias("root_span_id"),
                        F.when(F.col("fin"), F.col("depth")).cast("int").alias("depth"), (F.col("fin") & F.col("orphan")).alias("orphan"))

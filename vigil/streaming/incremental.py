"""Continuously maintained aggregates: log counts per window and span metrics.

Both keep their state in storage rather than in executor memory: each
micro-batch is merged idempotently into a partitioned store and the affected
aggregates are recomputed from it, so out-of-order input is never lost as
late, redelivered input is never counted twice, and a restart from the
checkpoint resumes cleanly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.labels import full_labels_key, series_key
from vigil.functions.timegrid import duration_micros
from vigil.operators.traces import span_metrics
from vigil.operators.upsert import merge_into_store, replace_partitions
from vigil.session import new_work_dir, path_exists, staged
from vigil.sources import spans as SP
from vigil.sources.tables import stream_table
from vigil.streaming.common import await_all, query_name, with_trigger

# ---------------------------------------------------------------- log counts


def window_end_us(ts_col: str, width_us: int):
    """End ``w`` of the window ``(w - width, w]`` holding ``ts`` (windows end on multiples of width)."""
    t = F.unix_micros(ts_col)
    return -(((-t) - F.pmod(-t, F.lit(width_us))) / F.lit(width_us)).cast("long") * F.lit(width_us)


def counted_entries(batch: DataFrame, width=dt.timedelta(minutes=1),
                    lateness=dt.timedelta(seconds=30)) -> DataFrame:
    """Entries that count: received at most ``lateness`` after their window ends.

    Returns ``stream, window_end, day, entry`` with ``entry`` a SHA-256 of the
    entry's time, full label set and line (identical rows are one entry).
    """
    w = duration_micros(width)
    late = duration_micros(lateness)
    df = batch.withColumn("_we", window_end_us("ts", w))
    df = df.filter(F.unix_micros("received_at") <= F.col("_we") + F.lit(late))
    entry = F.sha2(F.concat_ws("\u0001", F.unix_micros("ts").cast("string"),
                               full_labels_key("labels"), F.col("line")), 256)
    return df.select(series_key("labels").alias("stream"),
                     F.timestamp_micros("_we").alias("window_end"),
                     F.to_date(F.timestamp_micros("_we")).alias("day"),
                     entry.alias("entry"))


def _distinct_entries(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["stream", "window_end", "entry"])


def log_count_batch(spark: SparkSession, batch: DataFrame, work: str,
                    lateness=dt.timedelta(seconds=30)) -> None:
    """Merge one batch of log entries; emit windows that became final.

    A window is final once the arrival clock (latest ``received_at`` seen)
    passes its end plus the allowed lateness; each final window is written to
    the ``final`` table exactly once.
    """
    entries = counted_entries(batch, lateness=lateness)
    merge_into_store(spark, f"{work}/entries", entries, "day", _distinct_entries)
    clock_path = f"{work}/clock"
    before = spark.read.parquet(clock_path).agg(F.max("c")).collect()[0][0] if path_exists(spark, clock_path) else None
    seen = batch.agg(F.max("received_at")).first()[0]
    now = max((t for t in (before, seen) if t is not None), default=None)
    if now is None:
        return
    late = dt.timedelta(microseconds=duration_micros(lateness))
    cutoff = now - late
    store = spark.read.parquet(f"{work}/entries").filter(F.col("window_end") < F.lit(cutoff))
    final = f"{work}/final"
    if before is not None:
        # Only windows that became final since the last batch, or that this
        # batch touched, need a look; the day filter prunes store partitions.
        since = before - late
        touched = entries.select("stream", "window_end").distinct()
        recent = store.filter((F.col("day") >= F.to_date(F.lit(since))) & (F.col("window_end") >= F.lit(since)))
        old_touched = store.join(touched, ["stream", "window_end"], "left_semi")
        store = recent.unionByName(old_touched)
    ready = store.groupBy("stream", "window_end").agg(F.count_distinct("entry").alias("lines"))
    if path_exists(spark, final):
        ready = ready.join(spark.read.parquet(final).select("stream", "window_end"),
                           ["stream", "window_end"], "left_anti")
    ready.write.mode("append").parquet(final)
    # Saved last: a run stopped before this point looks at the same windows again.
    spark.createDataFrame([(now,)], "c timestamp").write.mode("append").parquet(clock_path)


def log_count_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Lines per stream in one-minute windows as entries stream in; returns the
    counts of every window with a counted entry once the input is drained."""
    work = work or new_work_dir(spark, "log-counts")
    raw = stream_table(spark, root, "log_entries")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log_count_batch(spark, batch, work)

    q = with_trigger(raw.writeStream.foreachBatch(handle)
                     .option("checkpointLocation", f"{work}/checkpoint")
                     .queryName(query_name("log_counts")), "available-now").start()
    await_all([q])
    return (spark.read.parquet(f"{work}/entries").groupBy("stream", "window_end")
            .agg(F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------- span metrics


def span_metrics_batch(spark: SparkSession, batch: DataFrame, work: str) -> None:
    """Merge one batch of span documents into the span store and rewrite the
    metrics of the hours it touched.

    Metrics are stored partitioned by the hour of their window, so a batch
    rewrites only those hours; their spans are read from the matching day
    partitions of the span store.
    """
    from vigil.plans.traces import merge_spans, stored_versions
    spans = SP.span_table(batch)
    # A span may leave the hour in which an earlier version of it was counted.
    starts = spans.select("start_ts").union(stored_versions(spark, f"{work}/spans", spans).select("start_ts"))
    hours = [r[0] for r in starts.select(F.date_format("start_ts", "yyyy-MM-dd-HH")).distinct().collect() if r[0]]
    merge_spans(spark, f"{work}/spans", spans)
    store = spark.read.parquet(f"{work}/spans").filter(
        F.col("day").isin(sorted({dt.date.fromisoformat(h[:10]) for h in hours}))
        & F.date_format("start_ts", "yyyy-MM-dd-HH").isin(hours))
    metrics = span_metrics(store).withColumn("hour", F.date_format("window_start", "yyyy-MM-dd-HH"))
    replace_partitions(spark, f"{work}/metrics", staged(metrics, "hourly-span-metrics"), "hour", hours)


def span_metrics_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Span metrics maintained as span documents stream in; the metrics table
    after the input is drained."""
    work = work or new_work_dir(spark, "span-metrics")
    raw = stream_table(spark, root, "span_docs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        span_metrics_batch(spark, batch, work)

    q = with_trigger(raw.writeStream.foreachBatch(handle)
                     .option("checkpointLocation", f"{work}/checkpoint")
                     .queryName(query_name("span_metrics")), "available-now").start()
    await_all([q])
    return spark.read.parquet(f"{work}/metrics").select(
        "service", "operation", "window_start", "calls", "errors", "duration_sum_us", "bucket_counts")

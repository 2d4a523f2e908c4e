"""Tail sampling as a streaming ingest of both span sources.

A collector buffers the spans of a trace, decides ``decision_wait`` after the
trace's first span whether to keep it (slow, or in the fixed hash share), and
lets later spans inherit the decision. Here the buffer, the decisions and the
kept spans live in storage:

* ``pending`` holds the spans of undecided traces. It is rewritten each
  micro-batch and only ever holds about one decision wait of traffic.
* ``decisions`` records each trace's verdict once.
* ``spans`` is the daily span store of kept spans (idempotent merge).

The event-time clock is the latest span start seen. When the input is drained
(``flush``), every pending trace is decided, as the clock would eventually
pass them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.hashing import in_share
from vigil.functions.timegrid import duration_micros
from vigil.operators.traces import end_us
from vigil.session import new_work_dir, path_exists, remove_own_folder
from vigil.sources import spans as SP
from vigil.sources.tables import stream_table
from vigil.streaming.common import await_all, query_name, with_trigger

DECISION_SCHEMA = "trace_id string, keep boolean"

# Buffer versions this process wrote, the only ones it may remove.
_WRITTEN: set[str] = set()
STORE_SCHEMA = SP.SPAN_SCHEMA + ", day date"


def decide(spans: DataFrame, wait_us: int, threshold_us: int, percent: float) -> DataFrame:
    """``trace_id, keep`` from the spans starting within the wait of each trace's first span."""
    first = spans.groupBy("trace_id").agg(F.min(F.unix_micros("start_ts")).alias("_first"))
    early = spans.join(first, "trace_id").filter(F.unix_micros("start_ts") <= F.col("_first") + F.lit(wait_us))
    extent = early.groupBy("trace_id").agg(
        (F.max(end_us(early)) - F.min(F.unix_micros("start_ts"))).alias("_ext"))
    return extent.select("trace_id", ((F.col("_ext") >= F.lit(threshold_us))
                                      | in_share("trace_id", percent)).alias("keep"))


def tail_sampling_batch(spark: SparkSession, batch: DataFrame, work: str, batch_id: int,
                        decision_wait=dt.timedelta(seconds=10), threshold=dt.timedelta(milliseconds=20),
                        percent: float = 10.0, flush: bool = False) -> None:
    """Process one micro-batch of flat spans (or, with ``flush``, only the buffer)."""
    from vigil.plans.traces import merge_spans
    wait_us, thr_us = duration_micros(decision_wait), duration_micros(threshold)
    pending_ptr = f"{work}/pending_current"
    old_pending = (spark.read.schema(SP.SPAN_SCHEMA).parquet(spark.read.text(pending_ptr).first()[0])
                   if path_exists(spark, pending_ptr) else None)
    decisions_path = f"{work}/decisions"
    decided = (spark.read.schema(DECISION_SCHEMA).parquet(decisions_path)
               if path_exists(spark, decisions_path) else None)

    new = SP.dedupe_spans(batch) if batch is not None else None
    if new is not None and decided is not None:
        inherited = new.join(decided.filter("keep").select("trace_id"), "trace_id", "left_semi")
        merge_spans(spark, f"{work}/spans", inherited)
        new = new.join(decided.select("trace_id"), "trace_id", "left_anti")
    parts = [p for p in (old_pending, new) if p is not None]
    if not parts:
        return
    buffer = parts[0] if len(parts) == 1 else SP.dedupe_spans(parts[0].unionByName(parts[1]))
    buffer = buffer.persist()
    try:
        clock = buffer.agg(F.max(F.unix_micros("start_ts"))).first()[0]
        firsts = buffer.groupBy("trace_id").agg(F.min(F.unix_micros("start_ts")).alias("_first"))
        due = firsts if flush else firsts.filter(F.col("_first") + F.lit(wait_us) <= F.lit(clock))
        ready = buffer.join(due.select("trace_id"), "trace_id", "left_semi")
        verdicts = decide(ready, wait_us, thr_us, percent)
        verdicts.write.mode("append").parquet(decisions_path)
        verdicts = spark.read.schema(DECISION_SCHEMA).parquet(decisions_path)
        merge_spans(spark, f"{work}/spans",
                    ready.join(verdicts.filter("keep").select("trace_id"), "trace_id", "left_semi"))
        remaining = buffer.join(verdicts.select("trace_id"), "trace_id", "left_anti")
        version = f"{work}/pending/v{batch_id}{'-flush' if flush else ''}"
        remaining.write.mode("overwrite").parquet(version)
        _WRITTEN.add(version)
        old_version = spark.read.text(pending_ptr).first()[0] if path_exists(spark, pending_ptr) else None
        spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("overwrite").text(pending_ptr)
        # Only buffer versions written by this process are removed; one left
        # by an earlier run stays where it is.
        if old_version and old_version != version and old_version in _WRITTEN:
            remove_own_folder(spark, old_version)
            _WRITTEN.discard(old_version)
    finally:
        buffer.unpersist()


def span_stream(spark: SparkSession, root: str) -> DataFrame:
    """Flat spans of both sources as one stream."""
    docs = SP.span_table(stream_table(spark, root, "span_docs"), dedupe=False)
    mesh = SP.zipkin_span_table(stream_table(spark, root, "zipkin_batches"), dedupe=False)
    return docs.unionByName(mesh)


def trace_tail_sampling_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream both span sources through tail sampling into the daily span store,
    flush the buffer when the input is drained, and return the stored spans."""
    work = work or new_work_dir(spark, "tail-sampling")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tail_sampling_batch(spark, batch, work, batch_id)

    q = with_trigger(span_stream(spark, root).writeStream.foreachBatch(handle)
                     .option("checkpointLocation", f"{work}/checkpoint")
                     .queryName(query_name("tail_sampling")), "available-now").start()
    await_all([q])
    tail_sampling_batch(spark, None, work, -1, flush=True)
    return spark.read.schema(STORE_SCHEMA).parquet(f"{work}/spans").select(
        "trace_id", "span_id", "service", "start_ts", "duration_us")

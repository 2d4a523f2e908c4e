"""Streaming jobs: restarts from the checkpoint and replayed batches change nothing."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from vigil.streaming import metrics_stream
from vigil.streaming.archive import archive_batch, archived_days, start_archive
from vigil.streaming.common import await_all
from vigil.streaming.metrics_stream import start_hourly_csv, written_hours

RAW = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def envelope(name, ts, **fields):
    return json.dumps({"name": name, "timestamp": ts, "tags": {"host": "h1"}, "fields": fields})


def records(offsets):
    """Made-up broker records for the tests, with one undecodable payload."""
    rows = []
    for o in offsets:
        rows.append(("overcloud_mem", 0, o, T0, envelope("mem", 1777852800 + 1800 * o, used_percent=50.125)))
    rows.append(("overcloud_mem", 0, 999, T0, "junk"))
    return rows


def write_input(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def stream(spark, folder):
    schema = spark.createDataFrame([], RAW).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/*")


def hourly(spark, out):
    return sorted((tuple(r) for r in written_hours(spark, out, ["overcloud_mem"]).collect()),
                  key=lambda r: (r[3] or "", r[4]))


def test_hourly_csv_restart_equals_one_run(spark):
    work = tempfile.mkdtemp(prefix="hourly-")
    write_input(spark, f"{work}/in", "a", records([0, 1, 2]))
    await_all([start_hourly_csv(stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck",
                               trigger=None, topics=["overcloud_mem"])])
    write_input(spark, f"{work}/in", "b", records([3, 4]))
    await_all([start_hourly_csv(stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck",
                               trigger=None, topics=["overcloud_mem"])])
    await_all([start_hourly_csv(stream(spark, f"{work}/in"), f"{work}/once", f"{work}/ck2",
                               trigger=None, topics=["overcloud_mem"])])
    assert hourly(spark, f"{work}/out") == hourly(spark, f"{work}/once")
    rows = hourly(spark, f"{work}/out")
    assert sum(r[-1] for r in rows) == 7 and any(r[3] is None for r in rows)
    csv = spark.read.option("header", "true").csv(f"{work}/out/mem/over-mem")
    assert {r["used_percent"] for r in csv.filter(F.col("used_percent").isNotNull()).collect()} == {"50.13"}


def test_a_batch_stopped_between_topics_is_completed_without_repeats(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="hourly-")
    rows = [(topic, 0, i, T0, envelope("mem", 1777852800 + i, used_percent=1.0))
            for i in range(6) for topic in ("overcloud_mem", "undercloud_mem")]
    write_input(spark, f"{work}/in", "a", rows)
    topics = ["overcloud_mem", "undercloud_mem"]
    written, whole = [], metrics_stream.hourly_rows

    def failing(raw, topic, clock):
        if topic == "undercloud_mem":
            raise OSError("made up for the test: the second sink is out of reach")
        written.append(topic)
        return whole(raw, topic, clock)

    monkeypatch.setattr(metrics_stream, "hourly_rows", failing)
    with pytest.raises(Exception):
        await_all([start_hourly_csv(stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck", None, topics)])
    assert written == ["overcloud_mem"]
    monkeypatch.undo()
    await_all([start_hourly_csv(stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck", None, topics)])
    assert sorted((r.topic, r.rows) for r in written_hours(spark, f"{work}/out", topics).collect()) == [(t, 6) for t in topics]


def test_preview_takes_only_the_first_rows_of_a_batch(spark, capsys):
    work = tempfile.mkdtemp(prefix="preview-")
    write_input(spark, f"{work}/in", "a", records(range(40)))
    await_all([metrics_stream.console_preview(stream(spark, f"{work}/in").select("topic", "kafka_offset"), rows=3)])
    shown = capsys.readouterr().out
    assert "kafka_offset: long" in shown and shown.count("|overcloud_mem") == 3 and "only showing top 3 rows" in shown


def test_archive_replay_and_restart(spark):
    work = tempfile.mkdtemp(prefix="archive-")
    batch = spark.createDataFrame(records([0, 1]) + records([1]), RAW)
    archive_batch(spark, batch, f"{work}/a", f"{work}/q")
    archive_batch(spark, batch, f"{work}/a", f"{work}/q")
    assert spark.read.parquet(f"{work}/a").count() == 2
    assert spark.read.parquet(f"{work}/q").count() == 1
    write_input(spark, f"{work}/in", "a", records([0, 1]))
    await_all([start_archive(stream(spark, f"{work}/in"), f"{work}/s", f"{work}/sq", f"{work}/ck", None)])
    write_input(spark, f"{work}/in", "b", records([1, 2]))
    await_all([start_archive(stream(spark, f"{work}/in"), f"{work}/s", f"{work}/sq", f"{work}/ck", None)])
    days = archived_days(spark, f"{work}/s").collect()
    assert sum(r["rows"] for r in days) == 3
    assert spark.read.parquet(f"{work}/s").count() == 3


def test_log_counts_restart_and_lateness(spark):
    from vigil.streaming.incremental import log_count_batch
    work = tempfile.mkdtemp(prefix="logcounts-")
    schema = "ts timestamp, received_at timestamp, labels map<string,string>, line string"
    w = T0 + dt.timedelta(minutes=1)
    rows = [(T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=11), {"app": "a"}, "x"),
            (T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=11), {"app": "a"}, "x"),
            (T0 + dt.timedelta(seconds=20), w + dt.timedelta(seconds=30), {"app": "a"}, "on time"),
            (T0 + dt.timedelta(seconds=30), w + dt.timedelta(seconds=31), {"app": "a"}, "too late")]
    first = spark.createDataFrame(rows[:2], schema)
    second = spark.createDataFrame(rows[2:] + [(w + dt.timedelta(minutes=5), w + dt.timedelta(minutes=5),
                                                {"app": "a"}, "clock")], schema)
    for batch in (first, first, second, second):
        log_count_batch(spark, batch, work)
    final = spark.read.parquet(f"{work}/final").collect()
    assert [(r["window_end"].replace(tzinfo=dt.timezone.utc), r["lines"]) for r in final] == [(w, 2)]


def test_span_metrics_stream_counts_redelivered_spans_once(spark):
    from vigil.streaming.incremental import span_metrics_batch
    work = tempfile.mkdtemp(prefix="spanmetrics-")
    kv = "array<struct<key:string,value:string,tagType:string>>"
    schema = (f"traceID string, spanID string, parentSpanID string, operationName string, startTime long, "
              f"duration long, tags {kv}, process struct<serviceName:string, tags:{kv}>, "
              f"references array<struct<refType:string,traceID:string,spanID:string>>, "
              f"logs array<struct<timestamp:long, fields:{kv}>>")
    start = 1_777_852_800_000_000
    a = spark.createDataFrame([("t", "a", "", "op", start, 1000, [], ("svc", []), [], [])], schema)
    b = spark.createDataFrame([("t", "b", "a", "op", start + 5, 3000, [], ("svc", []), [], []),
                               ("t", "a", "", "op", start, 1000, [], ("svc", []), [], [])], schema)
    for batch in (a, b, a):
        span_metrics_batch(spark, batch, work)
    r = spark.read.parquet(f"{work}/metrics").collect()
    assert len(r) == 1 and (r[0]["calls"], r[0]["duration_sum_us"]) == (2, 4000)
    # Longer versions of both spans begin a day later: the counts move with them.
    moved = spark.createDataFrame([("t", s, "", "op", start + 86_400_000_000, 5000, [], ("svc", []), [], []) for s in "ab"], schema)
    for batch in (moved, a):
        span_metrics_batch(spark, batch, work)
    r = spark.read.parquet(f"{work}/metrics").collect()
    assert [(x["calls"], x["duration_sum_us"], x["window_start"].day) for x in r] == [(2, 10_000, 5)]


def test_tail_sampling_buffers_decides_and_inherits(spark):
    from vigil.sources.spans import SPAN_SCHEMA
    from vigil.streaming.tail_sampling import tail_sampling_batch
    work = tempfile.mkdtemp(prefix="tail-")

    def spans(rows):
        return spark.createDataFrame(
            [(t, s, None, "svc", "op", T0 + dt.timedelta(milliseconds=ms), dur, {}, {}, 0, None, None) for t, s, ms, dur in rows],
            SPAN_SCHEMA)

    # slow: 30 ms extent within the wait; quick: 1 ms; late: a slow span after the decision wait.
    tail_sampling_batch(spark, spans([("slow", "a", 0, 30_000), ("quick", "b", 0, 1_000)]), work, 0, percent=0)
    tail_sampling_batch(spark, spans([("quick", "c", 11_000, 50_000), ("other", "d", 12_000, 1_000)]),
                        work, 1, percent=0)
    tail_sampling_batch(spark, spans([("slow", "e", 13_000, 1_000)]), work, 2, percent=0)
    tail_sampling_batch(spark, None, work, 3, percent=0, flush=True)
    kept = sorted((r["trace_id"], r["span_id"]) for r in spark.read.parquet(f"{work}/spans").collect())
    assert kept == [("slow", "a"), ("slow", "e")]

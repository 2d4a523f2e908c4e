"""Span decoding, sampling, root resolution and metrics on hand-built spans."""

import datetime as dt

from vigil.operators import traces as T
from vigil.plans.traces import tail_sample
from vigil.sources.spans import kv_map, span_table

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
SPANS = ("trace_id string, span_id string, parent_span_id string, service string, operation string, "
         "start_ts timestamp, duration_us long, tags map<string,string>")


def span(trace, sid, parent, start_ms, dur_ms, service="svc", tags=None):
    return (trace, sid, parent, service, "op", T0 + dt.timedelta(milliseconds=start_ms),
            int(dur_ms * 1000), tags or {})


def test_slow_trace_keeps_whole_trace(spark):
    df = spark.createDataFrame([span("t1", "a", None, 0, 12), span("t1", "b", "a", 8, 12),
                                span("t2", "c", None, 0, 5)], SPANS)
    assert sorted(r["span_id"] for r in T.slow_traces(df, dt.timedelta(milliseconds=20)).collect()) == ["a", "b"]


def test_tail_decision_ignores_late_spans(spark):
    df = spark.createDataFrame([span("t1", "a", None, 0, 1), span("t1", "b", "a", 11_000, 50)], SPANS)
    assert tail_sample(df, percent=0).count() == 0
    assert tail_sample(df, percent=100).count() == 2


def test_hash_share_is_per_trace(spark):
    rows = [span(f"t{i}", f"s{i}{j}", None, 0, 1) for i in range(200) for j in range(3)]
    df = spark.createDataFrame(rows, SPANS)
    kept = T.sampled_traces(df, 10).groupBy("trace_id").count().collect()
    assert all(r["count"] == 3 for r in kept) and 0 < len(kept) < 60


def test_roots_depths_orphans_and_cycles(spark):
    df = spark.createDataFrame([span("t", "r", None, 0, 1), span("t", "a", "r", 1, 1),
                                span("t", "b", "a", 2, 1), span("t", "c", "b", 3, 1),
                                span("t", "x", "missing", 4, 1), span("t", "y", "x", 5, 1),
                                span("t", "p", "q", 6, 1), span("t", "q", "p", 6, 1), span("t", "s", "q", 6, 1),
                                span("t", "self", "self", 6, 1)], SPANS)
    import tempfile
    out = {r["span_id"]: (r["root_span_id"], r["depth"], r["orphan"])
           for r in T.resolve_roots(spark, df, tempfile.mkdtemp(prefix="roots-")).collect()}
    assert out["c"] == ("r", 3, False) and out["r"] == ("r", 0, False)
    assert out["y"] == ("x", 1, True) and out["x"] == ("x", 0, True)
    assert {out[k] for k in ("p", "q", "s", "self")} == {(None, None, False)}


def test_span_metrics_buckets_and_errors(spark):
    df = spark.createDataFrame([span("t", "a", None, 0, 3, tags={"error": "true"}),
                                span("t", "b", "a", 1, 20_000)], SPANS)
    r = T.span_metrics(df).collect()[0]
    assert (r["calls"], r["errors"], r["duration_sum_us"]) == (2, 1, 20_003_000)
    assert r["bucket_counts"][:2] == [0, 1] and r["bucket_counts"][-1] == 1


def test_quantiles_exact_for_small_services(spark):
    df = spark.createDataFrame([span("t", str(i), None, 0, i) for i in range(1, 11)], SPANS)
    r = T.latency_quantiles(df).collect()[0]
    assert (r["spans"], r["p50_us"], r["p95_us"], r["p99_us"]) == (10, 5000.0, 10000.0, 10000.0)


def test_span_documents(spark):
    kv = "array<struct<key:string,value:string,tagType:string>>"
    schema = (f"traceID string, spanID string, parentSpanID string, operationName string, startTime long, "
              f"duration long, tags {kv}, process struct<serviceName:string, tags:{kv}>, "
              f"references array<struct<refType:string,traceID:string,spanID:string>>, "
              f"logs array<struct<timestamp:long, fields:{kv}>>")
    tags = [("k", "1", "string"), ("k", "2", "string")]
    rows = [("t", "c", "", "op", 1_700_000_000_000_000, 5, tags, ("svc", []),
             [("FOLLOWS_FROM", "t", "z"), ("CHILD_OF", "t", "p")], []),
            ("t", "c", "", "op", 1_700_000_000_000_000, 9, tags, ("svc", []), [], [(1, [])])]
    out = span_table(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1 and out[0]["duration_us"] == 9 and out[0]["parent_span_id"] is None
    first = span_table(spark.createDataFrame(rows[:1], schema)).collect()[0]
    assert first["parent_span_id"] == "p" and first["tags"] == {"k": "2"}


def test_kv_map_last_value_wins(spark):
    df = spark.createDataFrame([([("a", "1"), ("b", "2"), ("a", "3")],)],
                               "kv array<struct<key:string,value:string>>")
    assert df.select(kv_map("kv")).collect()[0][0] == {"a": "3", "b": "2"}


def test_mesh_spans_need_a_whole_array_and_keep_the_latest_copy(spark):
    import json
    from vigil.sources.spans import malformed_batches, zipkin_span_table
    one = {"traceId": "AB", "id": "1F", "kind": "CLIENT", "name": "old", "timestamp": 1, "duration": 9}
    bodies = [[one], [one | {"name": "new", "duration": 3}, one | {"kind": "SERVER"}], [], one]
    rows = [(i, T0 + dt.timedelta(seconds=i), json.dumps(b)) for i, b in enumerate(bodies)]
    rows += [(4, T0, json.dumps([one | {"id": "9"}]) + " tail"), (5, T0, json.dumps([one])[:-5]), (6, T0, "[5]")]
    batches = spark.createDataFrame(rows, "batch_id long, received_at timestamp, body string")
    got = {(r.trace_id, r.span_id, r.kind): r.operation for r in zipkin_span_table(batches).collect()}
    assert got == {("ab", "1f", "CLIENT"): "new", ("ab", "1f", "SERVER"): "old"}
    assert sorted(r.batch_id for r in malformed_batches(batches).collect()) == [3, 4, 5, 6]

"""Workload reports on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.plans import workloads as W
from vigil.plans.samples import MEMORY

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
LOGS = "ts timestamp, received_at timestamp, labels map<string,string>, line string"
PODS = "uid string, container string, namespace string, pod string, created_at timestamp, deleted_at timestamp"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture
def tables(spark, tmp_path):
    """Write tables under a folder of their own and return it."""
    def write(**frames):
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_self_time_leaves_out_what_children_cover(spark):
    def span(sid, parent, start, end):
        return ("t", sid, parent, "svc", "op", T0 + dt.timedelta(microseconds=start), end - start)

    rows = [span("p", None, 0, 100), span("a", "p", 10, 40), span("b", "p", 30, 60), span("c", "p", 90, 130),
            span("inside", "p", 12, 20), span("before", "p", -50, -10), span("loop", "loop", 0, 7)]
    df = spark.createDataFrame(rows, "trace_id string, span_id string, parent_span_id string, service string, "
                                     "operation string, start_ts timestamp, duration_us long")
    got = {r["span_id"]: r["self_us"] for r in W.self_times(df).collect()}
    assert got == {"p": 40, "a": 30, "b": 30, "c": 40, "inside": 8, "before": 40, "loop": 7}


def test_message_patterns(spark):
    lines = {"GET /objects/7f  200 12ms ok": "GET * * * ok", " \t": "", "": "", "a\n\tB:  ü": "a B: ü", "x1y 2\r": "* *",
             "no break 5": "no break *"}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r[0]: r[1] for r in df.select("line", W.message_pattern("line")).collect()} == lines


def test_pattern_digest_counts_entries_once(spark, tables):
    labels = {"namespace": "n", "pod": "p"}
    rows = [(at(0), at(0), labels, "try 1"), (at(0), at(9), labels, "try 1"), (at(5), at(5), {**labels, "pod": "q"}, "try  2")]
    got = W.log_pattern_digest(spark, tables(log_entries=(rows, LOGS))).collect()
    assert [(r["namespace"], r["app"], r["pattern"], r["entries"], r["pods"]) for r in got] == [("n", None, "try *", 2, 2)]


def test_proxy_streams_name_job_and_trace(spark, tables):
    proxy = {"pod": "p", "container": "istio-proxy", "job": "old", "trace_id": "kept", "empty": ""}
    rows = [(at(0), at(0), proxy, "x traceID=AB1"), (at(1), at(1), proxy, "no trace"), (at(2), at(2), {"pod": "p"}, "x traceID=1")]
    got = {r["line"]: r["stream"] for r in W.proxy_log_streams(spark, tables(log_entries=(rows, LOGS))).collect()}
    assert set(got) == {"x traceID=AB1", "no trace"}
    assert '"exported_job","value":"old"' in got["no trace"] and '"trace_id","value":"kept"' in got["no trace"]
    assert '"exported_trace_id","value":"kept"' in got["x traceID=AB1"] and '"trace_id","value":"ab1"' in got["x traceID=AB1"]
    assert "empty" not in got["no trace"]


def test_mesh_traffic_takes_the_exact_rank(spark, tables):
    def line(code, duration):
        return (f'[2026-05-04T00:20:54.574Z] "GET /x HTTP/1.1" {code} - via_upstream - "-" 10 - {duration} 4 "-" "agent" "id" '
                '"a:80" "b:80" c d e f - default traceID=ab')

    labels = {"container": "istio-proxy", "namespace": "n", "app": "a"}
    rows = [(at(i), at(i), labels, line(503 if i == 1 else 404 if i == 2 else 200, i)) for i in range(1, 22)]
    rows += [rows[0], (at(50), at(50), labels, line(200, "-")), (at(51), at(51), labels, "not a request")]
    r = W.mesh_traffic_report(spark, tables(log_entries=(rows, LOGS))).first()
    assert (r["requests"], r["client_errors"], r["server_errors"]) == (22, 1, 1)
    assert (r["bytes_received"], r["bytes_sent"], r["mean_ms"], r["p95_ms"]) == (220, 0, 11.0, 20)


def test_namespace_usage_over_midnight_and_restarts(spark):
    tags = {"namespace": "n", "pod_name": "p", "container_name": "c"}
    midnight = 86_400

    def record(seconds, name="kubernetes_pod_container", tags=tags, **fields):
        return (name, at(seconds), tags, {k: str(v) for k, v in fields.items()})

    rows = [record(midnight - 30, cpu_usage_core_nanoseconds=1e9, memory_usage_bytes=2 ** 30),
            record(midnight - 30, cpu_usage_core_nanoseconds=5e8),
            record(midnight + 10, cpu_usage_core_nanoseconds=4e9, memory_usage_bytes=2 ** 30),
            record(midnight + 500, cpu_usage_core_nanoseconds=2e9, memory_usage_bytes=2 ** 30),
            record(midnight + 600, cpu_usage_core_nanoseconds="NaN", rx_bytes=77),
            record(midnight + 600, tags={"namespace": "n", "pod_name": "p"}, memory_usage_bytes=1),
            record(midnight, "kubernetes_pod_network", {"namespace": "n", "pod_name": "p"}, rx_bytes=5),
            record(midnight + 9, "kubernetes_pod_network", {"namespace": "n", "pod_name": "p"}, rx_bytes=12)]
    df = spark.createDataFrame(rows, "name string, timestamp timestamp, tags map<string,string>, fields map<string,string>")
    got = {r["day"].day: tuple(r)[2:] for r in W.namespace_usage(W.account_readings(df)).collect()}
    assert got[4] == pytest.approx((0, 40 / 3600, 0, 0))
    assert got[5] == pytest.approx((3 + 2, 60 / 3600, 7, 0))


def test_signals_meet_in_one_row(spark, tables):
    pod = {"namespace": "n", "pod_name": "p"}
    samples = [(MEMORY, {**pod, "c": "1"}, at(1), 10.0), (MEMORY, {**pod, "c": "1"}, at(1), 20.0), (MEMORY, {**pod, "c": "1"}, at(31), 40.0),
               (MEMORY, {**pod, "c": "2", "x": ""}, at(2), 5.0), (MEMORY, pod, at(3), float("nan")), (MEMORY, {"namespace": "n"}, at(3), 1.0)]
    logs = [(at(59), at(59), {"namespace": "n", "pod": "p"}, "a")] * 2 + [(at(60), at(60), {"namespace": "n", "pod": "p"}, "a")]
    root = tables(metric_samples=(samples, "name string, labels map<string,string>, ts timestamp, value double"), log_entries=(logs, LOGS))
    tag = "array<struct<key: string, value: string, tagType: string>>"
    spark.createDataFrame([("t", "s", None, "op", at(5), 7, [("error", "true", "bool")], ("svc", [
        ("hostname", "p", "string"), ("k8s.namespace.name", "n", "string")]), [], [])],
        f"traceID string, spanID string, parentSpanID string, operationName string, at timestamp, duration long, tags {tag}, "
        f"process struct<serviceName: string, tags: {tag}>, references array<struct<refType: string, traceID: string, spanID: string>>, "
        "logs array<struct<timestamp: long>>").withColumn("startTime", F.unix_micros("at")).write.parquet(f"{root}/span_docs.parquet")
    got = sorted(W.pod_minute_signals(spark, root).collect(), key=lambda r: r["minute"])
    assert [tuple(r)[3:] for r in got] == [(35.0, None, 1, 1, 1), (None, None, 1, 0, 0)]


def test_postmortem_finds_last_signs_and_successor(spark, tables):
    pods = [("u1", "c", "n", "web", at(0), at(100)), ("u2", "c", "n", "web", at(100), at(100)), ("u3", "c", "n", "web", at(150), at(200)),
            ("u0", "c", "n", "web", at(150), None), ("v", "c", "n", "alone", at(0), at(10)), ("v", "c", "n", "alone", at(0), at(10))]
    labels = {"namespace": "n", "pod": "web", "container": "c"}
    logs = [(at(s), at(s), labels, line) for s, line in [(50, "old"), (100, "B"), (100, "a"), (101, "between")]]
    samples = [(MEMORY, {"namespace": "n", "pod_name": "web", "container_name": "c"}, at(s), v)
               for s, v in [(40, 1.0), (40, 3.0), (60, float("nan")), (160, 9.0)]]
    root = tables(pods=(pods, PODS), log_entries=(logs, LOGS),
                  metric_samples=(samples, "name string, labels map<string,string>, ts timestamp, value double"))
    got = {r["uid"]: (r["last_line"], r["last_memory_bytes"], r["replaced_by"]) for r in W.pod_postmortem(spark, root).collect()}
    assert got == {"u1": ("a", 3.0, "u2"), "u2": ("a", None, "u0"), "u3": (None, 9.0, None), "v": (None, None, None)}

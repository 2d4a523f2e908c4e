"""Failure chains, runs of bad readings, outages and sizing on hand-built rows."""

import datetime as dt
import math
import random

import pytest

from support import data_root
from vigil.plans import incidents as I
from vigil.plans.samples import CPU, MEMORY

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
SAMPLES = "name string, labels map<string,string>, ts timestamp, value double"
PODS = ("uid string, container string, namespace string, pod string, host_ip string, controller_name string, "
        "labels map<string,string>, created_at timestamp, deleted_at timestamp")
LOGS = "ts timestamp, received_at timestamp, labels map<string,string>, line string"
TAGS = "array<struct<key: string, value: string, tagType: string>>"
SPANS = (f"traceID string, spanID string, parentSpanID string, operationName string, startTime long, duration long, tags {TAGS}, "
         f"process struct<serviceName: string, tags: {TAGS}>, references array<struct<refType: string, traceID: string, spanID: string>>, "
         "logs array<struct<timestamp: long>>")


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def seconds(value):
    return value and (value.astimezone(dt.timezone.utc) - T0).total_seconds()


@pytest.fixture
def tables(spark, tmp_path):
    def write(**frames):
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def span(trace, sid, parent, failed=True, service="", start=0, process=()):
    return (trace, sid, parent, "op", int(at(start).timestamp() * 1e6), 5, [("error", "true", "bool")] if failed else [],
            (service or sid.upper(), [(k, v, "string") for k, v in process]), [], [])


def test_failures_climb_to_the_last_failing_parent(spark, tables):
    rows = [span("t", "a", None), span("t", "b", "a"), span("t", "c", "b"), span("t", "d", "b", failed=False),
            span("two", "a", None), span("two", "b", "a"), span("two", "c", "b"), span("two", "e", "a", service="C"),
            span("gap", "a", None), span("gap", "b", "a", failed=False), span("gap", "c", "b"),
            span("lost", "c", "nowhere"), span("lost", "c", "nowhere"),
            span("ring", "x", "y"), span("ring", "y", "x"), span("ring", "z", "x"), span("self", "s", "s")]
    got = {(r["origin_service"], r["surface_service"]): tuple(r)[4:] for r in I.failure_origins(spark, tables(span_docs=(rows, SPANS))).collect()}
    assert got == {("C", "A"): (3, 2, 2), ("A", "A"): (1, 1, 0), ("C", "C"): (2, 2, 0)}


def test_runs_join_over_midnight(spark):
    day = 86_400
    rows = [("s", at(t), float(v)) for t, v in [(1, 0), (2, 3), (day - 1, 1), (day, 2), (3 * day, 5), (3 * day + 1, 0), (3 * day + 2, 1)]]
    rows += [(None, at(5), 1.0)]
    df = spark.createDataFrame(rows, "source string, ts timestamp, value double")
    got = {(r["source"], *map(seconds, (r["first_ts"], r["last_ts"], r["next_ts"])), r["readings"], r["worst"])
           for r in I.bad_runs(df, ["source"], df["value"] > 0).collect()}
    assert got == {("s", 2, 3 * day, 3 * day + 1, 4, 5.0), ("s", 3 * day + 2, 3 * day + 2, None, 1, 1.0), (None, 5, 5, None, 1, 1.0)}


def test_missing_replicas_need_a_time_a_name_and_numbers(spark):
    def record(kind, second, fields, **tags):
        return (f"kubernetes_{kind}", second and at(second), {"namespace": "n", **tags}, fields)

    rows = [record("deployment", 1, {"replicas_unavailable": "2"}, deployment_name="d"),
            record("deployment", 1, {"replicas_unavailable": "3"}, deployment_name="d"),
            record("deployment", 2, {"replicas_unavailable": "NaN"}, deployment_name="d"),
            record("deployment", None, {"replicas_unavailable": "1"}, deployment_name="d"),
            record("deployment", 3, {"replicas_unavailable": "1"}, statefulset_name="d"),
            record("statefulset", 1, {"spec_replicas": "3", "replicas_ready": "1.0"}, statefulset_name="s"),
            record("statefulset", 2, {"spec_replicas": "3"}, statefulset_name="s"),
            record("daemonset", 1, {"desired_number_scheduled": "4", "number_ready": "4"}, daemonset_name="x"),
            record("service", 1, {"replicas_unavailable": "1"}, deployment_name="d")]
    df = spark.createDataFrame(rows, "name string, timestamp timestamp, tags map<string,string>, fields map<string,string>")
    got = {(r["kind"], r["workload"], seconds(r["ts"]), r["value"]) for r in I.missing_replicas(df).collect()}
    assert got == {("deployment", "d", 1, 3.0), ("statefulset", "s", 1, 2.0), ("daemonset", "x", 1, 0.0)}


def test_outage_counts_what_its_pods_did(spark, tables):
    target, other = {"instance": "10.0.0.1:9100", "job": "node"}, {"instance": "10.0.0.9:1"}
    up = [("up", target, at(t), v) for t, v in [(0, 1.0), (10, 0.0), (15, float("nan")), (20, 0.0), (20, 1.0), (30, 0.0), (40, 0.0), (50, 1.0)]]
    up += [("up", other, at(5), 0.0)]

    def pod(uid, name, created, deleted, container="c", host="10.0.0.1"):
        return (uid, container, "n", name, host, None, {}, at(created), deleted and at(deleted))

    pods = [pod("u1", "p", 0, None), pod("u1", "p", 0, None, "side"), pod("u2", "q", 0, 30), pod("u3", "r", 41, None), pod("u4", "s", 0, None, host="h")]
    logs = [(at(t), at(t), {"namespace": "n", "pod": p}, "line") for t, p in [(10, "p"), (29, "p"), (30, "p"), (30, "p"), (40, "q"), (41, "q"), (35, "r")]]
    home = [("k8s.namespace.name", "n"), ("hostname", "p")]
    spans = [span("t", "a", None, True, start=30, process=home), span("t", "b", "a", False, start=40, process=home), span("t", "c", "a", start=45, process=home)]
    root = tables(metric_samples=(up, SAMPLES), pods=(pods, PODS), log_entries=(logs, LOGS), span_docs=(spans, SPANS))
    got = {(r["instance"][-4:], r["job"], *map(seconds, tuple(r)[2:5]), *tuple(r)[5:]) for r in I.host_outage_impact(spark, root).collect()}
    assert got == {("9100", "node", 10, 10, 20, 2, 1, 0, 0), ("9100", "node", 30, 40, 50, 2, 2, 2, 1), (".9:1", None, 5, 5, None, 0, 0, 0, 0)}


def test_percentile_takes_the_exact_rank(spark):
    draw = random.Random(5)
    groups = {"one": [7.0], "signs": [-3.0, -2.5, 0.0, -0.5, 1e300], "ties": [2.0] * 30 + [3.0], "infinite": [1.0, float("inf")],
              **{f"g{n}": [draw.choice([-1, 1]) * draw.expovariate(1e-6) for _ in range(n)] for n in (19, 20, 21, 100, 333)}}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, value double")
    for percent in (1, 50, 95, 100):
        got = {r["g"]: r["value"] for r in I.exact_percentile(df, ["g"], percent).collect()}
        assert got == {g: sorted(v)[math.ceil(percent * len(v) / 100) - 1] for g, v in groups.items()}


def test_sizing_spans_the_pods_of_a_workload(spark, tables):
    def sample(name, pod, second, value, **labels):
        return (name, {"namespace": "n", "pod_name": pod, "container_name": "c", **labels}, at(second), value)

    samples = [sample(MEMORY, "web-1", i, float(i)) for i in range(1, 20)] + [
        sample(MEMORY, "web-2", 1, 500.0), sample(MEMORY, "web-2", 1, 20.0, empty=""), sample(MEMORY, "web-2", 2, float("nan")),
        sample(CPU, "lone", 1, 4.0), sample(CPU, "lone", 1, 9.0, container_name="")]
    pods = [("u1", "c", "n", "web-1", "h", "web-0123456789", {}, at(0), None), ("u2", "c", "n", "web-2", "h", None, {"app": "old"}, at(0), None),
            ("u3", "c", "n", "web-2", "h", None, {"app": "web"}, at(9), None)]
    got = {tuple(r) for r in I.workload_rightsizing(spark, tables(metric_samples=(samples, SAMPLES), pods=(pods, PODS))).collect()}
    assert got == {("n", "web", "c", 2, None, 19.0, 500.0), ("n", "lone", "c", 1, 4.0, None, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [I.failure_origins, I.replica_shortfalls, I.host_outage_impact, I.workload_rightsizing])
def test_keys_are_unique_on_stored_tables(spark, job, scale):
    keys = {I.failure_origins: 4, I.replica_shortfalls: 4, I.host_outage_impact: 3, I.workload_rightsizing: 3}[job]
    rows = [tuple(r)[:keys] for r in job(spark, data_root(scale)).collect()]
    assert rows and len(rows) == len(set(rows))

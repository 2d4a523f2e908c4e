"""Cooldown actions, line protocol, probe records and document searches."""

import datetime as dt

from pyspark.sql import functions as F

from vigil.operators.cooldown import cooldown_actions
from vigil.plans.documents import current_documents, search
from vigil.plans.remediation import breaches
from vigil.sources.records import latency_table

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def test_cooldown_measures_from_last_emitted(spark):
    rows = [("ns", T0 + dt.timedelta(seconds=s), f"p{s}") for s in (0, 30, 59, 60, 100, 125)]
    df = spark.createDataFrame(rows, "namespace string, t timestamp, pod string")
    out = cooldown_actions(df, "namespace", "t", ["pod"], dt.timedelta(seconds=60)).orderBy("t").collect()
    assert [(r["t"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds() for r in out] == [0, 60, 125]


def test_same_instant_names_smallest_pod(spark):
    rows = [("ns", T0, "b"), ("ns", T0, "a")]
    df = spark.createDataFrame(rows, "namespace string, t timestamp, pod string")
    assert [r["pod"] for r in cooldown_actions(df, "namespace", "t", ["pod"], 60).collect()] == ["a"]


def test_breach_threshold_and_integer_fields(spark):
    # Made-up agent lines, malformed ones included, for the test.
    base = "kubernetes_pod_container,namespace=uc2,pod_name=publisher-1 memory_usage_bytes={} 1777853089000000000"
    lines = [base.format(v) for v in ("49999999i", "50000000i", "50000001i", "1.5", '"x"')]
    lines += ["bare words here now", "", "mem,namespace=uc2 "]
    df = spark.createDataFrame([(T0, "socket", x) for x in lines], "received_at timestamp, source string, line string")
    assert sorted(r["value"] for r in breaches(df).collect()) == [49999999, 50000000]


def test_latency_records_keep_ipv6(spark):
    # Made-up probe records for the test.
    vals = ["measurement_timestamp:1704067200.25,host_ip:fe80::1,host_name:w1,target_ip:10.0.0.2,"
            "target_name:w2,tcp_latency:0.75",
            "measurement_timestamp:1704067200.5,host_ip:10.0.0.1,host_name:w1,target_ip:10.0.0.2,"
            "target_name:w2,tcp_latency:None",
            "measurement_timestamp:,host_ip:,host_name:,target_ip:,target_name:,tcp_latency:"]
    out = latency_table(spark.createDataFrame([(v,) for v in vals], "value string")).collect()
    assert out[0]["host_ip"] == "fe80::1" and out[0]["tcp_latency"] == 0.75
    assert out[0]["measurement_timestamp"].replace(tzinfo=dt.timezone.utc) == \
        dt.datetime(2024, 1, 1, 0, 0, 0, 250000, tzinfo=dt.timezone.utc)
    assert out[1]["tcp_latency"] is None and out[2]["host_name"] is None


def test_document_versions_and_inclusive_range(spark):
    schema = "doc_id string, index_name string, timestamp_ms long, measurement string, host string, " \
             "device string, indexed_at timestamp"
    rows = [("a", "i", 1000, "disk", "h", None, T0), ("a", "i", 1000, "disk", "h", "sdb1", T0 + dt.timedelta(1)),
            ("b", "i", 2000, "disk", "h", None, T0), ("b", "i", 2000, "disk", "h", None, T0),
            ("c", "i", 3000, "disk", "h", "sda", T0)]
    df = spark.createDataFrame(rows, schema)
    assert current_documents(df).count() == 3
    hits = search(df, ~F.col("device").eqNullSafe("sdb1") & F.col("timestamp_ms").between(2000, 3000))
    assert [r["doc_id"] for r in hits.collect()] == ["b", "c"]


def test_streaming_actions_equal_batch_across_out_of_order_batches(spark, tmp_path):
    from vigil.plans.remediation import restart_actions, restart_actions_batch
    line = "kubernetes_pod_container,namespace=uc2,pod_name=publisher-{p} memory_usage_bytes=1i {t}000000000"
    base = 1777853000
    times = [0, 30, 59, 60, 100, 125, 200]
    rows = [(T0, "socket", line.format(p=i % 2, t=base + t)) for i, t in enumerate(times)]
    schema = "received_at timestamp, source string, line string"
    late_first = spark.createDataFrame(rows[4:], schema)
    early = spark.createDataFrame(rows[:4], schema)
    work = str(tmp_path / "w")
    for batch in (late_first, early, early):
        restart_actions_batch(spark, batch, work)
    got = sorted((r["action_ts"], r["pod_name"]) for r in spark.read.parquet(f"{work}/actions").collect())
    want = sorted((r["action_ts"], r["pod_name"])
                  for r in restart_actions(breaches(spark.createDataFrame(rows, schema))).collect())
    assert got == want and len(got) == 4


def test_cooldown_matches_brute_force_on_random_events(spark):
    import random
    rng = random.Random(7)
    rows = []
    for ns in ("a", "b", "c"):
        t = 0.0
        for _ in range(150):
            t += rng.choice([0, 1, 5, 20, 59.999, 60, 61, 130, 400]) * rng.random() * 2
            rows.append((ns, T0 + dt.timedelta(seconds=round(t, 3)), f"p{rng.randint(0, 3)}"))
    df = spark.createDataFrame(rows, "namespace string, t timestamp, pod string")
    got = sorted((r["namespace"], r["t"], r["pod"])
                 for r in cooldown_actions(df, "namespace", "t", ["pod"], dt.timedelta(seconds=60)).collect())
    want = []
    for ns in ("a", "b", "c"):
        inst = {}
        for n, t, p in rows:
            if n == ns:
                inst[t] = min(inst.get(t, p), p)
        last = None
        for t in sorted(inst):
            if last is None or (t - last) >= dt.timedelta(seconds=60):
                want.append((ns, t, inst[t]))
                last = t
    norm = lambda x: [(n, t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None), p) for n, t, p in x]
    assert norm(got) == sorted(norm(want))


def test_streaming_actions_incremental_batches_two_namespaces(spark, tmp_path):
    from vigil.plans.remediation import restart_actions, restart_actions_batch
    # Made-up agent lines for the test.
    line = "kubernetes_pod_container,namespace={ns},pod_name=publisher-{p} memory_usage_bytes=7i {t}000000000"
    base = 1777853000
    plan = [("a", t) for t in (0, 20, 45, 70, 90, 131, 150, 500, 530, 561)] + \
           [("b", t) for t in (5, 66, 67, 127, 128, 300)]
    rows = [(T0, "queue", line.format(ns=ns, p=i % 3, t=base + t)) for i, (ns, t) in enumerate(plan)]
    schema = "received_at timestamp, source string, line string"
    ordered = sorted(rows, key=lambda r: int(r[2].rsplit(" ", 1)[1]))
    work = str(tmp_path / "w")
    for chunk in (ordered[:5], ordered[5:11], ordered[11:]):
        restart_actions_batch(spark, spark.createDataFrame(chunk, schema), work)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/actions")
                 .select("namespace", "action_ts", "pod_name", "value").collect())
    want = sorted(tuple(r) for r in restart_actions(breaches(spark.createDataFrame(rows, schema)))
                  .select("namespace", "action_ts", "pod_name", "value").collect())
    assert got == want


def test_latency_matrix_pairs(spark, tmp_path):
    from vigil.plans import probes
    # Made-up pods and probe records for the test.
    pods = [("u1", "m", "tcp-latency-1", "c", "n1"), ("u2", "m", "tcp-latency-2", "c", "n2"),
            ("u3", "m", "tcp-latency-3", "c", "n3"), ("u4", "m", "web", "c", "n4")]
    spark.createDataFrame(pods, "uid string, namespace string, pod string, container string, node_name string") \
        .write.parquet(str(tmp_path / "pods.parquet"))
    vals = ["measurement_timestamp:1.0,host_ip:a,host_name:n1,target_ip:b,target_name:n2,tcp_latency:2.0",
            "measurement_timestamp:1.0,host_ip:a,host_name:n1,target_ip:b,target_name:n3,tcp_latency:9.0"]
    spark.createDataFrame([(0, i, T0, "k", v) for i, v in enumerate(vals)],
                          "kafka_partition int, kafka_offset long, kafka_ts timestamp, key string, value string") \
        .write.parquet(str(tmp_path / "latency_records.parquet"))
    out = {(r["host_name"], r["target_name"]): r["samples"]
           for r in probes.tcp_latency_matrix(spark, str(tmp_path)).collect()}
    assert out == {("n1", "n1"): 0, ("n1", "n2"): 1, ("n2", "n1"): 0, ("n2", "n2"): 0}


def test_a_day_without_a_pause_is_followed_to_its_end(spark):
    seconds = list(range(0, 86_400, 7))
    df = spark.range(0, len(seconds)).select(F.lit("ns").alias("namespace"), F.lit("p").alias("pod"),
                                             F.timestamp_seconds(F.lit(1777852800) + 7 * F.col("id")).alias("t"))
    want, last = [], None
    for s in seconds:
        if last is None or s >= last + 60:
            want.append(s)
            last = s
    out = cooldown_actions(df.repartition(5), "namespace", "t", ["pod"], 60).select(F.unix_seconds("t") - 1777852800).collect()
    assert sorted(r[0] for r in out) == want

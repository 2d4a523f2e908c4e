"""Merges into partitioned stores are idempotent and order-insensitive."""

import datetime as dt
import tempfile

import pytest

from vigil.plans.samples import merge_samples
from vigil.plans.traces import merge_spans
from vigil.sources.tables import read_table

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
SAMPLES = "name string, labels map<string,string>, ts timestamp, value double"


def rows(spark, data):
    return spark.createDataFrame([("m", {"a": "1"}, T0 + dt.timedelta(days=d, seconds=s), float(v))
                                  for d, s, v in data], SAMPLES)


def store_rows(spark, path):
    return sorted((r["name"], r["series"], r["ts"], repr(r["value"]))
                  for r in spark.read.parquet(path).collect())


def test_sample_store_ignores_batches_order_and_replays(spark):
    b1 = [(0, 0, 1), (0, 10, 2), (1, 0, 5)]
    b2 = [(0, 10, 3), (1, 0, float("nan")), (2, 0, 7)]
    one = tempfile.mkdtemp(prefix="store-") + "/s"
    merge_samples(spark, one, rows(spark, b1 + b2))
    many = tempfile.mkdtemp(prefix="store-") + "/s"
    for b in (b2, b1, b2, b1):
        merge_samples(spark, many, rows(spark, b))
    assert store_rows(spark, one) == store_rows(spark, many)
    assert len(store_rows(spark, one)) == 4


def test_span_store_keeps_one_span(spark):
    from vigil.sources.spans import SPAN_SCHEMA as schema
    a = spark.createDataFrame([("t", "s", None, "svc", "op", T0, 5, {}, {}, 0, None, None)], schema)
    b = spark.createDataFrame([("t", "s", None, "svc", "op", T0, 9, {}, {}, 0, None, None)], schema)
    path = tempfile.mkdtemp(prefix="spans-") + "/s"
    for batch in (a, b, a):
        merge_spans(spark, path, batch)
    out = spark.read.parquet(path).collect()
    assert len(out) == 1 and out[0]["duration_us"] == 9


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0)])
def test_versions_of_a_span_on_two_days_leave_one_row(spark, order):
    from vigil.sources.spans import SPAN_SCHEMA as schema
    later = T0 + dt.timedelta(days=1)
    versions = [spark.createDataFrame([("t", "s", None, "svc", "op", at, took, {}, {}, 0, None, None)], schema) for at, took in ((T0, 5), (later, 9))]
    path = tempfile.mkdtemp(prefix="spans-") + "/s"
    for i in order:
        merge_spans(spark, path, versions[i])
    out = spark.read.parquet(path).collect()
    assert [(r["duration_us"], r["day"]) for r in out] == [(9, later.date())]


def test_series_store_stands_in_for_raw_samples(spark):
    from vigil.functions.timegrid import Grid
    from vigil.operators.series import range_query
    raw = rows(spark, [(0, 0, 1), (0, 10, 2), (0, 10, 5), (0, 70, 3)])
    path = tempfile.mkdtemp(prefix="store-") + "/s"
    merge_samples(spark, path, raw)
    grid = Grid.of(T0, T0 + dt.timedelta(seconds=120), 30)
    a = sorted(tuple(r) for r in range_query(raw, grid).collect())
    b = sorted(tuple(r) for r in range_query(spark.read.parquet(path).drop("day"), grid).collect())
    assert a == b and len(a) == 5


def test_merge_reads_only_the_touched_partitions(spark, tmp_path):
    from vigil.operators.upsert import stored_rows
    path = str(tmp_path / "store")
    spark.createDataFrame([("a", 1), ("b", 2)], "day string, v int").write.partitionBy("day").parquet(path)
    batch = spark.createDataFrame([("b", 3)], "day string, v int")
    old = stored_rows(spark, path, batch, "day")
    assert [tuple(r) for r in old.select("day", "v").collect()] == [("b", 2)]
    plan = old._jdf.queryExecution().executedPlan().toString()
    assert "day" in plan.split("PartitionFilters: [")[1].split("]")[0].replace("isnotnull", "")
    assert " = b" in plan.split("PartitionFilters: [")[1] or "IN (b)" in plan


def test_a_task_reads_little_of_a_telemetry_table(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    spark.range(12_000_000, numPartitions=1).selectExpr("rand(1) as value").write.parquet(f"{root}/metric_samples.parquet")
    assert read_table(spark, root, "metric_samples").rdd.getNumPartitions() >= 6

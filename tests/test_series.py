"""Step evaluation, counter rates, matchers and alerts on hand-built series."""

import datetime as dt
import math

from pyspark.sql import functions as F

from vigil.functions.timegrid import Grid
from vigil.operators import series as S
from vigil.operators.alerts import DISK_SPACE_USAGE, sustained_alerts

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
SCHEMA = "name string, labels map<string,string>, ts timestamp, value double"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def frame(spark, rows, name="m", labels=None):
    labels = labels or {"job": "telegraf", "instance": "a"}
    return spark.createDataFrame([(name, labels, at(s), float(v)) for s, v in rows], SCHEMA)


def grid(start, end, step):
    return Grid.of(at(start), at(end), step)


def values(df):
    return sorted((r["ts"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds() for r in df.collect())


def test_latest_sample_within_lookback(spark):
    df = frame(spark, [(5, 1), (20, 2)])
    out = S.range_query(df, grid(0, 60, 10), lookback=30).orderBy("ts").collect()
    got = [((r["ts"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds(), r["value"]) for r in out]
    assert got == [(10, 1.0), (20, 2.0), (30, 2.0), (40, 2.0)]


def test_duplicates_collapse_to_largest_with_nan_largest(spark):
    df = frame(spark, [(5, 1), (5, 3), (10, 4), (10, float("nan"))])
    out = {(r["ts"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds(): r["value"]
           for r in S.range_query(df, grid(5, 10, 5), lookback=5).collect()}
    assert out[5] == 3.0 and math.isnan(out[10])


def test_label_order_and_empty_labels_make_one_series(spark):
    a = frame(spark, [(0, 1)], labels={"a": "1", "b": "2"})
    b = frame(spark, [(1, 2)], labels={"b": "2", "a": "1", "c": ""})
    out = S.with_series(a.unionByName(b)).select("series").distinct().collect()
    assert [r[0] for r in out] == ['[{"key":"a","value":"1"},{"key":"b","value":"2"}]']


def test_counter_rate_with_reset(spark):
    df = frame(spark, [(10, 100), (20, 200), (30, 50), (40, 150)])
    out = S.counter_rate(df, grid(40, 40, 60), range_=40).collect()
    assert len(out) == 1 and abs(out[0]["value"] - 250 * 40 / 30 / 40) < 1e-9


def test_counter_rate_needs_two_samples(spark):
    df = frame(spark, [(10, 100)])
    assert S.counter_rate(df, grid(40, 40, 60), range_=40).count() == 0


def test_regex_matchers_match_whole_value(spark):
    rows = [("m", {"pod_name": p}, at(0), 1.0) for p in ["publisher", "publisher-1", "x-publisher-1"]]
    df = spark.createDataFrame(rows, SCHEMA)
    out = S.select_series(df, "m", regex={"pod_name": "publisher.+"}).collect()
    assert [r["labels"]["pod_name"] for r in out] == ["publisher-1"]


def test_missing_label_reads_as_empty(spark):
    df = frame(spark, [(0, 1)], labels={"job": "x"})
    assert S.select_series(df, "m", eq={"namespace": ""}).count() == 1
    assert S.select_series(df, "m", regex={"namespace": ".*"}).count() == 1


def test_disk_alert_runs(spark):
    df = frame(spark, [(0, 71), (60, 72), (120, 70), (180, 75)], name="disk_used_percent",
               labels={"job": "telegraf", "path": "/", "instance": "h:1"})
    g = grid(0, 180, 60)
    v = S.range_query(S.carry_labels(df, ("instance", "job"), empty_as_null=False), g, lookback=30,
                      carry=("instance", "job"))
    out = sustained_alerts(v, F.col("value") > 70, DISK_SPACE_USAGE, g).orderBy("ts").collect()
    assert [r["state"] for r in out] == ["pending", "firing", "pending"]
    assert values(spark.createDataFrame(out)) == [0, 60, 180]
    assert out[0]["summary"] == "Instance h:1 has low disk"


def test_wide_csv_header_and_clashing_label(spark, tmp_path):
    from vigil.plans.samples import write_wide_csv
    rows = [("m", '[{"key":"b","value":"2"},{"key":"name","value":"x"}]', at(0), 1.0),
            ("m", '[{"key":"a","value":"1"}]', at(10), 2.0)]
    df = spark.createDataFrame(rows, "name string, series string, ts timestamp, value double")
    write_wide_csv(df, str(tmp_path / "out"))
    text = "".join(p.read_text() for p in sorted((tmp_path / "out").glob("part-*.csv")))
    assert text.splitlines()[0] == "name,timestamp,value,a,b,label_name"
    assert '""' in text or ",," in text

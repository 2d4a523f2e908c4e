"""Properties on generated inputs: parsers split input into accepted and
rejected rows, counter rates are never negative, sampling keeps whole traces,
and results do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigil.functions.timegrid import Grid
from vigil.operators import series as S
from vigil.operators import traces as T
from vigil.sources.sinks import apply_retention

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

line_text = st.lists(st.sampled_from(["2024-01-01 00:00:00", ",", " - ", "-", ":", "message", " sent",
                                      "sensor", " 21.5 C", "status", " ok", "　", "é", ""]),
                     max_size=14).map("".join)


counter = st.lists(st.tuples(st.integers(0, 600), st.integers(0, 50), st.booleans()), min_size=2, max_size=40)


@SETTINGS
@given(counter)
def test_counter_rates_are_never_negative(spark, steps):
    value, rows = 0, []
    for offset, inc, reset in steps:
        value = inc if reset else value + inc
        rows.append(("c", {"a": "1"}, T0 + dt.timedelta(seconds=offset), float(value)))
    df = spark.createDataFrame(rows, "name string, labels map<string,string>, ts timestamp, value double")
    grid = Grid.of(T0, T0 + dt.timedelta(seconds=600), 30)
    assert all(r["value"] >= 0 for r in S.counter_rate(df, grid, dt.timedelta(seconds=90)).collect()
               if r["value"] == r["value"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 30), st.integers(1, 30)), min_size=1, max_size=40))
def test_sampling_keeps_whole_traces(spark, spans):
    rows = [(f"t{t}", f"s{i}", T0 + dt.timedelta(milliseconds=start), dur * 1000)
            for i, (t, start, dur) in enumerate(spans)]
    df = spark.createDataFrame(rows, "trace_id string, span_id string, start_ts timestamp, duration_us long")
    for kept in (T.slow_traces(df, dt.timedelta(milliseconds=20)), T.sampled_traces(df, 50)):
        got = kept.groupBy("trace_id").count().collect()
        total = df.groupBy("trace_id").count().collect()
        sizes = {r["trace_id"]: r["count"] for r in total}
        assert all(sizes[r["trace_id"]] == r["count"] for r in got)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 900), st.floats(0, 100)), min_size=1, max_size=60),
       st.integers(1, 9))
def test_range_query_ignores_partitioning(spark, samples, parts):
    rows = [("m", {"s": str(s)}, T0 + dt.timedelta(seconds=t), v) for s, t, v in samples]
    df = spark.createDataFrame(rows, "name string, labels map<string,string>, ts timestamp, value double")
    grid = Grid.of(T0, T0 + dt.timedelta(seconds=900), 60)
    a = sorted(tuple(r) for r in S.range_query(df.repartition(1), grid).collect())
    b = sorted(tuple(r) for r in S.range_query(df.repartition(parts), grid).collect())
    assert a == b


def test_retention_prunes_day_partitions(spark, tmp_path):
    rows = [(dt.date(2026, 5, d), d) for d in (3, 4, 5, 6)]
    spark.createDataFrame(rows, "day date, n int").write.partitionBy("day").parquet(str(tmp_path / "t"))
    kept, expired = apply_retention(spark.read.parquet(str(tmp_path / "t")), "2026-05-07T06:00:00Z",
                                    dt.timedelta(days=2))
    assert sorted(r["n"] for r in kept.collect()) == [5, 6]
    assert sorted(r["n"] for r in expired.collect()) == [3, 4]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan

"""Physical plans: filters reach the scan, batch jobs run no Python per row,
and no job forms a Cartesian product except the probe matrix."""

import pytest

from support import data_root
from vigil.plans import dashboards, documents, metrics, samples, scrape, traces, workloads


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,pushed", [
    (metrics.disk_metrics, "topic"),
    (samples.range_query, "name"),
    (dashboards.system_pod_memory, "ts"),
    (documents.document_exclude_search, "timestamp_ms"),
])
def test_filters_reach_the_scan(spark, job, pushed):
    text = plan(job(spark, data_root("sf0.001")))
    assert "PushedFilters" in text and pushed in text.split("PushedFilters")[1][:400]


@pytest.mark.parametrize("job", [samples.counter_rate, dashboards.host_down_alerts,
                                 traces.logs_to_traces, traces.span_metrics])
def test_no_python_and_no_cartesian_product(spark, job):
    text = plan(job(spark, data_root("sf0.001")))
    assert "EvalPython" not in text and "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [samples.sliding_anomalies, workloads.pod_minute_signals])
def test_tasks_that_read_a_table_aggregate_nothing(spark, job):
    """Going up from each scan, an exchange comes before any aggregate."""
    text = plan(job(spark, data_root("sf0.001")))
    scans = 0
    above = []
    for line in text.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth] + [(depth, line.lstrip(" :+-"))]
        if "FileScan" in line:
            scans += 1
            first = next(node for _, node in reversed(above) if "Exchange" in node or "Aggregate" in node)
            assert "Exchange" in first
    assert scans


def test_labels_are_shaped_once_per_message(spark):
    """Below the generator that makes a row of each field, not above it."""
    metrics_row = spark.createDataFrame([("cpu", {"host": "a"}, {"x": "1", "y": "2"})], "name string, tags map<string,string>, fields map<string,string>")
    text = plan(scrape.to_samples(metrics_row.selectExpr("*", "timestamp'2026-05-04' as timestamp")))
    assert "map_concat" in text and "map_concat" not in text.split("Generate explode(fields")[0]

"""Dashboard panels and alert rules over scraped series.

Each panel is a selector plus a step evaluation on the panel's grid. Gauges
(memory, CPU) take the latest sample within a five-minute lookback; network
panels are counter rates over the panel's rate interval, which defaults to
``max(step + scrape, 4 * scrape)`` with a 10 s scrape (60 s where the panel
sets a minimum interval).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timegrid import Grid
from vigil.operators import series as S
from vigil.operators.alerts import DISK_SPACE_USAGE, HOST_DOWN, sustained_alerts
from vigil.plans.samples import CPU, MEMORY, PANEL_GRID, RX, TX, samples
from vigil.session import new_work_dir

ALERT_GRID = ("2026-05-04T00:00:00Z", "2026-05-05T00:00:00Z", 60)


def rate_interval(step_s: int, scrape_s: int = 10) -> int:
    """The dashboards' default rate range in seconds."""
    return max(step_s + scrape_s, 4 * scrape_s)


def _gauge_panel(spark, root, metric, eq=None, regex=None, grid=PANEL_GRID) -> DataFrame:
    sel = S.carry_labels(S.select_series(samples(spark, root), metric, eq=eq, regex=regex),
                         ("host", "pod_name", "container_name"))
    v = S.range_query(sel, Grid.of(*grid), dt.timedelta(minutes=5),
                      carry=("host", "pod_name", "container_name"))
    return v.select("host", "pod_name", "container_name", "series", "ts", "value")


def _network_panel(spark, root, eq=None, regex=None, grid=PANEL_GRID, scrape_s=10) -> DataFrame:
    g = Grid.of(*grid)
    rng = dt.timedelta(seconds=rate_interval(g.step // 1_000_000, scrape_s))
    sel = S.select_series(samples(spark, root), [TX, RX], eq=eq, regex=regex)
    sel = S.carry_labels(sel, ("host", "pod_name"), empty_as_null=False)
    r = S.counter_rate(sel, g, rng, carry=("host", "pod_name"))
    rx = F.col("name") == F.lit(RX)
    return r.select(
        F.when(rx, F.lit("rx")).otherwise(F.lit("tx")).alias("direction"),
        F.concat_ws(" - ", "host", "pod_name").alias("legend"),
        "series", "ts",
        F.when(rx, -F.col("value")).otherwise(F.col("value")).alias("value"))


def system_pod_memory(spark: SparkSession, root: str) -> DataFrame:
    """Memory bytes of every kube-system container scraped by telegraf, one series per container."""
    return _gauge_panel(spark, root, MEMORY, eq={"job": "telegraf", "namespace": "kube-system"})


def system_pod_cpu(spark: SparkSession, root: str) -> DataFrame:
    """CPU nanocores (a gauge) of every kube-system container scraped by telegraf."""
    return _gauge_panel(spark, root, CPU, eq={"job": "telegraf", "namespace": "kube-system"})


def app_pod_memory(spark: SparkSession, root: str, pod_regex: str = "file-server.*") -> DataFrame:
    """Memory bytes of the containers of the application's pods."""
    return _gauge_panel(spark, root, MEMORY, regex={"pod_name": pod_regex})


def app_pod_cpu(spark: SparkSession, root: str, pod_regex: str = "file-server.*") -> DataFrame:
    """CPU nanocores of the containers of the application's pods."""
    return _gauge_panel(spark, root, CPU, regex={"pod_name": pod_regex})


def pod_network_usage(spark: SparkSession, root: str) -> DataFrame:
    """Transmit rate and negated receive rate of every telegraf-scraped pod."""
    return _network_panel(spark, root, eq={"job": "telegraf"})


def app_pod_network(spark: SparkSession, root: str, pod_regex: str = "file-server.*") -> DataFrame:
    """Network rates of the application's pods, with the panel's 60 s minimum interval."""
    return _network_panel(spark, root, regex={"pod_name": pod_regex}, scrape_s=60)


def _alert_values(spark, root, name, eq, grid) -> DataFrame:
    sel = S.carry_labels(S.select_series(samples(spark, root), name, eq=eq),
                         ("instance", "job"), empty_as_null=False)
    return S.range_query(sel, Grid.of(*grid), dt.timedelta(minutes=5), carry=("instance", "job"))


def host_down_alerts(spark: SparkSession, root: str, grid=ALERT_GRID) -> DataFrame:
    """HostDown: an ``up`` series at exactly 0, pending until held five minutes."""
    v = _alert_values(spark, root, "up", None, grid)
    return sustained_alerts(v, F.col("value") == F.lit(0.0), HOST_DOWN, Grid.of(*grid))


def disk_usage_alerts(spark: SparkSession, root: str, grid=ALERT_GRID,
                      threshold: float = 70.0) -> DataFrame:
    """DiskSpaceUsage: root file systems of telegraf targets above the threshold for a minute."""
    v = _alert_values(spark, root, "disk_used_percent", {"job": "telegraf", "path": "/"}, grid)
    cond = ~F.isnan("value") & (F.col("value") > F.lit(threshold))
    return sustained_alerts(v, cond, DISK_SPACE_USAGE, Grid.of(*grid))


def alert_rules_evaluation(spark: SparkSession, root: str, grid=ALERT_GRID, out: str | None = None) -> DataFrame:
    """Both rules on one grid, written as one alert-state table under ``out`` and read from there."""
    out = out or new_work_dir(spark, "alert-states")
    states = host_down_alerts(spark, root, grid).unionByName(disk_usage_alerts(spark, root, grid))
    states.write.mode("overwrite").parquet(out)
    return spark.read.schema(states.schema).parquet(out)

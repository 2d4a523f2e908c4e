"""Sustained-condition alerts evaluated on a step grid.

A rule's condition is evaluated on the values a range query gives at each
step. A run is a sequence of consecutive steps where the condition holds; a
false or missing step ends it. ``active_since`` is the run's first step and a
step is ``firing`` once ``t - active_since >= hold``, ``pending`` before that.

Runs are found with the gaps-and-islands trick: within one series, step
number minus row number is constant along a run. The window is partitioned by
series and holds at most one row per grid step, so its size is bounded by the
grid, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.timegrid import Grid, duration_micros


@dataclass(frozen=True)
class AlertRule:
    """An alert rule: name, hold time, severity and message templates.

    Templates use ``{instance}`` and ``{job}``, filled from the series labels
    (``''`` when absent).
    """

    alert: str
    hold: object
    severity: str
    summary: str
    description: str


HOST_DOWN = AlertRule(
    alert="HostDown", hold=300, severity="high",
    summary="Instance {instance} down",
    description="{instance} of job {job} has been down for more than 5 minutes.")

DISK_SPACE_USAGE = AlertRule(
    alert="DiskSpaceUsage", hold=60, severity="critical",
    summary="Instance {instance} has low disk",
    description="{instance} of job {job} has been running out of disk space.")


def _template(text: str) -> Column:
    parts = []
    rest = text
    while rest:
        i = min([p for p in (rest.find("{instance}"), rest.find("{job}")) if p >= 0], default=-1)
        if i < 0:
            parts.append(F.lit(rest))
            break
        if i > 0:
            parts.append(F.lit(rest[:i]))
        if rest.startswith("{instance}", i):
            parts.append(F.col("instance"))
            rest = rest[i + len("{instance}"):]
        else:
            parts.append(F.col("job"))
            rest = rest[i + len("{job}"):]
    return F.concat(*parts)


def sustained_alerts(values: DataFrame, condition: Column, rule: AlertRule, grid: Grid) -> DataFrame:
    """Alert rows for every series and step where ``condition`` holds.

    ``values`` has ``series, instance, job, ts, value`` on ``grid`` (instance
    and job as text, ``''`` when absent). Returns ``alert, series, ts,
    active_since, state, severity, summary, description``.
    """
    hold = duration_micros(rule.hold)
    held = (values.filter(condition)
            .withColumn("_k", ((F.unix_micros("ts") - F.lit(grid.start)) / F.lit(grid.step)).cast("long")))
    by_series = Window.partitionBy("series").orderBy("_k")
    runs = held.withColumn("_run", F.col("_k") - F.row_number().over(by_series))
    by_run = Window.partitionBy("series", "_run")
    since = runs.withColumn("_since", F.min("_k").over(by_run))
    active_since = grid.step_ts(F.col("_since"))
    state = F.when((F.col("_k") - F.col("_since")) * F.lit(grid.step) >= F.lit(hold),
                   F.lit("firing")).otherwise(F.lit("pending"))
    return since.select(
        F.lit(rule.alert).alias("alert"), "series", "ts",
        active_since.alias("active_since"), state.alias("state"),
        F.lit(rule.severity).alias("severity"),
        _template(rule.summary).alias("summary"),
        _template(rule.description).alias("description"))

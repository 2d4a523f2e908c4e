"""Selecting and evaluating labelled time series.

``samples`` are rows ``name, labels, ts, value``. The evaluators never use a
window over a whole series: each sample is copied to the grid steps whose
trailing range holds it (``range / step`` copies at most) and the steps are
aggregated with partial (map-side) aggregation keyed by ``(series, step)``.
That keeps a long or very busy series spread over many tasks and never
cross-joins series with the grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.labels import label, label_or_empty, series_key
from vigil.functions.timegrid import Grid, duration_micros


def ts_literal(micros: int) -> Column:
    """A timestamp literal, so that comparisons with it reach the Parquet scan."""
    return F.lit(dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros))


def with_series(samples: DataFrame, labels: str = "labels") -> DataFrame:
    """Adds the canonical ``series`` key of each row's label set."""
    return samples.withColumn("series", series_key(labels))


def label_matchers(eq: dict[str, str] | None = None, regex: dict[str, str] | None = None,
                   isin: dict[str, list[str]] | None = None, labels: str = "labels") -> Column:
    """AND of label matchers.

    ``eq`` compares exactly, ``regex`` must match the whole value and ``isin``
    is a multi-value dashboard variable. A missing label reads as ``''``.
    """
    cond = F.lit(True)
    for k, v in (eq or {}).items():
        cond = cond & (label_or_empty(labels, k) == F.lit(v))
    for k, pattern in (regex or {}).items():
        cond = cond & label_or_empty(labels, k).rlike(rf"^(?:{pattern})\z")
    for k, values in (isin or {}).items():
        cond = cond & label_or_empty(labels, k).isin(list(values))
    return cond


def select_series(samples: DataFrame, name: str | list[str] | None = None,
                  eq: dict[str, str] | None = None, regex: dict[str, str] | None = None,
                  isin: dict[str, list[str]] | None = None) -> DataFrame:
    """Samples of the named metric(s) whose labels satisfy every matcher."""
    out = samples
    if name is not None:
        names = [name] if isinstance(name, str) else list(name)
        out = out.filter(F.col("name") == F.lit(names[0]) if len(names) == 1
                         else F.col("name").isin(names))
    if eq or regex or isin:
        out = out.filter(label_matchers(eq, regex, isin))
    return out


def within_range(samples: DataFrame, grid: Grid, width_us: int) -> DataFrame:
    """Rows whose ``ts`` can fall in the trailing range of some step."""
    lo, hi = grid.ts_bounds(width_us)
    return samples.filter((F.col("ts") > ts_literal(lo)) & (F.col("ts") <= ts_literal(hi)))


def carry_labels(samples: DataFrame, names: list[str] | tuple[str, ...], empty_as_null=True) -> DataFrame:
    """Copies label values into columns (null, or '' when asked, if absent)."""
    out = samples
    for n in names:
        out = out.withColumn(n, label("labels", n) if empty_as_null else label_or_empty("labels", n))
    return out


def range_query(samples: DataFrame, grid: Grid, lookback=dt.timedelta(minutes=5),
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Each series' latest sample in ``(t - lookback, t]`` at every grid step.

    Samples sharing ``(name, series, ts)`` collapse to the largest value, NaN
    counting as largest; a step with no sample gives no row. ``carry`` names
    extra columns that depend only on the series (for example label values)
    and are passed through. Returns ``name, series, *carry, ts, value``.
    """
    lb = duration_micros(lookback)
    df = within_range(samples, grid, lb)
    if "series" not in df.columns:
        df = with_series(df)
    keys = ["name", "series", *carry]
    df = (df.withColumn("_us", F.unix_micros("ts"))
          .select(*keys, "_us", "value",
                  F.explode(grid.steps_covering(F.col("_us"), lb)).alias("_k")))
    latest = df.groupBy(*keys, "_k").agg(F.max(F.struct("_us", "value")).alias("_m"))
    return latest.select(*keys, grid.step_ts(F.col("_k")).alias("ts"),
                         F.col("_m.value").alias("value"))


def counter_rate(samples: DataFrame, grid: Grid, range_=dt.timedelta(seconds=70),
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Per-second rate of a cumulative counter at each grid step.

    For step ``t`` the samples in ``(t - range, t]`` (NaN left out, duplicate
    timestamps collapsed to the largest value) give, when there are at least
    two: ``delta`` = last - first plus the previous value at every drop (a
    counter reset); ``span`` = t_last - t_first; ``gap`` = span / (n - 1);
    ``head`` = t_first - (t - range) and ``tail`` = t - t_last, each replaced
    by gap / 2 when at least 1.1 * gap; when delta > 0 and first >= 0, head is
    capped at span * first / delta so the counter never extrapolates below
    zero. The rate is delta * (span + head + tail) / span / range, in seconds.

    One step's samples are a bounded group (at most range / scrape interval
    of one series), so they are gathered as a small sorted array.
    """
    rng = duration_micros(range_)
    df = within_range(samples, grid, rng).filter(~F.isnan("value"))
    if "series" not in df.columns:
        df = with_series(df)
    keys = ["name", "series", *carry]
    dedup = (df.withColumn("_us", F.unix_micros("ts"))
             .groupBy(*keys, "_us").agg(F.max("value").alias("value")))
    exploded = dedup.select(*keys, "_us", "value",
                            F.explode(grid.steps_covering(F.col("_us"), rng)).alias("_k"))
    grouped = (exploded.groupBy(*keys, "_k")
               .agg(F.array_sort(F.collect_list(F.struct("_us", "value"))).alias("_s"))
               .filter(F.size("_s") >= 2))
    s = F.col("_s")
    n = F.size(s)
    first_v = F.get(s, 0)["value"]
    last_v = F.get(s, n - 1)["value"]
    t_first = F.get(s, 0)["_us"]
    t_last = F.get(s, n - 1)["_us"]
    resets = F.aggregate(
        F.sequence(F.lit(1), n - 1), F.lit(0.0),
        lambda acc, i: acc + F.when(F.get(s, i)["value"] < F.get(s, i - 1)["value"],
                                    F.get(s, i - 1)["value"]).otherwise(F.lit(0.0)))
    t_us = F.lit(grid.start) + F.col("_k") * F.lit(grid.step)
    rated = grouped.select(
        *keys, "_k",
        (last_v - first_v + resets).alias("delta"),
        first_v.alias("first"),
        ((t_last - t_first) / F.lit(1e6)).alias("span"),
        ((t_first - (t_us - F.lit(rng))) / F.lit(1e6)).alias("head0"),
        ((t_us - t_last) / F.lit(1e6)).alias("tail0"),
        n.alias("n"))
    gap = F.col("span") / (F.col("n") - 1)
    head1 = F.when(F.col("head0") >= F.lit(1.1) * gap, gap / 2).otherwise(F.col("head0"))
    tail = F.when(F.col("tail0") >= F.lit(1.1) * gap, gap / 2).otherwise(F.col("tail0"))
    head = F.when((F.col("delta") > 0) & (F.col("first") >= 0),
                  F.least(head1, F.col("span") * F.col("first") / F.col("delta"))).otherwise(head1)
    rate = (F.col("delta") * (F.col("span") + head + tail) / F.col("span")
            / F.lit(rng / 1e6))
    return rated.select(*keys, grid.step_ts(F.col("_k")).alias("ts"), rate.alias("value"))

"""Jobs over scraped series (``metric_samples``): selection, step evaluation,
rates, label discovery, downsampling, outliers and the series store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timegrid import Grid
from vigil.operators import series as S
from vigil.operators.logs import text_filter
from vigil.operators.upsert import merge_into_store
from vigil.session import new_work_dir
from vigil.sources.tables import read_table

#: The dashboards' default view: six hours at a one-minute step.
PANEL_GRID = ("2026-05-04T06:00:00Z", "2026-05-04T12:00:00Z", 60)
MEMORY = "kubernetes_pod_container_memory_usage_bytes"
CPU = "kubernetes_pod_container_cpu_usage_nanocores"
TX = "kubernetes_pod_network_tx_bytes"
RX = "kubernetes_pod_network_rx_bytes"

#: Seconds of a series whose sliding windows are computed together.
CHUNK_S = 3600


def samples(spark: SparkSession, root: str) -> DataFrame:
    """The scraped series table."""
    return read_table(spark, root, "metric_samples")


def _out(df: DataFrame) -> DataFrame:
    return df.select("name", "series", "ts", "value")


def select_series(spark: SparkSession, root: str, name: str = MEMORY,
                  eq: dict | None = None, regex: dict | None = None) -> DataFrame:
    """Samples of one metric matching exact and whole-value regex label matchers."""
    eq = {"namespace": "uc1"} if eq is None else eq
    regex = {"pod_name": "file-server.+"} if regex is None else regex
    return _out(S.with_series(S.select_series(samples(spark, root), name, eq, regex)))


def range_query(spark: SparkSession, root: str, name: str = MEMORY, grid=PANEL_GRID,
                lookback=dt.timedelta(minutes=5)) -> DataFrame:
    """Every series of a metric at each grid step: latest sample within the lookback."""
    return S.range_query(S.select_series(samples(spark, root), name), Grid.of(*grid), lookback)


def counter_rate(spark: SparkSession, root: str, name: str = TX, grid=PANEL_GRID,
                 range_=dt.timedelta(seconds=70)) -> DataFrame:
    """Per-second rate of a counter per series and step, reset-aware and extrapolated."""
    return S.counter_rate(S.select_series(samples(spark, root), name), Grid.of(*grid), range_)


def metric_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct metric names."""
    return samples(spark, root).select("name").distinct()


def label_names(spark: SparkSession, root: str) -> DataFrame:
    """Sorted label keys with a non-empty value somewhere, without ``__name__``."""
    keys = samples(spark, root).select(
        F.explode(F.map_keys(F.map_filter("labels", lambda k, v: v != F.lit("")))).alias("label_name"))
    return keys.filter(F.col("label_name") != "__name__").distinct().orderBy("label_name")


def label_values(spark: SparkSession, root: str, label: str = "host") -> DataFrame:
    """Distinct non-empty values of one label, as a dashboard variable lists them."""
    v = F.try_element_at(F.col("labels"), F.lit(label))
    return (samples(spark, root).select(v.alias("value"))
            .filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct())


def export_text_filter(spark: SparkSession, root: str, name: str = MEMORY,
                       include=("file-server", "file-client"), exclude=("istio-proxy",)) -> DataFrame:
    """Exported rows whose text has an include term and no exclude term.

    A row's text is its name and its label values in ascending key order,
    joined by commas.
    """
    df = S.select_series(samples(spark, root), name)
    values = F.transform(F.array_sort(F.map_entries("labels")), lambda e: e["value"])
    text = F.concat_ws(",", F.col("name"), values)
    return _out(S.with_series(text_filter(df, text, include, exclude)))


def minmax_window(samples_df: DataFrame, period_s: int = 60, drop_original: bool = False) -> DataFrame:
    """``<name>_min`` / ``<name>_max`` rows per series and tumbling window
    (``ts`` = window start, NaN left out), beside the original rows unless
    ``drop_original``. Takes and returns ``name, series, ts, value``."""
    w = F.window("ts", f"{period_s} seconds")
    agg = (samples_df.filter(~F.isnan("value")).groupBy("name", "series", w.alias("w"))
           .agg(F.min("value").alias("_min"), F.max("value").alias("_max")))
    both = F.explode(F.create_map(F.lit("_min"), F.col("_min"), F.lit("_max"), F.col("_max"))).alias("_end", "value")
    out = agg.select("name", "series", "w", both).select(
        F.concat("name", "_end").alias("name"), "series", F.col("w.start").alias("ts"), "value")
    return out if drop_original else samples_df.unionByName(out)


def minmax_downsample(spark: SparkSession, root: str, period_s: int = 60) -> DataFrame:
    """Original samples plus ``<name>_min`` / ``<name>_max`` rows per tumbling window."""
    df = S.with_series(samples(spark, root)).select("name", "series", "ts", "value")
    return minmax_window(df, period_s)


def sliding_anomalies(spark: SparkSession, root: str, name: str = MEMORY, size_s: int = 120,
                      slide_s: int = 10, threshold: float = 2.0) -> DataFrame:
    """Sliding windows whose latest sample is a z-score outlier.

    Windows are ``[s, s + size)`` with ``s`` a multiple of ``slide``. NaN
    samples are left out and duplicates at one timestamp collapse to the
    largest value. ``score = |latest - mean| / stddev_pop`` (null when the
    deviation is 0); ``flagged = score > threshold``.
    """
    size, slide, chunk = (F.lit(int(s * 1_000_000)) for s in (size_s, slide_s, CHUNK_S))
    us = F.unix_micros("ts")

    def floor(at, step):
        return at - F.pmod(at, step)

    first, last = floor(us - size, slide) + slide, floor(us, slide)
    # A sample goes to each chunk of time in which one of its windows starts, so that a chunk's windows are complete in one task.
    rows = (S.with_series(S.select_series(samples(spark, root), name)).filter(~F.isnan("value"))
            .select("name", "series", "ts", "value", F.explode(F.sequence(floor(first, chunk), floor(last, chunk), chunk)).alias("_chunk")))
    keys = ["name", "series", "_chunk"]
    df = rows.repartition(*keys).groupBy(*keys, "ts").agg(F.max("value").alias("value"))
    starts = df.select(*keys, "ts", "value", F.explode(F.sequence(first, last, slide)).alias("_start"))
    agg = (starts.filter(floor(F.col("_start"), chunk) == F.col("_chunk")).groupBy(*keys, "_start")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                F.stddev_pop("value").alias("stddev"),
                F.max_by("value", "ts").alias("latest")))
    score = F.when(F.col("stddev") != 0, F.abs(F.col("latest") - F.col("mean")) / F.col("stddev"))
    return agg.select(
        "name", "series", F.timestamp_micros("_start").alias("window_start"), "n", "mean", "stddev", "latest",
        score.alias("score"), F.coalesce(score > F.lit(threshold), F.lit(False)).alias("flagged"))


def series_cardinality_estimate(spark: SparkSession, root: str, exact: bool = True,
                                rsd: float = 0.01) -> DataFrame:
    """Distinct series per metric name, to find label-cardinality hot spots.

    By default the count is exact: rows are first reduced to distinct
    ``(name, series)`` pairs, which map-side aggregation shrinks to at most one
    row per series and task, then counted per name; both shuffles carry series
    keys, never samples. With ``exact=False`` a HyperLogLog++ sketch per name
    (relative standard error ``rsd``) replaces the distinct pairs, for series
    counts too large to enumerate.
    """
    df = S.with_series(samples(spark, root)).select("name", "series")
    if exact:
        counted = df.distinct().groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    else:
        counted = df.groupBy("name").agg(F.approx_count_distinct("series", rsd).alias("n"))
    return counted.select("name", F.col("n").cast("double").alias("series_estimate"))


def reduce_samples(df: DataFrame) -> DataFrame:
    """Store reduction: one row per (name, series, ts), the largest value (NaN largest)."""
    return (df.groupBy("name", "series", "ts")
            .agg(F.max("value").alias("value"))
            .withColumn("day", F.to_date("ts")))


def merge_samples(spark: SparkSession, store: str, batch: DataFrame) -> None:
    """Merge raw samples into the series store at ``store`` (partitioned by day)."""
    rows = S.with_series(batch).select("name", "series", "ts", "value")
    merge_into_store(spark, store, rows, "day", reduce_samples)


def samples_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build the series store by merging all samples, then return its rows."""
    store = store or new_work_dir(spark, "series-store")
    merge_samples(spark, store, samples(spark, root))
    return spark.read.parquet(store).select("name", "series", "ts", "value")


def container_usage_csv_export(spark: SparkSession, root: str, namespace: str = "uc1",
                               container: str = "file-server",
                               grid=("2026-05-04T06:00:00Z", "2026-05-04T12:00:00Z", 10),
                               lookback=dt.timedelta(minutes=5), out: str | None = None) -> DataFrame:
    """Memory and CPU of one container on a step grid, written as two wide CSVs.

    Each CSV has ``name, timestamp, value`` and then one column per label name
    found in that export, sorted; a missing label is ``''`` and a label that
    clashes with a fixed column is written as ``label_<name>``. Returns the
    long form ``name, series, ts, value``.
    """
    out = out or new_work_dir(spark, "container-usage")
    sel = S.select_series(samples(spark, root), [MEMORY, CPU],
                          eq={"namespace": namespace, "container_name": container})
    result = S.range_query(sel, Grid.of(*grid), lookback)
    long_path = f"{out}/_long"
    result.write.mode("overwrite").parquet(long_path)
    stored = spark.read.parquet(long_path)
    for metric, folder in ((MEMORY, "memory"), (CPU, "cpu")):
        write_wide_csv(stored.filter(F.col("name") == metric), f"{out}/{folder}")
    return stored


def write_wide_csv(long: DataFrame, path: str) -> None:
    """Write ``name, series, ts, value`` rows as a wide CSV with one column per label."""
    labels = F.map_from_entries(F.from_json("series", "array<struct<key:string,value:string>>"))
    df = long.withColumn("_labels", labels)
    # The label names form the header: a small distinct set, not data.
    names = sorted(r[0] for r in df.select(F.explode(F.map_keys("_labels"))).distinct().collect())
    cols = [F.col("name"), (F.unix_micros("ts") / 1e6).alias("timestamp"), F.col("value")]
    for n in names:
        alias = f"label_{n}" if n in ("name", "timestamp", "value") else n
        cols.append(F.coalesce(F.try_element_at("_labels", F.lit(n)), F.lit("")).alias(alias))
    (df.orderBy("ts", "series").select(*cols)
     .write.mode("overwrite").option("header", "true").csv(path))

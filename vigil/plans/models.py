"""Per-series models fitted with distributed aggregates: a linear memory
forecast and a z-score anomaly baseline.

Both fit with aggregates that Spark combines map-side (counts, means and
centred co-moments), so a series of any length costs one partial aggregate per
task and nothing is gathered into a single group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timegrid import to_micros
from vigil.operators import series as S
from vigil.plans.samples import MEMORY, samples
from vigil.session import new_work_dir

#: Time origin of the regressions; times enter as hours since it.
ORIGIN_US = to_micros("2026-01-01T00:00:00Z")


def _hours(ts_col: str = "ts"):
    return (F.unix_micros(ts_col) - F.lit(ORIGIN_US)) / F.lit(3.6e9)


def fit_trends(points: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares line ``y = a + b * t`` (t in hours) per key, with the last point.

    ``regr_slope`` and ``regr_intercept`` keep centred co-moments and merge
    them pairwise, so partial aggregates combine without the cancellation of
    raw sums of squares. A key with a single time gets a flat line.
    """
    t = _hours()
    agg = points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(F.col("value"), t).alias("_b"),
        F.regr_intercept(F.col("value"), t).alias("_a"), F.avg("value").alias("_mean"),
        F.max("ts").alias("last_ts"), F.max_by("value", "ts").alias("last_value"))
    return (agg.withColumn("slope_per_hour", F.coalesce(F.col("_b"), F.lit(0.0)))
            .withColumn("intercept", F.when(F.col("_b").isNull(), F.col("_mean")).otherwise(F.col("_a"))))


def forecast(points: DataFrame, keys: list[str], horizon=dt.timedelta(hours=6)) -> DataFrame:
    """Each key's trend extrapolated ``horizon`` past its last point."""
    fit = fit_trends(points, keys)
    h = horizon.total_seconds() / 3600.0
    f_ts = F.col("last_ts") + F.make_dt_interval(secs=F.lit(horizon.total_seconds()))
    t_f = (F.unix_micros("last_ts") - F.lit(ORIGIN_US)) / F.lit(3.6e9) + F.lit(h)
    return fit.select(*keys, F.col("n").alias("samples"), "last_ts", "last_value", "slope_per_hour",
                      f_ts.alias("forecast_ts"),
                      (F.col("intercept") + F.col("slope_per_hour") * t_f).alias("forecast_value"))


def pod_memory_forecast(spark: SparkSession, root: str, horizon_hours: float = 6.0) -> DataFrame:
    """Each pod container's memory usage extrapolated ``horizon_hours`` ahead by
    a linear trend over its whole history (NaN and repeated samples left out)."""
    sel = S.carry_labels(S.select_series(samples(spark, root), MEMORY).filter(~F.isnan("value")),
                         ("namespace", "pod_name", "container_name"))
    sel = S.with_series(sel)
    keys = ["name", "series", "namespace", "pod_name", "container_name"]
    points = sel.groupBy(*keys, "ts").agg(F.max("value").alias("value"))
    return forecast(points, keys, dt.timedelta(hours=horizon_hours))


def fit_baseline(train: DataFrame) -> DataFrame:
    """Per-series mean and population deviation of the training samples."""
    return train.groupBy("name", "series").agg(
        F.count(F.lit(1)).alias("train_samples"), F.avg("value").alias("baseline_mean"),
        F.stddev_pop("value").alias("baseline_std"))


def score(model: DataFrame, new: DataFrame, threshold: float = 3.0) -> DataFrame:
    """z-score of each new sample against its series' baseline; ``anomalous``
    when ``|z| > threshold`` (a flat baseline flags any change)."""
    j = new.join(model, ["name", "series"])
    diff = F.abs(F.col("value") - F.col("baseline_mean"))
    z = F.when(F.col("baseline_std") > 0, diff / F.col("baseline_std"))
    anomalous = F.when(F.col("baseline_std") > 0, z > F.lit(threshold)).otherwise(diff > 0)
    return j.select("name", "series", "ts", "value", "baseline_mean", "baseline_std",
                    z.alias("score"), anomalous.alias("anomalous"))


def metric_anomaly_model(spark: SparkSession, root: str, train_fraction: float = 0.7,
                         threshold: float = 3.0, model_path: str | None = None) -> DataFrame:
    """Learn each series' baseline from the earliest ``train_fraction`` of its
    time span, store the model, and score every later sample against it.

    Series start and stop at any time, so the split point is per series:
    ``first + fraction * (last - first)``, from one small aggregate per series.
    """
    df = S.with_series(samples(spark, root)).filter(~F.isnan("value")).select("name", "series", "ts", "value")
    bounds = df.groupBy("name", "series").agg(
        F.min(F.unix_micros("ts")).alias("_lo"), F.max(F.unix_micros("ts")).alias("_hi"))
    split = (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.lit(train_fraction)).cast("long")
    tagged = df.join(bounds, ["name", "series"]).withColumn(
        "_train", F.unix_micros("ts") <= split)
    model_path = model_path or new_work_dir(spark, "anomaly-model")
    fit_baseline(tagged.filter("_train")).write.mode("overwrite").parquet(model_path)
    model = spark.read.parquet(model_path)
    return score(model, tagged.filter(~F.col("_train")).select("name", "series", "ts", "value"), threshold)

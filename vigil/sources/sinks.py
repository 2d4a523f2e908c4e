"""Batch sinks: partitioned archives, JSON exports and retention splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partitioned_sink(df: DataFrame, root: str, ts: str = "timestamp", fmt: str = "parquet",
                     mode: str = "append") -> None:
    """Write rows under ``name=/year=/month=/day=`` folders of their event time (UTC)."""
    out = df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts)).withColumn("day", F.dayofmonth(ts))
    writer = out.write.mode(mode).partitionBy("name", "year", "month", "day").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(root)


def json_export(df: DataFrame, root: str, index: str) -> None:
    """Save rows as JSON lines under a folder named after the index."""
    df.write.mode("overwrite").json(f"{root.rstrip('/')}/{index}")


def retention_cutoff(as_of, keep: dt.timedelta) -> dt.date:
    """First day kept: the UTC date of ``as_of`` minus the retention period."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    return (as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of).date() - keep


def apply_retention(df: DataFrame, as_of, keep: dt.timedelta, day: str = "day") -> tuple[DataFrame, DataFrame]:
    """(kept, expired) rows by day; a filter on a partition column prunes whole
    folders. Nothing is deleted."""
    cutoff = F.lit(retention_cutoff(as_of, keep))
    return df.filter(F.col(day) >= cutoff), df.filter(F.col(day) < cutoff)

"""Idempotent merges into partitioned Parquet stores.

A store is a Parquet folder partitioned by one column (a day, say). Merging a
batch reads only the store partitions the batch touches, combines old and new
rows with a reduction that is associative, commutative and idempotent (so
batch boundaries, order and replays do not matter), stages the merged
partitions and then swaps them in with dynamic partition overwrite.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import path_exists, remove_own_folder


def stored_rows(spark: SparkSession, store: str, batch: DataFrame, partition_col: str, also: Iterable = ()) -> DataFrame:
    """The store's rows in the partitions that a batch touches, and in those of ``also``; no others are read.

    The batch's few partition values are collected, so that they prune the scan.
    """
    values = {r[0] for r in batch.select(partition_col).distinct().collect()}.union(also)
    return spark.read.schema(batch.schema).parquet(store).filter(F.col(partition_col).isin(list(values)))


def replace_partitions(spark: SparkSession, store: str, rows: DataFrame, partition_col: str, left: Iterable = ()) -> None:
    """Overwrite the partitions that ``rows`` has, and empty those of ``left`` (dates or plain words) that it has no row for."""
    kept = {r[0] for r in rows.select(partition_col).distinct().collect()} if left else set()
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(store))
    for value in set(left) - kept:
        folder = f"{store.rstrip('/')}/{partition_col}={value}"
        if path_exists(spark, folder):
            rows.drop(partition_col).limit(0).write.mode("overwrite").parquet(folder)


def merge_into_store(spark: SparkSession, store: str, batch: DataFrame, partition_col: str,
                     reduce: Callable[[DataFrame], DataFrame], also: Iterable = ()) -> None:
    """Merge ``batch`` into the Parquet store at ``store``.

    ``reduce`` maps a frame with the store's columns to one row per key; it
    must be idempotent and order-insensitive. Only partitions present in the
    batch are rewritten, and those of ``also``, from which rows may move.
    """
    batch = reduce(batch)
    # Stores are read with the batch's schema, so an empty store or batch is fine.
    schema = batch.schema
    if path_exists(spark, store):
        old = stored_rows(spark, store, batch, partition_col, also)
        merged = reduce(old.unionByName(batch.select(*old.columns)))
    else:
        merged = batch
    staging = f"{store.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    replace_partitions(spark, store, spark.read.schema(schema).parquet(staging), partition_col, also)
    remove_own_folder(spark, staging)


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (a total tie-break is
    the caller's business). Uses ``max_by`` so map columns may ride along."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row"))
            .select(*keys, *[F.col("_row").getField(c).alias(c) for c in others]))

"""Jobs over indexed metric documents (``metric_documents``): the current
version of each document, searches, exports and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.upsert import merge_into_store
from vigil.session import new_work_dir
from vigil.sources.tables import read_table

SEARCH_START_MS = 1777852800000
SEARCH_END_MS = 1777863600000
HIT_COLUMNS = ["doc_id", "index_name", "ts", "measurement", "host", "device"]
STORE_BUCKETS = 64


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The indexed metric documents table."""
    return read_table(spark, root, "metric_documents")


def current_documents(docs: DataFrame, where: Column | None = None) -> DataFrame:
    """The current version of each document (latest ``indexed_at``) that satisfies ``where``.

    Versions are ranked on the narrow ``(doc_id, indexed_at)`` pair; only the
    candidate rows that pass ``where`` are then matched to their latest version,
    so a selective search never shuffles whole documents. Rows sharing doc_id
    and indexed_at are copies of one document.
    """
    versions = docs.select("doc_id", "indexed_at")
    if where is None:
        cand = docs
    else:
        cand = docs.filter(where)
        # Only the candidates' versions matter; a selective search makes this
        # side small enough for adaptive execution to broadcast it.
        versions = versions.join(cand.select("doc_id").distinct(), "doc_id", "left_semi")
    latest = versions.groupBy("doc_id").agg(F.max("indexed_at").alias("indexed_at"))
    return (cand.join(latest, ["doc_id", "indexed_at"], "left_semi")
            .dropDuplicates(["doc_id"]))


def time_range(start_ms: int, end_ms: int) -> Column:
    """``timestamp_ms`` within ``[start, end]``, both ends included."""
    return F.col("timestamp_ms").between(F.lit(start_ms), F.lit(end_ms))


def search(docs: DataFrame, where: Column, size: int = 10000) -> DataFrame:
    """Current documents matching ``where``: the ``size`` earliest, ties by doc_id."""
    hits = current_documents(docs, where)
    return (search_limit(hits, size)
            .select("doc_id", "index_name", F.timestamp_millis("timestamp_ms").alias("ts"),
                    "measurement", "host", "device"))


def search_limit(hits: DataFrame, n: int) -> DataFrame:
    """At most ``n`` hits, the earliest first with doc_id as a total tie-break."""
    return hits.orderBy("timestamp_ms", "doc_id").limit(n)


def match_search(docs: DataFrame, field: str, value: str, start_ms: int, end_ms: int,
                 size: int = 10000, tokens: bool = False) -> DataFrame:
    """Current documents whose ``field`` matches ``value`` in ``[start, end]`` ms.

    Exact comparison by default; ``tokens=True`` matches when the field and the
    value share a whitespace-separated token. No relevance scoring.
    """
    if tokens:
        cond = F.arrays_overlap(F.split(F.lower(F.col(field)), r"\s+"), F.split(F.lower(F.lit(value)), r"\s+"))
    else:
        cond = F.col(field) == F.lit(value)
    return search(docs, cond & time_range(start_ms, end_ms), size)


def exclude_search(docs: DataFrame, field: str, value: str, start_ms: int, end_ms: int,
                   size: int = 10000) -> DataFrame:
    """Current documents whose ``field`` is not ``value`` (missing counts as not equal)."""
    return search(docs, ~F.col(field).eqNullSafe(F.lit(value)) & time_range(start_ms, end_ms), size)


def metric_document_search_export(spark: SparkSession, root: str, host: str = "cp-main-0",
                                  start_ms: int = SEARCH_START_MS, end_ms: int = SEARCH_END_MS,
                                  size: int = 10000, out: str | None = None) -> DataFrame:
    """Documents of one host in an inclusive time range, at most ``size``
    earliest, saved as JSON in one folder per index."""
    out = out or new_work_dir(spark, "document-search")
    hits = match_search(documents(spark, root), "host", host, start_ms, end_ms, size)
    hits.write.mode("overwrite").partitionBy("index_name").json(out)
    return (spark.read.schema("doc_id string, ts timestamp, measurement string, host string, "
                              "device string, index_name string").json(out)
            .select(*HIT_COLUMNS))


def document_exclude_search(spark: SparkSession, root: str, device: str = "sdb1",
                            start_ms: int = SEARCH_START_MS, end_ms: int = SEARCH_END_MS,
                            size: int = 10000) -> DataFrame:
    """Documents whose device is not the given one (a missing device counts as
    not equal) in an inclusive time range."""
    return exclude_search(documents(spark, root), "device", device, start_ms, end_ms, size)


def reduce_documents(df: DataFrame) -> DataFrame:
    """Store reduction: latest ``indexed_at`` per doc_id."""
    cols = [c for c in df.columns if c != "bucket"]
    out = current_documents(df.select(*cols))
    return out.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(STORE_BUCKETS)))


def metric_document_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge documents into a store keyed by doc_id where the latest version wins.

    The store is partitioned by a hash bucket of doc_id, so every version of a
    document meets in one partition and a merge rewrites only touched buckets.
    """
    store = store or new_work_dir(spark, "document-store")
    docs = documents(spark, root).select(
        "doc_id", "index_name", F.timestamp_millis("timestamp_ms").alias("ts"), "measurement",
        "host", "device", "fields", "indexed_at")
    merge_into_store(spark, store, docs, "bucket", reduce_documents)
    return spark.read.parquet(store).select(
        "doc_id", "index_name", "ts", "measurement", "host", "device", "fields", "indexed_at")


def retention_window(spark: SparkSession, root: str, as_of="2026-05-07T06:00:00Z",
                     keep_days: int = 2) -> DataFrame:
    """Daily indices split into kept and expired by a retention period; deletes nothing."""
    as_of_d = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00")).date()
    cutoff = as_of_d - dt.timedelta(days=keep_days)
    df = documents(spark, root).filter(F.col("timestamp_ms").isNotNull())
    return (df.groupBy("index_name", F.to_date(F.timestamp_millis("timestamp_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("docs"))
            .withColumn("expired", F.col("day") < F.lit(cutoff)))

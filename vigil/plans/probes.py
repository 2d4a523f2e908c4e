"""TCP latency probes: parsed records and the node-to-node latency matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.records import latency_table
from vigil.sources.tables import read_table


def probe_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct broker records (same partition and offset are identical copies), parsed."""
    raw = read_table(spark, root, "latency_records").select("kafka_partition", "kafka_offset", "value").distinct()
    return latency_table(raw)


def probe_nodes(pods: DataFrame, name_part: str = "tcp-latency",
                excluded: str = "tcp-latency-3") -> DataFrame:
    """Nodes running a probe pod (one per node), except the excluded pod."""
    return (pods.filter(F.col("pod").contains(name_part) & (F.col("pod") != F.lit(excluded))
                        & F.col("node_name").isNotNull())
            .select(F.col("node_name").alias("node")).distinct())


def tcp_latency_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, mean and max latency for every ordered pair of probe nodes,
    self pairs and never-measured pairs included.

    The matrix is the answer, so pairs are enumerated; measurements are
    aggregated per pair before they meet the pair list.
    """
    nodes = probe_nodes(read_table(spark, root, "pods"))
    rec = probe_records(spark, root).filter(F.col("tcp_latency").isNotNull())
    stats = (rec.groupBy("host_name", "target_name").agg(
        F.count(F.lit(1)).alias("samples"), F.min("tcp_latency").alias("min_ms"),
        F.avg("tcp_latency").alias("mean_ms"), F.max("tcp_latency").alias("max_ms")))
    pairs = (nodes.select(F.col("node").alias("host_name"))
             .crossJoin(nodes.select(F.col("node").alias("target_name"))))
    return (pairs.join(stats, ["host_name", "target_name"], "left")
            .select("host_name", "target_name",
                    F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
                    "min_ms", "mean_ms", "max_ms"))

"""Jobs over the broker's metric records (``metric_messages``).

The seventeen flat projections are what the hourly archive writes per topic;
``decode_metric_envelopes`` is the generic form every other metric job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.envelopes import decode_envelope, decode_name_time, topic_projection
from vigil.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The broker records table."""
    return read_table(spark, root, "metric_messages")


def project_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Flat table of one topic: one row per record, repeats and late rows kept."""
    return topic_projection(messages(spark, root), topic)


def disk_metrics(spark, root): return project_topic(spark, root, "overcloud_disk")
def diskio_metrics(spark, root): return project_topic(spark, root, "overcloud_diskio")
def mem_metrics(spark, root): return project_topic(spark, root, "overcloud_mem")
def cpu_metrics(spark, root): return project_topic(spark, root, "overcloud_cpu")
def net_metrics(spark, root): return project_topic(spark, root, "overcloud_net")
def system_metrics(spark, root): return project_topic(spark, root, "overcloud_system")
def pod_container_metrics(spark, root): return project_topic(spark, root, "overcloud_kubernetes_pod_container")
def pod_network_metrics(spark, root): return project_topic(spark, root, "overcloud_kubernetes_pod_network")
def pod_volume_metrics(spark, root): return project_topic(spark, root, "overcloud_kubernetes_pod_volume")
def daemonset_metrics(spark, root): return project_topic(spark, root, "overcloud_kubernetes_daemonset")
def deployment_metrics(spark, root): return project_topic(spark, root, "overcloud_kubernetes_deployment")
def statefulset_metrics(spark, root): return project_topic(spark, root, "overcloud_kubernetes_statefulset")
def service_metrics(spark, root): return project_topic(spark, root, "overcloud_kubernetes_service")
def temp_metrics(spark, root): return project_topic(spark, root, "undercloud_temp")
def power_metrics(spark, root): return project_topic(spark, root, "undercloud_powerstat_package")
def under_diskio_metrics(spark, root): return project_topic(spark, root, "undercloud_diskio")
def under_mem_metrics(spark, root): return project_topic(spark, root, "undercloud_mem")


def decode_metric_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every record, decoded to ``name, timestamp, tags, fields``; bad records as nulls."""
    raw = messages(spark, root).select("topic", "kafka_partition", "kafka_offset", "value")
    return decode_envelope(raw).drop("value")


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per broker record.

    Redeliveries share topic, partition and offset and are identical copies,
    so a distinct over the selected columns removes them as a plain hash
    aggregation (no payload is carried through an aggregate buffer).
    """
    return raw.distinct()


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Record count and first and last event time per measurement and UTC day.

    Records are decoded before redeliveries are removed, so the deduplicating
    shuffle carries record keys, names and times instead of JSON payloads.
    """
    dec = decode_name_time(messages(spark, root).select("topic", "kafka_partition", "kafka_offset", "value"))
    uniq = distinct_records(dec.select("topic", "kafka_partition", "kafka_offset", "name", "timestamp"))
    kept = uniq.filter(F.col("name").isNotNull() & F.col("timestamp").isNotNull())
    return (kept.groupBy("name", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")))


def topic_quality_report(spark: SparkSession, root: str, late_after_s: int = 30) -> DataFrame:
    """Per topic: all records and distinct ones, and of these the undecodable, those that arrived more than
    ``late_after_s`` after their event time, those whose topic is not a layer and their own
    name, and the first and last event time."""
    raw = messages(spark, root).select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")
    # Copies of a record are identical, so grouping by its key, broker time and
    # decoded name and time counts them; the payload itself is not shuffled.
    dec = (decode_name_time(raw)
           .groupBy("topic", "kafka_partition", "kafka_offset", "kafka_ts", "name", "timestamp")
           .agg(F.count(F.lit(1)).alias("copies")))
    decodable = F.col("name").isNotNull() & F.col("timestamp").isNotNull()
    late = F.unix_micros("kafka_ts") - F.unix_micros("timestamp") > F.lit(late_after_s * 1_000_000)
    named = F.col("topic").isin(*(F.concat(F.lit(f"{layer}_"), "name") for layer in ("overcloud", "undercloud")))
    return dec.groupBy("topic").agg(
        F.sum("copies").alias("records"), F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(~decodable).alias("undecodable"), F.count_if(decodable & late).alias("late"),
        F.count_if(decodable & ~named).alias("name_mismatch"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))

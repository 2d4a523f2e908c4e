"""Broker topics: the raw record shape and the Kafka source and sink.

``raw`` records are ``topic, kafka_partition, kafka_offset, kafka_ts, value``
with ``value`` as text. Stored broker tables have the same columns, so every
job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.envelopes import TOPICS


def topic_source(spark: SparkSession, bootstrap: str, topics: list[str] | None = None,
                 starting_offsets: str = "latest", fail_on_data_loss: bool = False,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to metric topics and cast the payload to text (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics or sorted(TOPICS)))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"))


def publish(routed: DataFrame, bootstrap: str) -> None:
    """Write ``topic, value`` rows to Kafka (needs the Kafka connector)."""
    (routed.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).save())

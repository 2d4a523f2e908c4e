"""The metric archive: every decoded record as Parquet by name and event day.

A streaming query hands each micro-batch to an idempotent merge: records
already archived (same topic, partition and offset) are removed with an
anti-join against only the archive partitions the batch touches, and the rest
are appended. Replaying a batch after a failure therefore adds nothing, and a
restart from the checkpoint resumes exactly where the last committed batch
ended. Undecodable records go to a quarantine table the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import new_work_dir, path_exists
from vigil.sources.envelopes import decode_envelope
from vigil.sources.tables import stream_table
from vigil.streaming.common import await_all, query_name, with_trigger

KEYS = ["topic", "kafka_partition", "kafka_offset"]
PARTITIONS = ["name", "year", "month", "day"]


def _append_new(spark: SparkSession, rows: DataFrame, path: str, partitions: list[str]) -> None:
    if path_exists(spark, path):
        old = spark.read.parquet(path)
        if partitions:
            old = old.join(rows.select(*partitions).distinct(), partitions, "left_semi")
        rows = rows.join(old.select(*KEYS), KEYS, "left_anti")
    writer = rows.write.mode("append")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)


def archive_batch(spark: SparkSession, batch: DataFrame, archive: str, quarantine: str) -> None:
    """Merge one batch of broker records into the archive and the quarantine."""
    # Redelivered copies are identical rows, so a distinct removes them.
    dec = decode_envelope(batch.select(*KEYS, "kafka_ts", "value").distinct()).persist()
    try:
        good = F.col("name").isNotNull() & F.col("timestamp").isNotNull()
        rows = dec.filter(good).select(
            *KEYS, "kafka_ts", "name", "timestamp", "tags", "fields",
            F.year("timestamp").alias("year"), F.month("timestamp").alias("month"),
            F.dayofmonth("timestamp").alias("day"))
        _append_new(spark, rows, archive, PARTITIONS)
        _append_new(spark, dec.filter(~good).select(*KEYS, "value"), quarantine, [])
    finally:
        dec.unpersist()


def start_archive(raw: DataFrame, archive: str, quarantine: str, checkpoint: str,
                  trigger: str | None = "30 seconds"):
    spark = raw.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        archive_batch(spark, batch, archive, quarantine)

    writer = (raw.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .queryName(query_name("archive")))
    return with_trigger(writer, trigger).start()


def archived_days(spark: SparkSession, archive: str) -> DataFrame:
    """Distinct records archived per name and event day."""
    df = spark.read.parquet(archive)
    return (df.groupBy("name", F.make_date("year", "month", "day").alias("day"))
            .agg(F.count_distinct(*KEYS).alias("rows")))


def metric_daily_archive(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Drain the stored broker records into the daily archive and report it."""
    work = work or new_work_dir(spark, "metric-archive")
    raw = stream_table(spark, root, "metric_messages")
    q = start_archive(raw, f"{work}/archive", f"{work}/quarantine", f"{work}/checkpoint",
                      trigger="available-now")
    await_all([q])
    return archived_days(spark, f"{work}/archive")

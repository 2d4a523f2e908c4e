"""The metric stream: seventeen topics to CSV files bucketed by event hour.

One streaming query reads the broker once. Each micro-batch is held while its
topics are decoded with their measurements' declared schemas and written as CSV
with a header into
``<out>/<directory>/<prefix>/batch=<checkpoint>-<id>/hour=<yyyy-MM-dd-HH>/``. A batch that is repeated
after a stop, even one that stopped between two topics, replaces its own
folders, so a restart from the checkpoint loses no record and writes none
twice. Rows are bucketed by event time (the envelope's timestamp, UTC); records without a usable time go to the
null hour.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.session import new_work_dir, path_exists
from vigil.sources.envelopes import MEASUREMENTS, TOPICS, topic_projection
from vigil.sources.tables import stream_table
from vigil.streaming.common import await_all, query_name, with_trigger

WATERMARK = "30 seconds"

#: Topics of one micro-batch that are written at the same time.
_WRITERS = 6


def watermarked(df: DataFrame, delay: str = WATERMARK, column: str = "timestamp") -> DataFrame:
    """Declare event time and allowed lateness on a stream of flat rows."""
    return df.withWatermark(column, delay)


def hourly_rows(raw: DataFrame, topic: str, clock: str = "event") -> DataFrame:
    """One topic's flat rows with the hour bucket.

    ``clock="event"`` buckets by the envelope time, so replays land in the
    same hour; ``clock="processing"`` buckets by the time of writing.
    """
    flat = topic_projection(raw, topic)
    at = F.col("timestamp") if clock == "event" else F.current_timestamp()
    return flat.withColumn("hour", F.date_format(at, "yyyy-MM-dd-HH"))


def console_preview(df: DataFrame, rows: int = 10, trigger: str | None = None) -> StreamingQuery:
    """Print the schema, then the first rows of each micro-batch, untruncated.

    Only these rows leave the executors; the console sink would first gather the whole micro-batch on the driver.
    """
    df.printSchema()

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    return with_trigger(df.writeStream.foreachBatch(show).queryName(query_name("preview")), trigger).start()


def write_hourly_batch(batch: DataFrame, label: str, out: str, topics: list[str], clock: str = "event") -> None:
    """Write one micro-batch of broker records, each topic into its own folder under ``batch=<label>``.

    The batch is read once for all topics. Writing it again under the same label changes nothing.
    """
    held = batch.select("topic", "value").persist()
    try:
        present = {r.topic for r in held.select("topic").distinct().filter(F.col("topic").isin(topics)).collect()}

        def write(topic: str) -> None:
            _, directory, prefix = TOPICS[topic]
            hourly_rows(held, topic, clock).write.mode("overwrite").option("header", "true").partitionBy("hour").csv(
                f"{out}/{directory}/{prefix}/batch={label}")

        with ThreadPoolExecutor(_WRITERS) as pool:
            list(pool.map(write, sorted(present)))
    finally:
        held.unpersist()


def start_hourly_csv(raw: DataFrame, out: str, checkpoint: str, trigger: str | None = "30 seconds",
                     topics: list[str] | None = None, clock: str = "event") -> StreamingQuery:
    """Start the query over one stream of broker records (``topic_source`` with all topics).

    Several queries may write under one ``out`` if their checkpoints differ.
    """
    mine = f"{crc32(checkpoint.encode()):08x}"
    chosen = topics or sorted(TOPICS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_hourly_batch(batch, f"{mine}-{batch_id}", out, chosen, clock)

    sent = F.timestamp_seconds(F.expr("try_cast(get_json_object(value, '$.timestamp') as double)"))
    records = watermarked(raw.filter(F.col("topic").isin(chosen)).select("topic", "value", sent.alias("timestamp")))
    writer = (records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .queryName(query_name("hourly_csv")))
    return with_trigger(writer, trigger).start()


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until any query stops (the service mode), then stop the rest."""
    spark.streams.awaitAnyTermination()
    for q in queries:
        q.stop()


def written_hours(spark: SparkSession, out: str, topics: list[str] | None = None) -> DataFrame:
    """Rows written per topic and event hour, read back from the committed files."""
    parts = []
    for topic in topics or sorted(TOPICS):
        measurement, directory, prefix = TOPICS[topic]
        path = f"{out}/{directory}/{prefix}"
        spec = MEASUREMENTS[measurement]
        schema = ", ".join(f"`{c.out}` string" for c in spec.columns) + ", hour string"
        if not path_exists(spark, path):
            continue
        df = spark.read.schema(schema).option("header", "true").csv(path)
        parts.append(df.groupBy("hour").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(topic).alias("topic"), F.lit(directory).alias("directory"),
            F.lit(prefix).alias("prefix"), "hour", "rows"))
    if not parts:
        return spark.createDataFrame([], "topic string, directory string, prefix string, hour string, rows bigint")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def metrics_stream_hourly_csv(spark: SparkSession, root: str, out: str | None = None,
                              checkpoint: str | None = None, preview: bool = True) -> DataFrame:
    """Drain the stored broker records into the hourly CSV folders of all
    seventeen topics and report the rows written per topic and hour."""
    work = new_work_dir(spark, "metric-stream")
    out = out or f"{work}/csv"
    raw = stream_table(spark, root, "metric_messages")
    queries = [start_hourly_csv(raw, out, checkpoint or f"{work}/checkpoint", trigger="available-now")]
    if preview:
        queries.append(console_preview(watermarked(hourly_rows(raw, "overcloud_kubernetes_pod_volume"))))
    await_all(queries)
    return written_hours(spark, out)

"""Reading the stored telemetry tables.

Every table is Parquet under one root folder, ``<root>/<table>.parquet``
(a file or a folder of part files). Readers return lazy DataFrames so that
filters and projections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import is_folder

#: The tables a deployment stores, with their columns.
TABLES = {
    "metric_messages": "topic, kafka_partition, kafka_offset, kafka_ts, value",
    "metric_samples": "name, labels, ts, value",
    "log_entries": "ts, received_at, labels, line",
    "log_file_lines": "file_path, byte_offset, line",
    "pods": "uid, namespace, pod, container, node_name, host_ip, controller_name, labels, "
            "annotations, created_at, deleted_at",
    "span_docs": "traceID, spanID, parentSpanID, operationName, flags, startTime, "
                 "startTimeMillis, duration, tags, process, references, logs",
    "zipkin_batches": "batch_id, received_at, content_type, body",
    "line_protocol_lines": "received_at, source, line",
    "latency_records": "kafka_partition, kafka_offset, kafka_ts, key, value",
    "metric_documents": "doc_id, index_name, timestamp_ms, measurement, host, device, tags, "
                        "fields, indexed_at",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Jobs bucket by UTC hours and days whatever the caller's session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_tasks(spark: SparkSession) -> None:
    """Telemetry repeats itself: in memory its label sets take many times their compressed size, so a task gets little at once."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    use_utc(spark)
    if name in TABLES:
        bound_tasks(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one stored table: each new Parquet file is new input.

    The schema is taken from the stored files, as a streaming file source
    needs it fixed up front. A table stored as a single file is streamed by
    watching its folder for that file name.
    """
    use_utc(spark)
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))

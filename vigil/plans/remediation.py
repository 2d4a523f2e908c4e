"""Low-memory remediation: agent line protocol to restart actions.

Lines are parsed, breaches of an app at or below a memory threshold are
found, and each namespace gets one restart action followed by a cooldown.
No command is run; the job emits action rows only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.cooldown import cooldown_actions
from vigil.operators.upsert import merge_into_store
from vigil.session import new_work_dir, path_exists, remove_own_folder
from vigil.sources.records import integer_field, line_protocol_table, pair_value
from vigil.sources.tables import read_table, stream_table
from vigil.streaming.common import await_all, query_name, with_trigger

ACTION_COLUMNS = ["namespace", "action_ts", "pod_name", "value", "command"]


def breaches(lines: DataFrame, app: str = "publisher", field: str = "memory_usage_bytes",
             threshold: int = 50_000_000) -> DataFrame:
    """Lines whose measurement-and-tags text contains ``app`` and whose integer
    field is at or below ``threshold``: ``namespace, breach_ts, pod_name, value``."""
    parsed = line_protocol_table(lines).filter("_ok")
    value = integer_field(F.col("fields"), field)
    # Exact integer division: nanosecond epochs exceed a double's precision.
    micros = F.expr("(time_ns - pmod(time_ns, 1000)) div 1000")
    at = F.coalesce(F.timestamp_micros(micros), F.col("received_at"))
    return (parsed.filter(F.col("series_text").contains(app) & (value <= F.lit(threshold)))
            .select(pair_value(F.col("tags"), "namespace").alias("namespace"),
                    at.alias("breach_ts"), pair_value(F.col("tags"), "pod_name").alias("pod_name"),
                    value.alias("value"))
            .filter(F.col("namespace").isNotNull()))


def restart_command(namespace) -> "F.Column":
    return F.concat(F.lit("kubectl -n "), namespace, F.lit(" rollout restart deploy"))


def restart_actions(breach_rows: DataFrame, cooldown=dt.timedelta(seconds=60)) -> DataFrame:
    acts = cooldown_actions(breach_rows, "namespace", "breach_ts", ["pod_name", "value"], cooldown)
    return acts.select("namespace", F.col("breach_ts").alias("action_ts"), "pod_name", "value",
                       restart_command(F.col("namespace")).alias("command"))


def low_memory_restart_actions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form: the same actions computed in one pass over the stored lines."""
    return restart_actions(breaches(read_table(spark, root, "line_protocol_lines")))


BREACH_SCHEMA = "namespace string, breach_ts timestamp, pod_name string, value bigint, day date"
ACTION_SCHEMA = "action_ts timestamp, pod_name string, value bigint, command string, namespace string"


def restart_actions_batch(spark: SparkSession, lines: DataFrame, work: str,
                          cooldown=dt.timedelta(seconds=60)) -> None:
    """Merge one micro-batch of lines into the breach store and update the actions.

    Breaches are stored idempotently (partitioned by day), so replays add
    nothing. The rule is causal, so for each touched namespace the actions
    before its earliest new breach stay as they are; from that breach on, the
    fold restarts from the last action before it (carried in as an already
    emitted event) over the stored breaches since then. Lines arriving out of
    order therefore still give exactly the batch result, and an in-order
    stream only ever re-reads its recent breaches. Actions are stored
    partitioned by namespace and only touched namespaces are rewritten.
    """
    breaches_path, actions_path = f"{work}/breaches", f"{work}/actions"
    found = breaches(lines).withColumn("day", F.to_date("breach_ts"))
    merge_into_store(spark, breaches_path, found, "day", lambda d: d.distinct())
    starts = found.groupBy("namespace").agg(F.min("breach_ts").alias("_from")).persist()
    try:
        first_day = starts.agg(F.to_date(F.min("_from"))).first()[0]
        if first_day is None:
            return
        old = (spark.read.schema(ACTION_SCHEMA).parquet(actions_path) if path_exists(spark, actions_path)
               else spark.createDataFrame([], ACTION_SCHEMA))
        kept = old.join(starts, "namespace").filter(F.col("action_ts") < F.col("_from")).drop("_from")
        last = kept.groupBy("namespace").agg(F.max("action_ts").alias("breach_ts"))
        recent = (spark.read.schema(BREACH_SCHEMA).parquet(breaches_path)
                  .filter(F.col("day") >= F.lit(first_day))
                  .join(starts, "namespace").filter(F.col("breach_ts") >= F.col("_from")))
        events = recent.select("namespace", "breach_ts", "pod_name", "value", F.lit(False).alias("_carried")) \
            .unionByName(last.select("namespace", "breach_ts", F.lit(None).cast("string").alias("pod_name"),
                                     F.lit(None).cast("long").alias("value"), F.lit(True).alias("_carried")))
        fresh = (cooldown_actions(events, "namespace", "breach_ts", ["_carried", "pod_name", "value"], cooldown)
                 .filter(~F.col("_carried"))
                 .select(F.col("breach_ts").alias("action_ts"), "pod_name", "value",
                         restart_command(F.col("namespace")).alias("command"), "namespace"))
        staging = f"{actions_path}_staging_{uuid.uuid4().hex[:12]}"
        kept.select(*fresh.columns).unionByName(fresh).write.mode("overwrite").partitionBy("namespace") \
            .parquet(staging)
        (spark.read.schema(ACTION_SCHEMA).parquet(staging).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("namespace").parquet(actions_path))
        remove_own_folder(spark, staging)
    finally:
        starts.unpersist()


def stream_restart_actions(spark: SparkSession, lines: DataFrame, work: str, trigger: str | None = None,
                           cooldown=dt.timedelta(seconds=60)):
    """Start the streaming form over a stream of line-protocol lines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        restart_actions_batch(spark, batch, work, cooldown)

    writer = (lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
              .queryName(query_name("restart_actions")))
    return with_trigger(writer, trigger).start()


def low_memory_restart_actions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Restart actions for publisher containers at or below 50,000,000 bytes with
    a 60 s cooldown, reading the agent lines as a stream; the final actions."""
    work = work or new_work_dir(spark, "restart-actions")
    await_all([stream_restart_actions(spark, stream_table(spark, root, "line_protocol_lines"), work)])
    return spark.read.schema(ACTION_SCHEMA).parquet(f"{work}/actions").select(*ACTION_COLUMNS)

"""Jobs that judge faults and sizing: where failures begin, what an outage touched, which workloads
ran short of pods, and what their containers need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.labels import label, series_key
from vigil.operators.traces import is_failed, resolve_roots
from vigil.plans.logs import workload_app
from vigil.plans.metrics import decode_metric_envelopes
from vigil.plans.samples import CPU, MEMORY
from vigil.plans.workloads import pod_log_entries, pod_spans
from vigil.session import new_work_dir, staged
from vigil.sources import spans as SP
from vigil.sources.tables import read_table


# ---------------------------------------------------------------- failures in traces

def climbed_failures(spark: SparkSession, spans: DataFrame, work: str) -> DataFrame:
    """One row per failure: the span where it began, the one where it surfaced, and the ``hops`` between them.

    Only failing spans are linked, so the root of such a chain is the last failing span reached.
    A failure begins where no child fails; one that climbs in a circle has no root and is left out.
    """
    failing = staged(spans.filter("failed").drop("failed"), "failing-spans")
    causes = failing.select("trace_id", F.col("parent_span_id").alias("span_id"))
    began = failing.join(causes, ["trace_id", "span_id"], "left_anti")
    chains = resolve_roots(spark, failing, work).filter("root_span_id is not null").select(
        "trace_id", "span_id", "root_span_id", F.col("depth").cast("long").alias("hops"))
    surface = failing.select("trace_id", F.col("span_id").alias("root_span_id"), F.col("service").alias("surface_service"),
                             F.col("operation").alias("surface_operation"))
    return began.join(chains, ["trace_id", "span_id"]).join(surface, ["trace_id", "root_span_id"]).select(
        "trace_id", F.col("service").alias("origin_service"), F.col("operation").alias("origin_operation"),
        "surface_service", "surface_operation", "hops")


def failure_origins(spark: SparkSession, root: str) -> DataFrame:
    """Failures per pair of the operation where they began and the one where they surfaced."""
    documents = SP.span_table(read_table(spark, root, "span_docs"), dedupe=False).withColumn("failed", is_failed())
    spans = SP.dedupe_spans(documents, ["trace_id", "span_id", "parent_span_id", "service", "operation", "failed"])
    ends = ["origin_service", "origin_operation", "surface_service", "surface_operation"]
    return climbed_failures(spark, spans, new_work_dir(spark, "failure-chains")).groupBy(*ends).agg(
        F.count("*").alias("failures"), F.count_distinct("trace_id").alias("traces"), F.max("hops").alias("max_hops"))


# ---------------------------------------------------------------- unbroken runs of readings

def bad_runs(readings: DataFrame, source: list[str], bad: Column) -> DataFrame:
    """Unbroken runs of bad readings of each source, from ``source, ts, value`` with one reading a time.

    Returns ``source, first_ts, last_ts, next_ts, readings, worst``; ``next_ts`` is the time of the reading after the run.
    Readings are compared within a day. Each day then has a few runs, which are joined across days, so no task
    orders the whole history of a source.
    """
    day = [*source, "_day"]
    turns = readings.select(*source, "ts", "value", F.to_date("ts").alias("_day"), bad.alias("_bad"))
    in_day = Window.partitionBy(*day).orderBy("ts")

    def turned(window) -> Column:
        return F.when(F.col("_bad") == F.lag("_bad").over(window), 0).otherwise(1)

    parts = turns.withColumn("_turned", turned(in_day)).withColumn("_run", F.sum("_turned").over(in_day)).groupBy(
        *day, "_run", "_bad").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                  F.count("*").alias("readings"), F.max("value").alias("worst"))
    over_days = Window.partitionBy(*source).orderBy("first_ts")
    runs = parts.withColumn("_turned", turned(over_days)).withColumn("_run", F.sum("_turned").over(over_days)).groupBy(
        *source, "_run", "_bad").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                                     F.sum("readings").alias("readings"), F.max("worst").alias("worst"))
    following = F.lead("first_ts").over(over_days)
    return runs.withColumn("next_ts", following).filter("_bad").select(
        *source, "first_ts", "last_ts", "next_ts", "readings", "worst")


#: Measurement of each kind of workload, with the fields for the pods wanted and at hand; a deployment reports the gap itself.
REPLICA_FIELDS = {"deployment": ("replicas_unavailable", None), "statefulset": ("spec_replicas", "replicas_ready"),
                  "daemonset": ("desired_number_scheduled", "number_ready")}


def missing_replicas(metrics: DataFrame) -> DataFrame:
    """``kind, namespace, workload, ts, value``: pods missing at each inventory reading of decoded metrics."""
    def finite(field: str) -> Column:
        number = F.try_element_at("fields", F.lit(field)).try_cast("double")
        return F.when(F.abs(number) < float("inf"), number)

    def by_kind(value) -> Column:
        return F.coalesce(*(F.when(F.col("name") == f"kubernetes_{kind}", value(kind)) for kind in REPLICA_FIELDS))

    def gap(kind: str) -> Column:
        wanted, ready = REPLICA_FIELDS[kind]
        return finite(wanted) - finite(ready) if ready else finite(wanted)

    rows = metrics.filter(F.col("name").isin([f"kubernetes_{kind}" for kind in REPLICA_FIELDS])).select(
        by_kind(F.lit).alias("kind"), F.try_element_at("tags", F.lit("namespace")).alias("namespace"),
        by_kind(lambda kind: F.try_element_at("tags", F.lit(f"{kind}_name"))).alias("workload"),
        F.col("timestamp").alias("ts"), by_kind(gap).alias("value"))
    return rows.dropna().groupBy("kind", "namespace", "workload", "ts").agg(F.max("value").alias("value"))


def replica_shortfalls(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a deployment, statefulset or daemonset ran fewer pods than wanted."""
    source = ["kind", "namespace", "workload"]
    runs = bad_runs(missing_replicas(decode_metric_envelopes(spark, root)), source, F.col("value") > 0)
    return runs.select(*source, F.col("first_ts").alias("started_at"), F.col("next_ts").alias("ended_at"), "readings",
                       F.col("worst").alias("max_missing"))


# ---------------------------------------------------------------- outages

def target_outages(samples: DataFrame) -> DataFrame:
    """``instance, job, down_from, down_to, recovered_at`` of every run of failed scrapes."""
    source = ["instance", "job"]
    up = samples.filter((F.col("name") == "up") & ~F.isnan("value")).select(
        *(label("labels", c).alias(c) for c in source), "ts", "value")
    return bad_runs(up.groupBy(*source, "ts").agg(F.max("value").alias("value")), source, F.col("value") == 0).select(
        *source, F.col("first_ts").alias("down_from"), F.col("last_ts").alias("down_to"), F.col("next_ts").alias("recovered_at"))


def host_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every outage of a scraped target with the pods of its host that were alive, and what they logged and served meanwhile.

    Events meet outages by pod and day, so that a long history of one pod is spread over many tasks.
    """
    outages = staged(target_outages(read_table(spark, root, "metric_samples")), "outages")
    outage, pod = outages.columns, ["namespace", "pod"]
    pods = read_table(spark, root, "pods").select("uid", *pod, "host_ip", "created_at", "deleted_at")
    hosts = outages.withColumn("host_ip", F.regexp_replace("instance", ":[^:]*$", ""))
    affected = staged(hosts.join(pods, "host_ip").filter(
        "created_at <= down_to and (deleted_at is null or deleted_at >= down_from)").select(*outage, "uid", *pod).distinct(), "affected-pods")

    one = F.lit(1)
    events = pod_log_entries(spark, root).select(*pod, "ts", one.alias("log_lines")).unionByName(
        pod_spans(spark, root).select(*pod, F.col("start_ts").alias("ts"), one.alias("spans"), F.col("failed").cast("int").alias("error_spans")),
        allowMissingColumns=True).withColumn("_day", F.to_date("ts"))
    days = affected.select(*outage, *pod).distinct().withColumn("_day", F.explode(F.sequence(F.to_date("down_from"), F.to_date("down_to"))))
    seen = days.join(events, [*pod, "_day"]).filter("ts between down_from and down_to")

    counts = ["pods", "log_lines", "spans", "error_spans"]
    parts = [outages, affected.groupBy(*outage).agg(F.count_distinct("uid").alias("pods")),
             seen.groupBy(*outage).agg(*(F.sum(c).alias(c) for c in counts[1:]))]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return every.groupBy(*outage).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))


# ---------------------------------------------------------------- sizing

def exact_percentile(values: DataFrame, group: list[str], percent: int) -> DataFrame:
    """``group, value``: the value at rank ``ceil(percent * n / 100)`` of each group's ``n`` values.

    Narrow value ranges are counted first, and only the range that holds the rank is ordered, so a
    large group is never sorted or held in one task. Group columns must not be null.
    """
    size = F.floor(F.least(F.log1p(F.abs("value")), F.lit(1000.0)) * 64)
    counted = values.groupBy(*group, "value").agg(F.count("*").alias("_n")).withColumn(
        "_range", F.when(F.col("value") < 0, -size).otherwise(size))
    whole = Window.partitionBy(*group)
    below = F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")
    rank = F.floor((F.sum("_n").over(whole) * percent + 99) / 100)
    held = counted.groupBy(*group, "_range").agg(F.sum("_n").alias("_n")).select(
        *group, "_range", "_n", (rank - below).alias("_rest")).filter("_rest between 1 and _n").drop("_n")
    so_far = F.sum("_n").over(whole.orderBy("value"))
    return counted.join(held, [*group, "_range"]).withColumn("_so_far", so_far).filter("_so_far >= _rest").groupBy(*group).agg(
        F.min("value").alias("value"))


def workload_rightsizing(spark: SparkSession, root: str) -> DataFrame:
    """Usual and greatest CPU and memory use of each workload's containers, over all its pods."""
    place = ["namespace", "pod", "container"]
    samples = read_table(spark, root, "metric_samples").filter(F.col("name").isin(CPU, MEMORY) & ~F.isnan("value")).select(
        "name", series_key().alias("series"), "ts", "value", label("labels", "namespace").alias("namespace"),
        label("labels", "pod_name").alias("pod"), label("labels", "container_name").alias("container")).dropna(subset=place)
    latest = read_table(spark, root, "pods").groupBy(*place).agg(F.max_by(
        workload_app(F.col("labels"), F.col("controller_name"), F.col("pod")), F.struct("created_at", "uid")).alias("_app"))
    workload = ["namespace", "app", "container"]
    readings = staged(samples.groupBy("name", "series", *place, "ts").agg(F.max("value").alias("value")).join(latest, place, "left").select(
        "name", "namespace", F.coalesce("_app", "pod").alias("app"), "container", "pod", "value"), "usage-readings")
    usual = exact_percentile(readings, ["name", *workload], 95).groupBy(*workload).agg(
        F.max(F.when(F.col("name") == CPU, F.col("value"))).alias("cpu_p95_nanocores"),
        F.max(F.when(F.col("name") == MEMORY, F.col("value"))).alias("memory_p95_bytes"))
    most = readings.groupBy(*workload).agg(
        F.count_distinct("pod").alias("pods"), F.max(F.when(F.col("name") == MEMORY, F.col("value"))).alias("memory_max_bytes"))
    return most.join(usual, workload).select(*workload, "pods", "cpu_p95_nanocores", "memory_p95_bytes", "memory_max_bytes")

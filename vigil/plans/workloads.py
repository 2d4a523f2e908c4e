"""Jobs that explain how workloads behave: where traces spend time, what logs say,
mesh traffic, resource accounts per namespace, joint signals per pod, and why pods ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.labels import label, series_key
from vigil.operators.logs import distinct_entries
from vigil.operators.relabel import attach_labels, relabel_keep
from vigil.operators.traces import end_us, is_failed
from vigil.plans.metrics import decode_metric_envelopes
from vigil.plans.samples import CPU, MEMORY
from vigil.plans.traces import stored_spans
from vigil.sources import spans as SP
from vigil.sources.tables import read_table
from vigil.sources.textlogs import parse_access_lines, trace_id_in_text


def _label(name: str) -> F.Column:
    """A label's value as stored; null when absent."""
    return F.try_element_at("labels", F.lit(name))


# ---------------------------------------------------------------- traces

def self_times(spans: DataFrame) -> DataFrame:
    """Adds ``self_us``: the part of each span's interval that none of its child spans covers.

    Children are read in order of their start, so that overlapping ones count once.
    """
    child = spans.filter("parent_span_id <> span_id").select(
        F.col("trace_id").alias("_trace"), F.col("parent_span_id").alias("_parent"),
        F.unix_micros("start_ts").alias("_from"), end_us(spans).alias("_to"))
    both = spans.join(child, (F.col("trace_id") == F.col("_trace")) & (F.col("span_id") == F.col("_parent")), "left")
    earlier = Window.partitionBy("trace_id", "span_id").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("_from", F.unix_micros("start_ts"), F.max("_to").over(earlier))
    covered = F.greatest(F.lit(0), F.least(F.col("_to"), end_us(spans)) - begin)
    return (both.withColumn("_covered", F.when(F.col("_to").isNotNull(), covered))
            .groupBy("trace_id", "span_id", "service", "operation", "duration_us")
            .agg((F.col("duration_us") - F.coalesce(F.sum("_covered"), F.lit(0))).alias("self_us")))


def latency_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Per service and operation: how long its spans last and how long they work rather than wait for children."""
    spans = stored_spans(spark, root, ["trace_id", "span_id", "parent_span_id", "service", "operation", "start_ts", "duration_us"])
    return self_times(spans).filter("service is not null").groupBy("service", "operation").agg(
        F.count("*").alias("spans"), F.sum("duration_us").alias("total_us"),
        F.sum("self_us").alias("self_us"), F.max("self_us").alias("max_self_us"))


# ---------------------------------------------------------------- logs

def message_pattern(line: str) -> F.Column:
    """The words of a line joined by single spaces, each word that holds a digit as ``*``."""
    starred = F.regexp_replace(line, r"(?<![^ \t\r\n])[^ \t\r\n0-9]*+[0-9][^ \t\r\n]*+", "*")
    return F.trim(F.regexp_replace(starred, r"[ \t\r\n]++", " "))


def log_pattern_digest(spark: SparkSession, root: str) -> DataFrame:
    """Message patterns of each workload with their entries, pods, and first and last time."""
    entries = distinct_entries(read_table(spark, root, "log_entries"), keep_line=False, extra={
        "namespace": _label("namespace"), "app": _label("app"), "pod": _label("pod"), "pattern": message_pattern("line")})
    return entries.groupBy("namespace", "app", "pattern").agg(
        F.count("*").alias("entries"), F.count_distinct("pod").alias("pods"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def proxy_log_streams(spark: SparkSession, root: str) -> DataFrame:
    """Lines of mesh proxy containers, each in a stream labelled with the trace that it names."""
    entries = relabel_keep(read_table(spark, root, "log_entries"), ["pod", "namespace", "container"], "(?s:.*istio-proxy.*)", "_")
    labels = attach_labels(F.col("labels"), {"job": "fluentbit", "trace_id": trace_id_in_text(F.col("line"))})
    return entries.select("ts", series_key(labels).alias("stream"), "line")


def mesh_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly requests, failures, bytes and latency of each workload behind the mesh proxy."""
    lines = read_table(spark, root, "log_entries").filter(_label("container") == "istio-proxy")
    used = ["response_code", "bytes_received", "bytes_sent", "duration"]
    requests = distinct_entries(parse_access_lines(lines).filter("_ok and start_time is not null"), keep_line=False, extra={
        "hour": F.date_trunc("hour", "start_time"), "namespace": _label("namespace"), "app": _label("app"),
        **{c: F.col(c) for c in used}})
    return requests.groupBy("hour", "namespace", "app").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("response_code").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("response_code").between(500, 599)).alias("server_errors"),
        F.coalesce(F.sum("bytes_received"), F.lit(0)).alias("bytes_received"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_sent"),
        F.avg("duration").alias("mean_ms"),
        F.expr("percentile_disc(0.95) within group (order by duration)").cast("long").alias("p95_ms"))


# ---------------------------------------------------------------- resource accounts

#: Measurement and field of each accounted reading.
ACCOUNTED = [("kubernetes_pod_container", "cpu_usage_core_nanoseconds"), ("kubernetes_pod_container", "memory_usage_bytes"),
             ("kubernetes_pod_network", "rx_bytes"), ("kubernetes_pod_network", "tx_bytes")]

#: Longest time in seconds that a memory reading stands for.
HOLD_S = 60


def account_readings(metrics: DataFrame) -> DataFrame:
    """``namespace, source, field, ts, value``: finite readings of decoded metrics, one per source, field and time."""
    def tag(name):
        return F.try_element_at("tags", F.lit(name))

    is_container = F.col("name") == "kubernetes_pod_container"
    source = F.struct(tag("pod_name").alias("pod"), F.when(is_container, tag("container_name")).alias("container"))
    rows = metrics.filter(F.col("name").isin([m for m, _ in ACCOUNTED])).select(
        "name", F.col("timestamp").alias("ts"), tag("namespace").alias("namespace"), source.alias("source"),
        F.explode("fields").alias("field", "_text")).withColumn("value", F.col("_text").try_cast("double"))
    wanted = F.struct("name", "field").isin([F.struct(F.lit(m), F.lit(f)) for m, f in ACCOUNTED])
    complete = F.col("ts").isNotNull() & F.col("namespace").isNotNull() & F.col("source.pod").isNotNull() & (
        ~is_container | F.col("source.container").isNotNull())
    return rows.filter(wanted & complete & (F.abs("value") < float("inf"))).groupBy("namespace", "source", "field", "ts").agg(
        F.max("value").alias("value"))


def namespace_usage(readings: DataFrame) -> DataFrame:
    """Daily use per namespace from account readings.

    A counter's use is its rise, or its new value after a restart; a memory reading holds until the next one.
    Readings are compared within a day, and across days through the first and last of each day, so that no task
    orders the whole history of a source.
    """
    series = ["namespace", "source", "field"]
    daily = readings.withColumn("day", F.to_date("ts"))
    over_days = Window.partitionBy(*series).orderBy("day")
    edges = daily.groupBy(*series, "day").agg(F.min("ts").alias("_first"), F.max_by("value", "ts").alias("_last")).select(
        *series, "day", F.lag("_last").over(over_days).alias("_before"), F.lead("_first").over(over_days).alias("_after"))
    same = [daily[c].eqNullSafe(edges[c]) for c in (*series, "day")]
    in_day = Window.partitionBy(*(daily[c] for c in (*series, "day"))).orderBy("ts")
    before = F.coalesce(F.lag("value").over(in_day), F.col("_before"))
    after = F.coalesce(F.lead("ts").over(in_day), F.col("_after"))
    rise = F.when(before.isNull(), 0.0).when(F.col("value") >= before, F.col("value") - before).otherwise(F.col("value"))
    seconds = F.least(F.lit(float(HOLD_S)), (F.unix_micros(after) - F.unix_micros("ts")) / 1e6)
    held = F.when(after.isNull(), 0.0).otherwise(F.col("value") * seconds)
    used = daily.join(edges, same).select(
        daily["day"], daily["namespace"], daily["field"], F.when(daily["field"] == "memory_usage_bytes", held).otherwise(rise).alias("used"))

    def total(field, unit):
        return F.coalesce(F.sum(F.when(F.col("field") == field, F.col("used"))), F.lit(0.0)) / F.lit(float(unit))

    return used.groupBy("day", "namespace").agg(
        total("cpu_usage_core_nanoseconds", 1e9).alias("cpu_core_seconds"),
        total("memory_usage_bytes", 3600 * 2 ** 30).alias("memory_gib_hours"),
        total("rx_bytes", 1).alias("rx_bytes"), total("tx_bytes", 1).alias("tx_bytes"))


def namespace_usage_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Daily CPU, memory and network use of each namespace, from the agents' messages."""
    return namespace_usage(account_readings(decode_metric_envelopes(spark, root)))


# ---------------------------------------------------------------- pods

def pod_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct log entries with the ``namespace`` and ``pod`` that wrote them."""
    return distinct_entries(read_table(spark, root, "log_entries"), keep_line=False, extra={
        "namespace": label("labels", "namespace"), "pod": label("labels", "pod")})


def pod_spans(spark: SparkSession, root: str) -> DataFrame:
    """``namespace, pod, start_ts, failed`` of every stored span."""
    documents = SP.span_table(read_table(spark, root, "span_docs"), dedupe=False)
    return SP.dedupe_spans(documents.withColumns({
        "namespace": label("process_tags", "k8s.namespace.name"), "pod": label("process_tags", "hostname"),
        "failed": is_failed()}), ["namespace", "pod", "start_ts", "failed"])


def pod_minute_signals(spark: SparkSession, root: str) -> DataFrame:
    """Memory, CPU, log lines, spans and failed spans of each pod and minute in which any was seen."""
    def minute(ts="ts"):
        return F.date_trunc("minute", ts).alias("minute")

    pod = ["namespace", "pod"]
    samples = read_table(spark, root, "metric_samples").filter(F.col("name").isin(MEMORY, CPU) & ~F.isnan("value"))
    values = samples.select("name", series_key().alias("series"), "ts", "value", label("labels", "namespace").alias("namespace"),
                            label("labels", "pod_name").alias("pod"), minute()).dropna(subset=pod)
    series = ["name", "series", *pod, "minute"]
    means = values.repartition("name", "series", "minute").groupBy(*series, "ts").agg(F.max("value").alias("value")).groupBy(
        *series).agg(F.avg("value").alias("value"))
    logs, spans = pod_log_entries(spark, root), pod_spans(spark, root)
    parts = [
        means.select(*pod, "minute", F.when(F.col("name") == MEMORY, F.col("value")).alias("memory_bytes"),
                     F.when(F.col("name") == CPU, F.col("value")).alias("cpu_nanocores")),
        logs.groupBy(*pod, minute()).agg(F.count("*").alias("log_lines")),
        spans.groupBy(*pod, minute("start_ts")).agg(F.count("*").alias("spans"), F.count_if("failed").alias("error_spans")),
    ]
    signals = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("log_lines", "spans", "error_spans")]
    return signals.dropna(subset=pod).groupBy(*pod, "minute").agg(
        F.sum("memory_bytes").alias("memory_bytes"), F.sum("cpu_nanocores").alias("cpu_nanocores"), *counts)


def replacements(pods: DataFrame) -> DataFrame:
    """The deleted pod containers with ``replaced_by``: the next pod created under the same name.

    Creations and deletions of a name are read backwards in time, so incarnations are never paired with each other.
    ``_other`` names the nearest later creation of a different pod, for those that would otherwise find themselves.
    """
    name = ["namespace", "pod"]
    later_first = Window.partitionBy(*name).orderBy(F.col("_at").desc(), F.col("_born").desc())
    later = F.lag("_born").over(later_first)
    born = pods.select(*name, F.col("created_at").alias("_at"), F.col("uid").alias("_born")).distinct().withColumn(
        "_other", F.when(later != F.col("_born"), later))
    gone = pods.filter("deleted_at is not null").withColumn("_at", F.col("deleted_at"))
    so_far = Window.partitionBy(*name).orderBy(F.col("_at").desc(), F.col("_born").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    nearest, other = (F.last(c, ignorenulls=True).over(so_far) for c in ("_born", "_other"))
    return gone.unionByName(born, allowMissingColumns=True).withColumn(
        "replaced_by", F.when(nearest != F.col("uid"), nearest).otherwise(other)).filter("deleted_at is not null").select(
        *pods.columns, "replaced_by")


def pod_postmortem(spark: SparkSession, root: str) -> DataFrame:
    """Every deleted pod container with its last log line, its last memory reading and the pod that replaced it."""
    pods = read_table(spark, root, "pods").dropDuplicates(["uid", "container"]).select(
        "uid", "container", "namespace", "pod", "created_at", "deleted_at")
    gone = pods.filter("deleted_at is not null").select(
        "uid", "created_at", "deleted_at", *(F.col(c).alias(f"_{c}") for c in ("namespace", "pod", "container")))

    def last(events: DataFrame, value: str, pod: str, container: str) -> DataFrame:
        """The latest event in each container's life, the greatest value among equals."""
        named = events.select("ts", value, _label("namespace").alias("_namespace"), _label(pod).alias("_pod"),
                              _label(container).alias("_container"))
        alive = named.join(gone, ["_namespace", "_pod", "_container"]).filter("ts between created_at and deleted_at")
        return alive.groupBy("uid", F.col("_container").alias("container")).agg(F.max(F.struct("ts", value)).alias(f"_{value}"))

    lines = last(read_table(spark, root, "log_entries"), "line", "pod", "container")
    memory = read_table(spark, root, "metric_samples").filter((F.col("name") == MEMORY) & ~F.isnan("value"))
    readings = last(memory, "value", "pod_name", "container_name")
    return replacements(pods).join(lines, ["uid", "container"], "left").join(readings, ["uid", "container"], "left").select(
        "uid", "container", "namespace", "pod", "deleted_at", F.col("_line.ts").alias("last_line_ts"),
        F.col("_line.line").alias("last_line"), F.col("_value.value").alias("last_memory_bytes"), "replaced_by")

"""Metric envelopes on the broker, and their per-measurement flat tables.

A broker record's ``value`` is a JSON envelope
``{"name":..,"timestamp":<epoch s>,"tags":{..},"fields":{..}}``. Each
measurement has a declared schema: tags are strings, fields are 64-bit
integers or doubles. Decoding is ``from_json`` with that schema, so

* a value that is null or not a JSON object gives a row of nulls;
* a member that is missing or of the wrong JSON kind is null in that column
  only (integer columns take JSON integers, double columns any JSON number;
  numbers sent as text are null);
* unknown members are ignored.

One table of measurement specifications drives all seventeen topics.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.numbers import round2

# JSON options for every decode: the text "NaN" is not a number here.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# Epoch seconds beyond this cannot be held as a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_000_000_000_000

# ``name`` is read as a variant so that only a JSON string counts as a name.
GENERIC_SCHEMA = "name variant, timestamp string, tags map<string,string>, fields map<string,string>"


#: Leads the text of a number that was quoted to keep it as written; a private-use character, which no agent sends.
_NUMBER = "\ue000"

#: The text up to the next number outside of strings, and that number.
_UP_TO_NUMBER = (r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)'
                 r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])")


def with_json_object(raw: DataFrame, value: Column, schema: str, name: str = "_env") -> DataFrame:
    """Add the struct parsed from text that is exactly one JSON object; null for anything else, text after the object included.

    The text is read as the only element of an array, because a parser of a
    single object stops at its end and ignores what follows. It is parsed once per row: the result is bound by a
    lambda and comes out of an ``explode``, through which no later filter copies the parser.
    """
    whole = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<struct<{schema}>>", JSON_OPTIONS)
    only = F.transform(F.array(whole), lambda w: F.when(F.size(w) == 1, F.get(w, F.lit(0))))
    return raw.select("*", F.explode(only).alias(name))


@dataclass(frozen=True)
class Col:
    """One output column of a flat measurement table."""

    out: str
    kind: str            # "ts", "name", "tag", "long" or "double"
    member: str = ""     # tag or field name inside the envelope
    r2: bool = False     # rounded to two decimals


@dataclass(frozen=True)
class Measurement:
    name: str
    columns: tuple[Col, ...]
    topics: dict[str, tuple[str, str]] = field(default_factory=dict)

    def struct_schema(self) -> str:
        tags = [c.member for c in self.columns if c.kind == "tag"]
        fields = [(c.member, "bigint" if c.kind == "long" else "double")
                  for c in self.columns if c.kind in ("long", "double")]
        tag_s = ", ".join(f"`{t}`: variant" for t in tags) or "`_none`: string"
        field_s = ", ".join(f"`{f}`: {t}" for f, t in fields) or "`_none`: string"
        return (f"name variant, timestamp bigint, tags struct<{tag_s}>, "
                f"fields struct<{field_s}>")


def _ts(): return Col("timestamp", "ts")
def _name(): return Col("name", "name")
def _tag(out, member=None): return Col(out, "tag", member or out)
def _long(out): return Col(out, "long", out)
def _dbl(out, r2=False): return Col(out, "double", out, r2)


# The measurements, their columns in output order, and for each topic the
# archive directory and file prefix it is written under.
MEASUREMENTS: dict[str, Measurement] = {m.name: m for m in [
    Measurement("disk", (_ts(), _tag("host"), _name(), _dbl("used_percent", True)),
                {"overcloud_disk": ("disk", "over-disk")}),
    Measurement("diskio", (_ts(), _tag("host"), _name(), _tag("device_name", "name"),
                           _long("io_time"), _long("read_time"), _long("reads"),
                           _long("write_time"), _long("writes")),
                {"overcloud_diskio": ("diskio", "over-diskio"),
                 "undercloud_diskio": ("diskio", "under-diskio")}),
    Measurement("mem", (_ts(), _tag("host"), _name(), _dbl("used_percent", True)),
                {"overcloud_mem": ("mem", "over-mem"),
                 "undercloud_mem": ("mem", "under-mem")}),
    Measurement("cpu", (_ts(), _tag("host"), _name(), _tag("cpu"),
                        *(_dbl(f, True) for f in (
                            "usage_system", "usage_user", "usage_steal", "usage_softirq",
                            "usage_nice", "usage_irq", "usage_iowait", "usage_idle",
                            "usage_guest", "usage_guest_nice"))),
                {"overcloud_cpu": ("cpu", "over-cpu")}),
    Measurement("net", (_ts(), _tag("host"), _name(), _tag("interface"),
                        *(_long(f) for f in (
                            "bytes_recv", "bytes_sent", "drop_in", "drop_out", "err_in",
                            "err_out", "packets_recv", "packets_sent"))),
                {"overcloud_net": ("net", "over-net")}),
    Measurement("system", (_ts(), _tag("host"), _name(), _dbl("load1"), _dbl("load5"),
                           _dbl("load15")),
                {"overcloud_system": ("system", "over-system")}),
    Measurement("kubernetes_pod_container", (
        _ts(), _tag("host"), _name(), _tag("pod_name"), _tag("namespace"),
        _tag("container_name"),
        *(_long(f) for f in (
            "cpu_usage_nanocores", "cpu_usage_core_nanoseconds", "memory_usage_bytes",
            "memory_working_set_bytes", "memory_rss_bytes", "memory_page_faults",
            "memory_major_page_faults", "rootfs_available_bytes", "rootfs_capacity_bytes",
            "rootfs_used_bytes", "logsfs_available_bytes", "logsfs_capacity_bytes",
            "logsfs_used_bytes"))),
        {"overcloud_kubernetes_pod_container": ("k8s-pod-con", "over-k8s-pod-con")}),
    Measurement("kubernetes_pod_network", (
        _ts(), _tag("host"), _name(), _tag("pod_name"), _tag("namespace"),
        _long("rx_bytes"), _long("rx_errors"), _long("tx_bytes"), _long("tx_errors")),
        {"overcloud_kubernetes_pod_network": ("k8s-pod-net", "over-k8s-pod-net")}),
    Measurement("kubernetes_pod_volume", (
        _ts(), _tag("host"), _name(), _tag("pod_name"), _tag("namespace"),
        _tag("volume_name"), _long("available_bytes"), _long("capacity_bytes"),
        _long("used_bytes")),
        {"overcloud_kubernetes_pod_volume": ("k8s-pod-vol", "over-k8s-pod-vol")}),
    Measurement("kubernetes_daemonset", (
        _ts(), _name(), _tag("namespace"), _tag("daemonset_name"),
        *(_long(f) for f in (
            "created", "generation", "number_available", "number_unavailable",
            "desired_number_scheduled", "number_misscheduled", "number_ready",
            "updated_number_scheduled", "current_number_scheduled"))),
        {"overcloud_kubernetes_daemonset": ("k8s-pod-daemonset", "over-k8s-pod-daemonset")}),
    Measurement("kubernetes_deployment", (
        _ts(), _name(), _tag("namespace"), _tag("deployment_name"), _tag("host"),
        _long("created"), _long("replicas_available"), _long("replicas_unavailable")),
        {"overcloud_kubernetes_deployment": ("k8s-pod-deployment", "over-k8s-pod-deployment")}),
    Measurement("kubernetes_statefulset", (
        _ts(), _name(), _tag("namespace"), _tag("statefulset_name"),
        *(_long(f) for f in (
            "created", "replicas", "replicas_current", "replicas_ready",
            "replicas_updated", "spec_replicas"))),
        {"overcloud_kubernetes_statefulset": ("k8s-pod-statefulset", "over-k8s-pod-statefulset")}),
    Measurement("kubernetes_service", (
        _ts(), _name(), _tag("namespace"), _tag("service_name"),
        _long("created"), _long("generation"), _long("port"), _long("target_port")),
        {"overcloud_kubernetes_service": ("k8s-pod-service", "over-k8s-pod-service")}),
    Measurement("temp", (_ts(), _tag("host"), _name(), _tag("sensor"), _dbl("temp")),
                {"undercloud_temp": ("temp", "under-temp")}),
    Measurement("powerstat_package", (_ts(), _tag("host"), _name(), _tag("package_id"),
                                      _dbl("current_power_consumption_watts")),
                {"undercloud_powerstat_package": ("power", "under-power")}),
]}

#: topic -> (measurement, directory, file prefix), for all seventeen topics.
TOPICS: dict[str, tuple[str, str, str]] = {
    topic: (m.name, d, p) for m in MEASUREMENTS.values() for topic, (d, p) in m.topics.items()
}


def json_string(v: Column) -> Column:
    """The text of a JSON string member read as a variant; null for any other kind."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Timestamp of integer epoch seconds; null when out of range."""
    return F.when(F.abs(seconds) < F.lit(_MAX_EPOCH_SECONDS),
                  F.timestamp_seconds(seconds))


def decode_envelope(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Generic decode: adds ``name, timestamp, tags, fields`` to each record.

    ``tags`` and ``fields`` map member names to text: strings as themselves,
    numbers as written. A member that is not an object gives a null map; a
    value that is null or not an object gives nulls in all four.
    """
    quoted = F.regexp_replace(value_col, F.lit(_UP_TO_NUMBER), F.lit(f'$1"{_NUMBER}$2"'))
    name, seconds = json_string(F.col("_env.name")), F.col("_env.timestamp")

    def as_written(members: str) -> Column:
        return F.transform_values(members, lambda _, v: F.when(
            F.contains(v, F.lit(_NUMBER)), F.regexp_replace(v, F.lit(f'"?{_NUMBER}([^"]*)"?'), F.lit("$1"))).otherwise(v))

    return (with_json_object(raw, quoted, GENERIC_SCHEMA)
            .withColumn("name", F.when(~F.startswith(name, F.lit(_NUMBER)), name))
            .withColumn("timestamp", epoch_seconds_to_ts(F.when(
                F.startswith(seconds, F.lit(_NUMBER)), F.substring(seconds, 2, 30).try_cast("bigint"))))
            .withColumn("tags", as_written("_env.tags"))
            .withColumn("fields", as_written("_env.fields"))
            .drop("_env"))


def decode_name_time(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds only the envelope's ``name`` and ``timestamp``, parsing nothing else."""
    return (with_json_object(raw, F.col(value_col), "name variant, timestamp bigint")
            .withColumn("name", json_string(F.col("_env.name")))
            .withColumn("timestamp", epoch_seconds_to_ts(F.col("_env.timestamp")))
            .drop("_env"))


def project_measurement(raw: DataFrame, measurement: str, value_col: str = "value") -> DataFrame:
    """Decode records of one measurement with its declared schema and flatten them.

    No row is filtered, deduplicated or aggregated: one output row per input row.
    """
    spec = MEASUREMENTS[measurement]
    decoded = with_json_object(raw.select(value_col), F.col(value_col), spec.struct_schema(), "e")
    cols = []
    for c in spec.columns:
        if c.kind == "ts":
            expr = epoch_seconds_to_ts(F.col("e.timestamp"))
        elif c.kind == "name":
            expr = json_string(F.col("e.name"))
        elif c.kind == "tag":
            expr = json_string(F.col("e.tags").getField(c.member))
        else:
            expr = F.col("e.fields").getField(c.member)
            if c.r2:
                expr = round2(expr)
        cols.append(expr.alias(c.out))
    return decoded.select(*cols)


def topic_projection(raw: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """Rows of one topic, decoded and flattened as its measurement declares."""
    measurement, _, _ = TOPICS[topic]
    return project_measurement(raw.filter(F.col("topic") == F.lit(topic)), measurement, value_col)

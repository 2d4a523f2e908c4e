"""Collection-side shaping of decoded agent messages: scrape filters that
turn envelopes into labelled samples, and routing back to per-measurement
topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.labels import series_key
from vigil.operators.relabel import attach_labels
from vigil.plans.metrics import decode_metric_envelopes
from vigil.session import new_work_dir

#: Measurements the scrape keeps.
SCRAPED_MEASUREMENTS = ["cpu", "mem", "disk", "diskio", "net", "system",
                        "kubernetes_pod_container", "kubernetes_pod_network"]
#: Per-measurement tag allow lists as globs over the whole value.
TAG_GLOBS = {"disk": ("device", "sd*"), "net": ("interface", "eth*")}

_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def glob_regex(glob: str) -> str:
    """An anchored regular expression for a shell-style glob (``*`` and ``?``)."""
    out = []
    for ch in glob:
        out.append(".*" if ch == "*" else "." if ch == "?" else "\\" + ch if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"


def measurement_filter(metrics: DataFrame, names: list[str]) -> DataFrame:
    return metrics.filter(F.col("name").isin(names))


def tag_filter(metrics: DataFrame, measurement: str, tag: str, include=None, exclude=None) -> DataFrame:
    """Allow and deny lists of globs for one tag of one measurement.

    Rows of ``measurement`` are kept when the tag matches some ``include``
    glob (if any are given) and no ``exclude`` glob; rows of other
    measurements pass unchanged. A missing tag matches nothing.
    """
    include = [include] if isinstance(include, str) else list(include or [])
    exclude = [exclude] if isinstance(exclude, str) else list(exclude or [])
    value = F.try_element_at("tags", F.lit(tag))
    ok = F.lit(True)
    if include:
        ok = ok & F.coalesce(value.rlike("|".join(f"(?:{glob_regex(g)})" for g in include)), F.lit(False))
    if exclude:
        ok = ok & ~F.coalesce(value.rlike("|".join(f"(?:{glob_regex(g)})" for g in exclude)), F.lit(False))
    return metrics.filter((F.col("name") != F.lit(measurement)) | ok)


def field_filter(metrics: DataFrame, include_by_name: dict[str, list[str]]) -> DataFrame:
    """Keeps the listed fields of each listed measurement; rows left with no
    field are dropped. Other measurements pass unchanged."""
    out = metrics
    for name, fields in include_by_name.items():
        keep = F.array(*[F.lit(f) for f in fields])
        filtered = F.map_filter("fields", lambda k, v: F.array_contains(keep, k))
        out = out.withColumn("fields", F.when(F.col("name") == F.lit(name), filtered).otherwise(F.col("fields")))
    listed = F.col("name").isin(list(include_by_name))
    return out.filter(~F.coalesce(listed, F.lit(False)) | (F.size("fields") > 0))


def to_samples(metrics: DataFrame, job: str = "telegraf") -> DataFrame:
    """One sample per finite numeric field, named ``<measurement>_<field>``.

    Labels are the non-null tags plus ``job``. Returns ``name, labels, series, ts, value``. All fields of a message
    share its labels and series key, which are made before the fields become rows.
    """
    kept = metrics.filter(F.col("name").isNotNull() & F.col("timestamp").isNotNull())
    labelled = kept.select(F.col("name").alias("_m"), F.col("timestamp").alias("ts"), "fields",
                           F.explode(F.array(attach_labels(F.col("tags"), {"job": job}))).alias("labels"))
    exploded = labelled.withColumn("series", series_key("labels")).select(
        "_m", "ts", "labels", "series", F.explode("fields").alias("_f", "_v"))
    value = F.col("_v").try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return exploded.filter(finite).select(
        F.concat_ws("_", "_m", "_f").alias("name"), "labels", "series", "ts", value.alias("value"))


def telegraf_scrape_to_samples(spark: SparkSession, root: str, out: str | None = None,
                               fields: dict[str, list[str]] | None = None) -> DataFrame:
    """Decoded agent messages to labelled samples, written for the range and alert jobs.

    ``fields`` lists the fields to keep of a measurement; of those not listed all are kept.
    """
    out = out or new_work_dir(spark, "scraped-samples")
    metrics = measurement_filter(decode_metric_envelopes(spark, root), SCRAPED_MEASUREMENTS)
    for measurement, (tag, glob) in TAG_GLOBS.items():
        metrics = tag_filter(metrics, measurement, tag, glob)
    samples = to_samples(field_filter(metrics, fields or {}))
    # A task meets few days: with a file open for each, it need not sort its samples by day.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
    samples.withColumn("day", F.to_date("ts")).write.mode("overwrite").partitionBy("day").parquet(out)
    return spark.read.parquet(out).select("name", "series", "ts", "value")


def _json_text(c: Column) -> Column:
    """A JSON string literal for a text column."""
    return F.regexp_replace(F.regexp_replace(F.to_json(F.array(c)), r"^\[", ""), r"\]$", "")


def envelope_json(name: Column, ts: Column, tags: Column, fields: Column) -> Column:
    """The JSON envelope of a decoded metric; numeric field texts become numbers."""
    member = F.transform(F.map_entries(fields), lambda e: F.concat(
        _json_text(e["key"]), F.lit(":"),
        F.when(e["value"].rlike(_NUMBER), e["value"]).otherwise(_json_text(e["value"]))))
    fields_json = F.when(fields.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("{"), F.array_join(member, ","), F.lit("}")))
    return F.concat(
        F.lit('{"fields":'), fields_json,
        F.lit(',"name":'), _json_text(name),
        F.lit(',"tags":'), F.coalesce(F.to_json(tags), F.lit("null")),
        F.lit(',"timestamp":'), F.unix_seconds(ts).cast("string"), F.lit("}"))


def route_topics(metrics: DataFrame, layer: str = "overcloud") -> DataFrame:
    """``topic = <layer>_<name>`` and the envelope as ``value``."""
    return metrics.select(F.concat(F.lit(f"{layer}_"), F.col("name")).alias("topic"),
                          envelope_json(F.col("name"), F.col("timestamp"), F.col("tags"),
                                        F.col("fields")).alias("value"))


def route_metrics_to_topics(spark: SparkSession, root: str, layer: str = "overcloud",
                            out: str | None = None) -> DataFrame:
    """Decoded metrics serialised back to envelopes, written partitioned by topic
    (a stand-in for the broker; ``sources.topics.publish`` writes to Kafka)."""
    out = out or new_work_dir(spark, "routed-topics")
    dec = decode_metric_envelopes(spark, root).filter(
        F.col("name").isNotNull() & F.col("timestamp").isNotNull())
    route_topics(dec, layer).write.mode("overwrite").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "value")

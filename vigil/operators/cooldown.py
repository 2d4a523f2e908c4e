"""Cooldown selection: one action, then silence for a cooldown period.

Per key, in time order, the first event emits an action and a later event
emits one when it is at least ``cooldown`` after the last **emitted** action
(not after the previous event, so neither ``lag`` nor a session window alone
gives the answer).

Every event is linked to the first one at least ``cooldown`` later: the action
that would follow it. Actions are the events that these links reach from the
first event of each session, where a session begins after a quiet period.
Links are followed by doubling: each round joins the links with themselves, so
a chain of n actions takes about log2(n) rounds, and no task or array ever
holds a whole session, however long the events go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.timegrid import duration_micros, floor_div
from vigil.session import staged


def _links(events: DataFrame, cooldown: int) -> DataFrame:
    """``_k, _t, _next``: each event with the first one at least ``cooldown`` later, if that begins no new session.

    That event lies in the next time bucket or is the first of the one after it, since a longer way off means a quiet period.
    Each event asks in the next bucket, so windows hold the events and questions of one bucket.
    """
    asked = events.select("_k", (F.col("_b") + 1).alias("_b"), (F.col("_t") + cooldown).alias("_at"), F.col("_t").alias("_from"))
    there = events.select("_k", "_b", F.col("_t").alias("_at"), F.lit(None).cast("long").alias("_from"))
    later = Window.partitionBy("_k", "_b").orderBy(F.desc("_at"), F.asc_nulls_first("_from")).rowsBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(there).withColumn("_next", F.min(F.when(F.col("_from").isNull(), F.col("_at"))).over(later))
    firsts = events.groupBy("_k", "_b").agg(F.min("_t").alias("_first")).withColumn("_b", F.col("_b") - 1)
    return (found.filter(F.col("_from").isNotNull()).join(firsts, ["_k", "_b"], "left")
            .select("_k", F.col("_from").alias("_t"), F.coalesce("_next", "_first").alias("_next")).filter(F.col("_next").isNotNull()))


def cooldown_actions(events: DataFrame, key: str, ts: str, payload: list[str], cooldown) -> DataFrame:
    """Rows of ``events`` that emit an action: ``key, ts, *payload``.

    Events at the same instant count once, carrying the smallest payload
    (non-null values before null ones).

    Events are bucketed by ``floor(t / cooldown)``. Inside a bucket they are less
    than a cooldown apart, so a session can only start at a bucket's first event
    (compared with the last one of the bucket before).
    """
    cd = duration_micros(cooldown)
    events = staged(events.withColumn("_t", F.unix_micros(ts)).groupBy(F.struct(key).alias("_k"), "_t").agg(F.min(F.struct(
        *[c for p in payload for c in (F.col(p).isNull().alias(f"_null_{p}"), F.col(p))])).alias("_p"))
        .withColumn("_b", floor_div(F.col("_t"), cd)), "cooldown-events")
    ends = events.groupBy("_k", "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    before = ends.select("_k", (F.col("_b") + 1).alias("_b"), F.col("_last").alias("_before"))
    reached = ends.join(before, ["_k", "_b"], "left").filter(
        F.col("_before").isNull() | (F.col("_first") - F.col("_before") >= cd)).select("_k", F.col("_first").alias("_t"))
    links = staged(_links(events, cd), "cooldown-links")
    while not links.isEmpty():
        reached = staged(reached.union(reached.join(links, ["_k", "_t"]).select("_k", "_next")).distinct(), "cooldown-actions")
        onward = links.select("_k", F.col("_t").alias("_next"), F.col("_next").alias("_after"))
        links = staged(links.join(onward, ["_k", "_next"]).select("_k", "_t", F.col("_after").alias("_next")), "cooldown-links")
    return reached.join(events, ["_k", "_t"]).select(
        F.col(f"_k.{key}").alias(key), F.timestamp_micros("_t").alias(ts), *[F.col(f"_p.{p}").alias(p) for p in payload])

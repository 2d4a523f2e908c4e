"""Weighted hash tree: balance, confined movement and gapless numbering."""

from collections import Counter

from pyspark.sql import functions as F

from vigil.llm import sharding


def test_movement_is_confined(spark):
    tree = sharding.even_topology(2, 2, 3)
    heavier = [x._replace(weight=2.0) if x.shard == 0 else x for x in tree]
    grown = [*tree, sharding.Leaf("r9", "r9-k0", 12)]
    rows = spark.range(12_000).select(*(sharding.shard_of(F.col("id"), t).alias(n) for n, t in
                                        (("old", tree), ("heavy", heavier), ("grown", grown)))).collect()
    sizes = Counter(r.old for r in rows)
    assert set(sizes) == set(range(12)) and max(sizes.values()) < 1.25 * min(sizes.values())
    assert all(r.grown in (r.old, 12) for r in rows)
    assert 600 < sum(r.grown == 12 for r in rows) < 1250
    # A heavier shard in region 0, rack 0: rows only move towards its region, its rack and itself.
    assert all(r.heavy == r.old or r.heavy < 6 for r in rows)
    assert all(r.heavy < 3 for r in rows if r.old < 6 and r.heavy != r.old)
    assert all(r.heavy == 0 for r in rows if r.old < 3 and r.heavy != r.old)


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 50)
    rows = [(i % 900 if i % 7 else None, i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, shard int")
    got = sharding.numbered(df, "shard", ["doc_id"]).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert Counter((r.doc_id, r.shard) for r in got) == Counter(rows)
    assert sharding.numbered(df.limit(0), "shard", ["doc_id"]).count() == 0

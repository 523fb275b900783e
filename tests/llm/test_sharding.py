"""Shards, slots and what moves when a shard is added."""

from __future__ import annotations

from pyspark.sql import functions as F

from medlake.llm import sharding
from tests.llm.samples import documents


def test_an_added_shard_only_takes_rows(spark):
    keys = spark.range(20_000)
    for n in (1, 2, 8, 100):
        out = keys.select(sharding.jump_shard(F.col("id"), n).alias("a"), sharding.jump_shard(F.col("id"), n + 1).alias("b"))
        moved = out.where("a <> b")
        assert moved.where(F.col("b") != n).count() == 0
        assert abs(moved.count() - 20_000 / (n + 1)) < 6 * (20_000 / (n + 1)) ** 0.5
        assert out.select("a").distinct().count() == n


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    docs = documents(spark, extra=True)
    rows = sharding.shard_rows(docs.unionAll(docs.where("doc_id = 3")), "doc_id", 3).collect()
    assert len(rows) == docs.count() + 2
    for shard in {r.shard for r in rows}:
        own = [r.slot for r in rows if r.shard == shard]
        assert sorted(own) == list(range(len(own)))
    assert len({r.shard for r in rows if r.doc_id == 3}) == 1


def test_no_rows(spark):
    assert sharding.shard_rows(documents(spark).limit(0), "doc_id", 8).count() == 0

"""Loads and table maintenance: incremental equals full, reruns, upserts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from medlake.operators import maintenance as m
from medlake.plans import maintenance
from medlake.tables import Warehouse
from tests.helpers import d, feeds, ins_row, mc_row, patient_row, tr_row, write_tables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def staggered(spark, tmp_path):
    """Feeds whose rows arrive on different days, so each feed has a batch."""
    return write_tables(spark, tmp_path, **feeds(
        patient=[patient_row("A"), patient_row("B", feed="2021-02-01")],
        medical_cost=[mc_row("A", cost=10), mc_row("B", cost=20, feed="2021-02-01"),
                      mc_row("A", cost=11, feed="2021-03-01"), mc_row(None, cost=1)],
        insurance=[ins_row("A"), ins_row("B", feed="2021-02-02")],
        treatment=[tr_row("A"), tr_row("A", "late", feed="2021-05-01"), tr_row("B", feed="2021-02-03"),
                   tr_row(None)]))


def test_merge_and_patch_upsert(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    s = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert sorted(m.merge_upsert(t, s, ["k"]).collect()) == [(1, "a"), (2, None), (3, "c")]
    assert sorted(m.patch_upsert(t, s, ["k"]).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(m.patch_upsert(t, s, ["k"], keep_unmatched=False).collect()) == [(2, "b"), (3, "c")]
    twice = m.merge_upsert(m.merge_upsert(t, s, ["k"]), s, ["k"])
    assert sorted(twice.collect()) == sorted(m.merge_upsert(t, s, ["k"]).collect())


def test_delete_keeps_null_condition_rows(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "name string")
    assert sorted(m.delete_where(df, F.col("name") == "x").collect(), key=str) == sorted(
        [("y",), (None,)], key=str)


def test_latest_per_key_conflicts(spark):
    rows = [("A", "1", d("2020-01-01")), ("A", "2", d("2020-01-01")), ("A", "0", d("2019-01-01")),
            ("B", "1", d("2020-01-01")), ("B", "1", d("2020-01-01"))]
    df = spark.createDataFrame(rows, "k string, v string, feed_date date")
    with pytest.raises(m.ConflictingRowsError):
        m.latest_per_key(df, "k")
    kept = m.latest_per_key(df.where("k = 'B'"), "k").collect()
    assert kept == [("B", "1", d("2020-01-01"))]
    nulls = spark.createDataFrame([("A", None, d("2020-01-01")), ("A", "x", d("2020-01-01"))],
                                  "k string, v string, feed_date date")
    assert m.latest_per_key(nulls, "k", on_conflict="keep").collect() == [("A", "x", d("2020-01-01"))]


def test_stamp_changes_marks_inserts_updates_deletes(spark):
    old = spark.createDataFrame([("A", "x"), ("B", "y"), ("C", None)], "k string, v string")
    new = spark.createDataFrame([("A", "x"), ("B", "z"), ("C", None), ("D", "w")], "k string, v string")
    old_only = spark.createDataFrame([("E", "q")], "k string, v string")
    t0, t1 = F.to_timestamp(F.lit("2020-01-01 00:00:00")), F.to_timestamp(F.lit("2024-01-01 00:00:00"))
    out = {r.k: r for r in m.stamp_changes(old.unionByName(old_only), new, "k", ["v"], t0, t1).collect()}
    assert out["A"].last_change.year == 2020 and out["C"].last_change.year == 2020
    assert out["B"].last_change.year == 2024 and out["B"].v == "z"
    assert out["D"].last_change.year == 2024 and not out["D"].deleted
    assert out["E"].deleted and out["E"].v == "q" and out["E"].last_change.year == 2024


def test_surrogate_key_separates_null_and_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None)], "x string, y string")
    keys = [r.k for r in df.select(m.surrogate_key(["x", "y"]).alias("k")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1] and all(keys)


def test_replace_is_a_location_switch(spark):
    wh = Warehouse.fresh(spark, "swap")
    wh.replace("t", spark.range(3))
    old_files = set(wh.table("t").inputFiles())
    wh.replace("t", wh.table("t").where("id > 0"))  # reads the table it replaces
    assert wh.table("t").count() == 2 and not (set(wh.table("t").inputFiles()) & old_files)


def test_reset_table_actions(spark):
    wh = Warehouse.fresh(spark, "reset")
    schema = spark.createDataFrame([], "a int, b string").schema
    assert maintenance.reset_table(wh, "t", schema, "create").count() == 0
    wh.append("t", spark.createDataFrame([(1, "x")], schema))
    assert maintenance.reset_table(wh, "t", schema, "create").count() == 1
    assert maintenance.reset_table(wh, "t", schema, "truncate").count() == 0
    maintenance.reset_table(wh, "t", schema, "drop")
    maintenance.reset_table(wh, "t", schema, "drop")
    assert not wh.exists("t")

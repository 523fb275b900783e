"""Salted joins give the rows of a plain join; hot keys get buckets by share."""

from __future__ import annotations

from collections import Counter

from medlake.operators.skew import hot_keys, salted_join


def test_hot_keys_get_buckets_in_proportion(spark):
    rows = [(1,)] * 60 + [(2,)] * 30 + [(k,) for k in range(3, 13)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "k bigint")
    hot = hot_keys(df, "k", max_keys=20, tasks=100)
    assert hot == {1: 120, 2: 60}  # 2 * 100 * 60/100 and 2 * 100 * 30/100


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1, i % 3) for i in range(50)] + [(2, 7), (None, 1), (3, 1)] + [(1, 0)] * 5,
                                "k bigint, v int")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")], "k bigint, w string")
    for how in ("inner", "left"):
        plain = Counter(tuple(r) for r in big.join(small, "k", how).collect())
        salted = Counter(tuple(r) for r in salted_join(big, small, "k", {1: 7, 2: 3}, how=how).collect())
        assert salted == plain
        listed = Counter(tuple(r) for r in salted_join(big, small, "k", [1], how=how, salt_buckets=4).collect())
        assert listed == plain

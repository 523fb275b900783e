"""Bit-sliced search against whole inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from medlake.llm import bitsliced


def expected(rows, every, k):
    found = []
    for q, query in {(i, tuple(v)) for i, v in rows if i % every == 0}:
        scores = sorted((-int(np.dot(v, query)), i) for i, v in rows if i != q and len(v) == len(query))[:k]
        found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(found)


@pytest.mark.parametrize("kind", ["spread", "ties", "equal", "wide"])
def test_matches_are_exact(spark, kind, monkeypatch):
    rng = np.random.default_rng(4)
    high = {"spread": 200, "ties": 2, "equal": 1, "wide": 1 << 25}[kind]
    values = rng.integers(-high + (kind == "equal"), high, (150, 5)).tolist()
    rows = [*enumerate(values), (9, values[8]), (151, [1, 2]), (152, [3, -4]), (160, [1, 1])]
    df = spark.createDataFrame(rows, "id long, values array<long>")
    out = bitsliced.top_matches(df.where(F.col("id") % 10 == 0), df, 5).collect()
    assert sorted(map(tuple, out)) == expected(rows, 10, 5)


def test_many_blocks_of_small_rows(spark, monkeypatch):
    monkeypatch.setattr(bitsliced, "ROWS", 32)
    rng = np.random.default_rng(5)
    rows = [*enumerate(rng.integers(-3, 4, (400, 6)).tolist()), (500, []), (501, []), (510, [])]
    df = spark.createDataFrame(rows, "id long, values array<long>")
    queries = df.where(F.col("id") % 10 == 0)
    assert sorted(map(tuple, bitsliced.top_matches(queries, df, 5).collect())) == expected(rows, 10, 5)
    # What is shuffled are single vectors, however many there are in a block.
    dealt = bitsliced.dealt(queries, df)
    assert dealt.select("block").distinct().count() > 10
    assert dealt.where("size(values) > 6").count() == 0 and dealt.schema["values"].dataType.simpleString() == "array<smallint>"


def test_job_leaves_out_unusable_vectors(spark, tmp_path):
    rows = [(0, [0.5, 0.5]), (1, [0.5, None]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
            (5, [0.25, 0.25]), (None, [1.0, 1.0]), (6, [-0.001, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    out = sorted(map(tuple, bitsliced.search_embeddings(spark, str(tmp_path)).collect()))
    assert out == [(0, 1, 5, 128 * 64 * 2), (0, 2, 6, -128)]


def test_no_rows(spark):
    none = spark.createDataFrame([], "id long, values array<long>")
    assert bitsliced.top_matches(none, none, 5).count() == 0

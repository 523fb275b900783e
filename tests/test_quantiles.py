"""Distributed quantiles against a sorted list of the repeated values."""

from __future__ import annotations

import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from medlake.operators.quantiles import approx_rank_value, interpolated_quantile

pairs = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 50)), min_size=1, max_size=40)


def _expanded(rows):
    return sorted(v for v, w in rows for _ in range(w))


@settings(max_examples=15, deadline=None)
@given(rows=pairs, p=st.sampled_from([0.0, 0.1, 0.5, 0.9, 0.99, 1.0]))
def test_interpolated_quantile_is_exact(spark, rows, p):
    df = spark.createDataFrame([(Decimal(v).scaleb(-2), w) for v, w in rows], "v decimal(12,2), w int")
    vals = _expanded(rows)
    pos = p * (len(vals) - 1)
    i = math.floor(pos)
    hi = vals[min(i + 1, len(vals) - 1)]
    expected = (vals[i] + (pos - i) * (hi - vals[i])) / 100
    got = interpolated_quantile(df, "v", p, weight="w", buckets=8)
    assert abs(got - expected) <= 1e-9 * max(1.0, abs(expected))


@settings(max_examples=15, deadline=None)
@given(rows=pairs, err=st.sampled_from([0.0, 0.01, 0.1]))
def test_approx_rank_value_is_within_rank_error(spark, rows, err):
    df = spark.createDataFrame([(v, w) for v, w in rows], "v bigint, w int")
    vals = _expanded(rows)
    n = len(vals)
    target = max(1, math.ceil(0.9 * n))
    t = int(approx_rank_value(df, "v", 0.9, err, weight="w", buckets=4))
    ranks = [r + 1 for r, v in enumerate(vals) if v == t]
    assert ranks and min(abs(r - target) for r in ranks) <= max(1, int(err * n))


def test_empty_input_gives_none(spark):
    df = spark.createDataFrame([], "v decimal(12,2), w int")
    assert interpolated_quantile(df, "v", 0.9, weight="w") is None
    assert approx_rank_value(df, "v", 0.9, weight="w") is None

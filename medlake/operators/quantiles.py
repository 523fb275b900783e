"""Exact and bounded-error quantiles of weighted values, computed distributedly.

Spark's exact ``percentile`` keeps every distinct value of the column in one
aggregation buffer, so its final merge runs in a single task whatever the
cluster size.  Here a quantile is found by *range narrowing*: each pass groups
the values into at most ``buckets`` ranges of equal width (a partial
aggregate, so only ``buckets`` rows leave the executors), picks the range
holding the wanted rank from the cumulative weights, and repeats inside it.
Values are decimals or integers, handled as their unscaled 64-bit integers,
so each pass divides the range by ``buckets`` and a 64-bit range needs at most
four passes.  Only the bounded per-range histograms reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class _Found:
    value: int          # unscaled value at the rank
    weight_upto: int    # total weight of values <= value


def _unscaled(df: DataFrame, value: str, weight: str | None):
    dtype = df.schema[value].dataType
    scale = dtype.scale if isinstance(dtype, T.DecimalType) else 0
    if not isinstance(dtype, (T.DecimalType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        raise TypeError(f"quantiles need a decimal or integer column, not {dtype}")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    v = (F.col(value) * (10 ** scale)).cast("long") if scale else F.col(value).cast("long")
    out = df.where(F.col(value).isNotNull()).select(v.alias("_v"), w.alias("_w"))
    return out, scale


def _select_rank(vals: DataFrame, rank: int, lo: int, hi: int, buckets: int,
                 stop_weight: int = 0) -> _Found:
    """Smallest value whose cumulative weight reaches ``rank`` (1-based).

    With ``stop_weight`` > 0 the search stops early at a range whose weight is
    at most that, returning the range's smallest value (bounded rank error).
    """
    below = 0
    while True:
        width = hi - lo + 1
        step = max(1, math.ceil(width / buckets))
        part = vals.where(F.col("_v").between(lo, hi))
        hist = (part.groupBy(F.floor((F.col("_v") - F.lit(lo)) / F.lit(step)).alias("b"))
                .agg(F.sum("_w").alias("w"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
                .orderBy("b").collect())
        cum = below
        for row in hist:
            if cum + row["w"] >= rank:
                if row["lo"] == row["hi"] or (stop_weight and row["w"] <= stop_weight):
                    return _Found(row["lo"], cum + row["w"] if row["lo"] == row["hi"] else -1)
                below, lo, hi = cum, row["lo"], row["hi"]
                break
            cum += row["w"]
        else:
            raise ValueError("rank beyond the total weight")


def _prepare(df, value, weight):
    vals, scale = _unscaled(df, value, weight)
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    stats = vals.agg(F.sum("_w").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    return vals, scale, stats


def interpolated_quantile(df: DataFrame, value: str, p: float, weight: str | None = None,
                          buckets: int = 1 << 16) -> float | None:
    """Exact quantile with linear interpolation at position ``p * (n - 1)``
    over the values repeated by their integer weights; None if no values."""
    vals, scale, stats = _prepare(df, value, weight)
    try:
        n = stats["n"] or 0
        if n == 0:
            return None
        pos = p * (n - 1)
        i = int(math.floor(pos))
        frac = pos - i
        first = _select_rank(vals, i + 1, stats["lo"], stats["hi"], buckets)
        if frac == 0 or first.weight_upto >= i + 2:
            second = first.value
        else:
            second = _select_rank(vals, i + 2, stats["lo"], stats["hi"], buckets).value
        unit = 10 ** scale
        return first.value / unit + frac * ((second - first.value) / unit)
    finally:
        vals.unpersist()


def approx_rank_value(df: DataFrame, value: str, p: float, rank_error: float = 0.01,
                      weight: str | None = None, buckets: int = 1 << 12):
    """A value of the column whose rank lies within ``rank_error * n`` of
    ``ceil(p * n)``, as an exact ``Decimal``; None if there are no values.

    The search stops as soon as the range holding the rank weighs at most
    ``rank_error * n``, so it usually takes one or two passes.
    """
    vals, scale, stats = _prepare(df, value, weight)
    try:
        n = stats["n"] or 0
        if n == 0:
            return None
        rank = max(1, math.ceil(p * n))
        found = _select_rank(vals, rank, stats["lo"], stats["hi"], buckets,
                             stop_weight=max(1, int(rank_error * n)))
        return Decimal(found.value).scaleb(-scale)
    finally:
        vals.unpersist()

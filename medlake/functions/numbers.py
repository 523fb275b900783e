"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_away(total: str, count: str, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places, as a
    double, computed exactly with integer division.

    ``total`` names an exact decimal sum with at most ``scale`` fraction
    digits and ``count`` a row count.  Rounding a decimal ``avg`` (which Spark
    already rounds to six places) would round twice; this rounds once.
    NULL when the count is 0 or NULL.
    """
    unit = 10 ** scale
    units = f"cast(abs(`{total}`) * {unit} as decimal(38,0))"
    n = f"cast(`{count}` as decimal(38,0))"
    return F.expr(
        f"CASE WHEN `{count}` > 0 THEN signum(`{total}`) * "
        f"(cast(({units} * 2 + {n}) div ({n} * 2) as double) / {unit}.0) END")


def round_half_away(value: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(value, scale)

"""Versions of records with the dates between which they held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.operators.maintenance import fullest_rows


def version_history(rows: DataFrame, key: str, day: str, details: list[str]) -> DataFrame:
    """One row per version of each non-null ``key``: ``version`` (from 1), the
    ``details``, ``valid_from``, ``valid_to`` (null for the last) and ``is_current``.

    One row counts for each key and day, the fullest.  Neighbouring days with
    equal details, nulls included, are one version.  A key has at most one row a
    day when its days are put in order, however often it was delivered.
    """
    daily = fullest_rows(rows.where(F.col(key).isNotNull()).select(key, *details, day).distinct(), [key, day])
    order = Window.partitionBy(key).orderBy(day)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in details])
    begins = daily.withColumn("_new", ~same | (F.row_number().over(order) == 1)).where("_new")
    end = F.lead(day).over(order)
    return begins.select(key, F.row_number().over(order).alias("version"), *details, F.col(day).alias("valid_from"),
                         end.alias("valid_to"), end.isNull().alias("is_current"))

"""Intermediate results in the shared working folder, and row numbers that need no global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.tables import stored


def stored_in_order(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with ``_row``, a number that keeps the order in which its partitions delivered the rows."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), name)


def running_start(rows: DataFrame, within: list[str], size: str | None, start: str) -> DataFrame:
    """Add ``start``: the sum of ``size`` (or the count) over the rows before each row of its group.

    ``rows`` come from :func:`stored_in_order`.  Sums are first taken for each
    group and partition; only those few sums are accumulated over the whole
    group, so a group with most of the rows is still numbered by many tasks.
    """
    amount = F.col(size) if size else F.lit(1).cast("long")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy(*within, "_part").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*within, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*within, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(parts, [*within, "_part"])
            .withColumn(start, F.col("_base") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("_row", "_part", "_base"))

"""Per-customer purchase histories as arrays.

Histories are built in two levels: purchases are first collected into daily
baskets per (customer, day), which spreads a busy customer over its days, and
only the (at most one per day) baskets are then gathered per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER = "customer_id"


def daily_baskets(purchases: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """(customer, day, basket): the day's non-null products ascending, repeats kept."""
    p = purchases.where(F.col(CUSTOMER).isNotNull() & F.col("order_date").isNotNull()
                        & F.col("product_id").isNotNull())
    if lo is not None:
        p = p.where(F.col("order_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return p.groupBy(CUSTOMER, "order_date").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))


def by_date(baskets: DataFrame, value, name: str) -> DataFrame:
    """Per customer, ``value`` of each basket in date order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("order_date").alias("d"), value.alias("v"))))
    return baskets.groupBy(CUSTOMER).agg(ordered.alias("_o")).select(CUSTOMER, F.col("_o.v").alias(name))


def item_history(purchases: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Per customer, its baskets concatenated in date order."""
    h = by_date(daily_baskets(purchases, lo, hi), F.col("basket"), "_b")
    return h.select(CUSTOMER, F.flatten("_b").alias("item_history"))


def common_in_order(first, second):
    """Elements of ``first`` present in ``second``, keeping order and repeats."""
    present = F.array_distinct(second)
    return F.filter(first, lambda x: F.array_contains(present, x))


def zeros_last(arr):
    """Non-zero elements in order, then the zeros."""
    return F.concat(F.filter(arr, lambda x: x != 0), F.filter(arr, lambda x: x == 0))

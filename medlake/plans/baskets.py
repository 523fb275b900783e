"""Purchase-history array jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators.baskets import (CUSTOMER, by_date, common_in_order, daily_baskets,
                                       item_history, zeros_last)
from medlake.sources.tables import read_table


def flatten_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's daily baskets flattened into one item history."""
    return item_history(read_table(spark, data_dir, "purchases"))


def distinct_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's item history without repeats, first occurrences kept."""
    h = item_history(read_table(spark, data_dir, "purchases"))
    return h.select(CUSTOMER, F.array_distinct("item_history").alias("distinct_items"))


def common_items_across_years(spark: SparkSession, data_dir: str, first_year: int = 2021,
                              second_year: int = 2022) -> DataFrame:
    """Items of the first year's history also bought in the second year."""
    p = read_table(spark, data_dir, "purchases")
    h1 = item_history(p, f"{first_year}-01-01", f"{first_year}-12-31").withColumnRenamed("item_history", "_h1")
    h2 = item_history(p, f"{second_year}-01-01", f"{second_year}-12-31").withColumnRenamed("item_history", "_h2")
    empty = F.array().cast("array<bigint>")
    return h1.join(h2, CUSTOMER, "full").select(
        CUSTOMER, common_in_order(F.coalesce("_h1", empty), F.coalesce("_h2", empty)).alias("common_items"))


def second_item_per_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second item of every daily basket (null for one-item baskets)."""
    b = daily_baskets(read_table(spark, data_dir, "purchases"))
    return by_date(b, F.get(F.col("basket"), 1), "second_items")


def monthly_counts_zeros_last(spark: SparkSession, data_dir: str, start: str = "2021-01-01",
                              months: int = 24) -> DataFrame:
    """The monthly purchase counts of a span, zero months moved to the end."""
    p = read_table(spark, data_dir, "purchases")
    first = F.lit(start).cast("date")
    idx = (F.year("order_date") - F.year(first)) * 12 + F.month("order_date") - F.month(first)
    per_month = (p.where(F.col(CUSTOMER).isNotNull() & F.col("product_id").isNotNull()
                         & F.col("order_date").isNotNull())
                 .select(CUSTOMER, idx.alias("m"))
                 .where(F.col("m").between(0, months - 1))
                 .groupBy(CUSTOMER, "m").agg(F.count(F.lit(1)).alias("n")))
    per_customer = per_month.groupBy(CUSTOMER).agg(
        F.map_from_entries(F.collect_list(F.struct("m", "n"))).alias("_by_month"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(months - 1)),
                         lambda i: F.coalesce(F.try_element_at("_by_month", i), F.lit(0).cast("bigint")))
    return per_customer.select(CUSTOMER, zeros_last(counts).alias("counts"))

"""Derived measures: arithmetic on insurance amounts, unit conversion, vector scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.sources.tables import read_table


def derive_insurance_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, difference, product, floor quotient and quotient of coverage and cost."""
    ins = read_table(spark, data_dir, "insurance")
    a, b = F.col("coverage_amount"), F.col("insurance_cost")
    nonzero = b != 0
    # Floor division on the exact cent amounts: truncate, then step down when
    # the signs differ and there is a remainder.
    ua, ub = "cast(coverage_amount * 100 AS BIGINT)", "cast(insurance_cost * 100 AS BIGINT)"
    floor_q = F.expr(f"CASE WHEN insurance_cost <> 0 THEN ({ua} div {ub}) - "
                     f"CASE WHEN {ua} % {ub} <> 0 AND (({ua} < 0) <> ({ub} < 0)) THEN 1 ELSE 0 END END")
    return ins.select("patient_id", "policy_number", "coverage_amount", "insurance_cost",
                      (a + b).alias("total"), (a - b).alias("difference"), (a * b).alias("product"),
                      floor_q.alias("floor_quotient"),
                      F.when(nonzero, a.cast("double") / b.cast("double")).alias("quotient"))


def convert_units(spark: SparkSession, data_dir: str, factor: float = 1.8, offset: float = 32.0) -> DataFrame:
    """Readings converted linearly; Celsius to Fahrenheit by default."""
    return read_table(spark, data_dir, "events").select(
        "event_id", "value", (F.col("value") * factor + offset).alias("converted"))


def scale_embeddings(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """Every embedding element multiplied by a factor."""
    return read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: x * F.lit(factor)).cast("array<float>").alias("scaled"))


DERIVE_INSURANCE_MEASURES_SQL = """SELECT patient_id, policy_number, coverage_amount, insurance_cost,
  coverage_amount + insurance_cost AS total, coverage_amount - insurance_cost AS difference,
  coverage_amount * insurance_cost AS product,
  CASE WHEN insurance_cost <> 0 THEN CAST(floor(coverage_amount / insurance_cost) AS BIGINT) END AS floor_quotient,
  CASE WHEN insurance_cost <> 0 THEN coverage_amount::DOUBLE / insurance_cost::DOUBLE END AS quotient
FROM insurance"""
CONVERT_UNITS_SQL = "SELECT event_id, value, value * 1.8 + 32 AS converted FROM events"
SCALE_EMBEDDINGS_SQL = """SELECT vec_id, CAST(list_transform(embedding, lambda x: x * 3) AS FLOAT[]) AS scaled FROM embeddings"""

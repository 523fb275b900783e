"""Releasing data without pointing at anyone."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.bands import age_group, bmi_category
from medlake.functions.dates import trim_space
from medlake.plans.cleaning import SEX_SYNONYMS, standardize_category
from medlake.sources.tables import read_table

TRAITS = ["age_group", "sex", "bmi_category", "children", "smoker", "region"]


def shared_by(rows: DataFrame, traits: list[str], person: str, k: int) -> DataFrame:
    """The ``rows`` whose combination of ``traits`` belongs to at least ``k`` different persons; null is a value like others.

    Persons are counted from distinct pairs, so neither repeated rows nor a very
    common combination ends up in one task.
    """
    people = rows.where(F.col(person).isNotNull()).select(*traits, person).distinct()
    safe = people.groupBy(*traits).agg(F.count("*").alias("_people")).where(F.col("_people") >= k)
    safe = safe.select(*[F.col(t).alias(f"_{t}") for t in traits])
    same = reduce(and_, [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in traits])
    return rows.where(F.col(person).isNotNull()).join(safe, same, "left_semi")


def release_anonymous_costs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Medical costs with coarse traits, without those whose traits fewer than ``k`` patients share."""
    rows = read_table(spark, data_dir, "medical_cost").select(
        "patient_id", age_group(F.col("age")).alias("age_group"), standardize_category(F.col("sex"), SEX_SYNONYMS, "Unknown").alias("sex"),
        bmi_category(F.col("bmi")).alias("bmi_category"), "children", F.lower(trim_space(F.col("smoker"))).alias("smoker"),
        F.lower(trim_space(F.col("region"))).alias("region"), "medical_cost")
    return shared_by(rows, TRAITS, "patient_id", k).select(*TRAITS, "medical_cost")


RELEASE_ANONYMOUS_COSTS_SQL = """WITH t AS (SELECT patient_id,
  CASE WHEN age BETWEEN 0 AND 18 THEN '0-18' WHEN age BETWEEN 19 AND 35 THEN '19-35' WHEN age BETWEEN 36 AND 50 THEN '36-50'
    WHEN age BETWEEN 51 AND 65 THEN '51-65' ELSE '66+' END AS age_group,
  CASE WHEN upper(trim(sex, ' \t\n\r')) IN ('M', 'MALE') THEN 'Male'
    WHEN upper(trim(sex, ' \t\n\r')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS sex,
  CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal weight' WHEN bmi < 30 THEN 'Overweight' ELSE 'Obesity' END AS bmi_category,
  children, lower(trim(smoker, ' \t\n\r')) AS smoker, lower(trim(region, ' \t\n\r')) AS region, medical_cost
  FROM medical_cost WHERE patient_id IS NOT NULL),
safe AS (SELECT age_group, sex, bmi_category, children, smoker, region FROM t GROUP BY ALL HAVING count(DISTINCT patient_id) >= 5)
SELECT t.* EXCLUDE (patient_id) FROM t WHERE EXISTS (SELECT 1 FROM safe s WHERE s.age_group = t.age_group AND s.sex = t.sex
  AND s.bmi_category = t.bmi_category AND s.children IS NOT DISTINCT FROM t.children AND s.smoker IS NOT DISTINCT FROM t.smoker
  AND s.region IS NOT DISTINCT FROM t.region)"""

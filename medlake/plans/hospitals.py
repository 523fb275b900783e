"""Hospitals: what they charge and how often patients come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.dates import clean_iso_date
from medlake.functions.numbers import mean_half_away
from medlake.operators.visits import readmissions
from medlake.plans.sqlfact import half_away_mean
from medlake.sources.tables import read_table, spread


def hospital_readmissions(spark: SparkSession, data_dir: str, within: int = 30) -> DataFrame:
    """Per hospital, the share of visits after which the patient was treated again, anywhere, within some days."""
    rows = spread(read_table(spark, data_dir, "treatment").select("patient_id", "hospital", "date_of_treatment"))
    visits = rows.select("patient_id", "hospital", clean_iso_date(F.col("date_of_treatment")).alias("day"))
    return readmissions(visits.where("patient_id is not null and day is not null").distinct(), within)


def hospital_treatment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total and mean cost per hospital and treatment, and the share of rows without a readable date."""
    rows = spread(read_table(spark, data_dir, "treatment")).withColumn("_day", clean_iso_date(F.col("date_of_treatment")))
    counted = rows.groupBy("hospital", "treatment").agg(
        F.count("*").alias("treatment_rows"), F.sum("treatment_cost").alias("_sum"), F.count("treatment_cost").alias("_n"), F.count("_day").alias("_dated"))
    return counted.select("hospital", "treatment", "treatment_rows", F.col("_sum").cast("decimal(22,2)").alias("total_treatment_cost"),
                          mean_half_away("_sum", "_n").alias("avg_treatment_cost"),
                          ((F.col("treatment_rows") - F.col("_dated")) / F.col("treatment_rows")).alias("unreadable_date_share"))


_DAY = """CASE WHEN regexp_matches(regexp_replace(date_of_treatment, '\\s', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN CAST(try_strptime(regexp_replace(date_of_treatment, '\\s', '', 'g'), '%Y-%m-%d') AS DATE) END"""
HOSPITAL_READMISSIONS_SQL = f"""WITH v AS (SELECT DISTINCT patient_id, hospital, {_DAY} AS day FROM treatment WHERE patient_id IS NOT NULL),
d AS (SELECT DISTINCT patient_id, day FROM v WHERE day IS NOT NULL)
SELECT hospital, count(*) AS visits, count(*) FILTER (again) AS followed_visits, count(*) FILTER (again) / count(*) AS followed_share
FROM (SELECT *, EXISTS (SELECT 1 FROM d WHERE d.patient_id = v.patient_id AND d.day > v.day AND d.day <= v.day + 30) AS again
      FROM v WHERE day IS NOT NULL) GROUP BY hospital"""
HOSPITAL_TREATMENT_COSTS_SQL = f"""SELECT hospital, treatment, count(*) AS treatment_rows,
  CAST(sum(treatment_cost) AS DECIMAL(22,2)) AS total_treatment_cost, {half_away_mean('treatment_cost')} AS avg_treatment_cost,
  (count(*) - count({_DAY})) / count(*) AS unreadable_date_share
FROM treatment GROUP BY 1, 2"""

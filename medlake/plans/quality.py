"""Data-quality checks that matter to the loads: late and unmatched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.dates import clean_iso_date
from medlake.sources.tables import read_table


def late_treatment_arrivals(spark: SparkSession, data_dir: str, min_days: int = 90) -> DataFrame:
    """Treatment rows that arrived more than ``min_days`` after the treatment.

    A load by arrival date puts such rows in a late batch although they
    belong to an old period, so reports of that period change after the
    fact; this lists them with the delay in days.  Rows whose date cannot be
    read are not listed.
    """
    t = read_table(spark, data_dir, "treatment").withColumn(
        "date_of_treatment", clean_iso_date(F.col("date_of_treatment")))
    late = F.datediff("feed_date", "date_of_treatment")
    return (t.where(late > min_days)
            .select("patient_id", "treatment", "hospital", "date_of_treatment", "feed_date",
                    late.alias("days_late")))


def unmatched_treatment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment patients missing from a feed the fact table needs.

    One row per non-null treatment patient_id that has no medical-cost or no
    insurance row: its treatment row count and in which feeds it appears.
    Such treatments never reach the fact table.  Each feed is first reduced
    to its distinct keys, so a patient with many rows costs one row.
    """
    key = "patient_id"
    tr = (read_table(spark, data_dir, "treatment").where(F.col(key).isNotNull())
          .groupBy(key).agg(F.count(F.lit(1)).alias("treatment_rows")))

    def present(name, flag):
        return (read_table(spark, data_dir, name).where(F.col(key).isNotNull())
                .select(key).distinct().withColumn(flag, F.lit(True)))

    out = (tr.join(present("medical_cost", "in_medical_cost"), key, "left")
           .join(present("insurance", "in_insurance"), key, "left")
           .join(present("patient", "in_patient"), key, "left"))
    flags = ["in_medical_cost", "in_insurance", "in_patient"]
    out = out.select(key, "treatment_rows", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags])
    return out.where(~(F.col("in_medical_cost") & F.col("in_insurance")))


_CLEAN = """CASE WHEN regexp_matches(regexp_replace(date_of_treatment, '\\s', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN CAST(try_strptime(regexp_replace(date_of_treatment, '\\s', '', 'g'), '%Y-%m-%d') AS DATE) END"""
LATE_TREATMENT_ARRIVALS_SQL = f"""SELECT patient_id, treatment, hospital, d AS date_of_treatment, feed_date,
  CAST(feed_date - d AS INT) AS days_late
FROM (SELECT *, {_CLEAN} AS d FROM treatment) WHERE feed_date - d > 90"""
UNMATCHED_TREATMENT_KEYS_SQL = """WITH t AS (SELECT patient_id, count(*) AS treatment_rows FROM treatment
  WHERE patient_id IS NOT NULL GROUP BY patient_id),
f AS (SELECT t.patient_id, t.treatment_rows,
  EXISTS (SELECT 1 FROM medical_cost m WHERE m.patient_id = t.patient_id) AS in_medical_cost,
  EXISTS (SELECT 1 FROM insurance i WHERE i.patient_id = t.patient_id) AS in_insurance,
  EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = t.patient_id) AS in_patient FROM t)
SELECT * FROM f WHERE NOT (in_medical_cost AND in_insurance)"""

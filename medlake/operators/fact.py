"""The wide fact table: medical cost x insurance x treatment per patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.functions.dates import clean_iso_date
from medlake.operators.skew import hot_keys, salted_join
from medlake.schemas import FACT_COLUMNS

_MEDICAL = ["patient_id", "age", "sex", "bmi", "children", "smoker", "region", "medical_cost"]
_INSURANCE = ["patient_id", "insurance_company", "policy_number", "coverage_amount", "insurance_cost"]
_TREATMENT = ["patient_id", "treatment", "treatment_cost", "hospital", "date_of_treatment"]


def clean_treatment_dates(treatment: DataFrame) -> DataFrame:
    """Treatment rows with ``date_of_treatment`` read as a date (white space
    removed, strict ``yyyy-MM-dd``, NULL otherwise)."""
    return treatment.withColumn("date_of_treatment", clean_iso_date(F.col("date_of_treatment")))


def build_fact(medical_cost: DataFrame, insurance: DataFrame, treatment: DataFrame,
               dates_clean: bool = False, hot: dict | None = None) -> DataFrame:
    """Every combination of a medical-cost, an insurance and a treatment row
    sharing a non-null ``patient_id``; repeated rows multiply.

    Medical cost and insurance carry about one row per patient, so they are
    joined first; the result is then joined to the treatment rows, whose hot
    patients are salted (:mod:`medlake.operators.skew`).  No side is
    broadcast: all three grow with the data.  ``hot`` reuses hot patients and
    their salt buckets found earlier (for example on the whole treatment
    table when joining a batch of it).
    """
    mc = medical_cost.select(*_MEDICAL).where(F.col("patient_id").isNotNull())
    ins = insurance.select(*_INSURANCE).where(F.col("patient_id").isNotNull())
    tr = treatment.select(*_TREATMENT).where(F.col("patient_id").isNotNull())
    if not dates_clean:
        tr = clean_treatment_dates(tr)
    cover = mc.join(ins, "patient_id")
    hot = hot_keys(tr, "patient_id") if hot is None else hot
    fact = salted_join(tr, cover, "patient_id", hot)
    return fact.select(*FACT_COLUMNS)


def added_fact(medical_cost: DataFrame, insurance: DataFrame, treatment: DataFrame, is_new: Column, hot: dict) -> DataFrame:
    """The fact rows that new rows bring: every combination with a new row in it.

    The feeds hold old and new rows, told apart by ``is_new``; their dates are
    clean.  Only patients with a new row are joined.  Of their old treatments,
    only those are read whose patient has a new medical cost or insurance, so the
    treatments are joined once.
    """
    def ids(df: DataFrame) -> DataFrame:
        return df.where(is_new & F.col("patient_id").isNotNull()).select("patient_id")

    covered = ids(medical_cost).unionAll(ids(insurance)).distinct()
    touched = covered.unionAll(ids(treatment)).distinct()
    mc = medical_cost.select(*_MEDICAL, is_new.alias("_new_cost")).join(touched, "patient_id", "left_semi")
    ins = insurance.select(*_INSURANCE, is_new.alias("_new_insurance")).join(touched, "patient_id", "left_semi")
    columns = [*_TREATMENT, is_new.alias("_new_treatment")]
    tr = (treatment.where(is_new & F.col("patient_id").isNotNull()).select(*columns)
          .unionAll(treatment.where(~is_new).select(*columns).join(covered, "patient_id", "left_semi")))
    fact = salted_join(tr, mc.join(ins, "patient_id"), "patient_id", hot)
    return fact.where("_new_cost or _new_insurance or _new_treatment").select(*FACT_COLUMNS)

"""Declared schemas of the feeds and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

PATIENT = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("feed_date", T.DateType()),
])

MEDICAL_COST = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("children", T.IntegerType()),
    T.StructField("smoker", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("medical_cost", MONEY),
    T.StructField("patient_id", T.StringType()),
    T.StructField("feed_date", T.DateType()),
])

INSURANCE = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("insurance_company", T.StringType()),
    T.StructField("policy_number", T.StringType()),
    T.StructField("coverage_amount", MONEY),
    T.StructField("insurance_cost", MONEY),
    T.StructField("feed_date", T.DateType()),
])

TREATMENT = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("treatment", T.StringType()),
    T.StructField("treatment_cost", MONEY),
    T.StructField("hospital", T.StringType()),
    T.StructField("date_of_treatment", T.StringType()),
    T.StructField("feed_date", T.DateType()),
])

FEEDS = {
    "patient": PATIENT,
    "medical_cost": MEDICAL_COST,
    "insurance": INSURANCE,
    "treatment": TREATMENT,
}

# Columns of the wide fact table, in order.
FACT_COLUMNS = [
    "patient_id", "age", "sex", "bmi", "children", "smoker", "region",
    "medical_cost", "insurance_company", "policy_number", "coverage_amount",
    "insurance_cost", "treatment", "treatment_cost", "hospital",
    "date_of_treatment",
]

# Header names each landed feed declares, in order (folder name -> columns).
LANDED_HEADERS = {
    "patient": ["patient_id", "name", "address", "phone", "email"],
    "medicalCost": ["age", "sex", "bmi", "children", "smoker", "region",
                    "medical_cost", "patient_id"],
    "insurance": ["patient_id", "insurance_company", "policy_number",
                  "coverage_amount", "insurance_cost"],
    "hospitalTreatment": ["patient_id", "treatment", "treatment_cost",
                          "hospital", "date_of_treatment"],
}

# The feed that each landing folder belongs to.
LANDED_FEEDS = {"patient": "patient", "medicalCost": "medical_cost", "insurance": "insurance", "hospitalTreatment": "treatment"}

STAFF = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("salary", T.DecimalType(10, 2)),
    T.StructField("months", T.IntegerType()),
    T.StructField("manager_id", T.LongType()),
])

# Fields of one payment message value, in order.
MESSAGE_FIELDS = ["patient_id", "treatment_cost", "treatment_status", "event_time"]

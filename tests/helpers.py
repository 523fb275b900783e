"""Small hand-made tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from medlake import schemas


def write_tables(spark, folder, **tables) -> str:
    """Write each (rows, schema) pair as ``<folder>/<name>.parquet``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def mc_row(pid, age=30, bmi=22.0, cost=100, smoker="no", children=0, sex="male", region="north",
           feed="2020-01-01"):
    return (age, sex, bmi, children, smoker, region, None if cost is None else money(cost), pid, d(feed))


def ins_row(pid, company="Acme", policy="P1", coverage=1000, cost=100, feed="2020-01-01"):
    return (pid, company, policy, money(coverage), money(cost), d(feed))


def tr_row(pid, treatment="X-ray", cost=10, hospital="H", date="2020-01-01", feed="2020-01-02"):
    return (pid, treatment, None if cost is None else money(cost), hospital, date, d(feed))


def patient_row(pid, name="n", address="a", phone="p", email="e", feed="2020-01-01"):
    return (pid, name, address, phone, email, d(feed))


def feeds(patient=(), medical_cost=(), insurance=(), treatment=()):
    return {"patient": (list(patient), schemas.PATIENT), "medical_cost": (list(medical_cost), schemas.MEDICAL_COST),
            "insurance": (list(insurance), schemas.INSURANCE), "treatment": (list(treatment), schemas.TREATMENT)}

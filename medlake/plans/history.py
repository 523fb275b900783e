"""Every version of the patients' contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.operators.history import version_history
from medlake.plans.warehouse import split_by_arrival
from medlake.sources.tables import read_feeds
from medlake.tables import Warehouse

DETAILS = ["name", "address", "phone", "email"]
DELIVERED, HISTORY = "patient_delivered", "patient_history"


def extend_patient_history(wh: Warehouse, delivery: DataFrame) -> DataFrame:
    """Add a delivery of patient rows to the stored history and return the history.

    All rows ever delivered are kept beside it.  Only the patients of the new
    delivery get their versions anew, from all their rows, so rows may come late,
    twice or in parts; the other patients' versions are taken over.
    """
    rows = delivery.where("patient_id is not null").distinct()
    if not wh.exists(HISTORY):
        return wh.replace(HISTORY, version_history(wh.replace(DELIVERED, rows), "patient_id", "feed_date", DETAILS))
    wh.append(DELIVERED, rows)
    touched = rows.select("patient_id").distinct()
    anew = version_history(wh.table(DELIVERED).join(touched, "patient_id", "left_semi"), "patient_id", "feed_date", DETAILS)
    return wh.replace(HISTORY, wh.table(HISTORY).join(touched, "patient_id", "left_anti").unionByName(anew))


def build_patient_history(spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01") -> DataFrame:
    """The history of what arrived before ``cutoff``, extended by all that came later."""
    wh = Warehouse.fresh(spark, "patient_history")
    before, after = split_by_arrival(read_feeds(spark, data_dir, ["patient"]), cutoff)
    extend_patient_history(wh, before["patient"])
    return extend_patient_history(wh, after["patient"])


BUILD_PATIENT_HISTORY_SQL = """WITH daily AS (SELECT DISTINCT * FROM patient WHERE patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id, feed_date ORDER BY
    (name IS NOT NULL)::INT + (address IS NOT NULL)::INT + (phone IS NOT NULL)::INT + (email IS NOT NULL)::INT DESC,
    name DESC NULLS LAST, address DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST) = 1),
begins AS (SELECT * FROM daily WINDOW w AS (PARTITION BY patient_id ORDER BY feed_date)
  QUALIFY lag(feed_date) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w OR address IS DISTINCT FROM lag(address) OVER w
    OR phone IS DISTINCT FROM lag(phone) OVER w OR email IS DISTINCT FROM lag(email) OVER w)
SELECT patient_id, CAST(row_number() OVER w AS INT) AS version, name, address, phone, email, feed_date AS valid_from,
  lead(feed_date) OVER w AS valid_to, lead(feed_date) OVER w IS NULL AS is_current
FROM begins WINDOW w AS (PARTITION BY patient_id ORDER BY feed_date)"""

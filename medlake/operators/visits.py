"""Hospital visits and what follows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def followed_days(days: DataFrame, within: int) -> DataFrame:
    """``days`` (patient_id, day; distinct) with ``followed``: whether the patient has another 1 to ``within`` days later.

    Days are put in order within ranges of ``within`` days only; the next day is
    in the same range or the first of the next one.  So a busy patient is spread
    over many tasks, and none holds more than ``within`` days of a patient.
    """
    ranged = days.withColumn("_range", F.floor(F.unix_date("day") / within))
    in_range = Window.partitionBy("patient_id", "_range").orderBy("day")
    first = ranged.groupBy("patient_id", (F.col("_range") - 1).alias("_range")).agg(F.min("day").alias("_first"))
    coming = F.coalesce(F.col("_next"), F.col("_first"))
    return (ranged.withColumn("_next", F.lead("day").over(in_range)).join(first, ["patient_id", "_range"], "left")
            .select("patient_id", "day", F.coalesce(F.datediff(coming, "day") <= within, F.lit(False)).alias("followed")))


def readmissions(visits: DataFrame, within: int) -> DataFrame:
    """Per hospital its ``visits`` (patient_id, hospital, day; distinct), how many are followed, and their share."""
    days = followed_days(visits.select("patient_id", "day").distinct(), within)
    counted = visits.join(days, ["patient_id", "day"]).groupBy("hospital").agg(
        F.count("*").alias("visits"), F.count_if("followed").alias("followed_visits"))
    return counted.withColumn("followed_share", F.col("followed_visits") / F.col("visits"))

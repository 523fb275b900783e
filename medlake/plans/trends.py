"""How costs develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.functions.dates import clean_iso_date, trim_space
from medlake.plans.cleaning import CLEAN_ISO_DATES_SQL
from medlake.sources.tables import read_table, spread

TOTAL = "decimal(22,2)"


def treatment_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost of every treatment, against the same month a year before and over the last twelve months.

    Months without rows count as 0.  The windows run over one row per treatment
    and month, so they stay small however many treatments were given.
    """
    rows = spread(read_table(spark, data_dir, "treatment").select("treatment", "treatment_cost", "date_of_treatment"))
    dated = rows.select(F.lower(trim_space(F.col("treatment"))).alias("treatment"), "treatment_cost",
                        F.trunc(clean_iso_date(F.col("date_of_treatment")), "month").alias("month")).where("month is not null")
    monthly = dated.groupBy("treatment", "month").agg(
        F.count("*").alias("treatment_rows"), F.coalesce(F.sum("treatment_cost"), F.lit(0)).cast(TOTAL).alias("total_cost"))

    def total(first: int, last: int):
        months = Window.partitionBy("treatment").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(first, last)
        return F.coalesce(F.sum("total_cost").over(months), F.lit(0)).cast(TOTAL)

    compared = monthly.withColumn("last_12_months", total(-11, 0)).withColumn("year_before", total(-12, -12))
    growth = F.col("total_cost").cast("double") / F.col("year_before").cast("double") - 1
    return compared.withColumn("change", F.when(F.col("year_before") != 0, growth))


TREATMENT_COST_TREND_SQL = f"""WITH m AS (
  SELECT lower(regexp_replace(treatment, '^\\s+|\\s+$', '', 'g')) AS treatment, CAST(date_trunc('month', date_of_treatment) AS DATE) AS month,
    count(*) AS treatment_rows, coalesce(sum(treatment_cost), 0) AS total_cost
  FROM ({CLEAN_ISO_DATES_SQL}) WHERE date_of_treatment IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, (SELECT coalesce(sum(total_cost), 0) FROM m o WHERE o.treatment IS NOT DISTINCT FROM m.treatment
    AND o.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month) AS last_12_months,
  (SELECT coalesce(sum(total_cost), 0) FROM m o WHERE o.treatment IS NOT DISTINCT FROM m.treatment
    AND o.month = m.month - INTERVAL 12 MONTH) AS year_before FROM m)
SELECT *, CASE WHEN year_before <> 0 THEN total_cost::DOUBLE / year_before::DOUBLE - 1 END AS change FROM c"""

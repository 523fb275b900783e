"""Risk and coverage: what to charge, what drives high cost, and what insurance leaves open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.dates import trim_space
from medlake.operators import drivers
from medlake.operators.regression import fit_with_group_levels
from medlake.plans.cost_reports import BAND_AGE_SQL, BAND_BMI_SQL
from medlake.plans.sqlfact import FACT_CTE
from medlake.sources.tables import read_feeds, read_table

PROFILE = ["age", "bmi", "smoker", "region"]


def expected_costs(medical_cost: DataFrame) -> DataFrame:
    """Per risk profile: ``cost_rows``, their ``mean_cost`` and the fitted ``expected_cost``.

    The fit is ordinary least squares on age, BMI and smoking with a level for
    each region.  Rows without a cost or with an unusable trait are left out.
    """
    tidy = lambda c: F.lower(trim_space(F.col(c)))
    rows = medical_cost.select("age", "bmi", tidy("smoker").alias("smoker"), tidy("region").alias("region"), "medical_cost").where(
        "medical_cost is not null and age >= 0 and smoker in ('yes', 'no') and region <> '' and abs(bmi) < double('infinity')")
    smokes = (F.col("smoker") == "yes").cast("double")
    numeric = rows.select(F.col("age").cast("double").alias("age"), "bmi", smokes.alias("smokes"), "region", F.col("medical_cost").cast("double").alias("cost"))
    slopes, levels = fit_with_group_levels(numeric, "cost", ["age", "bmi", "smokes"], "region")
    profiles = rows.groupBy(*PROFILE).agg(F.count("*").alias("cost_rows"), (F.sum("medical_cost").cast("double") / F.count("*")).alias("mean_cost"))
    fitted = F.col("level") + slopes["age"] * F.col("age") + slopes["bmi"] * F.col("bmi") + slopes["smokes"] * smokes
    return profiles.join(levels, "region").select(*PROFILE, "cost_rows", "mean_cost", fitted.alias("expected_cost"))


def estimate_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The medical cost to expect, and to price into a premium, for every risk profile."""
    return expected_costs(read_table(spark, data_dir, "medical_cost"))


def high_cost_drivers(spark: SparkSession, data_dir: str, p: float = 0.9) -> DataFrame:
    """Ages, BMI categories, habits, regions and treatments overrepresented among high-cost cases."""
    feeds = read_feeds(spark, data_dir, ["medical_cost", "insurance", "treatment"])
    return drivers.high_cost_drivers(feeds["medical_cost"], feeds["insurance"], feeds["treatment"], p)


def coverage_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every treated patient, the cost of treatment that insurance does not cover."""
    def totals(table: str, amount: str, n: str, total: str) -> DataFrame:
        rows = read_table(spark, data_dir, table).where("patient_id is not null").distinct()
        return rows.groupBy("patient_id").agg(F.count("*").alias(n), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)").alias(total))

    both = totals("treatment", "treatment_cost", "treatments", "treatment_total").join(
        totals("insurance", "coverage_amount", "policies", "coverage_total"), "patient_id", "left").fillna(0, ["policies", "coverage_total"])
    open_part = F.greatest(F.col("treatment_total") - F.col("coverage_total"), F.lit(0)).cast("decimal(22,2)")
    return both.select("patient_id", "treatments", "treatment_total", "policies", "coverage_total", open_part.alias("shortfall"))


_AGE, _BMI = (sql.removeprefix("SELECT *, ").removesuffix(" FROM medical_cost") for sql in (BAND_AGE_SQL, BAND_BMI_SQL))
HIGH_COST_DRIVERS_SQL = f"""WITH {FACT_CTE},
f AS (SELECT *, {_AGE}, {_BMI}, medical_cost >= (SELECT quantile_cont(medical_cost::DOUBLE, 0.9) FROM fact) AS high
      FROM fact WHERE medical_cost IS NOT NULL),
v AS (SELECT 'age_group' AS factor, age_group AS value, high FROM f UNION ALL SELECT 'bmi_category', bmi_category, high FROM f
  UNION ALL SELECT 'smoker', smoker, high FROM f UNION ALL SELECT 'region', region, high FROM f
  UNION ALL SELECT 'treatment', treatment, high FROM f)
SELECT factor, value, count(*) AS fact_rows, count(*) FILTER (high) AS high_cost_rows,
  count(*) FILTER (high) / count(*) AS high_cost_share,
  count(*) FILTER (high) / count(*) / (SELECT count(*) FILTER (high) / count(*) FROM f) AS lift
FROM v GROUP BY factor, value"""
COVERAGE_SHORTFALL_SQL = """WITH t AS (SELECT patient_id, count(*) AS treatments, coalesce(sum(treatment_cost), 0) AS total
  FROM (SELECT DISTINCT * FROM treatment WHERE patient_id IS NOT NULL) GROUP BY 1),
i AS (SELECT patient_id, count(*) AS policies, coalesce(sum(coverage_amount), 0) AS total
  FROM (SELECT DISTINCT * FROM insurance WHERE patient_id IS NOT NULL) GROUP BY 1)
SELECT patient_id, treatments, t.total AS treatment_total, coalesce(policies, 0) AS policies,
  coalesce(i.total, 0) AS coverage_total, greatest(t.total - coalesce(i.total, 0), 0) AS shortfall
FROM t LEFT JOIN i USING (patient_id)"""

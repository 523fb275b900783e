"""Cost report jobs over the fact table of the three patient feeds."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.bands import age_group, bmi_category
from medlake.operators import reports
from medlake.operators.factagg import reduce_feed, weighted_values
from medlake.operators.quantiles import interpolated_quantile
from medlake.plans.sqlfact import FACT_CTE, half_away_mean
from medlake.session import new_run_dir, unique_name
from medlake.sources.tables import read_feeds, read_table
from medlake.tables import Warehouse


def _three(spark, data_dir):
    f = read_feeds(spark, data_dir, ["medical_cost", "insurance", "treatment"])
    return f["medical_cost"], f["insurance"], f["treatment"]


def band_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every medical-cost row plus its age band."""
    return read_table(spark, data_dir, "medical_cost").withColumn("age_group", age_group(F.col("age")))


def band_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every medical-cost row plus its BMI category."""
    return read_table(spark, data_dir, "medical_cost").withColumn("bmi_category", bmi_category(F.col("bmi")))


def cost_by_age_and_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and total medical and treatment cost per age band and treatment."""
    return reports.cost_by_age_and_treatment(*_three(spark, data_dir))


def cost_by_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean medical cost and its count per BMI category."""
    return reports.cost_by_bmi(*_three(spark, data_dir))


def cost_by_smoker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, total and count of medical cost per smoker flag."""
    return reports.cost_by_smoker(*_three(spark, data_dir))


def premium_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coverage amount and treatment cost per age and smoker flag."""
    return reports.premium_factors(*_three(spark, data_dir))


def cost_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, total and count of medical cost per number of children."""
    return reports.cost_by_family_size(*_three(spark, data_dir))


def cost_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and total medical and treatment cost per region."""
    return reports.cost_by_region(*_three(spark, data_dir))


def bmi_cost_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of BMI and medical cost over the fact table."""
    return reports.bmi_cost_correlation(*_three(spark, data_dir))


def high_cost_approx(spark: SparkSession, data_dir: str, p: float = 0.9,
                     rank_error: float = 0.01) -> DataFrame:
    """Fact rows at or above an approximate 90th percentile of medical cost."""
    return reports.high_cost_approx(*_three(spark, data_dir), p=p, rank_error=rank_error)


def high_cost_exact(spark: SparkSession, data_dir: str, p: float = 0.9) -> DataFrame:
    """Fact rows at or above the exact interpolated 90th percentile."""
    return reports.high_cost_exact(*_three(spark, data_dir), p=p)


def _long(df: DataFrame, report: str, keys: list[str], metrics: list[str]) -> DataFrame:
    g1 = F.col(keys[0]).cast("string")
    g2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    stacked = F.explode(F.array(*[F.struct(F.lit(mt).alias("metric"), F.col(mt).cast("double").alias("value"))
                                  for mt in metrics]))
    return df.select(F.lit(report).alias("report"), g1.alias("group_1"), g2.alias("group_2"),
                     stacked.alias("_m")).select("report", "group_1", "group_2", "_m.metric", "_m.value")


# The reports of the pack, in order.
PACK_REPORTS = ["cost_by_age_and_treatment", "cost_by_bmi", "cost_by_smoker", "premium_factors",
                "cost_by_family_size"]


def cost_report_pack(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five grouped cost reports and the exact 90th-percentile threshold
    as one long table (report, groups, metric, value), written to the
    warehouse.

    Each feed is scanned once: it is reduced per patient at the finest grain
    any report needs (a small table, kept in memory and on disk), and every
    report and the threshold are computed from those reductions.
    """
    f = read_feeds(spark, data_dir, ["medical_cost", "insurance", "treatment"])
    mc_keys = ["age", "smoker", "children", "age_group", "bmi_category", "medical_cost_value"]
    mc = reports.with_bands(f["medical_cost"]).withColumn("medical_cost_value", F.col("medical_cost"))
    reduced = {
        "medical_cost": reduce_feed(mc, "medical_cost", mc_keys, ["medical_cost"]),
        "insurance": reduce_feed(f["insurance"], "insurance", [], ["coverage_amount"]),
        "treatment": reduce_feed(f["treatment"], "treatment", ["treatment"], ["treatment_cost"]),
    }
    reduced = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in reduced.items()}
    try:
        parts = []
        for name in PACK_REPORTS:
            df = reports.grouped_report(name, reduced, reduced=True)
            keys = reports.report_keys(name)
            parts.append(_long(df, name, keys, [c for c in df.columns if c not in keys]))
        values = weighted_values(reduced["medical_cost"], reduced["insurance"], reduced["treatment"],
                                 "medical_cost_value")
        t = interpolated_quantile(values, "medical_cost_value", 0.9, weight="weight")
        parts.append(spark.createDataFrame([("high_cost_exact", None, None, "threshold", t)],
                                           "report string, group_1 string, group_2 string, metric string, value double"))
        pack = parts[0]
        for p in parts[1:]:
            pack = pack.unionByName(p)
        wh = Warehouse(spark, unique_name("cost_reports"), out_dir or new_run_dir(spark, "reports"))
        return wh.replace("cost_report_pack", pack)
    finally:
        for d in reduced.values():
            d.unpersist()


_BANDS_SQL = """CASE WHEN age BETWEEN 0 AND 18 THEN '0-18' WHEN age BETWEEN 19 AND 35 THEN '19-35'
  WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age BETWEEN 51 AND 65 THEN '51-65' ELSE '66+' END"""
_BMI_SQL = """CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal weight'
  WHEN bmi < 30 THEN 'Overweight' ELSE 'Obesity' END"""

BAND_AGE_SQL = f"SELECT *, {_BANDS_SQL} AS age_group FROM medical_cost"
BAND_BMI_SQL = f"SELECT *, {_BMI_SQL} AS bmi_category FROM medical_cost"

COST_BY_AGE_AND_TREATMENT_SQL = f"""WITH {FACT_CTE}
SELECT {_BANDS_SQL} AS age_group, treatment,
  {half_away_mean('medical_cost')} AS avg_medical_cost,
  CAST(sum(medical_cost) AS DECIMAL(22,2)) AS total_medical_cost,
  {half_away_mean('treatment_cost')} AS avg_treatment_cost,
  CAST(sum(treatment_cost) AS DECIMAL(22,2)) AS total_treatment_cost
FROM fact GROUP BY 1, 2 ORDER BY 1, 2"""

COST_BY_BMI_SQL = f"""WITH {FACT_CTE}
SELECT {_BMI_SQL} AS bmi_category, {half_away_mean('medical_cost')} AS avg_medical_cost,
  CAST(count(medical_cost) AS BIGINT) AS medical_count
FROM fact GROUP BY 1 ORDER BY 1"""

COST_BY_SMOKER_SQL = f"""WITH {FACT_CTE}
SELECT smoker, {half_away_mean('medical_cost')} AS avg_medical_cost,
  CAST(sum(medical_cost) AS DECIMAL(22,2)) AS total_medical_cost, CAST(count(medical_cost) AS BIGINT) AS count
FROM fact GROUP BY 1 ORDER BY 1"""

COST_BY_FAMILY_SIZE_SQL = COST_BY_SMOKER_SQL.replace("smoker", "children")

PREMIUM_FACTORS_SQL = f"""WITH {FACT_CTE}
SELECT age, smoker, {half_away_mean('coverage_amount')} AS avg_coverage_amount,
  {half_away_mean('treatment_cost')} AS avg_treatment_cost
FROM fact GROUP BY 1, 2 ORDER BY 1, 2"""

BMI_COST_CORRELATION_SQL = f"""WITH {FACT_CTE}
SELECT CASE WHEN count(*) >= 2 AND stddev_pop(bmi) > 0 AND stddev_pop(CAST(medical_cost AS DOUBLE)) > 0
            THEN corr(bmi, CAST(medical_cost AS DOUBLE)) END AS correlation
FROM fact WHERE bmi IS NOT NULL AND medical_cost IS NOT NULL"""

HIGH_COST_EXACT_SQL = f"""WITH {FACT_CTE},
t AS (SELECT quantile_cont(medical_cost::DOUBLE, 0.9) AS threshold FROM fact)
SELECT patient_id, age, bmi, smoker, region, medical_cost, treatment_cost, treatment, threshold
FROM fact, t WHERE medical_cost >= threshold ORDER BY medical_cost DESC"""

COST_BY_REGION_SQL = f"""WITH {FACT_CTE}
SELECT region, {half_away_mean('medical_cost')} AS avg_medical_cost,
  CAST(sum(medical_cost) AS DECIMAL(22,2)) AS total_medical_cost,
  {half_away_mean('treatment_cost')} AS avg_treatment_cost,
  CAST(sum(treatment_cost) AS DECIMAL(22,2)) AS total_treatment_cost, CAST(count(*) AS BIGINT) AS fact_rows
FROM fact GROUP BY 1 ORDER BY 1"""

"""Cleaning jobs over the raw feeds: dates, amounts, categories, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.dates import (clean_iso_date, first_matching_date, is_leap_year,
                                     trim_space, trimmed_iso_date)
from medlake.sources.tables import read_table

DAY_FIRST_FORMATS = ("dd-MM-yyyy", "dd/MM/yyyy")


def clean_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment rows with the date text read as strict yyyy-MM-dd."""
    return read_table(spark, data_dir, "treatment").withColumn(
        "date_of_treatment", clean_iso_date(F.col("date_of_treatment")))


def parse_day_first_dates(spark: SparkSession, data_dir: str, formats=DAY_FIRST_FORMATS) -> DataFrame:
    """Treatment rows plus ``treatment_date`` from day-first date text."""
    return read_table(spark, data_dir, "treatment").withColumn(
        "treatment_date", first_matching_date(F.col("date_of_treatment"), formats))


def drop_duplicate_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct treatment row once."""
    return read_table(spark, data_dir, "treatment").distinct()


def drop_incomplete_cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical-cost rows minus all-null rows and rows without a patient key."""
    return read_table(spark, data_dir, "medical_cost").na.drop(how="all").where(F.col("patient_id").isNotNull())


def cast_treatment_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost cut to whole units and the date text as a UTC midnight timestamp."""
    t = read_table(spark, data_dir, "treatment")
    day = trimmed_iso_date(F.col("date_of_treatment"))
    return t.select("patient_id", "treatment", "hospital",
                    F.col("treatment_cost").cast("bigint").alias("cost_units"),
                    F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400).alias("treatment_time"))


def impute_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null ages replaced by the table's mean age, cut toward zero."""
    mc = read_table(spark, data_dir, "medical_cost")
    mean = mc.agg(F.avg("age").alias("_mean_age"))
    cols = [F.coalesce(F.col("age"), F.col("_mean_age").cast("int")).alias("age") if c == "age" else F.col(c)
            for c in mc.columns]
    return mc.crossJoin(F.broadcast(mean)).select(*cols)


# Spellings of sex mapped to a category, compared trimmed and upper-cased.
SEX_SYNONYMS = {"Male": ["M", "MALE"], "Female": ["F", "FEMALE"]}


def standardize_category(col, synonyms: dict, default: str):
    """Map trimmed, upper-cased values to categories; anything else to default."""
    key = F.upper(trim_space(col))
    expr = None
    for label, spellings in synonyms.items():
        cond = key.isin(spellings)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def standardize_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex as Male, Female or Unknown."""
    return read_table(spark, data_dir, "medical_cost").withColumn(
        "sex", standardize_category(F.col("sex"), SEX_SYNONYMS, "Unknown"))


def flag_leap_year_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatments with their cleaned date and whether its year is a leap year."""
    t = read_table(spark, data_dir, "treatment")
    d = clean_iso_date(F.col("date_of_treatment"))
    return t.select("patient_id", "treatment", d.alias("treatment_date")).withColumn(
        "leap_year", F.when(F.col("treatment_date").isNotNull(), is_leap_year(F.year("treatment_date"))))


def treatments_in_date_range(spark: SparkSession, data_dir: str, lo: str = "2015-01-01",
                             hi: str = "2016-12-31") -> DataFrame:
    """Treatment rows whose cleaned date lies in [lo, hi]."""
    t = read_table(spark, data_dir, "treatment").withColumn(
        "date_of_treatment", clean_iso_date(F.col("date_of_treatment")))
    return t.where(F.col("date_of_treatment").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def period_cost(spark: SparkSession, data_dir: str, lo: str = "2015-01-01", hi: str = "2016-12-31") -> DataFrame:
    """Total treatment cost overall and within [lo, hi], with the row count."""
    t = read_table(spark, data_dir, "treatment").select(
        "treatment_cost", clean_iso_date(F.col("date_of_treatment")).alias("d"))
    inside = F.col("d").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return t.agg(
        F.sum("treatment_cost").cast("decimal(22,2)").alias("total_cost"),
        F.sum(F.when(inside, F.col("treatment_cost"))).cast("decimal(22,2)").alias("period_cost"),
        F.count_if(inside).cast("bigint").alias("period_rows"))


_CLEAN = """CASE WHEN regexp_matches(regexp_replace(date_of_treatment, '\\s', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN CAST(try_strptime(regexp_replace(date_of_treatment, '\\s', '', 'g'), '%Y-%m-%d') AS DATE) END"""
CLEAN_ISO_DATES_SQL = f"""SELECT patient_id, treatment, treatment_cost, hospital, {_CLEAN} AS date_of_treatment, feed_date
FROM treatment"""
_TRIM = "regexp_replace(date_of_treatment, '^\\s+|\\s+$', '', 'g')"
PARSE_DAY_FIRST_DATES_SQL = f"""SELECT *, coalesce(
  CASE WHEN regexp_matches({_TRIM}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') THEN CAST(try_strptime({_TRIM}, '%d-%m-%Y') AS DATE) END,
  CASE WHEN regexp_matches({_TRIM}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({_TRIM}, '%d/%m/%Y') AS DATE) END
) AS treatment_date FROM treatment"""
DROP_DUPLICATE_TREATMENTS_SQL = "SELECT DISTINCT * FROM treatment"
DROP_INCOMPLETE_COST_ROWS_SQL = """SELECT * FROM medical_cost WHERE patient_id IS NOT NULL"""
CAST_TREATMENT_COLUMNS_SQL = f"""SELECT patient_id, treatment, hospital, CAST(trunc(treatment_cost) AS BIGINT) AS cost_units,
  CASE WHEN regexp_matches({_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
  THEN CAST(CAST(try_strptime({_TRIM}, '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS treatment_time FROM treatment"""
IMPUTE_MEAN_AGE_SQL = """SELECT coalesce(age, CAST(trunc((SELECT avg(age) FROM medical_cost)) AS INT)) AS age,
  sex, bmi, children, smoker, region, medical_cost, patient_id, feed_date FROM medical_cost"""
STANDARDIZE_SEX_SQL = """SELECT age, CASE WHEN upper(trim(sex, ' \t\n\r')) IN ('M', 'MALE') THEN 'Male'
  WHEN upper(trim(sex, ' \t\n\r')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS sex,
  bmi, children, smoker, region, medical_cost, patient_id, feed_date FROM medical_cost"""
FLAG_LEAP_YEAR_TREATMENTS_SQL = f"""SELECT patient_id, treatment, d AS treatment_date,
  CASE WHEN d IS NOT NULL THEN (year(d) % 4 = 0 AND year(d) % 100 <> 0) OR year(d) % 400 = 0 END AS leap_year
FROM (SELECT *, {_CLEAN} AS d FROM treatment)"""
TREATMENTS_IN_DATE_RANGE_SQL = f"""SELECT * FROM ({CLEAN_ISO_DATES_SQL})
WHERE date_of_treatment BETWEEN DATE '2015-01-01' AND DATE '2016-12-31'"""
PERIOD_COST_SQL = f"""SELECT CAST(sum(treatment_cost) AS DECIMAL(22,2)) AS total_cost,
  CAST(sum(treatment_cost) FILTER (WHERE d BETWEEN DATE '2015-01-01' AND DATE '2016-12-31') AS DECIMAL(22,2)) AS period_cost,
  CAST(count(*) FILTER (WHERE d BETWEEN DATE '2015-01-01' AND DATE '2016-12-31') AS BIGINT) AS period_rows
FROM (SELECT *, {_CLEAN} AS d FROM treatment)"""

"""What the feeds hold: one current row per patient, and a profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake import schemas
from medlake.functions.dates import clean_iso_date
from medlake.plans.cleaning import CLEAN_ISO_DATES_SQL
from medlake.sources.tables import read_feeds

CONTACT = ["name", "address", "phone", "email"]
MEDICAL = ["age", "sex", "bmi", "children", "smoker", "region", "medical_cost"]


def patient_overview(patient: DataFrame, medical_cost: DataFrame, insurance: DataFrame, treatment: DataFrame) -> DataFrame:
    """One row per patient of any feed: the newest known value of each detail, and what there is of policies and treatments.

    A later null never hides an earlier value; of different values on a day the
    greatest counts.  The feeds are stacked and grouped once, so the rows of a
    patient with very many are combined before they are shuffled.
    """
    policies = insurance.distinct().select("patient_id", F.lit(1).alias("policies"))
    given = treatment.distinct().select("patient_id", F.lit(1).alias("treatments"),
                                        clean_iso_date(F.col("date_of_treatment")).alias("last_treatment"))
    numbers = medical_cost.withColumn("bmi", F.when(~F.isnan("bmi"), F.col("bmi")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        patient.select("patient_id", "feed_date", *CONTACT), numbers.select("patient_id", "feed_date", *MEDICAL), policies, given])
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("feed_date", c)))[c].alias(c) for c in CONTACT + MEDICAL]
    return rows.where("patient_id is not null").groupBy("patient_id").agg(
        *newest, F.count("policies").alias("policies"), F.count("treatments").alias("treatments"), F.max("last_treatment").alias("last_treatment"))


def build_patient_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current contact details, medical profile, policies and treatments of every patient."""
    return patient_overview(**read_feeds(spark, data_dir))


def _as_text(value: Column, kind: T.DataType) -> Column:
    """Texts, dates and whole numbers as they are, other numbers with two decimals."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.format_string("%.2f", value)
    return (value.cast("decimal(38,2)") if isinstance(kind, T.DecimalType) else value).cast("string")


def column_profile(df: DataFrame, column: str) -> DataFrame:
    """A single row about ``column``: its nulls, blanks, extremes and most frequent value.

    Values are counted first, which reads this column alone and combines
    frequent values before the shuffle; the rest works on those counts.
    Numbers that are not finite count as nulls.
    """
    kind, value = df.schema[column].dataType, F.col(column)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        value = F.when(F.abs(value) < float("inf"), value)
    counts = df.select(value.alias("v")).groupBy("v").agg(F.count("*").alias("n"))
    known = F.col("v").isNotNull()
    blank = F.col("v").rlike(r"(?U)^\s*$") if isinstance(kind, T.StringType) else F.lit(False)

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("long"))

    top = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "v")))
    return counts.agg(
        rows(F.lit(True)).alias("row_count"), rows(~known).alias("null_rows"), rows(blank).alias("blank_rows"), F.count("v").alias("distinct_values"),
        F.min("v").alias("low"), F.max("v").alias("high"), top.alias("top")).select(
        F.lit(column).alias("column_name"), "row_count", "null_rows", "blank_rows", "distinct_values",
        *[F.when(F.col("distinct_values") > 0, _as_text(F.col(c), kind)).alias(name)
          for c, name in (("low", "min_value"), ("high", "max_value"), ("top.v", "top_value"))],
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_rows"))


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row about every column of the four feeds, to spot missing, blank, constant or extreme values before a load."""
    profiles = [column_profile(df, c).select(F.lit(name).alias("table_name"), "*")
                for name, df in read_feeds(spark, data_dir).items() for c in df.columns]
    return reduce(DataFrame.unionByName, profiles)


def _newest(column: str, known: str = "") -> str:
    return f"arg_max({column}, (feed_date, {column})) FILTER ({column} IS NOT NULL{known}) AS {column}"


BUILD_PATIENT_OVERVIEW_SQL = f"""WITH ids AS (SELECT patient_id FROM patient UNION SELECT patient_id FROM medical_cost
  UNION SELECT patient_id FROM insurance UNION SELECT patient_id FROM treatment),
p AS (SELECT patient_id, {', '.join(_newest(c) for c in CONTACT)} FROM patient GROUP BY 1),
m AS (SELECT patient_id, {', '.join(_newest(c, ' AND NOT isnan(bmi)' if c == 'bmi' else '') for c in MEDICAL)} FROM medical_cost GROUP BY 1),
i AS (SELECT patient_id, count(*) AS policies FROM (SELECT DISTINCT * FROM insurance) GROUP BY 1),
t AS (SELECT patient_id, count(*) AS treatments FROM (SELECT DISTINCT * FROM treatment) GROUP BY 1),
l AS (SELECT patient_id, max(date_of_treatment) AS last_treatment FROM ({CLEAN_ISO_DATES_SQL}) GROUP BY 1)
SELECT patient_id, {', '.join(CONTACT + MEDICAL)}, coalesce(policies, 0) AS policies, coalesce(treatments, 0) AS treatments, last_treatment
FROM ids LEFT JOIN p USING (patient_id) LEFT JOIN m USING (patient_id) LEFT JOIN i USING (patient_id)
LEFT JOIN t USING (patient_id) LEFT JOIN l USING (patient_id) WHERE patient_id IS NOT NULL"""


def _profile_sql(table: str, field: T.StructField) -> str:
    c, kind = field.name, field.dataType
    value = f"CASE WHEN isfinite({c}) THEN {c} END" if isinstance(kind, T.DoubleType) else c
    text = "CAST(CAST({} AS DECIMAL(38,2)) AS VARCHAR)" if isinstance(kind, (T.DoubleType, T.DecimalType)) else "CAST({} AS VARCHAR)"
    blank = "regexp_full_match(v, '\\s*')" if isinstance(kind, T.StringType) else "false"
    top = f"(SELECT {{}} FROM (SELECT v, count(*) AS n FROM {table}_{c} WHERE v IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1))"
    return f"""(WITH {table}_{c} AS (SELECT {value} AS v FROM {table})
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_rows,
  count(*) FILTER ({blank}) AS blank_rows, count(DISTINCT v) AS distinct_values, {text.format('min(v)')} AS min_value,
  {text.format('max(v)')} AS max_value, {top.format(text.format('v'))} AS top_value, coalesce({top.format('n')}, 0) AS top_rows FROM {table}_{c})"""


PROFILE_FEEDS_SQL = " UNION ALL ".join(_profile_sql(table, field) for table, schema in (
    ("patient", schemas.PATIENT), ("medical_cost", schemas.MEDICAL_COST), ("insurance", schemas.INSURANCE), ("treatment", schemas.TREATMENT))
    for field in schema)

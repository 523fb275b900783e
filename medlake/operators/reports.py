"""Cost reports over the fact table (medical cost x insurance x treatment).

Every report is weighted by fact row: a patient's medical cost counts once for
each of its insurance-and-treatment combinations.  The grouped reports are
computed from per-patient partial aggregates (:mod:`medlake.operators.factagg`),
the row-level ones from the salted fact join (:mod:`medlake.operators.fact`).
Means are exact and rounded half away from zero to two places; totals are
exact decimal sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.functions.bands import age_group, bmi_category
from medlake.functions.numbers import mean_half_away
from medlake.operators.fact import build_fact
from medlake.operators.factagg import fact_group_totals, fact_row_weights
from medlake.operators.quantiles import approx_rank_value, interpolated_quantile

TOTAL = "decimal(22,2)"


def _total(name: str):
    return F.col(f"sum_{name}").cast(TOTAL)


def _mean(name: str):
    return mean_half_away(f"sum_{name}", f"count_{name}")


def with_bands(mc: DataFrame) -> DataFrame:
    """Medical-cost rows plus ``age_group`` and ``bmi_category``."""
    return mc.withColumn("age_group", age_group(F.col("age"))).withColumn("bmi_category", bmi_category(F.col("bmi")))


# Each grouped report: group columns and measures per feed, and the output
# columns computed from the fact-level sums and counts.
REPORTS = {
    "cost_by_age_and_treatment": (
        {"medical_cost": ["age_group"], "treatment": ["treatment"]},
        {"medical_cost": ["medical_cost"], "treatment": ["treatment_cost"]},
        lambda: [_mean("medical_cost").alias("avg_medical_cost"), _total("medical_cost").alias("total_medical_cost"),
                 _mean("treatment_cost").alias("avg_treatment_cost"),
                 _total("treatment_cost").alias("total_treatment_cost")]),
    "cost_by_bmi": (
        {"medical_cost": ["bmi_category"]}, {"medical_cost": ["medical_cost"]},
        lambda: [_mean("medical_cost").alias("avg_medical_cost"),
                 F.col("count_medical_cost").cast("bigint").alias("medical_count")]),
    "cost_by_smoker": (
        {"medical_cost": ["smoker"]}, {"medical_cost": ["medical_cost"]},
        lambda: [_mean("medical_cost").alias("avg_medical_cost"), _total("medical_cost").alias("total_medical_cost"),
                 F.col("count_medical_cost").cast("bigint").alias("count")]),
    "premium_factors": (
        {"medical_cost": ["age", "smoker"]}, {"insurance": ["coverage_amount"], "treatment": ["treatment_cost"]},
        lambda: [_mean("coverage_amount").alias("avg_coverage_amount"),
                 _mean("treatment_cost").alias("avg_treatment_cost")]),
    "cost_by_family_size": (
        {"medical_cost": ["children"]}, {"medical_cost": ["medical_cost"]},
        lambda: [_mean("medical_cost").alias("avg_medical_cost"), _total("medical_cost").alias("total_medical_cost"),
                 F.col("count_medical_cost").cast("bigint").alias("count")]),
    "cost_by_region": (
        {"medical_cost": ["region"]}, {"medical_cost": ["medical_cost"], "treatment": ["treatment_cost"]},
        lambda: [_mean("medical_cost").alias("avg_medical_cost"), _total("medical_cost").alias("total_medical_cost"),
                 _mean("treatment_cost").alias("avg_treatment_cost"),
                 _total("treatment_cost").alias("total_treatment_cost"),
                 F.col("fact_rows").cast("bigint").alias("fact_rows")]),
}


def report_keys(name: str) -> list[str]:
    """Group columns of a grouped report, in output order."""
    keys = REPORTS[name][0]
    return keys.get("medical_cost", []) + keys.get("treatment", [])


def grouped_report(name: str, sides: dict[str, DataFrame], reduced: bool = False) -> DataFrame:
    """A grouped cost report from raw feeds (medical cost already banded) or,
    with ``reduced=True``, from feeds reduced at a finer grain."""
    keys, measures, outputs = REPORTS[name]
    g = fact_group_totals(sides, keys, measures, reduced=reduced)
    order = report_keys(name)
    return g.select(*order, *outputs()).orderBy(*order)


def _raw(mc, ins, tr):
    return {"medical_cost": with_bands(mc), "insurance": ins, "treatment": tr}


def cost_by_age_and_treatment(mc: DataFrame, ins: DataFrame, tr: DataFrame) -> DataFrame:
    """Per age band and treatment: mean and total medical and treatment cost."""
    return grouped_report("cost_by_age_and_treatment", _raw(mc, ins, tr))


def cost_by_bmi(mc: DataFrame, ins: DataFrame, tr: DataFrame) -> DataFrame:
    """Per BMI category: mean medical cost and its non-null count."""
    return grouped_report("cost_by_bmi", _raw(mc, ins, tr))


def cost_by_smoker(mc: DataFrame, ins: DataFrame, tr: DataFrame) -> DataFrame:
    """Per smoker flag as stored: mean, total and non-null count of medical cost."""
    return grouped_report("cost_by_smoker", _raw(mc, ins, tr))


def cost_by_family_size(mc: DataFrame, ins: DataFrame, tr: DataFrame) -> DataFrame:
    """Per number of children: mean, total and non-null count of medical cost."""
    return grouped_report("cost_by_family_size", _raw(mc, ins, tr))


def cost_by_region(mc: DataFrame, ins: DataFrame, tr: DataFrame) -> DataFrame:
    """Per region as stored: mean and total medical and treatment cost, and
    the number of fact rows."""
    return grouped_report("cost_by_region", _raw(mc, ins, tr))


def premium_factors(mc: DataFrame, ins: DataFrame, tr: DataFrame) -> DataFrame:
    """Per exact age and smoker flag: mean coverage amount and treatment cost."""
    return grouped_report("premium_factors", _raw(mc, ins, tr))


def bmi_cost_correlation(mc: DataFrame, ins: DataFrame, tr: DataFrame) -> DataFrame:
    """Pearson correlation of BMI and medical cost over complete fact pairs.

    Two passes over the weighted medical-cost rows: weighted means first, then
    centred sums, which avoids the cancellation of the one-pass formula.  NULL
    with fewer than two pairs or a constant variable.
    """
    w = (fact_row_weights(mc, ins, tr)
         .where(F.col("bmi").isNotNull() & F.col("medical_cost").isNotNull())
         .select(F.col("bmi").alias("x"), F.col("medical_cost").cast("double").alias("y"),
                 F.col("weight").cast("double").alias("w")))
    means = w.agg((F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mx"),
                  (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("my"),
                  F.sum("w").alias("n"))
    c = w.crossJoin(F.broadcast(means))
    dx, dy = F.col("x") - F.col("mx"), F.col("y") - F.col("my")
    sums = c.agg(F.sum(F.col("w") * dx * dy).alias("sxy"), F.sum(F.col("w") * dx * dx).alias("sxx"),
                 F.sum(F.col("w") * dy * dy).alias("syy"), F.first("n").alias("n"),
                 ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    ok = (F.col("n") >= 2) & F.col("varies")
    return sums.select(F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


HIGH_COST_COLUMNS = ["patient_id", "age", "bmi", "smoker", "region", "medical_cost",
                     "treatment_cost", "treatment"]


def _rows_at_or_above(mc, ins, tr, threshold):
    # The threshold applies to medical_cost, so it filters the medical-cost
    # side before the join and the fact rows below it are never built.
    kept = mc.where(F.col("medical_cost") >= F.lit(threshold))
    return build_fact(kept, ins, tr).select(*HIGH_COST_COLUMNS)


def high_cost_approx(mc: DataFrame, ins: DataFrame, tr: DataFrame, p: float = 0.9,
                     rank_error: float = 0.01) -> DataFrame:
    """Fact rows with medical cost at or above a percentile found within a
    relative rank error, dearest first."""
    weighted = fact_row_weights(mc, ins, tr)
    t = approx_rank_value(weighted, "medical_cost", p, rank_error, weight="weight")
    if t is None:
        return build_fact(mc, ins, tr).select(*HIGH_COST_COLUMNS).limit(0)
    return _rows_at_or_above(mc, ins, tr, t).orderBy(F.col("medical_cost").desc())


def high_cost_exact(mc: DataFrame, ins: DataFrame, tr: DataFrame, p: float = 0.9) -> DataFrame:
    """Fact rows with medical cost at or above the exact interpolated
    percentile, dearest first, with the threshold on every row."""
    weighted = fact_row_weights(mc, ins, tr)
    t = interpolated_quantile(weighted, "medical_cost", p, weight="weight")
    cols = HIGH_COST_COLUMNS + ["threshold"]
    if t is None:
        return build_fact(mc, ins, tr).withColumn("threshold", F.lit(None).cast("double")).select(*cols).limit(0)
    return (_rows_at_or_above(mc, ins, tr, t).withColumn("threshold", F.lit(float(t)))
            .orderBy(F.col("medical_cost").desc()))

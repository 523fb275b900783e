"""What is overrepresented among the dearest fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.operators.quantiles import interpolated_quantile
from medlake.operators.reports import with_bands
from medlake.tables import stored

PERSONAL = ["age_group", "bmi_category", "smoker", "region"]


def high_cost_drivers(mc: DataFrame, ins: DataFrame, tr: DataFrame, p: float = 0.9) -> DataFrame:
    """Per ``factor`` and ``value``: fact rows, high-cost ones, their share and its ``lift`` over the share of all.

    High-cost rows are at or above the exact percentile ``p`` of medical cost.
    No fact row is built: a medical-cost row counts as often as its patient has
    insurance rows times treatment rows, and a treatment as often as its patient
    has medical-cost rows times insurance rows.  All factors but the treatment
    are counted in one pass.
    """
    key = F.col("patient_id").isNotNull()
    covered = ins.where(key).groupBy("patient_id").agg(F.count("*").alias("_ins"))
    treated = tr.where(key).groupBy("patient_id", "treatment").agg(F.count("*").alias("_tr"))
    n_treated = treated.groupBy("patient_id").agg(F.sum("_tr").alias("_all_tr"))
    rows = (with_bands(mc.where(key & F.col("medical_cost").isNotNull())).join(covered, "patient_id").join(n_treated, "patient_id")
            .select("patient_id", *PERSONAL, "medical_cost", "_ins", (F.col("_ins") * F.col("_all_tr")).alias("weight")))
    rows = stored(rows, "weighted-costs")
    threshold = interpolated_quantile(rows, "medical_cost", p, weight="weight")
    high = F.coalesce((F.col("medical_cost") >= F.lit(threshold)).cast("long"), F.lit(0))
    rows = rows.withColumn("_high", high)

    def counted(df: DataFrame, n, n_high) -> DataFrame:
        return df.groupBy("factor", "value").agg(F.sum(n).alias("fact_rows"), F.sum(n_high).alias("high_cost_rows"))

    values = F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in PERSONAL]))
    personal = counted(rows.select("weight", "_high", values.alias("v")).select("weight", "_high", "v.*"),
                       F.col("weight"), F.col("weight") * F.col("_high"))
    costs = rows.groupBy("patient_id").agg(F.sum("_ins").alias("_n"), F.sum(F.col("_ins") * F.col("_high")).alias("_n_high"))
    by_treatment = counted(treated.join(costs, "patient_id").withColumns({"factor": F.lit("treatment"), "value": F.col("treatment")}),
                           F.col("_tr") * F.col("_n"), F.col("_tr") * F.col("_n_high"))
    total = rows.agg((F.sum(F.col("weight") * F.col("_high")) / F.sum("weight")).alias("_share"))
    share = F.col("high_cost_rows") / F.col("fact_rows")
    return personal.unionAll(by_treatment).crossJoin(F.broadcast(total)).select(
        "factor", "value", "fact_rows", "high_cost_rows", share.alias("high_cost_share"), (share / F.col("_share")).alias("lift"))

"""Aggregates over the fact table computed without building the fact table.

The fact table holds, for every patient, the product M x I x T of its
medical-cost, insurance and treatment rows.  A report grouped by columns of
those feeds only needs, per patient and per group value of each feed, the row
count and the sum and non-null count of each measure: a measure of feed F
occurs in the fact once for every row combination of the other two feeds, so
its fact-level sum is ``sum_F * n_G * n_H``.

Each feed is therefore reduced to one row per (patient, group values) with a
map-side partial aggregate *before* any shuffle.  A patient with a tenth of
all treatment rows becomes a handful of rows, so the joins that follow are
small and balanced, and no row-level fact is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "patient_id"
_FEEDS = ("medical_cost", "insurance", "treatment")


def reduce_feed(df: DataFrame, feed: str, keys, measures) -> DataFrame:
    """One feed reduced to one row per (patient, group values): the row count
    ``_n_<i>`` and, per measure, its sum ``_s_<m>`` and non-null count
    ``_c_<m>``.  A map-side partial aggregate, so a hot patient is combined
    before the shuffle."""
    tag = _FEEDS.index(feed)
    aggs = [F.count(F.lit(1)).alias(f"_n_{tag}")]
    for m in measures:
        aggs += [F.sum(m).alias(f"_s_{m}"), F.count(m).alias(f"_c_{m}")]
    return df.where(F.col(KEY).isNotNull()).groupBy(KEY, *keys).agg(*aggs)


def _coarsen(reduced: DataFrame, feed: str, keys, measures) -> DataFrame:
    """A reduced feed re-reduced to fewer group columns."""
    tag = _FEEDS.index(feed)
    aggs = [F.sum(f"_n_{tag}").alias(f"_n_{tag}")]
    for m in measures:
        aggs += [F.sum(f"_s_{m}").alias(f"_s_{m}"), F.sum(f"_c_{m}").alias(f"_c_{m}")]
    return reduced.groupBy(KEY, *keys).agg(*aggs)


def fact_group_totals(sides: dict[str, DataFrame], keys: dict[str, list],
                      measures: dict[str, list], reduced: bool = False) -> DataFrame:
    """Fact-level sums and non-null counts per group, from the three feeds.

    ``sides`` maps each feed name (medical_cost, insurance, treatment) to a
    DataFrame that already carries any derived group columns -- or, with
    ``reduced=True``, to the output of :func:`reduce_feed` at a finer grain,
    which is then only re-summed (so several reports can share one scan of
    each feed).  ``keys`` and ``measures`` name, per feed, its group and
    measure columns.  Returns the group columns plus ``sum_<m>`` and
    ``count_<m>`` for every measure, and ``fact_rows``.
    """
    step = _coarsen if reduced else reduce_feed
    r = {feed: step(sides[feed], feed, keys.get(feed, []), measures.get(feed, [])) for feed in _FEEDS}
    joined = r["medical_cost"].join(r["insurance"], KEY).join(r["treatment"], KEY)
    counts = {feed: F.col(f"_n_{i}") for i, feed in enumerate(_FEEDS)}
    out = []
    for feed in _FEEDS:
        others = [counts[f] for f in _FEEDS if f != feed]
        weight = others[0] * others[1]
        for m in measures.get(feed, []):
            out += [F.sum(F.col(f"_s_{m}") * weight).alias(f"sum_{m}"),
                    F.sum(F.col(f"_c_{m}") * weight).alias(f"count_{m}")]
    out.append(F.sum(counts["medical_cost"] * counts["insurance"] * counts["treatment"]).alias("fact_rows"))
    group_cols = [k for feed in _FEEDS for k in keys.get(feed, [])]
    return joined.groupBy(*group_cols).agg(*out)


def weighted_values(reduced_mc: DataFrame, reduced_ins: DataFrame, reduced_tr: DataFrame,
                    value: str) -> DataFrame:
    """(value, weight) pairs of a medical-cost group column, weighted by fact
    rows, from reduced feeds (``value`` must be one of the medical-cost keys)."""
    ni = _coarsen(reduced_ins, "insurance", [], [])
    nt = _coarsen(reduced_tr, "treatment", [], [])
    return (reduced_mc.join(ni, KEY).join(nt, KEY)
            .select(F.col(value), (F.col("_n_0") * F.col("_n_1") * F.col("_n_2")).alias("weight")))


def fact_row_weights(medical_cost: DataFrame, insurance: DataFrame, treatment: DataFrame) -> DataFrame:
    """Medical-cost rows with ``weight``: how many fact rows each one yields
    (its patient's insurance rows times treatment rows).  Rows of patients
    without insurance or treatment have no fact rows and are dropped."""
    n_ins = insurance.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_ni"))
    n_tr = treatment.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_nt"))
    return (medical_cost.where(F.col(KEY).isNotNull())
            .join(n_ins, KEY).join(n_tr, KEY)
            .withColumn("weight", F.col("_ni") * F.col("_nt"))
            .drop("_ni", "_nt"))

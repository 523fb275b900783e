"""Edge cases of the bands, means, correlation and high-cost reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medlake.functions.bands import age_group, bmi_category
from medlake.functions.numbers import mean_half_away
from medlake.plans import cost_reports
from tests.helpers import feeds, ins_row, mc_row, tr_row, write_tables


def test_age_band_edges(spark):
    ages = [18, 19, 35, 36, 50, 51, 65, 66, -1, None, 0]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = {r.age: r.g for r in df.select("age", age_group(F.col("age")).alias("g")).collect()}
    assert got == {18: "0-18", 19: "19-35", 35: "19-35", 36: "36-50", 50: "36-50", 51: "51-65",
                   65: "51-65", 66: "66+", -1: "66+", None: "66+", 0: "0-18"}
    unknown = df.select(age_group(F.col("age"), "unknown").alias("g")).where("age = -1 or age is null")
    assert {r.g for r in unknown.collect()} == {"unknown"}


def test_bmi_category_edges(spark):
    df = spark.createDataFrame([(b,) for b in [18.4, 18.5, 24.99, 25.0, 29.9, 30.0, None]], "bmi double")
    got = [r.c for r in df.select(bmi_category(F.col("bmi")).alias("c")).collect()]
    assert got == ["Underweight", "Normal weight", "Normal weight", "Overweight", "Overweight",
                   "Obesity", "Obesity"]


@pytest.mark.parametrize("values, expected", [
    (["1.00", "1.01"], 1.01),       # 1.005 rounds away from zero
    (["-1.00", "-1.01"], -1.01),
    (["0.01", "0.00", "0.00"], 0.0),  # 0.00333
    (["2.00", "2.01", "2.01"], 2.01),  # 2.00666
])
def test_mean_rounds_half_away_from_zero_once(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(12,2)").alias("v"))
    agg = df.agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    assert agg.select(mean_half_away("s", "n").alias("m")).first().m == expected


def test_correlation_skips_incomplete_pairs(spark, tmp_path):
    mc = [mc_row(f"P{i}", bmi=float(x), cost=y) for i, (x, y) in enumerate([(1, 1), (2, 2), (3, 3)])]
    mc.append(mc_row("P9", bmi=None, cost=9))
    data = write_tables(spark, tmp_path, **feeds(
        medical_cost=mc, insurance=[ins_row(f"P{i}") for i in (0, 1, 2, 9)],
        treatment=[tr_row(f"P{i}") for i in (0, 1, 2, 9)]))
    assert cost_reports.bmi_cost_correlation(spark, data).first().correlation == pytest.approx(1.0)


def test_correlation_of_constant_is_null(spark, tmp_path):
    data = write_tables(spark, tmp_path, **feeds(
        medical_cost=[mc_row("A", bmi=20.0, cost=1), mc_row("B", bmi=20.0, cost=2)],
        insurance=[ins_row("A"), ins_row("B")], treatment=[tr_row("A"), tr_row("B")]))
    assert cost_reports.bmi_cost_correlation(spark, data).first().correlation is None


def _costs_one_to_ten(spark, tmp_path):
    pids = [f"P{i}" for i in range(1, 11)]
    return write_tables(spark, tmp_path, **feeds(
        medical_cost=[mc_row(p, cost=i) for i, p in enumerate(pids, 1)],
        insurance=[ins_row(p) for p in pids], treatment=[tr_row(p) for p in pids]))


def test_high_cost_exact_interpolates(spark, tmp_path):
    rows = cost_reports.high_cost_exact(spark, _costs_one_to_ten(spark, tmp_path)).collect()
    assert [float(r.medical_cost) for r in rows] == [10.0]
    assert rows[0].threshold == pytest.approx(9.1)


def test_high_cost_approx_stays_within_rank_error(spark, tmp_path):
    rows = cost_reports.high_cost_approx(spark, _costs_one_to_ten(spark, tmp_path)).collect()
    assert [float(r.medical_cost) for r in rows] == [10.0, 9.0]
    assert [r.medical_cost for r in rows] == sorted((r.medical_cost for r in rows), reverse=True)


def test_high_cost_weights_by_fact_rows(spark, tmp_path):
    # P1 (cost 1) has nine treatments, so nine of its ten fact rows sit low.
    data = write_tables(spark, tmp_path, **feeds(
        medical_cost=[mc_row("P1", cost=1), mc_row("P2", cost=2)],
        insurance=[ins_row("P1"), ins_row("P2")],
        treatment=[tr_row("P1")] * 9 + [tr_row("P2")]))
    rows = cost_reports.high_cost_exact(spark, data).collect()
    # positions 0..9, 0.9 * 9 = 8.1 -> between v(8) = 1 and v(9) = 2
    assert rows[0].threshold == pytest.approx(1.1)
    assert {r.patient_id for r in rows} == {"P2"}

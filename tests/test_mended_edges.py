"""Rebuilds, constants, long fractions and long lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from medlake.functions.dates import strict_timestamp
from medlake.operators.reports import bmi_cost_correlation
from tests.helpers import feeds, ins_row, mc_row, tr_row


def frames(spark, **tables):
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in feeds(**tables).items()}


@pytest.mark.parametrize("same", [{"bmi": 22.1}, {"cost": 101}])
def test_a_constant_has_no_correlation(spark, same):
    rows = [mc_row(f"P{i}", **({"bmi": 20.3 + i, "cost": 100 + 7 * i} | same)) for i in range(3)]
    f = frames(spark, medical_cost=rows, insurance=[ins_row(f"P{i}") for i in range(3)],
               treatment=[tr_row(f"P{i}") for i in range(3)])
    assert bmi_cost_correlation(f["medical_cost"], f["insurance"], f["treatment"]).first()[0] is None


def test_long_fractions_are_cut(spark):
    df = spark.createDataFrame([("2024-03-01 12:00:00.123456789",)], "t string")
    assert df.select(F.date_format(strict_timestamp(F.col("t")), "HH:mm:ss.SSSSSS")).first()[0] == "12:00:00.123456"

"""Jobs give the same instants whatever the caller's session time zone."""

from __future__ import annotations

import pytest

from medlake.plans import cleaning, maintenance
from medlake.streaming import payments


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def _epochs(df, col):
    return sorted(r[0] for r in df.selectExpr(f"unix_micros({col})").collect() if r[0] is not None)


def test_times_do_not_follow_the_session_zone(spark, small, new_york):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = (_epochs(cleaning.cast_treatment_columns(spark, small), "treatment_time"),
           _epochs(maintenance.stamp_patient_changes(spark, small), "last_change"),
           _epochs(payments.count_unprocessed_windows(spark, small), "window_start"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    ny = (_epochs(cleaning.cast_treatment_columns(spark, small), "treatment_time"),
          _epochs(maintenance.stamp_patient_changes(spark, small), "last_change"),
          _epochs(payments.count_unprocessed_windows(spark, small), "window_start"))
    assert utc == ny
    assert all(t % 86_400_000_000 == 0 for t in ny[0])  # midnight UTC

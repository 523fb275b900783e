"""Conflicting patient rows: which one is kept, where the others go, and what a rejected batch leaves."""

from __future__ import annotations

import datetime as dt

import pytest

from medlake import schemas
from medlake.operators.maintenance import ConflictingRowsError
from medlake.plans import maintenance
from medlake.tables import Warehouse
from tests.helpers import feeds, patient_row, write_tables


@pytest.fixture
def stored(spark):
    wh = Warehouse.fresh(spark, "upserts")
    wh.replace("patient", spark.createDataFrame([patient_row("A", "old"), patient_row("B", "old")], schemas.PATIENT))
    return wh


def test_the_fullest_then_greatest_row_is_kept(spark, stored):
    rows = [patient_row("A", "Ann"), patient_row("A", "Ann B"), patient_row("A", "Zoe", address=None),
            patient_row("C", "c", address=None, phone="9"), patient_row("C", "c", address="a", phone=None), patient_row("C", "c", address="a", phone=None)]
    out = maintenance.upsert_patients(stored, spark.createDataFrame(rows, schemas.PATIENT))
    assert {(r.patient_id, r.name, r.address) for r in out.collect()} == {("A", "Ann B", "a"), ("B", "old", "a"), ("C", "c", "a")}
    conflicts = [(r.patient_id, r.name, r.address, r.side) for r in stored.table("patient_conflicts").collect()]
    assert sorted(conflicts, key=str) == [("A", "Ann", "a", "source"), ("A", "Zoe", None, "source"), ("C", "c", None, "source")]


def test_a_rejected_batch_changes_nothing(spark, stored):
    rows = spark.createDataFrame([patient_row("A", "x"), patient_row("A", "y"), patient_row("C")], schemas.PATIENT)
    before = stored.table("patient").collect()
    with pytest.raises(ConflictingRowsError):
        maintenance.upsert_patients(stored, rows, on_conflict="fail")
    assert stored.table("patient").collect() == before and not stored.exists("patient_conflicts")


def test_patients_that_are_no_longer_sent_are_deleted(spark, tmp_path):
    data = write_tables(spark, tmp_path, **feeds(patient=[
        patient_row("gone", feed="2015-12-31"), patient_row("same", feed="2016-01-01"), patient_row("new", feed="2022-01-01"),
        patient_row("moved", feed="2019-01-01"), patient_row("moved", address="b", feed="2021-01-01")]))
    out = {r.patient_id: (r.address, r.last_change.year, r.deleted) for r in maintenance.stamp_patient_changes(spark, data).collect()}
    assert out == {"gone": ("a", 2024, True), "same": ("a", 2021, False), "new": ("a", 2024, False), "moved": ("b", 2024, False)}


def test_load_time_with_a_time_zone(spark, tmp_path):
    data = write_tables(spark, tmp_path, **feeds(patient=[patient_row("A")]))
    noon = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    out = maintenance.insert_patients_with_defaults(spark, data, noon)
    assert out.selectExpr("unix_timestamp(last_change)").first()[0] == noon.timestamp()

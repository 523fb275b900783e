"""Deleted patients leave feeds, fact table, landed lines and messages, also after a run that stopped."""

from __future__ import annotations

import pytest

from medlake.plans import erasure, privacy
from tests.helpers import feeds

GONE, STAYS, LANDED, UNKNOWN = "P0000000001", "P0000000002", "P0000000003", "P0000000009"
LINES = [("landing/patient/2017-01-01/a.csv", 1, "Name, Patient_ID "), ("landing/patient/2017-01-01/a.csv", 2, f"Ann, {LANDED} "),
         ("landing/patient/2015-01-01/b.csv", 1, "patient_id,name"), ("landing/patient/2015-01-01/b.csv", 2, f"{GONE},Bob"),
         ("landing/patient/2015-01-01/b.csv", 3, f"Bob,{GONE}"), ("landing/patient/2015-01-01/b.csv", 4, ""),
         ("landing/insurance/2018-01-01/c.csv", 1, "policy_number,patient_id"), ("landing/insurance/2018-01-01/c.csv", 2, f"1,{GONE}"),
         ("landing/insurance/2018-01-01/c.csv", 3, "1"), (None, 2, GONE), ("landing/insurance/2018-01-01/d.csv", 2, GONE)]
# Key and value of each message, and whether it stays.
MESSAGES = [(None, f"{GONE},x", False), (b" 1 ", "", False), (None, "0001", False), (None, " +1 ,2,Pending", False), (GONE.encode(), None, False),
            (None, None, True), (b"2", "2,1,1", True), (None, f"2,{GONE}", True), (b"\xff", "12345678901234567890", True), (b"-1", "9", True)]


def removed(report):
    return {r.table_name: (r.removed_rows, r.kept_rows) for r in report.collect()}


def check(wh):
    assert {r.patient_id for r in wh.table("fact").collect()} == {STAYS, LANDED, UNKNOWN}
    assert {r.patient_id for r in wh.table("treatment").collect()} == {STAYS, LANDED, UNKNOWN, None}
    assert sorted(r.stays for r in wh.table(erasure.MESSAGES).collect()) == [True] * 5
    left = {(r.file_name, r.line_number) for r in wh.table(erasure.FILES).collect()}
    assert {(f, n) for f, n, _ in LINES} - left == {("landing/patient/2015-01-01/b.csv", 2), ("landing/insurance/2018-01-01/c.csv", 2)}


def test_release_counts_patients_not_rows(spark):
    rows = spark.createDataFrame([("a", None, 1), ("b", None, 2), ("a", "x", 3), ("a", "x", 3), (None, "x", 4), ("c", "y", None), ("d", "y", 5)],
                                 "who string, trait string, cost int")
    assert sorted(r.cost or 0 for r in privacy.shared_by(rows, ["trait"], "who", 2).collect()) == [0, 1, 2, 5]
    assert privacy.shared_by(rows, ["trait"], "who", 1).count() == 6

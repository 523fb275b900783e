"""Jobs whose result is not one fixed SQL answer, checked against their rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from medlake.plans import cost_reports, maintenance
from medlake.plans.sqlfact import FACT_CTE
from tests.oracle import duck_rows, norm


def test_high_cost_approx_is_within_rank_error(spark, medium):
    _, costs = duck_rows(f"WITH {FACT_CTE} SELECT medical_cost FROM fact WHERE medical_cost IS NOT NULL "
                         "ORDER BY medical_cost", medium)
    values = [c[0] for c in costs]
    n = len(values)
    rows = cost_reports.high_cost_approx(spark, medium).collect()
    t = min(r.medical_cost for r in rows)
    ranks = [i + 1 for i, v in enumerate(values) if v == t]
    target = math.ceil(0.9 * n)
    assert min(abs(r - target) for r in ranks) <= 0.01 * n
    cols, expected = duck_rows(
        f"WITH {FACT_CTE} SELECT patient_id, age, bmi, smoker, region, medical_cost, treatment_cost, treatment "
        f"FROM fact WHERE medical_cost >= {t}", medium)
    assert Counter(tuple(norm(x) for x in r) for r in rows) == Counter(tuple(norm(x) for x in r) for r in expected)
    assert [r.medical_cost for r in rows] == sorted((r.medical_cost for r in rows), reverse=True)


def test_insert_with_defaults_stamps_the_load_time(spark, small):
    t = dt.datetime(2024, 5, 6, 7, 8, 9)
    got = maintenance.insert_patients_with_defaults(spark, small, load_time=t).collect()
    _, patients = duck_rows("SELECT patient_id, name, email FROM patient", small)
    assert Counter((r.patient_id, r.name, r.email) for r in got) == Counter(map(tuple, patients))
    assert {r.last_change for r in got} == {t}


def test_describe_lists_every_feed_column(spark, small):
    rows = maintenance.describe_warehouse(spark, small).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table, []).append((r.position, r.column, r.data_type))
    assert set(by_table) == {"patient", "medical_cost", "insurance", "treatment"}
    assert [c for _, c, _ in sorted(by_table["treatment"])] == [
        "patient_id", "treatment", "treatment_cost", "hospital", "date_of_treatment", "feed_date"]
    assert ("medical_cost", "decimal(12,2)") in {(c, d) for _, c, d in by_table["medical_cost"]}


def test_surrogate_keys_follow_the_natural_key(spark, small):
    rows = maintenance.add_treatment_surrogate_key(spark, small).collect()
    by_key = {}
    for r in rows:
        natural = (r.patient_id, r.treatment, r.hospital, r.date_of_treatment)
        by_key.setdefault(natural, set()).add(r.surrogate_key)
    assert all(len(v) == 1 for v in by_key.values())
    assert len({next(iter(v)) for v in by_key.values()}) == len(by_key)
    again = {r.surrogate_key for r in maintenance.add_treatment_surrogate_key(spark, small).collect()}
    assert again == {k for v in by_key.values() for k in v}

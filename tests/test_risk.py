"""Least squares against numpy, readmissions against comparing every two visits, and empty feeds."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from medlake.operators.visits import readmissions
from medlake.plans import risk
from tests.helpers import feeds, mc_row, write_tables


def people(kind):
    rng = random.Random(8)
    for k in range(200):
        age = rng.randrange(90)
        bmi = {"dependent": 10 + age / 2, "constant": 22.0}.get(kind, rng.uniform(15, 40))
        smoker = rng.choice(["yes", " YES", "no"]) if kind != "constant" else "no"
        region = "north" if kind == "one region" else rng.choice(["north", " South", "east", "lone" if k == 7 else "EAST"])
        yield mc_row(f"P{k}", age=age, bmi=bmi, smoker=smoker, region=region, cost=round(1000 + 40 * age + 9 * bmi ** 2 + rng.gauss(0, 500), 2))


@pytest.mark.parametrize("kind", ["plain", "one region", "dependent", "constant"])
def test_expected_costs_equal_least_squares(spark, kind):
    rows = [*people(kind)]
    odd = [mc_row("x", age=-1), mc_row("x", bmi=float("nan")), mc_row("x", bmi=None), mc_row("x", cost=None), mc_row("x", smoker="?"), mc_row("x", region=" "), mc_row("x", region=None)]
    frame, schema = feeds(medical_cost=rows + odd + rows[:3])["medical_cost"]
    used = [(r[0], r[2], r[4].strip().lower(), r[5].strip().lower(), float(r[6])) for r in rows + rows[:3]]
    regions = sorted({u[3] for u in used})
    x = np.array([[u[0], u[1], u[2] == "yes", *(u[3] == r for r in regions)] for u in used], float)
    fitted = x @ np.linalg.lstsq(x, np.array([u[4] for u in used]), rcond=None)[0]
    want = {u[:4]: f for u, f in zip(used, fitted)}
    out = risk.expected_costs(spark.createDataFrame(frame, schema)).collect()
    got = {(r.age, r.bmi, r.smoker, r.region): r.expected_cost for r in out}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 * 5000 for k in want)
    assert sum(r.cost_rows for r in out) == len(used)
    assert sum(r.cost_rows * (r.expected_cost - r.mean_cost) for r in out) == pytest.approx(0, abs=1e-3)


def test_readmissions_across_ranges(spark):
    rng = random.Random(1)
    day = lambda n: dt.date(1969, 11, 1) + dt.timedelta(n)
    visits = {(rng.choice("AB"), rng.choice(["x", "X", None]), day(rng.randrange(0, 4000, rng.choice([1, 7, 31])))) for _ in range(400)}
    for within in (1, 7, 30):
        want = {}
        for patient, hospital, at in visits:
            again = any(p == patient and 1 <= (d - at).days <= within for p, _, d in visits)
            n, followed = want.get(hospital, (0, 0))
            want[hospital] = n + 1, followed + again
        out = readmissions(spark.createDataFrame(sorted(visits, key=str), "patient_id string, hospital string, day date"), within)
        assert {r.hospital: (r.visits, r.followed_visits) for r in out.collect()} == want


def test_empty_feeds(spark, tmp_path):
    data = write_tables(spark, tmp_path, **feeds())
    for job in (risk.estimate_premiums, risk.high_cost_drivers, risk.coverage_shortfall):
        assert job(spark, data).count() == 0

"""The report pack holds exactly the values of the separate reports."""

from __future__ import annotations

import pytest

from medlake.plans import cost_reports

GROUP_COLUMNS = {"age_group", "treatment", "bmi_category", "smoker", "age", "children"}


def test_pack_equals_separate_reports(spark, medium):
    rows = cost_reports.cost_report_pack(spark, medium).collect()
    pack = {(r.report, r.group_1, r.group_2, r.metric): r.value for r in rows}
    expected = {}
    for name in ["cost_by_age_and_treatment", "cost_by_bmi", "cost_by_smoker", "premium_factors",
                 "cost_by_family_size"]:
        df = getattr(cost_reports, name)(spark, medium)
        keys = [c for c in df.columns if c in GROUP_COLUMNS]
        for r in df.collect():
            g = [None if r[k] is None else str(r[k]) for k in keys] + [None]
            for m in df.columns:
                if m not in keys:
                    expected[(name, g[0], g[1], m)] = None if r[m] is None else float(r[m])
    threshold = cost_reports.high_cost_exact(spark, medium).first().threshold
    expected[("high_cost_exact", None, None, "threshold")] = threshold
    assert pack.keys() == expected.keys()
    for k, v in expected.items():
        assert pack[k] == (None if v is None else pytest.approx(v)), k

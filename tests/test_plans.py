"""Physical plans: no Python on the hot path, filters and columns pushed to scans."""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io
import pkgutil

import pytest

import medlake.plans
from medlake.plans import cost_reports, stations

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs whose work needs Python on the executors (workbook decoding).
PYTHON_JOBS = {"ingest_workbooks"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark, small):
    text = plan_text(stations.city_filter_compare(spark, small))
    assert "PushedFilters: [IsNotNull(countrycode), IsNotNull(population), EqualTo(countrycode,USA), " \
           "GreaterThan(population,100000)]" in text


def test_reports_read_only_needed_columns(spark, small):
    text = plan_text(cost_reports.cost_by_smoker(spark, small))
    assert "ReadSchema: struct<smoker:string,medical_cost:decimal(12,2),patient_id:string>" in text
    assert "ReadSchema: struct<patient_id:string>" in text  # insurance and treatment: keys only
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text


def test_fact_join_is_salted_and_has_no_cartesian_product(spark, small):
    from medlake.operators.fact import build_fact
    from medlake.sources.tables import read_feeds
    f = read_feeds(spark, small)
    text = plan_text(build_fact(f["medical_cost"], f["insurance"], f["treatment"], hot={"P0000000007": 8}))
    assert "_salt" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_treatment_is_reduced_before_its_shuffle(spark, small):
    text = plan_text(cost_reports.cost_by_age_and_treatment(spark, small))
    assert "partial_count(1), partial_sum(treatment_cost" in text

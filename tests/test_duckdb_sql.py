"""Every job that has DuckDB SQL beside it gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import medlake.plans
from tests.oracle import assert_same


def _jobs_with_sql():
    out = []
    for info in pkgutil.iter_modules(medlake.plans.__path__):
        mod = importlib.import_module(f"medlake.plans.{info.name}")
        for name, fn in vars(mod).items():
            if not inspect.isfunction(fn) or fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] != ["spark", "data_dir"]:
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql:
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("job, sql", _jobs_with_sql())
def test_job_matches_duckdb_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), sql, medium)


@pytest.mark.parametrize("job, sql", _jobs_with_sql())
def test_job_matches_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd)

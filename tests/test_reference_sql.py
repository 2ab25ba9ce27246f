"""Each job that has reference SQL (a ``<NAME>_SQL`` constant beside it) returns the same rows."""

import importlib
import inspect
import os

import pytest

from tests.sqlcheck import assert_matches

PLAN_MODULES = [
    "feedpulse.plans.reports",
    "feedpulse.plans.loads",
    "feedpulse.plans.retention",
    "feedpulse.plans.experiments",
    "feedpulse.plans.alerts",
    "feedpulse.plans.forecasting",
    "feedpulse.plans.impact",
    "feedpulse.streaming.lifecycle",
]


def _pairs():
    out = []
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod_name and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_matches(job(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_matches(job(spark, odd), sql, odd)

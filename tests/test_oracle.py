"""Each job against its expected-result SQL on the sf0.01 extract."""

from __future__ import annotations

import os

import pytest

from starloom.plans import jobs
from starloom.plans.oracle import ORACLE_SQL

from .oracle_compare import duck, same_result

NAMES = sorted(n for n in ORACLE_SQL if callable(getattr(jobs, n, None)))


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, folder, con, name):
    ok, why = same_result(getattr(jobs, name)(spark, folder), con, ORACLE_SQL[name])
    assert ok, why

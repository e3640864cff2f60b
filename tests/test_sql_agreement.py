"""Every job that has a DuckDB statement of its result must agree with it,
column names included, on the small tables and on the tables with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import importlib
import os

import pytest

from clicktrail.plans import jobs
from tests.sql_compare import duck, rows_of_spark, rows_of_sql

SQL_MODULES = ("features", "quality", "reviews", "users")


def _statements() -> dict[str, str]:
    out = {}
    for mod in SQL_MODULES:
        m = importlib.import_module(f"clicktrail.operators.{mod}_sql")
        for name, value in vars(m).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                out[name.removesuffix("_SQL").lower()] = value
    return out


STATEMENTS = _statements()
FOLDERS = ("odd", "sf0.001")


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_agrees_with_statement(spark, data_root, connections, name, folder):
    data_dir = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, data_dir)
    cols, want = rows_of_sql(connections[folder], STATEMENTS[name])
    assert result.columns == cols
    got = rows_of_spark(result)
    assert len(got) == len(want)
    assert got == want

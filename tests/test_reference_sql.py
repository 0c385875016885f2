"""Every query with an exact answer equals its DuckDB reference statement."""

from __future__ import annotations

import importlib

import duckdb
import pytest

from shopstream.plans.reference_sql import available, reference_sql, register_tables
from tests.compare import assert_same

PLAN_MODULES = ["activity", "alerts", "capture", "collect", "dashboard", "orders", "sales", "topics"]


def _query(name):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"shopstream.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(medium_folder):
    con = duckdb.connect()
    register_tables(con, medium_folder)
    return con


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, duck, medium_folder, name):
    assert_same(_query(name)(spark, medium_folder), duck, reference_sql(name))

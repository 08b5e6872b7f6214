"""Each query with DuckDB SQL in kelpie/plans/sql returns the same rows as DuckDB running that
SQL over the same Parquet tables."""

import importlib
import os

import duckdb
import pytest

from helpers import assert_same_rows
from kelpie.plans.oracles import oracle_queries

PLAN_MODULES = ["kelpie.plans.chess", "kelpie.plans.loader", "kelpie.streaming.games", "kelpie.plans.courses", "kelpie.plans.tabular", "kelpie.plans.agents",
                "kelpie.plans.issues", "kelpie.plans.race"]


def plan_function(name):
    for mod in PLAN_MODULES:
        m = importlib.import_module(mod)
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck(tables_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_oracle(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    ours = plan_function(name)(spark, tables_dir).collect()
    theirs = duck(tables_dir, oracle_queries()[name])
    assert_same_rows(ours, theirs)

"""Every job that SQL can state exactly equals its brute-force DuckDB statement."""

import pytest

from cellwise import jobs
from cellwise.plans.sqltext import oracle_statements

from compare import assert_same_rows
from conftest import data

STATEMENTS = oracle_statements()
# Jobs that also run on the odd tables (nulls, repeated rows and keys).
ODD = ("feature_table", "feature_table_script", "clean_violations", "clean_permits", "load_quality_report",
       "latest_service_requests", "neighbourhood_fee_totals", "anchor_neighbour_pairs", "clean_crimes_script")


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb(spark, name, out_dir):
    fn = getattr(jobs, name)
    kwargs = {"out_dir": out_dir} if "out_dir" in fn.__code__.co_varnames else {}
    folder = data("sf0.01")
    assert_same_rows(fn(spark, folder, **kwargs), folder, STATEMENTS[name])


@pytest.mark.parametrize("name", ODD)
def test_matches_duckdb_on_odd_rows(spark, name, out_dir):
    fn = getattr(jobs, name)
    kwargs = {"out_dir": out_dir} if "out_dir" in fn.__code__.co_varnames else {}
    folder = data("odd")
    assert_same_rows(fn(spark, folder, **kwargs), folder, STATEMENTS[name])

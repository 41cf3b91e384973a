"""Every query with a DuckDB twin returns the same rows as its twin, on clean and on messy tables."""

import pytest

from .conftest import assert_same, odd_dir
from .oracle_cases import CASES


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, small_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_messy_tables(spark, name):
    fn, sql = CASES[name]
    d = odd_dir()
    assert_same(fn(spark, d), sql, d)

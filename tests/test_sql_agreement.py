"""Each query with DuckDB SQL beside it returns the same rows as that SQL,
on the small tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from opskpi import jobs
from opskpi.plans import sql as query_sql
from tests.helpers import assert_same_rows, duckdb_over

NAMES = query_sql.available()


def test_every_sql_file_names_a_query():
    assert NAMES
    for name in NAMES:
        assert callable(getattr(jobs, name)), name


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_small(spark, sf_small, name):
    actual = getattr(jobs, name)(spark, sf_small).toPandas()
    expected = duckdb_over(sf_small).execute(query_sql.load(name)).df()
    assert len(expected) > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_odd(spark, odd_dir, name):
    actual = getattr(jobs, name)(spark, odd_dir).toPandas()
    expected = duckdb_over(odd_dir).execute(query_sql.load(name)).df()
    assert_same_rows(actual, expected)

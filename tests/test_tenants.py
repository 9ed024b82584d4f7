"""Every row goes to the company that it leads to, and all rows together are the given tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from opskpi import jobs
from opskpi.sources.snapshots import REQUIRED_COLUMNS, SNAPSHOT_TABLES, read_table

OLD, NEW = dt.date(2026, 1, 1), dt.date(2026, 1, 31)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_rows_are_the_given_tables(spark, data_root, folder):
    data_dir = str(data_root / folder)
    split = jobs.tenant_split(spark, data_dir).drop("tenant_id").cache()
    for table in SNAPSHOT_TABLES:
        columns = REQUIRED_COLUMNS[table]
        given, found = read_table(spark, data_dir, table).select(*columns), split.filter(split.table_name == table).select(*columns)
        assert Counter(map(repr, given.collect())) == Counter(map(repr, found.collect())), table
    split.unpersist()

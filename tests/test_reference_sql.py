"""Every query that plain SQL can state is compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tillaudit import jobs
from tillaudit.operators import (
    finding_sources,
    master_data,
)
from tillaudit.plans import audit
from tillaudit.sources import config

from .conftest import assert_same_rows, data_root, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_summary_matches_reference_sql_but_for_the_refresh_time(spark, folder):
    root = data_root(folder)
    df = jobs.table_summary(spark, root).drop("last_refresh")
    assert_same_rows(df, duckdb_over(root), audit.TABLE_SUMMARY_WITHOUT_REFRESH_SQL)


def test_dormancy_report_matches_reference_sql_where_stores_go_dormant(spark):
    root = data_root("sf0.1")
    df = jobs.dormancy_report(spark, root)
    assert df.count() > 0
    assert_same_rows(df, duckdb_over(root), audit.DORMANCY_REPORT_SQL)

"""Every query with a SQL equivalent must match the result of running that SQL in DuckDB."""

import pytest

from cardwatch.plans.catalog import QUERIES
from cardwatch.plans.sql import equivalent_sql
from tests.support.compare import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize("name", [name for name in QUERIES if equivalent_sql(name)])
def test_query_matches_equivalent_sql(spark, data_dir, name):
    expected = run_duckdb_query(data_dir, equivalent_sql(name))
    assert expected, "the tables should give every query something to find"
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)

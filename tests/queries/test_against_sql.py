"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from hearthline.queries.cross_check import has_sql
from tests.helpers import all_queries, assert_same_rows, by_sql


@pytest.mark.parametrize("name", [name for name in all_queries() if has_sql(name)])
def test_query_matches_reference_sql(results, name):
    assert_same_rows(results[name], by_sql(name, results.data_dir))

"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import re
from importlib.resources import files

from panelstats.queries.index import all_queries
from tests.support import assert_same_rows, physical_plan, parametrize_queries

SQL_DIR = files("panelstats.queries") / "sql"
QUERIES_WITH_SQL = [
    query
    for name, query in all_queries().items()
    if (SQL_DIR / f"{name}.sql").is_file()
]
UNPARTITIONED_WINDOW = r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"


@parametrize_queries(*QUERIES_WITH_SQL)
def test_query_matches_reference_sql(query, result, by_sql):
    expected = by_sql(query.__name__)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    plan = physical_plan(result)
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert forbidden_operator not in plan
    assert not re.search(UNPARTITIONED_WINDOW, plan)

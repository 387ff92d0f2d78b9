"""Every query that has reference SQL returns exactly what the SQL states."""

import os

import pytest

from compare import compare, duckdb_over
from dimforge.plans import queries as Q
from dimforge.plans.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    source_dir = os.path.join(data_root, folder)
    con = duckdb_over(source_dir)
    problems = compare(getattr(Q, name)(spark, source_dir), con, SQL[name])
    assert not problems, "\n".join(problems)

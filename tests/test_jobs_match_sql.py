"""Check every deterministic job against its reference SQL on small, edge-case and empty inputs."""

import re

import pytest

from offblock.plans.catalog import JOBS
from offblock.plans.sql import has_sql, load_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_sql_without_cross_joins(spark, request, capsys, name, data):
    data_dir = request.getfixturevalue(data)
    result = JOBS[name](spark, data_dir)
    assert_matches_sql(result, load_sql(name), data_dir)
    result.explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)

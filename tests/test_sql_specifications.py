"""Test that every job with a reference SQL query returns the same result as that query."""

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from tillhouse.plans.registry import JOBS


@pytest.mark.job
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(outcome, data_dir, name):
    assert_matches_sql(outcome, get_reference_sql(name), data_dir)

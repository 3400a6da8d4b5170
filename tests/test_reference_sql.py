"""Every job with reference SQL returns what the SQL states, on a regular
table folder and on one full of nulls, repeated rows and repeated keys."""

import pytest

from riverbed.jobs import JOBS, reference_sql
from tests.compare import assert_same_rows, duck

CHECKED = sorted(n for n in JOBS if reference_sql(n))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), duck(sf001), reference_sql(name))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), duck(odd), reference_sql(name))

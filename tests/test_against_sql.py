"""Compare each job with its reference SQL, if any, on sample, edge-case and empty tables."""

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from tramita.jobs import JOBS


def run_case(spark, folder, name, data):
    assert_matches_sql(JOBS[name](spark, data), data, get_reference_sql(name))


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(outcome, name, data):
    outcome()

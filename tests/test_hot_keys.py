"""Verify that plans for large, skewed tables give the same results as plans for small tables."""

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from tramita.jobs import JOBS
from tramita.operators import joins

SKEW_RESISTANT_JOBS = """
    annexes_to_file attendance_books authority_filing_run conflicting_contracts double_filings
    filing_error_patterns near_duplicate_employees pending_form_defects portal_run_with_pulls
    refiling_risks shared_staff_site_groups signed_safety_kits site_compliance_scorecard
    stream_document_confirmations terminated_still_on_roster terminations_to_file
    unsigned_documents worker_identity_clusters
""".split()


@pytest.fixture(scope="module", autouse=True)
def every_table_is_large_and_every_repeated_key_is_hot():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SMALL_TABLE_BYTES", 0)
        patch.setattr(joins, "ONE_TASK_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_SLICE", 1)
        patch.setattr(joins, "ONE_TASK_MULTIPLIED_BYTES", 0)
        patch.setattr(joins, "MAX_SLICES", 3)
        patch.setattr(joins, "PROBE_SHARE", 1.0)
        yield


def run_case(spark, folder, name, data):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(JOBS[name](spark, data), data, get_reference_sql(name))


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize("name", SKEW_RESISTANT_JOBS)
def test_job_matches_reference_sql_with_salted_hot_keys(outcome, name, data):
    outcome()

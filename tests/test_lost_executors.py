"""Verify that jobs return exact results when shuffle output is repeatedly lost mid-run."""

from threading import Event, Thread

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from tramita.jobs import JOBS

LOSSES, SECONDS_APART = 20, 1


@pytest.fixture(scope="module", autouse=True)
def repeated_losses(spark):
    """Simulate executor loss by repeatedly unregistering the only executor's shuffle output."""
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output():
        for _ in range(LOSSES):
            if not stop_event.wait(SECONDS_APART):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


def run_case(spark, folder, name, data):
    assert_matches_sql(JOBS[name](spark, data), data, get_reference_sql(name))


@pytest.mark.parametrize("data", ["sample"])
@pytest.mark.parametrize(
    "name",
    [
        "signed_safety_kits",
        "terminations_to_file",
        "portal_status_upsert",
        "worker_identity_clusters",
        "stream_stuck_filings",
    ],
)
def test_job_recovers_from_lost_shuffle_output(outcome, name, data):
    outcome()

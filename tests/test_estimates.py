"""Check that approximation and sampling jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from tests.rows import make_folder_document
from tests.support import run_sql, to_sorted_tuples, write_tables
from tramita.plans.authority.sql import FILING_ROWS
from tramita.plans.compliance import arrivals
from tramita.plans.compliance.sql import EXACT_WORKERS_DOCUMENTED, SORTED_LANDING_LAGS
from tramita.plans.quality.dates import filing_id_samples
from tramita.plans.quality.ruts import frequent_folder_ruts
from tramita.plans.quality.sql import FOLDER_RUT_COUNTS
from tramita.sources.store import Store


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write skewed data (one RUT has a third of the rows) with too many keys to sketch exactly."""

    def make_document(n):
        rut = "bulk" if n % 3 == 0 else "busy" if n % 99 == 1 else str(n)
        return make_folder_document(
            rut=rut, flog=f"2025-0{1 + n % 4}-{1 + n % 27:02} 10:{n % 59:02}:00"
        )

    rows = [make_document(n) for n in range(120_000)]
    return write_tables(tmp_path_factory.mktemp("crowded"), folder_report=rows)


@pytest.fixture(params=["sample", "awkward", "crowded", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def test_landing_lag_quantiles_are_within_rank_tolerance(spark, data):
    exact = {
        (r["tenant"], r["endpoint"]): r["lags"]
        for r in run_sql(data, SORTED_LANDING_LAGS)
    }
    for row in arrivals.approx_landing_lag_quantiles(spark, data).collect():
        lags = exact.pop((row.tenant, row.endpoint))
        assert (row.documents, row.max_lag) == (len(lags), lags[-1])
        tolerance = 0.002 * len(lags) + 1
        for quantile, lag in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )
    assert not exact


def test_worker_counts_are_within_five_percent(spark, data):
    exact = {
        tuple(row.values())[:4]: row for row in run_sql(data, EXACT_WORKERS_DOCUMENTED)
    }
    for row in arrivals.approx_workers_documented(spark, data).collect():
        expected = exact.pop(row[:4])
        for name in ("workers", "workers_to_date"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)
    assert not exact


def test_stored_sketches_can_be_merged_across_groups(spark, crowded, output):
    arrivals.approx_workers_documented(spark, crowded, output=output)
    sketches_df = Store(spark, output).read_latest(arrivals.WORKER_SKETCHES)
    (worker_count,) = sketches_df.agg(
        hll_sketch_estimate(hll_union_agg("sketch"))
    ).first()
    assert worker_count == pytest.approx(
        len(run_sql(crowded, FOLDER_RUT_COUNTS)), rel=0.05
    )


def test_frequent_ruts_include_heavy_hitters_and_exclude_rare_keys(spark, data):
    estimates = {row[:2]: row for row in frequent_folder_ruts(spark, data).collect()}
    for expected in run_sql(data, FOLDER_RUT_COUNTS):
        row_count = expected["n_rows"]
        total = expected["tenant_rows"]
        if estimate := estimates.pop(
            (expected["tenant"], expected["worker_key"]), None
        ):
            assert row_count >= 0.005 * total and estimate.tenant_rows == total
            assert abs(estimate.est_rows - row_count) <= 0.005 * total
        else:
            assert row_count < 0.01 * total
    assert not estimates


def test_samples_are_source_rows_numbered_per_flow(spark, data):
    columns = ["flow", "rut", "raw_date", "event_date", "filing_id"]
    rows = [tuple(row[name] for name in columns) for row in run_sql(data, FILING_ROWS)]
    samples_df = filing_id_samples(spark, data)
    assert Counter(to_sorted_tuples(samples_df, *columns)) <= Counter(rows)
    flow_counts = sorted(Counter(row[0] for row in rows).items())
    expected = [
        (flow, n + 1) for flow, count in flow_counts for n in range(min(count, 5))
    ]
    assert to_sorted_tuples(samples_df, "flow", "sample_no") == expected

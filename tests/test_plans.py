"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.rows import make_folder_document, make_post, result
from tests.support import get_physical_plan
from tramita.jobs import JOBS
from tramita.operators import joins

# Operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

SHUFFLE_COUNTS = {
    "late_documents": 0,
    "approx_landing_lag_quantiles": 1,
    "date_parse_profile": 1,
    "expiring_contracts": 1,
    "frequent_folder_ruts": 1,
    "report_header_drift": 1,
    "rut_validity_audit": 1,
    "sites_without_transfer": 1,
    "successful_filing_ids": 1,
    "continuous_service": 2,
    "employee_match_audit": 2,
    "exit_paperwork_check": 2,
    "filings_awaiting_hire": 2,
    "hire_signature_lag": 2,
    "latest_worker_documents": 2,
    "ledger_reconciliation": 2,
    "report_stamp_gate": 2,
}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write_plan)
    return plans


@pytest.fixture
def plans_at_scale(spark, written_plans, monkeypatch, configure):
    """Capture the plans for writes and hot key detection, treating every table as large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for threshold_name in (
        "SMALL_TABLE_BYTES",
        "ONE_TASK_BYTES",
        "ONE_TASK_MULTIPLIED_BYTES",
    ):
        monkeypatch.setattr(joins, threshold_name, 0)
    find_hot_keys = joins._hot_keys

    def capture_hot_key_plan(join_keys, counts_df):
        written_plans.append(get_physical_plan(counts_df))
        return find_hot_keys(join_keys, counts_df)

    monkeypatch.setattr(joins, "_hot_keys", capture_hot_key_plan)
    return written_plans


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")
    configure("spark.sql.debug.maxToStringFields", "100")


def get_scanned_columns(table, plans):
    """Return the columns read by each scan of an input table."""
    scan_lines = [
        line
        for plan in plans
        for line in plan.splitlines()
        if f"{table}.parquet" in line
    ]
    return [re.findall(r"(\w+):", line.split("ReadSchema: ")[1]) for line in scan_lines]


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_report_has_no_joins_and_expected_shuffle_count(spark, sample, name):
    plan = get_physical_plan(JOBS[name](spark, sample))
    assert plan.count("Exchange") == SHUFFLE_COUNTS[name]
    assert "Join" not in plan and "SinglePartition" not in plan


def test_monthly_run_fully_scans_each_document_report_once(
    spark, sample, written_plans
):
    JOBS["monthly_portal_run"](spark, sample)
    for table in ("signature_report", "folder_report"):
        full_scan_columns, tenant_scan_columns = get_scanned_columns(
            table, written_plans
        )
        assert "landed_at" not in full_scan_columns and tenant_scan_columns == [
            "tenant"
        ]
    assert not [name for name in FORBIDDEN_OPERATORS if name in "".join(written_plans)]


def test_authority_run_scans_each_report_and_ledger_once(spark, sample, written_plans):
    JOBS["authority_filing_run"](spark, sample)
    (contract_columns,) = get_scanned_columns("contract_report", written_plans)
    assert not {"nombres", "rem_afp"} & set(contract_columns)
    assert len(get_scanned_columns("termination_report", written_plans)) == 1
    assert len(get_scanned_columns("filing_ledger", written_plans)) == 1
    assert not [name for name in FORBIDDEN_OPERATORS if name in "".join(written_plans)]


@pytest.mark.parametrize(
    ("name", "options", "table", "scans"),
    [
        ("backfill_portal_months", {"months_per_load": 1}, "folder_report", 1),
        ("authority_filing_run", {}, "employee_report", 2),
        ("unsigned_documents", {}, "signature_report", 2),
        ("double_filings", {}, "filing_ledger", 2),
        ("filing_error_patterns", {}, "filing_ledger", 2),
        ("conflicting_contracts", {}, "contract_report", 2),
        ("refiling_risks", {}, "filing_ledger", 2),
    ],
)
def test_large_tables_are_not_rescanned_per_load_or_for_hot_key_detection(
    spark, tables, plans_at_scale, name, options, table, scans
):
    documents = [
        make_folder_document(flog=f"2025-0{month}-05 10:00:00") for month in (7, 8)
    ]
    result_df = JOBS[name](spark, tables(folder_report=documents), **options)
    assert (
        len(get_scanned_columns(table, [*plans_at_scale, get_physical_plan(result_df)]))
        == scans
    )


def test_confirmation_job_counts_keys_once_and_scans_join_sides_separately(
    spark, tables, plans_at_scale
):
    data_dir = tables(
        folder_report=[make_folder_document()],
        result_posts=[make_post(1, "portal", result())],
    )
    assert JOBS["stream_document_confirmations"](spark, data_dir).count() == 1
    # Expect one scan to deduplicate, one to count keys, and one for each side of the join.
    pushed_filters = re.findall(
        r"PushedFilters: (.*), ReadSchema", "".join(plans_at_scale)
    )
    assert ["is_document" in filters for filters in pushed_filters] == [
        False,
        False,
        True,
        True,
    ]


def test_dossier_entries_are_preaggregated_before_final_shuffle_and_collected_after(
    spark, awkward, written_plans
):
    JOBS["worker_dossiers"](spark, awkward)
    post_shuffle, pre_shuffle = written_plans[-1].split("Exchange", maxsplit=1)
    assert "collect_list" in post_shuffle and "collect_list" not in pre_shuffle
    assert post_shuffle.count("Sort [") == 1 and "HashAggregate" not in post_shuffle
    assert (
        "partial_count" in pre_shuffle
        and "partial_min" in pre_shuffle
        and "Join" not in pre_shuffle
    )


def test_rejected_tenants_are_filtered_out_without_join(spark, tables, plans_at_scale):
    data_dir = tables(
        folder_report=[
            make_folder_document(),
            make_folder_document(tenant="sur", flog="ayer"),
        ]
    )
    assert JOBS["folder_settlements"](spark, data_dir).count() == 1
    assert not re.search(r"Join \[tenant", "".join(plans_at_scale))
    assert len(get_scanned_columns("requirement_catalogue", plans_at_scale)) == 1


def test_period_type_and_route_filters_are_pushed_down(spark, sample, written_plans):
    JOBS["portal_uploads_pending"](spark, sample)
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: (.*), ReadSchema", "".join(written_plans))
    )
    assert pushed_filters.count("GreaterThanOrEqual(flog,2025-09-01 00:00:00)") == 2
    assert (
        "In(tipo_documento" in pushed_filters
        and "EqualTo(route,portal)" in pushed_filters
    )


def test_filter_is_pushed_down_through_accent_insensitive_lookups(spark, sample):
    hires_df = JOBS["lookup_rule_chain"](spark, sample).filter("flow = 'alta'")
    assert "EqualTo(flow,alta)" in get_physical_plan(hires_df)


def test_placeholder_contact_rows_are_limited_before_shuffle(
    spark, awkward, written_plans
):
    JOBS["worker_identity_clusters"](spark, awkward)
    assert re.search(r"WindowGroupLimit .* Partial", written_plans[0])

"""Test that streaming output is independent of arrival order, batching, failures and restarts."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, date_add, lit, spark_partition_id

from tests.awkward import MALFORMED_TIMESTAMPS, EdgeCaseTableGenerator
from tests.rows import NOON, attempt, make_folder_document, hire, make_post, result
from tests.support import (
    append_rows,
    assert_matches_sql,
    count_scanned_rows,
    to_sorted_tuples,
    write_tables,
)
from tramita.jobs import JOBS
from tramita.plans.authority.filing_run import hires_to_file
from tramita.plans.results.ledger import compact_filing_ledger
from tramita.plans.results.recording import QUARANTINED_POSTS, record_hire_results
from tramita.sources.files import Folder
from tramita.sources.schemas import SCHEMAS
from tramita.sources.scratch import scratch_path
from tramita.sources.store import Load, Store
from tramita.streaming import documents, results, runner, sql
from tramita.streaming.seen import SeenRowStore

STREAMING_TABLES = (
    "signature_report",
    "folder_report",
    "report_pulls",
    "filing_ledger",
    "result_posts",
)

# Maps each output directory to when its next load should fail: "before" or "after" publishing.
STOPS = {}


@pytest.fixture(scope="module", autouse=True)
def stoppable_publishing():
    original_rename = Folder.rename

    def rename_with_injected_failure(folder, target):
        failure_point = STOPS.pop(str(Path(target.path).parent), None)
        if failure_point != "before":
            original_rename(folder, target)
        if failure_point:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_with_injected_failure)
        yield


def run_case(spark, folder, name):
    rows_by_table = EdgeCaseTableGenerator(seed=4).all_tables()
    output = str(folder / "output")
    data_dir = write_tables(
        folder / "data", requirement_catalogue=rows_by_table["requirement_catalogue"]
    )
    for table in STREAMING_TABLES:
        random.Random(0).shuffle(rows_by_table[table])

    def append_chunk(chunk_index):
        for table in STREAMING_TABLES:
            append_rows(data_dir, table, rows_by_table[table][chunk_index::3])

    def run_stream():
        return JOBS[name](spark, data_dir, output=output, files_per_batch=2)

    for chunk_index, failure_point in enumerate(["after", "before"]):
        append_chunk(chunk_index)
        STOPS[output] = failure_point
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()
    append_chunk(2)
    run_stream()
    assert_matches_sql(run_stream(), data_dir, getattr(sql, name.upper()))
    assert [load.number for load in Store(spark, output).loads()] == [1, 2, 3]


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_handles_out_of_order_input_and_publish_failures(outcome, name):
    outcome()


def test_batch_cleans_up_intermediate_results(spark, tables, output):
    scratch_dir = Folder(spark, scratch_path(spark, "step").rpartition("/")[0])
    existing_steps = scratch_dir.find("step-*")
    results.stream_stuck_filings(
        spark, tables(filing_ledger=[attempt()]), output=output
    )
    assert Store(spark, output).loads() and scratch_dir.find("step-*") == existing_steps


def test_late_arriving_post_merges_two_sessions(spark, tables, output):
    def make_post_at(minutes):
        return make_post(
            minutes, "portal", result(), received_at=NOON + timedelta(minutes=minutes)
        )

    data_dir = tables(result_posts=[make_post_at(0), make_post_at(60)])
    assert results.stream_upload_sessions(spark, data_dir, output=output).count() == 2
    append_rows(data_dir, "result_posts", [make_post_at(30), make_post_at(0)])
    sessions_df = results.stream_upload_sessions(spark, data_dir, output=output)
    assert to_sorted_tuples(sessions_df) == [
        ("norte", NOON, NOON + timedelta(hours=1), 3, 3, 3)
    ]


def test_late_arriving_success_clears_stuck_filing(spark, tables, output):
    timestamps = [NOON + timedelta(days) for days in (1, 2, 3, 3)]
    data_dir = tables(
        filing_ledger=[attempt(estado="Error", fecha_carga=ts) for ts in timestamps]
    )
    assert to_sorted_tuples(
        results.stream_stuck_filings(spark, data_dir, output=output), "attempts"
    ) == [(3,)]
    append_rows(data_dir, "filing_ledger", [attempt()])
    assert results.stream_stuck_filings(spark, data_dir, output=output).isEmpty()


def test_stuck_filings_reflect_recorded_results(spark, tables, tmp_path, output):
    def make_post_at(days, status):
        return make_post(
            days, "alta", result(estado=status), received_at=NOON + timedelta(days)
        )

    def record_and_run_stream(*posts):
        append_rows(data_dir, "result_posts", posts)
        record_hire_results(spark, data_dir, ledger=ledger_dir)
        return results.stream_stuck_filings(
            spark, data_dir, ledger=ledger_dir, output=output
        )

    data_dir = tables(filing_ledger=[attempt(estado="Error")])
    ledger_dir = str(tmp_path / "ledger")
    assert record_and_run_stream().isEmpty()
    stuck_df = record_and_run_stream(make_post_at(1, "Error"), make_post_at(2, "Error"))
    assert to_sorted_tuples(stuck_df, "flow", "ledger_key", "attempts") == [
        ("alta", "1-9_2025-09-01", 3)
    ]
    assert record_and_run_stream(make_post_at(3, "OK")).isEmpty()


def test_reads_input_table_partitioned_by_tenant(spark, tmp_path):
    for table in ("signature_report", "requirement_catalogue"):
        append_rows(tmp_path, table, [])
    df = spark.createDataFrame(
        [make_folder_document(tenant="007")], SCHEMAS["folder_report"]
    )
    df.write.partitionBy("tenant").parquet(str(tmp_path / "folder_report.parquet"))
    for job in (documents.stream_documents_to_file, JOBS["folder_settlements"]):
        assert to_sorted_tuples(job(spark, str(tmp_path)), "tenant", "flog") == [
            ("007", NOON)
        ]


def test_filing_run_reads_ledger_written_by_stream(spark, tables, output):
    posts = [make_post(1, "alta", result()), make_post(2, "alta")]
    data_dir = tables(
        contract_report=[hire(), hire(rut_trabajador="2-7")], result_posts=posts
    )
    results.stream_results_to_ledger(spark, data_dir, output=output)
    assert to_sorted_tuples(
        hires_to_file(spark, data_dir, ledger=output), "RUT_TRABAJADOR"
    ) == [("2-7",)]
    assert to_sorted_tuples(
        Store(spark, output).read_all(QUARANTINED_POSTS), "verdict"
    ) == [("empty",)]


def test_rows_with_malformed_timestamps_are_quarantined(spark, awkward, output):
    documents.stream_documents_to_file(spark, awkward, output=output)
    quarantined_df = Store(spark, output).read_all(documents.MALFORMED_ROWS)
    assert to_sorted_tuples(quarantined_df, "raw_flog") == sorted(
        (flog,) for flog in MALFORMED_TIMESTAMPS * 2
    )


def test_quarantine_scans_only_malformed_rows_and_preserves_duplicates(
    spark, tables, monkeypatch, output
):
    def count_and_write(load, outputs):
        scan_counts.update(
            {table.name: count_scanned_rows(df) for table, df in outputs.items()}
        )
        original_write(load, outputs)

    original_write, scan_counts = Load.write, {}
    monkeypatch.setattr(Load, "write", count_and_write)
    # The unparseable log timestamp is synthetic test data.
    bad_timestamp_rows = [
        make_folder_document(flog="ayer", rut=None),
        make_folder_document(flog=None),
    ]
    folder_rows = [make_folder_document(rut=rut) for rut in (None, "1-9", "2-7")]
    data_dir = tables(folder_report=[*bad_timestamp_rows, *folder_rows] * 2)
    records_df = documents.stream_documents_to_file(spark, data_dir, output=output)
    quarantined_df = Store(spark, output).read_all(documents.MALFORMED_ROWS)
    assert to_sorted_tuples(records_df, "worker_key") == [(None,), ("1-9",), ("2-7",)]
    assert to_sorted_tuples(quarantined_df, "rut", "raw_flog") == [(None, "ayer")] * 2
    assert (scan_counts["quarantine"], scan_counts["records"]) == (2, 3)


def test_batch_and_streaming_jobs_share_ledger(spark, tables, output):
    data_dir = tables(result_posts=[make_post(1, "alta", result())])
    record_hire_results(spark, data_dir, ledger=output)
    append_rows(data_dir, "result_posts", [make_post(2, "alta", result(rut="2-7"))])
    results.stream_results_to_ledger(spark, data_dir, output=output)
    assert to_sorted_tuples(
        compact_filing_ledger(spark, data_dir, ledger=output), "copies"
    ) == [(1,), (1,)]

    append_rows(
        data_dir,
        "result_posts",
        [make_post(3, "alta", result()), make_post(1, "alta", result())],
    )
    appended_df = results.stream_results_to_ledger(spark, data_dir, output=output)
    assert to_sorted_tuples(appended_df, "post_id") == [(1,), (2,), (3,)]


def test_stream_raises_when_its_loads_exist_without_checkpoint(spark, empty, output):
    (Path(output) / "load=000001" / "_batch-0").mkdir(parents=True)
    with pytest.raises(ValueError, match="not its checkpoint"):
        results.stream_upload_sessions(spark, empty, output=output)


def test_document_batch_prunes_unaffected_month_partitions(spark, tables, output):
    data_dir = tables(
        folder_report=[
            make_folder_document(flog="2025-01-05 10:00:00"),
            make_folder_document(),
        ]
    )
    documents.stream_documents_to_file(spark, data_dir, output=output)
    (january_file,) = Path(output).glob(
        "load=*/table=records/month=2025-01-01/*/*.parquet"
    )
    # Deliberately corrupt the file so that any attempt to read it fails.
    january_file.write_text("deliberately not Parquet")

    append_rows(
        data_dir,
        "folder_report",
        [make_folder_document(), make_folder_document(rut="2-7")],
    )
    records_df = documents.stream_documents_to_file(spark, data_dir, output=output)
    assert to_sorted_tuples(
        records_df.filter("month = '2025-09-01'"), "worker_key"
    ) == [("1-9",), ("2-7",)]


def test_batch_reads_dedup_state_only_for_its_days_and_tenants(spark, output):
    def add_batch(batch_id, *rows):
        return seen_store.add(
            spark.createDataFrame(list(rows), "tenant string, on date"), batch_id
        )

    seen_store = SeenRowStore(Store(spark, output), day=col("on"))
    today = NOON.date()
    add_batch(
        0, ("sur", today), *[("norte", today - timedelta(days=n)) for n in range(60)]
    )
    new_df, existing_df = add_batch(1, ("norte", today), ("este", today))
    assert (to_sorted_tuples(new_df), to_sorted_tuples(existing_df)) == (
        [("este", today)],
        [("norte", today)],
    )
    assert len(existing_df.inputFiles()) == 1


def test_filtering_new_rows_by_kind_scans_only_matching_rows(spark, configure, output):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    seen_store = SeenRowStore(
        Store(spark, output), day=col("on"), kinds={"is_low": col("id") < 10}
    )
    date_col = date_add(lit(NOON.date()), (col("id") % 2).cast("int"))
    new_df, _ = seen_store.add(
        spark.range(100).withColumns({"tenant": lit("sur"), "on": date_col}), 0
    )
    assert (
        count_scanned_rows(new_df.filter("is_low")),
        count_scanned_rows(new_df.filter("NOT is_low")),
    ) == (10, 90)


def test_confirmations_handle_nulls_and_duplicates_across_batches(
    spark, tables, output
):
    folder_rows = [
        make_folder_document(),
        make_folder_document(rut=None),
        make_folder_document(nombre_documento=None),
    ]
    posts = [
        make_post(
            None, "portal", result(), result(rut=None), result(nombre_documento=None)
        )
    ]
    data_dir = tables(folder_report=folder_rows * 2, result_posts=posts * 2)
    for next_folder_rows, next_posts in [
        ([], []),
        (folder_rows, [*posts, make_post(1, "portal", result())]),
    ]:
        documents.stream_document_confirmations(spark, data_dir, output=output)
        append_rows(data_dir, "folder_report", next_folder_rows)
        append_rows(data_dir, "result_posts", next_posts)
    confirmations_df = documents.stream_document_confirmations(
        spark, data_dir, output=output
    )
    assert to_sorted_tuples(confirmations_df, "worker_key", "post_id") == [
        ("1-9", None),
        ("1-9", 1),
    ]


def test_new_rows_are_read_only_from_current_batch_files(spark, output):
    def add_batch(batch_id, *rows):
        return seen_store.add(
            spark.createDataFrame(list(rows), "tenant string, on date, n int"), batch_id
        )

    seen_store = SeenRowStore(Store(spark, output), day=col("on"))
    today = NOON.date()
    add_batch(0, ("sur", today, None))
    new_rows = [(None, today, 1), ("sur", None, 1), ("sur", today, 1)]
    new_df, _ = add_batch(1, ("sur", today, None), *new_rows, *new_rows)
    assert to_sorted_tuples(new_df) == new_rows
    assert [runner.CHECKPOINT in path for path in new_df.inputFiles()] == [True, True]


def test_batch_retry_ignores_orphaned_files_from_killed_attempt(spark, output):
    seen_store = SeenRowStore(Store(spark, output), day=col("on"))
    df = spark.createDataFrame([("sur", NOON.date())], "tenant string, on date")
    seen_store.add(df, 0)
    (file,) = Path(output).rglob("part-*.parquet")
    # Simulate the output of a task that committed before its job was killed.
    task_dir = (
        file.parent.parent
        / "_temporary/0/task_202509101200_0001_m_000000"
        / file.parent.name
    )
    task_dir.mkdir(parents=True)
    shutil.copy(file, task_dir / "part-killed.parquet")
    new_df, existing_df = seen_store.add(df, 0)
    assert file.with_name("part-killed.parquet").exists()
    assert (to_sorted_tuples(new_df), to_sorted_tuples(existing_df)) == (
        to_sorted_tuples(df),
        [],
    )


@pytest.mark.parametrize(
    "name", ["stream_documents_to_file", "stream_document_confirmations"]
)
def test_large_batch_is_deduplicated_in_small_tasks(
    spark, tables, configure, monkeypatch, name
):
    def count_and_add(seen_store, df, batch_id):
        partition_counts_df = df.distinct().groupBy(spark_partition_id()).count()
        rows_per_task.extend(row["count"] for row in partition_counts_df.collect())
        return original_add(seen_store, df, batch_id)

    original_add, rows_per_task = SeenRowStore.add, []
    monkeypatch.setattr(SeenRowStore, "add", count_and_add)
    monkeypatch.setattr(runner, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(runner, "TASK_BYTES", 4096)
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    folder_rows = [make_folder_document(rut=f"{n % 1500}-9") for n in range(2000)]
    data_dir = tables(
        folder_report=folder_rows, result_posts=[make_post(1, "portal", result())]
    )
    assert_matches_sql(
        JOBS[name](spark, data_dir), data_dir, getattr(sql, name.upper())
    )
    assert sum(rows_per_task) >= 1500
    assert max(rows_per_task) <= 200


def test_failed_batch_restores_session_config(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "256m")
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), runner.staged(spark.range(3), spark):
        raise InterruptedError("stopped by the test")
    assert spark.conf.getAll == original_conf

import json
import logging
from datetime import date, timedelta
from pathlib import Path

from tests.rows import NOON, attempt, make_post, result
from tests.support import append_rows, to_sorted_tuples
from tramita.plans.results import audits, ledger, recording, status
from tramita.sources.schemas import SCHEMAS
from tramita.sources.store import Store


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def test_entire_post_is_rejected_with_first_validation_error(spark, tables, output):
    bad_date_row = result(fecha_contrato="2025-02-30")
    posts = [
        make_post(1, "alta", result(), result()),
        make_post(2, "alta"),
        make_post(3, "alta", bad_date_row, result(rut=None)),
        make_post(4, "alta", bad_date_row, result(), bad_date_row),
        make_post(5, "baja", bad_date_row),
        make_post(6, "portal", result(rut=None)),
        make_post(7, "vacaciones", bad_date_row),
    ]
    verdicts_df = recording.result_post_verdicts(
        spark, tables(result_posts=posts * 2), output=output
    )
    assert to_sorted_tuples(verdicts_df.drop("route")) == [
        (1, "accepted", 2, 2, []),
        (2, "empty", 0, 0, []),
        (3, "missing_field", 2, 0, ["2025-02-30"]),
        (4, "bad_date", 3, 0, ["2025-02-30", "2025-02-30"]),
        (5, "accepted", 1, 1, []),
        (6, "accepted", 1, 1, []),
        (7, "unknown_route", 1, 0, []),
    ]
    quarantined_df = Store(spark, output).read_all(recording.QUARANTINED_POSTS)
    assert to_sorted_tuples(quarantined_df, "post_id") == [(2,), (3,), (4,), (7,)]
    assert to_sorted_tuples(quarantined_df.filter("post_id = 3"), "missing_fields") == [
        (["rut"],)
    ]


def test_recording_appends_new_posts_without_modifying_existing_files(
    spark, tables, output, caplog
):
    data_dir = tables(result_posts=[make_post(1, "baja", result(rut="1.000-6 "))])
    first_load_df = recording.record_termination_results(spark, data_dir, ledger=output)
    assert to_sorted_tuples(first_load_df, "id", "fecha_contrato") == [
        ("1.000-6 _2025-09-02", date(2025, 9, 2))
    ]
    (file,) = Path(output).glob(
        "*/table=ledger/flow=baja/fecha_contrato=2025-09-02/*.parquet"
    )
    original_bytes = file.read_bytes()

    append_rows(
        data_dir,
        "result_posts",
        [make_post(2, "baja", result(), result()), make_post(3, "baja")],
    )
    with caplog.at_level(logging.INFO, "tramita"):
        assert (
            recording.record_termination_results(spark, data_dir, ledger=output).count()
            == 2
        )
    assert (
        f"inserted 2 rows into {output}/load=000002/table=ledger, refused 1"
        in caplog.text
    )
    assert Store(spark, output).read_all(ledger.APPENDED_LEDGER).count() == 3
    assert file.read_bytes() == original_bytes


def test_records_posts_from_json_files(spark, tmp_path, output):
    body = json.dumps({"datos": [result(), result(rut="2-7")]})
    route_dir = tmp_path / "posted" / "route=anexo"
    route_dir.mkdir(parents=True)
    (route_dir / "whole.json").write_text(body)
    (route_dir / "cut_off.json").write_text(body[:-30])
    (route_dir / "unclosed.json").write_text(body[:-1])

    def record_results():
        posts_dir = str(route_dir.parent)
        return recording.record_annex_results(
            spark, str(tmp_path), files=posts_dir, ledger=output
        )

    assert to_sorted_tuples(record_results(), "id") == [
        ("1-9_2025-09-01",),
        ("2-7_2025-09-01",),
    ]
    assert record_results().isEmpty()
    quarantined_df = Store(spark, output).read_all(recording.QUARANTINED_POSTS)
    assert to_sorted_tuples(quarantined_df, "verdict") == [("empty",), ("empty",)]


class TestCompaction:
    def test_merges_consecutive_retries_into_one_row(self, spark, tables, output):
        offsets = [0, 0, 60, 120, 180.000001]
        data_dir = tables(
            filing_ledger=[attempt(fecha_carga=seconds_after_noon(s)) for s in offsets]
        )
        compacted_df = ledger.compact_filing_ledger(spark, data_dir, ledger=output)
        expected = [(NOON, 4), (seconds_after_noon(180.000001), 1)]
        assert to_sorted_tuples(compacted_df, "fecha_carga", "copies") == expected
        assert to_sorted_tuples(
            Store(spark, output).read_latest(ledger.COMPACTION_REPORT)
        ) == [(5, 2)]

    def test_compacted_ledger_supersedes_source_and_can_be_recompacted(
        self, spark, tables, output
    ):
        data_dir = tables(
            filing_ledger=[attempt(), attempt(fecha_carga=seconds_after_noon(50))],
            result_posts=[
                make_post(1, "alta", result(), received_at=seconds_after_noon(100))
            ],
        )
        ledger.compact_filing_ledger(spark, data_dir, ledger=output)
        recording.record_hire_results(spark, data_dir, ledger=output)
        assert ledger.Ledger.open(spark, data_dir, output).rows().count() == 2

        recompacted_df = ledger.compact_filing_ledger(spark, data_dir, ledger=output)
        assert to_sorted_tuples(recompacted_df, "fecha_carga", "copies") == [(NOON, 3)]
        assert recording.record_hire_results(spark, data_dir, ledger=output).isEmpty()
        filed_ids_df = ledger.successful_filing_ids(spark, data_dir, ledger=output)
        assert to_sorted_tuples(filed_ids_df) == [("alta", "1-9_2025-09-01")]

    def test_audits_include_recorded_results_and_count_duplicates(
        self, spark, tables, output
    ):
        error_fields = {"estado": "Error", "detalle": "Sin firma"}
        data_dir = tables(
            filing_ledger=[attempt(**error_fields)] * 2,
            result_posts=[
                make_post(
                    1, "alta", result(**error_fields), received_at=seconds_after_noon(5)
                )
            ],
        )
        recording.record_hire_results(spark, data_dir, ledger=output)
        ledger.compact_filing_ledger(spark, data_dir, ledger=output)
        patterns_df = audits.filing_error_patterns(spark, data_dir, ledger=output)
        assert to_sorted_tuples(patterns_df) == [
            ("alta", "sin firma", 3, 1, 1, seconds_after_noon(5))
        ]


def test_status_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tables, output
):
    error_result = result(estado="Error")
    data_dir = tables(
        filing_ledger=[attempt(), attempt(fecha_contrato=date(2024, 3, 1))],
        result_posts=[
            make_post(
                1,
                "alta",
                error_result,
                result(rut="2-7"),
                received_at=seconds_after_noon(9),
            )
        ],
    )
    for _ in range(2):
        merged_df = status.filing_status_upsert(spark, data_dir, output=output)
        assert to_sorted_tuples(
            merged_df, "ledger_key", "last_estado", "first_success", "change"
        ) == [
            ("1-9_2024-03-01", "Exitoso", NOON, "unchanged"),
            ("1-9_2025-09-01", "Error", NOON, "updated"),
            ("2-7_2025-09-01", "Exitoso", seconds_after_noon(9), "inserted"),
        ]
    assert len(list(Path(output).glob("*/*/month=2024-03"))) == 1


def test_status_upsert_includes_new_ledger_rows_and_recorded_results(
    spark, tmp_path, output
):
    data_dir = str(tmp_path / "data")
    ledger_dir = str(tmp_path / "ledger")
    append_rows(data_dir, "result_posts", [])
    assert status.filing_status_upsert(
        spark, data_dir, ledger=ledger_dir, output=output
    ).isEmpty()

    append_rows(data_dir, "filing_ledger", [attempt()])
    posts_df = spark.createDataFrame(
        [make_post(1, "alta", result(rut="2-7"))], SCHEMAS["result_posts"]
    )
    recording.record_posts(Store(spark, ledger_dir), posts_df)
    merged_df = status.filing_status_upsert(
        spark, data_dir, ledger=ledger_dir, output=output
    )
    assert to_sorted_tuples(merged_df, "ledger_key") == [
        ("1-9_2025-09-01",),
        ("2-7_2025-09-01",),
    ]

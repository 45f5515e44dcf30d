import json
from datetime import timedelta

import pytest

from tests.rows import NOON, make_listing, pull
from tests.support import append_rows, to_sorted_tuples
from tramita.plans.landing import pulls, roster
from tramita.plans.landing.reports import read_report
from tramita.sources.schemas import SCHEMAS
from tramita.sources.store import Store

LISTING = {
    "R.U.T.": "1-9",
    "Cliente": "A",
    "INSTALACIÓN": "Sur",
    "Ce.Cos.": 12,
    "FaceID (Enrolado)": None,
}
VALID_BODY = json.dumps([LISTING])


def test_invalid_pulls_are_quarantined_with_reason(spark, tables, output):
    # The malformed bodies are synthetic test data.
    cases = [
        (None, "unreadable"),
        (VALID_BODY[:-9], "unreadable"),
        (VALID_BODY + " and more", "unreadable"),
        (VALID_BODY + ", []]", "unreadable"),
        (f"{VALID_BODY[1:-1]}, {VALID_BODY[1:-1]}", "unreadable"),
        (VALID_BODY.replace('"', "'"), "unreadable"),
        (json.dumps([LISTING, None]), "unreadable"),
        (json.dumps([LISTING, {"Rut": "2-7"}]), "colliding_headers"),
        ("[{}]", "missing_column"),
    ]
    rows = [pull(pull_id, body) for pull_id, (body, _) in enumerate(cases)]
    data_dir = tables(report_pulls=[*rows, pull(99, "[]", report="sueldos")])
    assert pulls.land_report_pulls(spark, data_dir, output=output).isEmpty()

    quarantined_df = Store(spark, output).read_all(pulls.QUARANTINED_PULLS)
    actual = [
        row[1:] for row in to_sorted_tuples(quarantined_df, "pull_id", "body", "reason")
    ]
    assert actual == [*cases, ("[]", "unknown_report")]


def test_json_objects_are_ingested_with_normalized_headers(spark, tables, output):
    duplicate_key_body = (
        f'[{VALID_BODY[1:-1]}, {{"R.U.T.": "first", "Otro": 1, "R.U.T.": "last"}}]'
    )
    data_dir = tables(
        report_pulls=[
            pull(1, duplicate_key_body),
            pull(2, VALID_BODY[1:-1], tenant="sur"),
            pull(3, "[]"),
        ]
    )
    landed_df = pulls.land_report_pulls(spark, data_dir, output=output)
    assert to_sorted_tuples(landed_df, "pull_id", "pos", "rut", "cecos") == [
        (1, 0, "1-9", "12"),
        (1, 1, "last", None),
        (2, 0, "1-9", "12"),
    ]

    store = Store(spark, output)
    assert to_sorted_tuples(
        pulls.read_landed(store, "asistencia", ["sur"]), "pull_id"
    ) == [(2,)]
    signatures_df = pulls.read_landed(store, "firmas")
    assert signatures_df.isEmpty() and "firma_del_colaborador" in signatures_df.columns


def test_rerun_ingests_only_new_pulls(spark, tables, output):
    data_dir = tables(report_pulls=[pull(1, VALID_BODY), pull(2, None)])
    pulls.land_report_pulls(spark, data_dir, output=output)
    append_rows(data_dir, "report_pulls", [pull(3, VALID_BODY)])
    assert to_sorted_tuples(
        pulls.land_report_pulls(spark, data_dir, output=output), "pull_id"
    ) == [(1,), (3,)]
    assert to_sorted_tuples(
        Store(spark, output).read_all(pulls.QUARANTINED_PULLS), "pull_id"
    ) == [(2,)]


def test_landed_roster_row_replaces_existing_row(spark, tables, output):
    base_row = {"tenant": "norte", "instalacion": "Sur", "cecos": "old"}
    roster_rows = [base_row | {"rut": "1.-9"}, base_row | {"rut": "2-7"}, base_row]
    data_dir = tables(
        roster_report=roster_rows,
        report_pulls=[pull(1, VALID_BODY), pull(2, VALID_BODY)],
    )
    with pytest.raises(FileNotFoundError, match="nothing has been landed"):
        read_report(spark, data_dir, "roster_report", landed=output)

    pulls.land_report_pulls(spark, data_dir, output=output)
    roster_df = read_report(spark, data_dir, "roster_report", landed=output)
    assert to_sorted_tuples(roster_df, "rut", "cecos") == [
        (None, "old"),
        ("1-9", "12"),
        ("2-7", "old"),
    ]


def test_landed_roster_rows_with_null_rut_or_site_are_retained(spark, tables, output):
    body = json.dumps([LISTING | {"R.U.T.": None}, LISTING | {"INSTALACIÓN": None}])
    data_dir = tables(report_pulls=[pull(1, body)])
    pulls.land_report_pulls(spark, data_dir, output=output)
    roster_df = read_report(spark, data_dir, "roster_report", landed=output)
    assert to_sorted_tuples(roster_df, "rut", "instalacion") == [
        (None, "Sur"),
        ("1-9", None),
    ]


def test_roster_upsert_includes_late_arriving_report_files(spark, tables, output):
    data_dir = tables(roster_report=[make_listing()])
    roster.roster_upsert(spark, data_dir, output=output)
    append_rows(data_dir, "roster_report", [make_listing(rut="2-7")])
    merged_df = roster.roster_upsert(spark, data_dir, output=output)
    assert to_sorted_tuples(merged_df, "worker_key") == [("1-9",), ("2-7",)]


def test_roster_keeps_latest_pulled_row_regardless_of_merge_order(
    spark, tables, output
):
    base_row = {
        "tenant": "norte",
        "instalacion": "Sur",
        "cecos": "old",
        "faceid_enrolado": "SI",
    }
    newer_pull = pull(1, VALID_BODY)
    older_pull = pull(
        2, VALID_BODY.replace("12", "11"), pulled_at=NOON - timedelta(days=1)
    )
    roster_rows = [base_row | {"rut": "1.-9"}, base_row | {"rut": "2-7"}]
    data_dir = tables(roster_report=roster_rows, report_pulls=[newer_pull])
    roster.roster_upsert(spark, data_dir, output=output)

    store = Store(spark, output)
    for batch in ([older_pull, pull(3, "<html>")], [newer_pull, pull(3, "<html>")]):
        roster.merge_roster_pulls(
            store, spark.createDataFrame(batch, SCHEMAS["report_pulls"])
        )
    assert to_sorted_tuples(
        roster.read_roster(store).drop("tenant", "instalacion", "cliente")
    ) == [
        ("1-9", "12", None, NOON),
        ("2-7", "old", "SI", None),
    ]
    assert to_sorted_tuples(store.read_all(pulls.QUARANTINED_PULLS), "pull_id") == [
        (3,)
    ]

import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.rows import (
    CATALOGUE,
    NOON,
    make_folder_document,
    make_post,
    pull,
    result,
    signature,
)
from tests.support import append_rows, to_sorted_tuples, write_tables
from tramita.plans.landing.pulls import land_report_pulls
from tramita.plans.portal import backfill, pending, uploads
from tramita.plans.portal.documents import CUSTOM_ANNEX, SAFETY_KIT
from tramita.plans.portal.endpoints import attendance_books, signed_safety_kits
from tramita.plans.portal.monthly_run import run_portal_filing
from tramita.plans.results.recording import record_posts
from tramita.sources.schemas import SCHEMAS
from tramita.sources.store import Store


def test_monthly_safety_kits_appear_once_per_requirement(spark, tables):
    rows = [
        signature(rut="first second", flog="2024-12-01 00:00:00"),
        signature(rut="last second", flog="2024-12-31 23:59:59"),
        signature(rut="too late", flog="2025-01-01 00:00:00"),
        signature(
            rut="unsigned",
            flog="2024-12-09 10:00:00",
            firma_del_colaborador="Por Firmar",
        ),
        signature(rut="other tenant", flog="2024-12-09 10:00:00", tenant="sur"),
        signature(
            rut="as annex",
            flog="2024-12-09 10:00:00",
            tipo_del_documento=CUSTOM_ANNEX,
            nombre_del_documento=SAFETY_KIT,
        ),
    ]
    data_dir = tables(signature_report=rows, requirement_catalogue=CATALOGUE)
    kits_df = signed_safety_kits(
        spark, data_dir, run_date=date(2025, 1, 20), tenants=["norte"]
    )
    assert to_sorted_tuples(kits_df, "rut", "requisito", "tipo_del_documento") == [
        (rut, requirement, SAFETY_KIT)
        for rut in ("as annex", "first second", "last second")
        for requirement in ("Normas", "Riesgos")
    ]


def test_malformed_timestamp_rejects_only_affected_tenant_and_report(
    spark, tables, output
):
    data_dir = tables(
        signature_report=[
            signature(rut=None),
            signature(tenant="sur"),
            signature(tenant="sur", flog="ayer", tipo_del_documento="Otro"),
        ],
        folder_report=[make_folder_document(tenant="sur")],
        requirement_catalogue=CATALOGUE,
    )
    run = run_portal_filing(
        spark, data_dir, endpoints=["kpr", "finiquito"], output=output
    )

    assert to_sorted_tuples(
        run.summary(), "tenant", "endpoint", "ok", "total_registros"
    ) == [
        ("norte", "finiquito", True, 0),
        ("norte", "kpr", True, 2),
        ("sur", "finiquito", True, 1),
        ("sur", "kpr", False, None),
    ]
    assert to_sorted_tuples(run.refused_rows(), "tenant", "raw_flog") == [
        ("sur", "ayer")
    ]
    (file,) = Path(output).glob("load=*/*/endpoint=kpr/tenant=*/*.json")
    record = json.loads(file.read_text().splitlines()[0])
    assert file.parent.name == "tenant=norte" and record["rut"] is None


def test_rerun_publishes_new_full_load(spark, tables, output):
    data_dir = tables(signature_report=[signature()])
    for _ in range(2):
        assert signed_safety_kits(spark, data_dir, output=output).count() == 1
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "load=000001",
        "load=000002",
    ]


def test_unknown_endpoints_are_rejected(spark, empty):
    with pytest.raises(ValueError, match="endpoints must be some of"):
        run_portal_filing(spark, empty, endpoints=["kpr", "vacaciones"])


def test_unmapped_sites_are_null_only_for_tenants_with_site_mapping(spark, tables):
    tenant_sites = [("norte", "A"), ("norte", "B"), ("sur", "A")]
    data_dir = tables(
        roster_report=[
            {"tenant": t, "instalacion": s, "faceid_enrolado": "SI"}
            for t, s in tenant_sites
        ],
        code_labels=[{"dictionary": "sitios:norte", "code": "A", "label": "N-1"}],
    )
    assert to_sorted_tuples(
        attendance_books(spark, data_dir), "tenant", "instalacion", "instalacion_portal"
    ) == [
        ("norte", "A", "N-1"),
        ("norte", "B", None),
        ("sur", "A", "A"),
    ]


class TestBackfill:
    JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)

    @staticmethod
    def documents(*months):
        return [
            make_folder_document(flog=f"2025-{month:02}-05 10:00:00")
            for month in months
        ]

    def test_resumes_after_interruption_without_reprocessing_completed_months(
        self, spark, tables, output, monkeypatch
    ):
        data_dir = tables(
            folder_report=[*self.documents(7, 8, 10), make_folder_document(flog="ayer")]
        )
        original_publish = backfill._publish

        def fail_on_august(store, outputs, months):
            if "2025-08-01" in months:
                raise InterruptedError
            original_publish(store, outputs, months)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(backfill, "_publish", fail_on_august)
            backfill.backfill_portal_months(
                spark, data_dir, output=output, months_per_load=1
            )
        append_rows(data_dir, "folder_report", self.documents(7, 8))

        counts_df = backfill.backfill_portal_months(spark, data_dir, output=output)
        assert to_sorted_tuples(counts_df, "month", "documents") == [
            (self.JULY, 1),
            (self.AUGUST, 2),
        ]
        store = Store(spark, output)
        assert store.read_current(backfill.RECORDS).count() == 3
        assert to_sorted_tuples(store.read_latest(backfill.QUARANTINE), "raw_flog") == [
            ("ayer",)
        ]

    @pytest.mark.parametrize("now_in_july", [0, 2])
    def test_reprocessing_overwrites_only_requested_month(
        self, spark, tmp_path, output, now_in_july
    ):
        original_dir = write_tables(
            tmp_path / "before", folder_report=self.documents(7, 8)
        )
        backfill.backfill_portal_months(spark, original_dir, output=output)
        corrected_rows = self.documents(*[7] * now_in_july, 8, 8, 8)
        corrected_dir = write_tables(tmp_path / "after", folder_report=corrected_rows)
        backfill.backfill_portal_months(
            spark, corrected_dir, output=output, redo=[date(2025, 7, 20)]
        )

        records_df = Store(spark, output).read_current(backfill.RECORDS)
        assert to_sorted_tuples(records_df, "month") == [(self.JULY,)] * now_in_july + [
            (self.AUGUST,)
        ]


def test_upload_status_merge_is_idempotent_and_order_independent(spark, output):
    newer = make_post(1, "portal", result(estado="Error"), result(estado="OK"))
    older = make_post(
        2, "portal", result(estado="Pendiente"), received_at=NOON - timedelta(hours=1)
    )
    store = Store(spark, output)
    for batch in ([newer], [older, older], [newer, older]):
        uploads.merge_upload_status(
            store, spark.createDataFrame(batch, SCHEMAS["result_posts"])
        )
    status_df = uploads.read_upload_status(store)
    assert to_sorted_tuples(status_df, "id", "estado", "posts") == [
        ("norte_finiquito_1-9_2025-09-10", "OK", 2)
    ]


def test_posts_reduce_pending_uploads_for_every_site_endpoint(spark, sample, tmp_path):
    for table in ("roster_report.parquet", "transfer_report.parquet"):
        (tmp_path / table).symlink_to(Path(sample) / table)
    append_rows(tmp_path, "result_posts", [])
    with_posts, without_posts = (
        Counter(
            to_sorted_tuples(pending.site_uploads_pending(spark, data_dir), "endpoint")
        )
        for data_dir in (sample, str(tmp_path))
    )
    assert len(without_posts) == 3 and all(
        with_posts[key] < without_posts[key] for key in without_posts
    )


def test_landed_documents_are_pending_until_confirmed_by_recorded_result(
    spark, tables, output
):
    body = json.dumps([make_folder_document(rut=rut, landed_at=None) for rut in "AB"])
    error_post = make_post(1, "portal", result(rut="B", estado="Error"))
    data_dir = tables(
        report_pulls=[pull(1, body, report="carpeta")], result_posts=[error_post]
    )
    store_dirs = {"landed": f"{output}/landed", "recorded": f"{output}/recorded"}
    land_report_pulls(spark, data_dir, output=store_dirs["landed"])
    posts = [error_post, make_post(2, "portal", result(rut="A"))]
    store = Store(spark, store_dirs["recorded"])
    record_posts(store, spark.createDataFrame(posts, SCHEMAS["result_posts"]))
    pending_df = pending.portal_uploads_pending(spark, data_dir, **store_dirs)
    assert to_sorted_tuples(pending_df, "worker_key", "failures") == [("B", 1)]

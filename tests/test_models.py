import json
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.rows import NOON, attempt, make_folder_document, hire, make_post, result
from tests.support import (
    append_rows,
    assert_matches_sql,
    to_sorted_tuples,
    write_tables,
)
from tramita.models import sql
from tramita.models.base_pay import base_pay_model
from tramita.models.document_types import document_type_model
from tramita.models.early_exits import early_exit_model
from tramita.models.error_causes import error_cause_clusters
from tramita.models.rejections import filing_rejection_model

MODELS = [
    (filing_rejection_model, sql.HELD_OUT_REJECTIONS, "risk BETWEEN 0 AND 1"),
    (early_exit_model, sql.HELD_OUT_EARLY_EXITS, "risk BETWEEN 0 AND 1"),
    (base_pay_model, sql.HELD_OUT_BASE_PAY, "expected_pay > 0"),
    (document_type_model, sql.HELD_OUT_DOCUMENT_NAMES, "true"),
]
MODEL_NAMES = [job.__name__ for job, _, _ in MODELS]
PREDICTION_COLUMNS = ("risk", "expected_pay", "suspect", "predicted")


def read_quality_report(output_dir):
    files = Path(output_dir).glob("load=*/table=quality/*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def make_single_example_tables(day):
    contract = hire(fecha_suscrpcion=day, fecha_ini_relaboral=day, sueldo_base="600000")
    document = make_folder_document(flog=f"{day} 10:00:00")
    return {"contract_report": [contract], "folder_report": [document]}


def write_single_example(folder):
    data_dir = write_tables(folder, **make_single_example_tables("2025-09-01"))
    for table, rows in make_single_example_tables("2024-03-01").items():
        append_rows(data_dir, table, rows)
    append_rows(
        data_dir,
        "filing_ledger",
        [attempt(fecha_contrato=date(2024, 3, 1), estado="Error")],
    )
    return data_dir


@pytest.fixture(scope="module")
def no_history(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"), **make_single_example_tables("2025-09-01")
    )


@pytest.fixture(scope="module")
def one_example(tmp_path_factory):
    return write_single_example(tmp_path_factory.mktemp("data"))


def run_case(spark, folder, data, job, held_out, valid):
    assert_matches_sql(
        job(spark, data).filter(valid).drop(*PREDICTION_COLUMNS), data, held_out
    )


@pytest.mark.parametrize(
    "data", ["sample", "awkward", "empty", "no_history", "one_example"]
)
@pytest.mark.parametrize("job, held_out, valid", MODELS, ids=MODEL_NAMES)
def test_scored_rows_match_holdout_set(outcome, data, job, held_out, valid):
    outcome()


@pytest.mark.parametrize(
    "job, label, least",
    [
        (filing_rejection_model, "rejected", 0.70),
        (early_exit_model, "left_early", 0.65),
    ],
)
def test_risk_model_meets_minimum_holdout_auc(spark, sample, output, job, label, least):
    rows = job(spark, sample, output=output).collect()
    negative_scores = sorted(row.risk for row in rows if row[label] is False)
    percentile_ranks = [
        (
            bisect_left(negative_scores, row.risk)
            + bisect_right(negative_scores, row.risk)
        )
        / 2
        / len(negative_scores)
        for row in rows
        if row[label]
    ]
    auc = statistics.mean(percentile_ranks)
    assert auc >= least
    assert read_quality_report(output)[0]["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_base_pay_model_has_low_error_and_flags_outliers(spark, sample):
    rows = base_pay_model(spark, sample).collect()
    assert (
        statistics.median(abs(r.expected_pay / r.sueldo_base - 1) for r in rows) <= 0.07
    )
    assert all(
        r.suspect == (not 1 / 3 <= r.sueldo_base / r.expected_pay <= 3) for r in rows
    )
    assert 0 < sum(row.suspect for row in rows) < 0.05 * len(rows)


def test_document_type_model_meets_minimum_holdout_accuracy(spark, sample, output):
    rows = [
        row
        for row in document_type_model(spark, sample, output=output).collect()
        if row.label
    ]
    correct_count = sum(row.n_rows for row in rows if row.predicted == row.label)
    assert correct_count >= 0.8 * sum(row.n_rows for row in rows)
    label_metrics = read_quality_report(output)
    assert sum(
        row["accuracy"] * row["documents"] for row in label_metrics
    ) == pytest.approx(correct_count)


@pytest.mark.parametrize("job", [job for job, _, _ in MODELS], ids=MODEL_NAMES)
def test_saved_model_reproduces_predictions(spark, awkward, output, job):
    original_predictions = to_sorted_tuples(job(spark, awkward, output=output))
    assert to_sorted_tuples(job(spark, awkward, model=output)) == original_predictions


def test_filing_label_does_not_leak_into_its_risk_score(spark, tmp_path):
    data_dir = write_single_example(tmp_path)
    before = to_sorted_tuples(
        filing_rejection_model(spark, data_dir), "rejected", "risk"
    )
    append_rows(data_dir, "filing_ledger", [attempt()])
    after = to_sorted_tuples(
        filing_rejection_model(spark, data_dir), "rejected", "risk"
    )
    assert before == [(None, after[0][1])] and after[0][0] is False


def test_errors_cluster_by_text_similarity_retries_and_outages(spark, tables):
    # All messages are synthetic test data.
    def make_failed_attempts(first_rut, *messages):
        ruts = range(first_rut, first_rut + 8)
        errors = [(rut, f"{message} {rut}") for rut in ruts for message in messages]
        return [
            attempt(rut=str(rut), estado="Error", detalle=text) for rut, text in errors
        ]

    def make_upload_post(hour, success_count, *messages):
        errors = [(f"{message}{n}", message) for message in messages for n in range(6)]
        failures = [
            result(rut=rut, estado="Error", detalle=text) for rut, text in errors
        ]
        received_at = NOON + timedelta(hours=hour)
        return make_post(
            hour,
            "portal",
            *failures,
            *[result()] * success_count,
            received_at=received_at,
        )

    data_dir = tables(
        filing_ledger=[
            *make_failed_attempts(100, "Dígito incorrecto", "Identificador rechazado"),
            *make_failed_attempts(200, "Falta el correo de contacto"),
            *make_failed_attempts(300, "FALTA EL CORREO"),
            *make_failed_attempts(400, "Comuna desconocida"),
            *make_failed_attempts(500, "Anexo ausente", "Mes cerrado", "Tope excedido"),
        ],
        result_posts=[
            make_upload_post(0, 1, "Sin respuesta", "Tiempo agotado"),
            make_upload_post(1, 40, "Muy grande"),
        ],
    )
    patterns_by_cause = {}
    for cause, pattern in to_sorted_tuples(
        error_cause_clusters(spark, data_dir), "cause", "pattern"
    ):
        patterns_by_cause.setdefault(cause, []).append(pattern)
    assert sorted(patterns_by_cause.values()) == [
        ["anexo ausente #", "mes cerrado #", "tope excedido #"],
        ["comuna desconocida #"],
        ["digito incorrecto #", "identificador rechazado #"],
        ["falta el correo #", "falta el correo de contacto #"],
        ["muy grande"],
        ["sin respuesta", "tiempo agotado"],
    ]


def test_rare_messages_cluster_even_if_each_token_is_more_frequent_elsewhere(
    spark, tables
):
    # All messages are synthetic test data.
    messages = ["firma ilegible", "ilegible firma"] + [
        "firma no es suya",
        "archivo del todo ilegible",
    ] * 3
    failures = [
        attempt(rut=str(n), estado="Error", detalle=text)
        for n, text in enumerate(messages)
    ]
    causes = dict(
        to_sorted_tuples(
            error_cause_clusters(spark, tables(filing_ledger=failures)),
            "pattern",
            "cause",
        )
    )
    assert (
        causes["firma ilegible"] == causes["ilegible firma"]
        and len(set(causes.values())) == 3
    )


def test_error_clusters_are_empty_without_failures(spark, empty):
    assert error_cause_clusters(spark, empty).isEmpty()

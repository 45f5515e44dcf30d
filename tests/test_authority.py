import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.rows import attempt, hire, make_post, result
from tests.support import append_rows, to_sorted_tuples
from tramita.config import EXAMPLE_EMPLOYER
from tramita.plans.authority.checks import conflicting_contracts
from tramita.plans.authority.filing_run import (
    hires_to_file,
    refile_after_results,
    run_authority_filing,
    terminations_to_file,
)
from tramita.plans.authority.forms import FIVE_DAY_WEEK, SEVEN_DAY_WEEK
from tramita.plans.authority.preparation import prepare_contracts
from tramita.plans.authority.progress import filings_awaiting_hire
from tramita.plans.results.ledger import compact_filing_ledger
from tramita.sources.tables import read_table


def test_hire_form_combines_contract_employee_and_employer_data(spark, tables):
    contract = hire(
        nombres="stale",
        cargo="Jefe de Grupo Zonal",
        comuna=" 7",
        turnos="99",
        declaracion_discapacidad="1",
        declaracion_invalidez="0",
        monto_2="1500.5",
        monto_3="25,000",
    )
    data_dir = tables(
        contract_report=[contract],
        employee_report=[{"rut_dv": "1-9", "nombres": "Ana", "ap_paterno": "Soto"}],
        code_labels=[{"dictionary": "comuna", "code": "7", "label": "VILLA"}],
    )
    (form,) = hires_to_file(
        spark, data_dir, employer=replace(EXAMPLE_EMPLOYER, name="OTRA")
    ).collect()
    expected = {
        "NOMBRE_EMPRESA": "OTRA",
        "NOMBRES": "Ana",
        "APELLIDOS": None,
        "COMUNA": "VILLA",
        "TURNOS": "99",
        "DECLARACION_DISCAPACIDAD": "Si",
        "NOTIFICACION_DISCAPACIDAD": "2025-09-01",
        "DECLARACION_INVALIDEZ": "No",
        "NOTIFICACION_INVALIDEZ": "",
        "MONTO_NO_IMPONIBLE": 1500.5,
        "ARTICULO_38": "Si",
        "DISTRIBUCION_JORNADA": SEVEN_DAY_WEEK,
    }
    assert len(form) == 57 and {name: form[name] for name in expected} == expected


def test_run_summary_counts_ledger_exclusions_per_flow(spark, tables, output):
    data_dir = tables(
        contract_report=[
            hire(
                rut_trabajador="1.000-6",
                fecha_suscrpcion="?",
                fecha_ini_relaboral="01/09/2025",
            ),
            hire(rut_trabajador="1.000-6", flow="anexo"),
            hire(fecha_suscrpcion=None),
        ],
        employee_report=[{"rut_dv": "1-9"}, {"rut_dv": "1-9"}],
        filing_ledger=[attempt(rut=" 1000-6"), attempt(rut="1000-6", estado="Error")],
    )
    run = run_authority_filing(spark, data_dir, output=output)
    assert to_sorted_tuples(run.summary()) == [
        ("alta", 1, 3, 2, 1, 2),
        ("anexo", 0, 1, 0, 0, 1),
        ("baja", 0, 0, 0, 0, 0),
    ]
    assert [run.records(flow).count() for flow in run.tables] == [2, 1, 0]
    assert [run.sample(flow).count() for flow in run.tables] == [1, 1, 0]


def test_recorded_successful_filings_are_not_refiled(spark, tables, output):
    data_dir = tables(
        contract_report=[hire(), hire(rut_trabajador="2-7"), hire(rut_trabajador="3-5")]
    )
    assert hires_to_file(spark, data_dir, ledger=output).count() == 3

    valid_post = make_post(1, "alta", result(), result(rut="2-7", estado="Error"))
    invalid_post = make_post(
        2, "alta", result(rut="3-5"), result(fecha_contrato="01-09-2025")
    )
    append_rows(data_dir, "result_posts", [valid_post, invalid_post])
    pending_ruts = [("2-7",), ("3-5",)]
    for _ in range(2):
        assert (
            to_sorted_tuples(
                refile_after_results(spark, data_dir, ledger=output), "rut"
            )
            == pending_ruts
        )
    assert (
        to_sorted_tuples(
            hires_to_file(spark, data_dir, ledger=output), "RUT_TRABAJADOR"
        )
        == pending_ruts
    )


def test_successful_filing_matches_by_id_regardless_of_stored_date(spark, tables):
    success = attempt(id="1-9_2025-09-01", fecha_contrato=date(2020, 1, 1))
    assert hires_to_file(
        spark, tables(contract_report=[hire()], filing_ledger=[success])
    ).isEmpty()


def test_successful_filing_appended_after_compaction_excludes_hire(
    spark, tables, output
):
    hires = [hire(rut_trabajador=rut) for rut in ("1-9", "2-7", "3-5")]
    data_dir = tables(contract_report=hires, filing_ledger=[attempt(), attempt()])
    compact_filing_ledger(spark, data_dir, ledger=output)
    append_rows(data_dir, "filing_ledger", [attempt(rut="2-7")])
    assert to_sorted_tuples(
        hires_to_file(spark, data_dir, ledger=output), "RUT_TRABAJADOR"
    ) == [("3-5",)]
    assert to_sorted_tuples(
        compact_filing_ledger(spark, data_dir, ledger=output), "ledger_key", "copies"
    ) == [
        ("1-9_2025-09-01", 2),
        ("2-7_2025-09-01", 1),
    ]


@pytest.mark.parametrize("name", ["a-first", "z-last"])
def test_file_with_partial_schema_does_not_drop_fields_or_cause_refiling(
    spark, tables, name
):
    hires = [hire(), hire(rut_trabajador="2-7", cargo="Guardia")]
    data_dir = tables(contract_report=hires, filing_ledger=[attempt()])
    partial_table = pa.table({"flow": ["alta"], "rut_trabajador": ["3-5"]})
    pq.write_table(partial_table, f"{data_dir}/contract_report.parquet/{name}.parquet")
    forms_df = hires_to_file(spark, data_dir)
    assert len(forms_df.columns) == 57
    assert to_sorted_tuples(forms_df, "RUT_TRABAJADOR", "ARTICULO_38") == [
        ("2-7", "Si"),
        ("3-5", "No"),
    ]


def test_reads_json_reports_and_logs_missing_fields(spark, tables, tmp_path):
    contract = {
        "Flow": "anexo",
        "RUT Trabajador": "1-9",
        "Fecha Suscrpción": "2025-09-01",
    }
    payloads = {
        "contract_report": [
            contract | {"Comuna": 7},
            contract | {"RUT Trabajador": "2-7", "Comuna": 8},
        ],
        "employee_report": {"RUT-DV": "2-7", "Nombres": "Ana", "Ap. Paterno": "Soto"},
        "termination_report": [],
    }
    for name, payload in payloads.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "today.json").write_text(json.dumps(payload))
    data_dir = tables(
        filing_ledger=[attempt(flow="anexo", rut=f"{n}-9") for n in range(1, 8)],
        code_labels=[{"dictionary": "comuna", "code": "7", "label": "VILLA"}],
    )
    run = run_authority_filing(spark, data_dir, files=str(tmp_path), count_decoded=True)
    assert to_sorted_tuples(
        run.records("anexo"), "RUT_TRABAJADOR", "NOMBRES", "COMUNA"
    ) == [("2-7", "Ana", "8")]
    log = {row[:3]: row[3:] for row in to_sorted_tuples(run.log())}
    assert log["anexo", "rule_applied", "comuna"] == (1, None)
    assert log["alta", "rule_applied", "comuna"] == (0, None)
    assert log["anexo", "rule_skipped", "rem_afp"] == (None, None)
    assert {
        ("anexo", "field_omitted", name) for name in ("APELLIDOS", "SEXO", "TURNOS")
    } < set(log)
    assert ("anexo", "field_omitted", "MONTO_NO_IMPONIBLE") not in log
    assert log["anexo", "count", "rows_removed"] == (1, None)
    assert log["anexo", "count", "successful_ids"] == (
        7,
        [f"{n}-9_2025-09-01" for n in range(1, 6)],
    )
    assert log["baja", "count", "successful_ids"] == (0, [])


def test_reports_conflicts_only_for_rows_with_differing_values(spark, tables):
    rows = [
        *[hire(cargo="Aseo", dpto="4")] * 2,
        hire(rut_trabajador="1.-9", cargo="Guardia"),
        *[hire(rut_trabajador="2-7", cargo="Aseo")] * 2,
        *[
            hire(rut_trabajador="3-5", fecha_suscrpcion=None, cargo=job_title)
            for job_title in "AB"
        ],
        *[hire(rut_trabajador=None, cargo=job_title) for job_title in "AB"],
    ]
    assert to_sorted_tuples(
        conflicting_contracts(spark, tables(contract_report=rows)).drop("flow")
    ) == [
        ("1-9_2025-09-01", "cargo", 3, 0, "Aseo", "Guardia"),
        ("1-9_2025-09-01", "dpto", 3, 1, "4", "4"),
        ("3-5_", "cargo", 2, 0, "A", "B"),
    ]


def test_annex_is_blocked_only_by_its_preceding_hire(spark, tables):
    annexes = [
        hire(flow="anexo", fecha_suscrpcion=f"2025-09-{day}") for day in (10, 20)
    ]
    data_dir = tables(
        contract_report=[hire(), hire(fecha_suscrpcion="2025-09-20"), *annexes],
        filing_ledger=[attempt()],
    )
    blocked_filings = to_sorted_tuples(
        filings_awaiting_hire(spark, data_dir), "filing_id", "hire_id", "hire_tried"
    )
    assert blocked_filings == [("1-9_2025-09-20", "1-9_2025-09-20", False)]


class TestMissingLedger:
    @pytest.fixture
    def data(self, tmp_path):
        append_rows(tmp_path, "termination_report", [{"rut": "1-9"}])
        return str(tmp_path)

    def test_is_treated_as_empty_with_warning(self, spark, data, caplog):
        assert terminations_to_file(spark, data).count() == 1
        assert "treating it as empty" in caplog.text

    def test_raises_when_ledger_is_required(self, spark, data):
        with pytest.raises(FileNotFoundError):
            terminations_to_file(spark, data, require_ledger=True)

    def test_raises_on_corrupt_ledger(self, spark, data):
        # Simulate a corrupt Parquet file.
        (Path(data) / "filing_ledger.parquet").write_text("deliberately not Parquet")
        with pytest.raises(Exception, match="(?i)footer"):
            terminations_to_file(spark, data)


def test_form_omits_fields_with_missing_source_columns(spark, empty, caplog):
    columns = ["flow", "rut_trabajador", "fecha_ini_relaboral", "monto_2"]
    contracts_df = spark.createDataFrame(
        [("alta", "1-9", "2025-09-01", "5"), ("anexo", "1-9", "2025-09-01", "5")],
        columns,
    )
    filed_df = spark.createDataFrame(
        [("anexo", "1-9_2025-09-01")], ["flow", "filing_id"]
    )
    lookup_dfs = read_table(spark, empty, "employee_report"), read_table(
        spark, empty, "code_labels"
    )

    forms = prepare_contracts(contracts_df, *lookup_dfs, filed_df).forms
    (form,) = forms["alta"].collect()
    assert "MONTO_NO_IMPONIBLE" not in form and "CARGO_TRABAJADORES" not in form
    assert (form.NOTIFICACION_INVALIDEZ, form.DISTRIBUCION_JORNADA) == (
        "",
        FIVE_DAY_WEEK,
    )
    assert forms["anexo"].isEmpty()
    assert (
        "dictionary turnos skipped" in caplog.text and "lacks them: dni_" in caplog.text
    )

import json
from dataclasses import asdict
from pathlib import Path

from tests.rows import CATALOGUE, hire, signature
from tramita.cli import build_parser, main
from tramita.config import EXAMPLE_EMPLOYER
from tramita.jobs import JOBS


def read_json_output(output_dir):
    files = Path(output_dir).glob("load=*/*/*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_every_job_has_a_command():
    parser = build_parser()
    assert [parser.parse_args([name, "--data", "d"]).job for name in JOBS] == list(JOBS)
    assert "monthly_portal_run" in parser.format_help()


def test_every_job_is_documented_in_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_monthly_run_accepts_date_tenant_endpoint_and_output_options(
    spark, tables, output
):
    february_rows = [
        signature(tenant=tenant, flog="2024-02-29 10:00:00")
        for tenant in ("norte", "sur")
    ]
    data_dir = tables(signature_report=february_rows, requirement_catalogue=CATALOGUE)
    filter_args = ["--run-date", "2024-03-15", "--tenants", "sur", "--endpoints", "kpr"]
    main(["monthly_portal_run", "--data", data_dir, "--output", output, *filter_args])
    assert read_json_output(output) == [
        {
            "tenant": "sur",
            "endpoint": "kpr",
            "ok": True,
            "desde": "2024-02-01T00:00:00",
            "hasta": "2024-02-29T23:59:59",
            "periodo": None,
            "total_registros": 2,
        }
    ]


def test_loads_employer_config_from_file(spark, tables, tmp_path, output):
    config_path = tmp_path / "employer.json"
    config_path.write_text(json.dumps(asdict(EXAMPLE_EMPLOYER) | {"rut": "4-3"}))
    data_dir = tables(termination_report=[{"rut": "1-9"}])
    save_args = ["--save", output, "--format", "json"]
    main(
        [
            "terminations_to_file",
            "--data",
            data_dir,
            "--employer",
            str(config_path),
            *save_args,
        ]
    )
    assert [form["rut_empresa"] for form in read_json_output(output)] == ["4-3"]


def test_loads_lookup_rules_from_file(spark, tables, tmp_path, capsys):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps([{"column": "turnos", "output": "shift"}]))
    labels = [{"dictionary": "turnos", "code": "2", "label": "Alba"}]
    data_dir = tables(contract_report=[hire(turnos="2")], code_labels=labels)
    main(["lookup_rule_chain", "--data", data_dir, "--rules", str(rules_path)])
    assert "Alba" in capsys.readouterr().out

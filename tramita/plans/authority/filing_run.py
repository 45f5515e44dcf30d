"""Prepare pending filings for the labour authority.

A run publishes one load of JSON tables: the records for each flow (``alta``, ``anexo``, ``baja``),
a one-row sample of each (``alta_sample`` and so on), a ``summary`` of the rows excluded as already
filed, and a ``log`` describing how the forms were built.

The flow-specific functions run a single flow and return its records.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    lit,
    row_number,
    sort_array,
    when,
)

from tramita.config import EXAMPLE_EMPLOYER, Employer
from tramita.operators.shaping import (
    filter_by_values,
    listed,
    validate_choices,
    union_by_name,
)
from tramita.plans.authority.filings import (
    ANNEX,
    CONTRACT_FLOWS,
    FLOWS,
    HIRE,
    TERMINATION,
    exclude_filed,
    read_filings,
)
from tramita.plans.authority.preparation import (
    PreparedForms,
    account,
    count_decoded_rows,
    prepare_contracts,
    prepare_terminations,
)
from tramita.plans.results.ledger import Ledger, filed_ids
from tramita.plans.results.posts import read_posts
from tramita.plans.results.recording import record_posts
from tramita.sources.json_files import read_report_files
from tramita.sources.schemas import SCHEMAS
from tramita.sources.scratch import materialize
from tramita.sources.store import Load, Store, Table
from tramita.sources.tables import read_validated_table, read_table

log = logging.getLogger(__name__)

REQUIRED_CONTRACT_COLUMNS = ("flow", "rut_trabajador")
REQUIRED_TERMINATION_COLUMNS = [
    name for name in SCHEMAS["termination_report"].names if name != "afc"
]

SUMMARY = Table(
    "summary",
    "flow string, successful_ids bigint, rows_before bigint, undated bigint, rows_removed bigint, "
    "rows_to_file bigint",
    format="json",
)
LOG = Table(
    "log",
    "flow string, entry string, subject string, n bigint, examples array<string>",
    format="json",
)

# Maximum number of successful IDs logged per flow, so their format can be compared with the IDs
# in the reports.
MAX_EXAMPLE_IDS = 5


class FlowOptions(TypedDict, total=False):
    """Keyword arguments of ``run_authority_filing`` accepted by the single-flow functions."""

    employer: Employer
    ledger: str
    require_ledger: bool
    files: str
    count_decoded: bool
    output: str


class RunOptions(FlowOptions, total=False):
    """All keyword arguments of ``run_authority_filing``."""

    flows: Sequence[str]


@dataclass(frozen=True)
class AuthorityRun:
    """The output tables published by a filing run."""

    load: Load
    tables: Mapping[str, Table]

    def records(self, flow: str) -> DataFrame:
        """Return the pending forms for a flow."""
        return self.load.read(self.tables[flow])

    def sample(self, flow: str) -> DataFrame:
        """Return one sample record for a flow, if it has any."""
        return self.load.read(_sample_table(self.tables[flow]))

    def summary(self) -> DataFrame:
        """Return per-flow row counts before and after excluding filed rows, and undated counts."""
        return self.load.read(SUMMARY)

    def log(self) -> DataFrame:
        """Return per-flow ``rule_applied``, ``rule_skipped``, ``field_omitted`` and ``count`` rows."""
        return self.load.read(LOG)


def run_authority_filing(
    spark: SparkSession,
    data_dir: str,
    *,
    flows: Sequence[str] = FLOWS,
    employer: Employer = EXAMPLE_EMPLOYER,
    ledger: str | None = None,
    require_ledger: bool = False,
    files: str | None = None,
    count_decoded: bool = False,
    output: str | None = None,
) -> AuthorityRun:
    """Write the pending forms. ``ledger`` is the location of the recorded filing results.

    If ``files`` is set, the three reports are read from JSON files in its ``contract_report``,
    ``employee_report`` and ``termination_report`` subdirectories. The full ledger is always read.
    """

    def read_report(name: str, required_columns: Sequence[str]) -> DataFrame:
        if files:
            return read_report_files(spark, files, name, required_columns)
        return read_validated_table(spark, data_dir, name, required_columns)

    validate_choices(flows, FLOWS, "flows")
    ledger_rows = Ledger.open(spark, data_dir, ledger, require_ledger).rows()
    filed = materialize(filed_ids(filter_by_values(ledger_rows, "flow", flows)))

    prepared, decoded_counts = [], None
    if contract_flows := [flow for flow in CONTRACT_FLOWS if flow in flows]:
        contracts = read_report("contract_report", REQUIRED_CONTRACT_COLUMNS)
        employees = read_report("employee_report", ["rut_dv"])
        code_labels = read_table(spark, data_dir, "code_labels")
        prepared.append(
            prepare_contracts(
                contracts, employees, code_labels, filed, contract_flows, employer
            )
        )
        decoded_counts = (
            count_decoded_rows(contracts, code_labels, contract_flows)
            if count_decoded
            else None
        )
    if TERMINATION in flows:
        terminations = read_report("termination_report", REQUIRED_TERMINATION_COLUMNS)
        prepared.append(prepare_terminations(terminations, filed, employer))
    return publish_run(Store(spark, output), prepared, filed, decoded_counts)


def publish_run(
    store: Store,
    prepared: Sequence[PreparedForms],
    filed: DataFrame,
    decoded_counts: DataFrame | None = None,
) -> AuthorityRun:
    """Publish the forms, summary and log in one load, logging any ``count_decoded_rows`` output."""
    forms = {flow: df for batch in prepared for flow, df in batch.forms.items()}
    tables = {flow: Table(flow, df.schema, format="json") for flow, df in forms.items()}
    with store.new_load() as load:
        records = {tables[flow]: df for flow, df in forms.items()}
        load.write({SUMMARY: account(prepared, filed), **records})
        samples = {
            _sample_table(table): load.read(table).limit(1) for table in tables.values()
        }
        load.write(
            {
                LOG: _build_run_log(
                    prepared, load.read(SUMMARY), filed, decoded_counts
                ),
                **samples,
            }
        )
    run = AuthorityRun(load, tables)
    for row in run.summary().collect():
        log.info("prepared filings: %s", row.asDict())
    return run


def _build_run_log(
    prepared: Sequence[PreparedForms],
    summary: DataFrame,
    filed: DataFrame,
    decoded_counts: DataFrame | None,
) -> DataFrame:
    key_columns = ["flow", "entry", "subject"]
    notes = [note for batch in prepared for note in batch.notes]
    for note in notes:
        log.info("%s: %s %s", *note)
    note = explode(from_json(lit(json.dumps(notes)), "array<array<string>>")).alias(
        "note"
    )
    log_entries = listed(summary.sparkSession, note).select(
        *(col("note")[index].alias(name) for index, name in enumerate(key_columns))
    )
    if decoded_counts is not None:
        default_count = when(col("entry") == "rule_applied", 0)
        log_entries = union_by_name(
            [log_entries.withColumn("n", default_count), decoded_counts]
        )
    flow_window = Window.partitionBy("flow").orderBy("filing_id")
    # Spark applies this rank limit in each task before the shuffle.
    examples = (
        filed.withColumn("rank", row_number().over(flow_window))
        .filter(col("rank") <= MAX_EXAMPLE_IDS)
        .withColumn("subject", lit("successful_ids"))
    )
    counts = union_by_name([summary.unpivot("flow", None, "subject", "n"), examples])
    example_ids = when(
        col("subject") == "successful_ids", sort_array(collect_list("filing_id"))
    )
    return (
        union_by_name([log_entries, counts.withColumn("entry", lit("count"))])
        .groupBy(key_columns)
        .agg(F.sum("n").alias("n"), example_ids.alias("examples"))
    )


def _sample_table(records_table: Table) -> Table:
    return Table(f"{records_table.name}_sample", records_table.schema, format="json")


def authority_filing_run(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Prepare all three flows and return the already filed and pending row counts for each."""
    return run_authority_filing(spark, data_dir, **options).summary()


def hires_to_file(
    spark: SparkSession, data_dir: str, **options: Unpack[FlowOptions]
) -> DataFrame:
    """Return the forms for new hires not yet registered with the authority."""
    return run_authority_filing(spark, data_dir, flows=[HIRE], **options).records(HIRE)


def annexes_to_file(
    spark: SparkSession, data_dir: str, **options: Unpack[FlowOptions]
) -> DataFrame:
    """Return the forms for contract annexes not yet registered with the authority."""
    return run_authority_filing(spark, data_dir, flows=[ANNEX], **options).records(
        ANNEX
    )


def terminations_to_file(
    spark: SparkSession, data_dir: str, **options: Unpack[FlowOptions]
) -> DataFrame:
    """Return the forms for terminations not yet registered with the authority."""
    run = run_authority_filing(spark, data_dir, flows=[TERMINATION], **options)
    return run.records(TERMINATION)


def refile_after_results(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Record the posted results in the ledger, then return the filings that are still pending."""
    filing_ledger = Ledger.open(spark, data_dir, ledger)
    record_posts(filing_ledger.store, read_posts(spark, data_dir), FLOWS)
    filings = read_filings(spark, data_dir).select(
        "flow", "rut", "event_date", "filing_id"
    )
    return exclude_filed(filings, filed_ids(filing_ledger.rows()))

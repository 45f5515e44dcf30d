"""Match the reports against the ledger and build forms for the pending filings.

Each report is read and joined with the ledger once. Most rows are already filed, so they are pruned
to the few columns needed for the summary before any form is built.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from tramita.config import EXAMPLE_EMPLOYER, Employer
from tramita.functions.values import map_value
from tramita.operators.joins import equi_join, lookup_join
from tramita.operators.lookup import entries, lookup_key
from tramita.operators.shaping import listed, union_by_name
from tramita.plans.authority.filings import (
    ANNEX,
    CONTRACT_FLOWS,
    FILING_KEY,
    HIRE,
    TERMINATION,
    contract_filings,
    termination_filings,
)
from tramita.plans.authority.forms import (
    ANNEX_FIELDS,
    CONTRACT_RULES,
    FORM_FIELDS,
    annex_form,
    form_source_columns,
    hire_form,
    termination_form,
    with_employee_data,
)
from tramita.sources.schemas import SCHEMAS
from tramita.sources.scratch import materialize

log = logging.getLogger(__name__)

CONTRACT_FORMS = {HIRE: hire_form, ANNEX: annex_form}
EXPECTED_FIELDS = {HIRE: FORM_FIELDS, ANNEX: ANNEX_FIELDS}


@dataclass(frozen=True)
class PreparedForms:
    """The pending ``forms`` per flow, and a ``tally`` of all the forms a report requires.

    ``tally`` holds ``forms`` counts by ``flow``, ``undated`` and ``removed`` (already filed).
    ``notes`` holds (flow, entry, subject) tuples for the run log.
    """

    forms: Mapping[str, DataFrame]
    tally: DataFrame
    notes: Sequence[tuple[str, str, str]] = ()


def prepare_contracts(
    contracts: DataFrame,
    employees: DataFrame,
    code_labels: DataFrame,
    filed: DataFrame,
    flows: Sequence[str] = CONTRACT_FLOWS,
    employer: Employer = EXAMPLE_EMPLOYER,
) -> PreparedForms:
    """Prepare hire and annex forms, excluding the distinct IDs in ``filed``."""
    rut_column = "rut_trabajador"
    source_columns = form_source_columns(contracts.columns)
    if missing := [
        n
        for n in form_source_columns(SCHEMAS["contract_report"].names)
        if n not in source_columns
    ]:
        log.warning("columns skipped, as the report lacks them: %s", ", ".join(missing))
    flagged = _flag_filed_rows(
        contract_filings(contracts, flows), filed, rut_column, source_columns
    )

    # A contract row yields one form per employee record. Join aggregated counts to avoid RUT skew.
    contract_counts = flagged.groupBy("rut", "flow", "undated", "removed").agg(
        count("*").alias("n_rows")
    )
    employee_counts = employees.groupBy(col("rut_dv").alias("rut")).agg(
        count("*").alias("records")
    )
    joined_counts = materialize(
        equi_join(
            contract_counts, employee_counts, ["rut"], "left", null_safe=True
        ).fillna(0)
    )
    key_counts = joined_counts.groupBy(col("rut").alias(rut_column)).agg(
        F.sum(when(col("removed"), 0).otherwise(col("n_rows"))).alias("left_rows"),
        F.max("records").alias("right_rows"),
    )
    pending = with_employee_data(_select_pending(flagged), employees, key_counts)
    if len(flows) > 1:
        pending = materialize(pending)
    forms = {
        flow: CONTRACT_FORMS[flow](
            pending.filter(col("flow") == flow), code_labels, employer
        )
        for flow in flows
    }
    form_counts = joined_counts.withColumn(
        "forms", col("n_rows") * greatest("records", lit(1))
    )
    return PreparedForms(forms, form_counts, _build_log_notes(contracts.columns, forms))


def count_decoded_rows(
    contracts: DataFrame, code_labels: DataFrame, flows: Sequence[str]
) -> DataFrame:
    """Return log entries with the count ``n`` of rows each rule decodes per flow, filed or not."""
    report_columns = set(contracts.columns)
    dictionary_by_column = {
        r.column: r.dictionary_name
        for r in CONTRACT_RULES
        if r.column in report_columns
    }
    code_map = create_map(
        *(expr for name in dictionary_by_column for expr in (lit(name), col(name)))
    )
    dictionary = map_value(col("subject"), dictionary_by_column).cast("string")
    return (
        contracts.filter(col("flow").isin(*flows))
        .select(
            "flow",
            explode(code_map.cast("map<string, string>")).alias("subject", "code"),
        )
        .groupBy("flow", "subject", "code")
        .count()
        .withColumn("entry", lookup_key(dictionary, col("code")))
        .join(entries(code_labels, dictionary_by_column.values()), "entry", "left_semi")
        .select(
            "flow",
            lit("rule_applied").alias("entry"),
            "subject",
            col("count").alias("n"),
        )
    )


def _build_log_notes(
    columns: Sequence[str], forms: Mapping[str, DataFrame]
) -> list[tuple[str, str, str]]:
    notes = []
    for flow, form in forms.items():
        for rule in CONTRACT_RULES:
            entry = "rule_applied" if rule.column in columns else "rule_skipped"
            notes.append((flow, entry, rule.column))
        form_columns = set(form.columns)
        notes += [
            (flow, "field_omitted", name)
            for name in EXPECTED_FIELDS[flow]
            if name not in form_columns
        ]
    return notes


def prepare_terminations(
    terminations: DataFrame, filed: DataFrame, employer: Employer = EXAMPLE_EMPLOYER
) -> PreparedForms:
    """Prepare termination forms, excluding the distinct IDs in ``filed``."""
    flagged = _flag_filed_rows(
        termination_filings(terminations), filed, "rut", terminations.columns
    )
    forms = termination_form(_select_pending(flagged), employer)
    return PreparedForms(
        {TERMINATION: forms}, flagged.drop("pending").withColumn("forms", lit(1))
    )


def account(prepared: Sequence[PreparedForms], filed: DataFrame) -> DataFrame:
    """Count the filed IDs per flow, and the forms before and after excluding them."""
    flows = [flow for batch in prepared for flow in batch.forms]
    all_flows = listed(filed.sparkSession, explode(lit(flows)).alias("flow"))

    def count_forms(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("forms"))), lit(0))

    return (
        union_by_name([*[batch.tally for batch in prepared], filed, all_flows])
        .groupBy("flow")
        .agg(
            count("filing_id").alias("successful_ids"),
            count_forms(lit(True)).alias("rows_before"),
            count_forms(col("undated")).alias("undated"),
            count_forms(col("removed")).alias("rows_removed"),
            count_forms(~col("removed")).alias("rows_to_file"),
        )
    )


def _flag_filed_rows(
    filings: DataFrame, filed: DataFrame, rut_column: str, source_columns: Sequence[str]
) -> DataFrame:
    """Flag filed rows and materialize the result, keeping ``source_columns`` only if pending."""
    is_undated = col("event_date").isNull()
    is_filed = col("removed").isNotNull()
    projected = filings.select(
        *FILING_KEY,
        col(rut_column).alias("rut"),
        is_undated.alias("undated"),
        struct(*source_columns).alias("pending"),
    )
    return materialize(
        lookup_join(
            projected, filed.withColumn("removed", lit(True)), FILING_KEY, "left"
        )
        .withColumns({"removed": is_filed, "pending": when(~is_filed, col("pending"))})
        .drop("filing_id")
    )


def _select_pending(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~col("removed")).select("flow", "pending.*")

"""Data quality checks on hires and annexes, so defects can be fixed before filing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    lower,
    nullif,
    to_json,
    when,
    xxhash64,
)

from tramita.config import MAX_WORKERS_PER_CONTACT
from tramita.functions.identifiers import expected_check_digit, classify_rut_error
from tramita.functions.text import trim
from tramita.functions.values import amount
from tramita.operators.joins import join_key_summary, lookup_join
from tramita.operators.lookup import LookupRule, apply_rules
from tramita.plans.authority.filings import FILING_KEY, contract_filings
from tramita.plans.results.ledger import Ledger, filed_ids
from tramita.sources.scratch import materialize
from tramita.sources.tables import read_table

DISTRICT_COLUMNS = ("comuna", "faena_comuna")
DEFECTS = (
    "invalid_rut",
    "no_email",
    "placeholder_email",
    "unreadable_pay",
    "no_employee",
    *[f"unknown_{column}" for column in DISTRICT_COLUMNS],
)
# Defects that leave a form without a complete filing id.
IDENTITY_DEFECTS = ("no_rut", "unreadable_date")


def read_defects(
    spark: SparkSession, data_dir: str, known_before: date | None = None
) -> DataFrame:
    """Return one row per hire or annex, flagging each defect found in any of its contract rows.

    If ``known_before`` is set, only earlier filings are used to detect placeholder e-mail addresses.
    """
    df = materialize(_read_row_level_defects(spark, data_dir))
    history = df.filter(col("event_date") < known_before) if known_before else df
    placeholder_emails = (
        history.groupBy("email")
        .agg(count_distinct("worker_key").alias("email_users"))
        .filter(col("email_users") > MAX_WORKERS_PER_CONTACT)
    )
    registered_workers = (
        read_table(spark, data_dir, "employee_report")
        .select(col("rut_dv").alias("rut_trabajador"), lit(True).alias("registered"))
        .distinct()
    )
    df = lookup_join(df, placeholder_emails, ["email"], "left")
    return (
        lookup_join(df, registered_workers, ["rut_trabajador"], "left")
        .withColumn("placeholder_email", col("email_users").isNotNull())
        .withColumn("no_employee", col("registered").isNull())
        .groupBy(*FILING_KEY, "event_date")
        .agg(*[bool_or(defect).alias(defect) for defect in DEFECTS + IDENTITY_DEFECTS])
    )


def _read_row_level_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag row-level contract defects, keeping the columns needed for the remaining checks."""
    contracts = contract_filings(read_table(spark, data_dir, "contract_report"))
    id_columns = [*FILING_KEY, "event_date", "worker_key", "rut_trabajador"]
    worker_key = col("worker_key")
    email = nullif(lower(trim("email")), lit(""))
    df = contracts.select(
        *id_columns,
        *DISTRICT_COLUMNS,
        email.alias("email"),
        expected_check_digit(worker_key).alias("expected"),
        amount(col("sueldo_base")).isNull().alias("unreadable_pay"),
    )
    rules = [
        LookupRule(column, dictionary="comuna", on_miss="null")
        for column in DISTRICT_COLUMNS
    ]
    return apply_rules(df, read_table(spark, data_dir, "code_labels"), rules).select(
        *id_columns,
        "email",
        "unreadable_pay",
        worker_key.isNull().alias("no_rut"),
        col("event_date").isNull().alias("unreadable_date"),
        (
            worker_key.isNotNull()
            & classify_rut_error(worker_key, col("expected")).isNotNull()
        ).alias("invalid_rut"),
        col("email").isNull().alias("no_email"),
        *[
            col(column).isNull().alias(f"unknown_{column}")
            for column in DISTRICT_COLUMNS
        ],
    )


def pending_form_defects(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Return one row per defect found in the hires and annexes that have not been filed yet.

    A defect is a missing or invalid RUT, an unparseable date or base pay, a missing or placeholder
    e-mail address, an unknown home or work district, or a RUT with no exact match in the employee
    report. Forms without a RUT have no filing id, so they are grouped by flow and day.
    """
    filed = filed_ids(Ledger.open(spark, data_dir, ledger).rows())
    defects = (
        read_defects(spark, data_dir)
        .unpivot(
            [*FILING_KEY, "event_date"],
            [*DEFECTS, *IDENTITY_DEFECTS],
            "defect",
            "found",
        )
        .filter("found")
        .drop("found")
    )
    return defects.join(filed, FILING_KEY, "left_anti")


def conflicting_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns whose values conflict across contract rows with the same filing id.

    All such rows are submitted, and the first one the authority accepts is final for that id. Each
    conflict shows its minimum and maximum value and how many of the ``n_rows`` are null. A worker's
    undated rows also share an id. Rows without a RUT have no id, so they can't conflict.
    """
    report = read_table(spark, data_dir, "contract_report")
    value_columns = [
        name for name in report.columns if name not in ("flow", "rut_trabajador")
    ]
    contracts = contract_filings(report).dropna(subset=["filing_id"])
    row_hash = col("digest")
    # Conflicts are rare, so find the affected filings by row hash before unpivoting.
    summary = (
        contracts.select(
            *FILING_KEY, xxhash64(to_json(array(value_columns))).alias("digest")
        )
        .groupBy(FILING_KEY)
        .agg(
            count("*").alias("n_rows"),
            (F.min(row_hash) < F.max(row_hash)).alias("disputed"),
        )
    )
    is_partially_null = col("blank_rows").between(1, col("n_rows") - 1)
    return (
        join_key_summary(contracts, summary, FILING_KEY, keep=col("disputed"))
        .unpivot(FILING_KEY, value_columns, "column_name", "value")
        .groupBy(*FILING_KEY, "column_name", "value")
        .count()
        .groupBy(*FILING_KEY, "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("value").isNull(), col("count")).otherwise(0)).alias(
                "blank_rows"
            ),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter(is_partially_null | (col("least_value") < col("greatest_value")))
    )

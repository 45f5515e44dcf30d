"""Worker document checks: latest versions, pending signatures and missing documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lit,
    struct,
    when,
)

from tramita.config import DEFAULT_RUN_DATE
from tramita.functions.dates import stamp
from tramita.operators.joins import join_key_summary
from tramita.operators.timelines import join_nearest_facts
from tramita.operators.workers import with_worker_key
from tramita.plans.authority.filings import (
    HIRE,
    contract_filings,
    filter_dated_filings,
    termination_filings,
)
from tramita.plans.portal.documents import SIGNED, read_documents
from tramita.sources.tables import read_table

# A signature matches a hire if it falls within this many days before or after the hire date.
SIGNING_DAYS_BEFORE, SIGNING_DAYS_AFTER = 7, 60

# An exit document matches a termination if it falls within this many days of it.
EXIT_DOCUMENT_WINDOW_DAYS = 30


def latest_worker_documents(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the latest document per tenant, worker and endpoint, with age and version count."""
    group_keys = ["tenant", "worker_key", "endpoint"]
    return (
        with_worker_key(read_documents(spark, data_dir))
        .select(*group_keys, "flog", "doc_name")
        .distinct()
        .groupBy(group_keys)
        .agg(
            F.max(struct("flog", "doc_name")).alias("newest"),
            count("*").alias("versions"),
        )
        .select(*group_keys, "newest.doc_name", "newest.flog", "versions")
        .withColumn("age_days", datediff(lit(run_date), "flog"))
    )


def unsigned_documents(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return documents awaiting a worker's signature and how long they have been pending.

    If a document is resent after being signed, its waiting time starts at the resend.
    """
    document_keys = [
        "tenant",
        "worker_key",
        "tipo_del_documento",
        "nombre_del_documento",
    ]
    logged_at = col("logged")
    state = col("firma_del_colaborador")
    is_signed = state.eqNullSafe(SIGNED)
    events = with_worker_key(
        read_table(spark, data_dir, "signature_report"), logged=stamp(col("flog"))
    )

    def is_after_last_signature(timestamp: Column) -> Column:
        return col("last_signed").isNull() | (timestamp > col("last_signed"))

    summary = events.groupBy(document_keys).agg(
        count("*").alias("n_rows"),
        F.max(when(is_signed, logged_at)).alias("last_signed"),
        F.max(logged_at).alias("last_logged"),
    )
    is_pending = is_after_last_signature(col("last_logged"))
    unsigned = events.filter(~is_signed).select(
        *document_keys, "logged", state.alias("state")
    )
    return (
        join_key_summary(unsigned, summary, document_keys, is_pending, null_safe=True)
        .filter(is_after_last_signature(logged_at))
        .groupBy(document_keys)
        .agg(
            F.min(logged_at).alias("waiting_since"),
            F.max(when(logged_at == col("last_logged"), col("state"))).alias(
                "last_state"
            ),
        )
        .withColumn("days_waiting", datediff(lit(run_date), "waiting_since"))
    )


def hire_signature_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each hire to the first contract and safety kit signatures, if any."""
    hires = filter_dated_filings(
        contract_filings(read_table(spark, data_dir, "contract_report"), [HIRE])
    )
    window_start = date_sub("event_date", SIGNING_DAYS_BEFORE)
    signatures = _read_document_facts(
        spark, data_dir, contrato=col("flog"), kpr=col("flog")
    )
    first_signatures = join_nearest_facts(
        hires.withColumn("day", window_start),
        signatures,
        ["worker_key"],
        days_before=0,
        days_after=SIGNING_DAYS_BEFORE + SIGNING_DAYS_AFTER,
    )
    return first_signatures.select(
        "worker_key",
        date_add("day", SIGNING_DAYS_BEFORE).alias("event_date"),
        col("contrato.value").alias("contract_signed"),
        col("kpr.value").alias("kit_signed"),
    ).withColumns(
        {
            "contract_days": datediff("contract_signed", "event_date"),
            "kit_days": datediff("kit_signed", "event_date"),
        }
    )


def exit_paperwork_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each termination to its nearest settlement and exit letter, and check both exist."""
    terminations = filter_dated_filings(
        termination_filings(read_table(spark, data_dir, "termination_report"))
    )
    exit_documents = _read_document_facts(
        spark, data_dir, finiquito=col("flog"), cdrv=struct("flog", "doc_type")
    )
    return join_nearest_facts(
        terminations.withColumnRenamed("event_date", "day"),
        exit_documents,
        ["worker_key"],
        days_before=EXIT_DOCUMENT_WINDOW_DAYS,
        days_after=EXIT_DOCUMENT_WINDOW_DAYS,
    ).select(
        "worker_key",
        col("day").alias("end_date"),
        col("finiquito.value").alias("settlement_flog"),
        col("cdrv.value.flog").alias("letter_flog"),
        col("cdrv.value.doc_type").alias("letter_type"),
        (col("finiquito").isNotNull() & col("cdrv").isNotNull()).alias("complete"),
    )


def _read_document_facts(
    spark: SparkSession, data_dir: str, **value_by_endpoint: Column
) -> DataFrame:
    """Read documents keyed by worker and day, with one column per endpoint for its given value."""
    documents = with_worker_key(
        read_documents(spark, data_dir, list(value_by_endpoint))
    )
    endpoint_columns = [
        when(col("endpoint") == endpoint, value).alias(endpoint)
        for endpoint, value in value_by_endpoint.items()
    ]
    return documents.select(
        "worker_key", col("flog").cast("date").alias("day"), *endpoint_columns
    )

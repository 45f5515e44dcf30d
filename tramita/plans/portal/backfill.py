"""Resumable, batched backfill of document filings for all closed months."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tramita.config import DEFAULT_RUN_DATE
from tramita.functions.dates import Period, truncate_to_month
from tramita.functions.identifiers import worker_key
from tramita.operators.joins import broadcast_if_small
from tramita.operators.shaping import union_by_name
from tramita.plans.portal.documents import DOCUMENT_REPORTS, MALFORMED_SCHEMA
from tramita.plans.portal.feeds import attach_requirements
from tramita.sources.store import Store, Table
from tramita.sources.tables import read_table

log = logging.getLogger(__name__)

RECORDS = Table(
    "records",
    "month date, tenant string, endpoint string, rut string, doc_type string, doc_name string, "
    "flog timestamp_ntz, requisito string, modulo string, tablero string, "
    "documento_cr_carpeta string",
    ("month", "tenant"),
)
# Published in the same load as a month's records, so it also serves as the completion marker.
FINISHED = Table(
    "finished",
    "tenant string, month date, endpoint string, documents bigint, records bigint, workers bigint",
    ("month",),
)
QUARANTINE = Table("quarantine", MALFORMED_SCHEMA)

# Temporary staging table, populated by a single scan of the reports. Malformed rows go to a
# separate month partition.
_STAGED = Table(
    "staged",
    f"{MALFORMED_SCHEMA}, endpoint string, flog timestamp_ntz, month string",
    ("month",),
)
_NO_MONTH = "unknown"


def backfill_portal_months(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    redo: Sequence[date] = (),
    months_per_load: int = 12,
) -> DataFrame:
    """Backfill filing records for closed months and return monthly counts per tenant and endpoint.

    The reports are scanned once. Months not yet completed in ``output`` are published in batches
    of ``months_per_load``; smaller batches lose less work if the job is interrupted. Completed
    months are overwritten only if listed in ``redo``. Rows with a malformed log timestamp are
    quarantined individually, so all valid history is still backfilled.
    """
    store = Store(spark, output)
    staging = Store(spark)
    redo_months = {str(day.replace(day=1)) for day in redo}
    completed = {value for value, _ in store.partitions(FINISHED)} - redo_months
    closed_period = Period(date.min, Period.month_before(run_date).last_day)
    month = truncate_to_month(col("flog"))
    candidates = union_by_name(
        report.screened(read_table(spark, data_dir, report.table), period=closed_period)
        for report in DOCUMENT_REPORTS
    ).withColumn("month", coalesce(month.cast("string"), lit(_NO_MONTH)))
    with staging.new_load() as staging_load:
        staging_load.write({_STAGED: candidates.filter(~col("month").isin(completed))})
    pending = sorted(
        {value for value, _ in staging.partitions(_STAGED)} - {_NO_MONTH} | redo_months
    )

    catalogue = read_table(spark, data_dir, "requirement_catalogue")
    for offset in range(0, max(1, len(pending)), months_per_load):
        tables = (
            {QUARANTINE: staging_load.read(_STAGED, [_NO_MONTH])} if offset == 0 else {}
        )
        if batch_months := pending[offset : offset + months_per_load]:
            documents = staging_load.read(_STAGED, batch_months).withColumn(
                "month", month
            )
            tables |= {
                RECORDS: attach_requirements(documents, catalogue),
                FINISHED: _count_monthly_documents(documents, catalogue),
            }
        _publish(store, tables, batch_months)
    return store.read_current(FINISHED)


def _publish(store: Store, tables: dict[Table, DataFrame], months: list[str]) -> None:
    with store.new_load() as load:
        load.write(tables)
        # Create partitions even when empty, so a month with no documents left replaces stale data.
        for table in (RECORDS, FINISHED):
            for month in months:
                (load.folder_of(table) / f"month={month}").create()
    log.info("finished months: %s", ", ".join(months) or "none were pending")


def _count_monthly_documents(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    requirement_counts = catalogue.groupBy(
        col("documento_cr_carpeta2").alias("doc_type")
    ).count()
    return (
        documents.join(broadcast_if_small(requirement_counts), "doc_type", "left")
        .groupBy("tenant", "month", "endpoint")
        .agg(
            count("*").alias("documents"),
            F.sum(coalesce("count", lit(1))).alias("records"),
            count_distinct(worker_key("rut")).alias("workers"),
        )
    )

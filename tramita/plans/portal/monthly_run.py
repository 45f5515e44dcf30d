"""Monthly portal filing: publish the previous month's records per endpoint and tenant.

A run publishes one load with these tables:

* ``signed``, ``folder``, ``attendance``, ``payslips`` and ``transfers``: the records as JSON,
  partitioned by endpoint and tenant;
* ``summary``: the status, period and record count per tenant and endpoint;
* ``refused``: rows with a malformed log timestamp. These cannot be assigned to a month, so the
  tenant is rejected for that report and gets no records from it rather than an incomplete set;
* ``due``: the month's documents, including those withheld for rejected tenants.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from tramita.config import DEFAULT_RUN_DATE
from tramita.functions.dates import Period
from tramita.functions.values import map_value
from tramita.operators.joins import anti_join
from tramita.operators.shaping import (
    filter_by_values,
    validate_choices,
    union_by_name,
    with_constants,
)
from tramita.plans.landing.pulls import land_new_pulls
from tramita.plans.landing.reports import read_report
from tramita.plans.portal import feeds
from tramita.plans.portal.documents import (
    DOCUMENT_REPORTS,
    FOLDERS,
    MALFORMED_SCHEMA,
    SIGNATURES,
)
from tramita.sources.store import Load, Store, Table
from tramita.sources.tables import read_table

log = logging.getLogger(__name__)

# The source report for each endpoint.
SOURCE_TABLE_BY_ENDPOINT = {
    **dict.fromkeys(SIGNATURES.endpoints, SIGNATURES.table),
    **dict.fromkeys(FOLDERS.endpoints, FOLDERS.table),
    "asistencia": "roster_report",
    "liquidaciones": "roster_report",
    "transferencias": "transfer_report",
}
ENDPOINTS = tuple(SOURCE_TABLE_BY_ENDPOINT)
_SITE_REPORTS = {"roster_report", "transfer_report"}

# Maximum number of rejected tenants to exclude with an isin filter. Larger sets use an anti join.
MAX_LISTED_TENANTS = 10_000

DUE_DOCUMENTS = Table(
    "due",
    "report string, tenant string, endpoint string, rut string, doc_type string, doc_name string, "
    "flog timestamp_ntz",
)
REJECTED_DOCUMENTS = Table("refused", MALFORMED_SCHEMA)
SUMMARY = Table(
    "summary",
    "tenant string, endpoint string, ok boolean, desde string, hasta string, periodo string, "
    "total_registros bigint",
    format="json",
)


class FeedOptions(TypedDict, total=False):
    """Keyword arguments of ``run_portal_filing`` accepted by single-endpoint jobs."""

    run_date: date
    tenants: Sequence[str]
    landed: str
    output: str


class RunOptions(FeedOptions, total=False):
    """All keyword arguments of ``run_portal_filing``."""

    endpoints: Sequence[str]


@dataclass(frozen=True)
class PortalRun:
    """Provides access to the tables published by a portal run."""

    load: Load
    tables: Mapping[str, Table]

    def records(self, endpoint: str) -> DataFrame:
        """Return one endpoint's records for all tenants."""
        df = self.load.read(self.tables[endpoint])
        return df.filter(col("endpoint") == endpoint).drop("endpoint")

    def summary(self) -> DataFrame:
        """Return the run summary, with one row per tenant and endpoint."""
        return self.load.read(SUMMARY)

    def refused_rows(self) -> DataFrame:
        """Return the malformed rows that caused tenants to be rejected."""
        return self.load.read(REJECTED_DOCUMENTS)


@dataclass(frozen=True)
class _Feed:
    """Records and rejected tenants for the endpoints that share an output table."""

    name: str
    endpoints: Sequence[str]
    rows: DataFrame
    refused: DataFrame | None = None

    @cached_property
    def table(self) -> Table:
        return Table(
            self.name, self.rows.schema, ("endpoint", "tenant"), "json", lanes=8
        )

    def tallies(self, load: Load) -> DataFrame:
        """Return an indicator row per written ``record`` or ``refusal``, by tenant and endpoint."""
        records = load.read(self.table).select(
            "tenant", "endpoint", lit(1).alias("record")
        )
        if self.refused is None:
            return records
        endpoint = explode(lit(list(self.endpoints))).alias("endpoint")
        return union_by_name(
            [records, self.refused.select("tenant", endpoint, lit(1).alias("refusal"))]
        )


def run_portal_filing(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    tenants: Sequence[str] | None = None,
    endpoints: Sequence[str] = ENDPOINTS,
    landed: str | None = None,
    output: str | None = None,
) -> PortalRun:
    """Publish filings for the month before ``run_date``. Rejected tenants do not block the others.

    ``landed`` is the output path of a landing job, whose rows are included in the source reports.
    """
    validate_choices(endpoints, ENDPOINTS, "endpoints")
    endpoints = [name for name in ENDPOINTS if name in endpoints]
    period = Period.month_before(run_date)
    reports = {
        name: filter_by_values(
            read_report(spark, data_dir, name, landed), "tenant", tenants
        )
        for name in dict.fromkeys(
            SOURCE_TABLE_BY_ENDPOINT[endpoint] for endpoint in endpoints
        )
    }
    catalogue = read_table(spark, data_dir, "requirement_catalogue")
    code_labels = (
        read_table(spark, data_dir, "code_labels")
        if _SITE_REPORTS & {*reports}
        else None
    )

    with Store(spark, output).new_load() as load:
        _stage_documents(load, reports, endpoints, period)
        output_feeds = [
            *_build_document_feeds(load, catalogue, endpoints),
            *_build_site_feeds(reports, catalogue, code_labels, endpoints, period),
        ]
        load.write({feed.table: feed.rows for feed in output_feeds})
        indicators = [feed.tallies(load) for feed in output_feeds]
        load.write({SUMMARY: _build_summary(reports, indicators, endpoints, period)})
    if (rejected_dir := load.folder_of(REJECTED_DOCUMENTS)).exists():
        log.warning(
            "tenants were refused for the malformed log times in %s", rejected_dir.path
        )
    return PortalRun(
        load, {name: feed.table for feed in output_feeds for name in feed.endpoints}
    )


def _stage_documents(
    load: Load,
    reports: Mapping[str, DataFrame],
    endpoints: Sequence[str],
    period: Period,
) -> None:
    """Scan the document reports once and stage the small subset of due or malformed rows."""
    candidates = [
        report.screened(reports[report.table], endpoints, period)
        for report in DOCUMENT_REPORTS
        if report.table in reports
    ]
    if candidates:
        table = when(col("flog").isNull(), REJECTED_DOCUMENTS.name).otherwise(
            DUE_DOCUMENTS.name
        )
        load.write_routed(
            union_by_name(candidates).withColumn("table", table).drop("landed_at")
        )


def _build_document_feeds(
    load: Load, catalogue: DataFrame, endpoints: Sequence[str]
) -> Iterator[_Feed]:
    for name, report in (("signed", SIGNATURES), ("folder", FOLDERS)):
        if feed_endpoints := report.served(endpoints):
            in_report = col("report") == report.table
            rejected = (
                load.read(REJECTED_DOCUMENTS)
                .filter(in_report)
                .select("tenant")
                .distinct()
            )
            due = _exclude_tenants(load.read(DUE_DOCUMENTS).filter(in_report), rejected)
            yield _Feed(
                name,
                feed_endpoints,
                feeds.document_feed(report, due, catalogue),
                rejected,
            )


def _exclude_tenants(df: DataFrame, tenants: DataFrame) -> DataFrame:
    tenant_names = [row.tenant for row in tenants.take(MAX_LISTED_TENANTS + 1)]
    if len(tenant_names) > MAX_LISTED_TENANTS:
        return anti_join(df, tenants, ["tenant"])
    return df.filter(~col("tenant").isin(tenant_names))


def _build_site_feeds(
    reports: Mapping[str, DataFrame],
    catalogue: DataFrame,
    code_labels: DataFrame | None,
    endpoints: Sequence[str],
    period: Period,
) -> Iterator[_Feed]:
    def build_feed(name: str, endpoint: str, df: DataFrame) -> _Feed:
        return _Feed(name, [endpoint], with_constants(df, {"endpoint": endpoint}))

    if "asistencia" in endpoints:
        attendance = feeds.attendance_feed(
            reports["roster_report"], catalogue, code_labels, period
        )
        yield build_feed("attendance", "asistencia", attendance)
    if "liquidaciones" in endpoints:
        payslips = feeds.payslip_feed(
            reports["roster_report"], catalogue, code_labels, period
        )
        yield build_feed("payslips", "liquidaciones", payslips)
    if "transferencias" in endpoints:
        transfers = feeds.transfer_feed(
            reports["transfer_report"], catalogue, code_labels
        )
        yield build_feed("transfers", "transferencias", transfers)


def _build_summary(
    reports: Mapping[str, DataFrame],
    indicators: list[DataFrame],
    endpoints: list[str],
    period: Period,
) -> DataFrame:
    tenants = union_by_name(df.select("tenant") for df in reports.values()).distinct()
    tenant_endpoints = tenants.withColumns(
        {"endpoint": explode(lit(endpoints)), "refusal": lit(None).cast("int")}
    )
    counts = (
        union_by_name([tenant_endpoints, *indicators])
        .groupBy("tenant", "endpoint")
        .agg((count("refusal") == 0).alias("ok"), count("record").alias("records"))
    )
    period_labels = {name: _period_labels(name, period) for name in endpoints}
    summary_columns = {"total_registros": col("records")}
    for field in ("desde", "hasta", "periodo"):
        mapping = {
            name: labels[field]
            for name, labels in period_labels.items()
            if field in labels
        }
        summary_columns[field] = map_value(col("endpoint"), mapping).cast("string")
    ok = col("ok")
    return counts.withColumns(
        {name: when(ok, value) for name, value in summary_columns.items()}
    )


def _period_labels(endpoint: str, period: Period) -> dict[str, str]:
    """Return the formatted period fields for an endpoint's summary."""
    if endpoint == "transferencias":
        return {}
    if endpoint == "liquidaciones":
        return {"periodo": period.english_label()}
    start, end = period.day_labels() if endpoint == "asistencia" else period.bounds()
    return {"desde": start, "hasta": end}


def monthly_portal_run(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Run all thirteen endpoints and return the summary per tenant and endpoint."""
    return run_portal_filing(spark, data_dir, **options).summary()


def portal_run_with_pulls(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Land raw HR system responses, then run the monthly filing on the reports and landed rows.

    The responses contain data not yet ingested by the nightly loads. Returns the run summary.
    """
    landing_store = Store(spark, options.pop("landed", None))
    land_new_pulls(landing_store, read_table(spark, data_dir, "report_pulls"))
    return monthly_portal_run(
        spark, data_dir, landed=landing_store.folder.path, **options
    )

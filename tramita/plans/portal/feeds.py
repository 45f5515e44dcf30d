"""Build the records for each portal endpoint, for any number of tenants at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr, when

from tramita.functions.dates import Period, format_spanish_month
from tramita.operators.joins import broadcast_if_small, lookup_join
from tramita.operators.shaping import with_computed_columns, with_constants
from tramita.plans.portal.documents import DocumentReport

# Requirement catalogue labels for the three filing types that are not worker documents.
ATTENDANCE = "Asistencia"
PAYSLIPS = "Liquidaciones"
TRANSFER = "TRANSFERENCIA"

# A tenant's portal site names are stored in the dictionary named "<prefix><tenant>".
SITE_DICTIONARY_PREFIX = "sitios:"

REQUIREMENT_COLUMNS = ("requisito", "modulo", "tablero", "documento_cr_carpeta")


def is_enrolled() -> Column:
    """Return a null-safe predicate for roster workers who are enrolled for clocking in."""
    return col("faceid_enrolado").eqNullSafe("SI")


def attach_requirements(
    df: DataFrame,
    catalogue: DataFrame,
    join_key: str = "doc_type",
    catalogue_key: str = "documento_cr_carpeta2",
) -> DataFrame:
    """Left join the catalogue, producing one row per matching requirement, or nulls if none."""
    requirements = catalogue.select(
        col(catalogue_key).alias(join_key), *REQUIREMENT_COLUMNS
    )
    return df.join(broadcast_if_small(requirements), join_key, "left")


def site_aliases(code_labels: DataFrame) -> DataFrame:
    """Return the portal site name (``alias``) for each ``tenant`` and ``instalacion``."""
    tenant = substr(col("dictionary"), lit(len(SITE_DICTIONARY_PREFIX) + 1))
    return (
        code_labels.filter(col("dictionary").startswith(SITE_DICTIONARY_PREFIX))
        .groupBy(tenant.alias("tenant"), col("code").alias("instalacion"))
        .agg(F.min("label").alias("alias"))
    )


def with_portal_site(df: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Add the portal site name as ``instalacion_portal``.

    If a tenant has site aliases, its portal accepts only those names, so unmapped sites get null.
    Tenants without aliases keep the original site name.
    """
    aliases = site_aliases(code_labels)
    tenants_with_aliases = aliases.select(
        "tenant", lit(True).alias("renames_sites")
    ).distinct()
    portal_site = when(col("renames_sites"), col("alias")).otherwise(col("instalacion"))
    flagged = lookup_join(df, tenants_with_aliases, ["tenant"], "left")
    joined = lookup_join(flagged, aliases, ["tenant", "instalacion"], "left")
    return joined.select(*df.columns, portal_site.alias("instalacion_portal"))


def document_feed(
    report: DocumentReport, documents: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return one row per document and requirement across endpoints, using source column names."""
    return attach_requirements(documents, catalogue).select(
        "endpoint",
        "tenant",
        "rut",
        "modulo",
        "tablero",
        "documento_cr_carpeta",
        col("doc_type").alias(report.type_column),
        col("doc_name").alias(report.name_column),
        "requisito",
        "flog",
    )


def attendance_feed(
    roster: DataFrame, catalogue: DataFrame, code_labels: DataFrame, period: Period
) -> DataFrame:
    """Return attendance records for workers enrolled for clocking in.

    The roster has no dates, so ``period`` labels the output but does not filter it.
    """
    enrolled = roster.filter(is_enrolled())
    records = _with_document_requirements(
        enrolled, ATTENDANCE, catalogue, "documento_cr_carpeta"
    ).select(
        "tenant",
        "rut",
        "cliente",
        "instalacion",
        "cecos",
        "tipo_documento",
        *REQUIREMENT_COLUMNS,
    )
    start, end = period.day_labels()
    return with_portal_site(
        with_constants(records, {"Desde": start, "Hasta": end}), code_labels
    )


def payslip_feed(
    roster: DataFrame, catalogue: DataFrame, code_labels: DataFrame, period: Period
) -> DataFrame:
    """Return payslip records for each staffed site and cost centre, per tenant and legal entity."""
    sites = roster.select("tenant", "cliente", "instalacion", "cecos").distinct()
    month_label = format_spanish_month(lit(period.last_day)).alias("periodo")
    payslips = _with_document_requirements(
        sites, PAYSLIPS, catalogue, "tablero"
    ).select(
        "tenant", "instalacion", "cecos", "modulo", "tablero", "requisito", month_label
    )
    return with_portal_site(payslips, code_labels)


def transfer_feed(
    transfers: DataFrame, catalogue: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Return all wage transfer proofs, passing the log timestamp through as unvalidated text."""
    proofs = _with_document_requirements(
        transfers, TRANSFER, catalogue, "documento_cr_carpeta"
    ).select(
        "tenant",
        "instalacion",
        "codcecoscr",
        "modulo",
        "tablero",
        "tipo_documento",
        "nombre_archivo",
        "requisito",
        "flog",
    )
    return with_portal_site(proofs, code_labels)


def _with_document_requirements(
    df: DataFrame, doc_type: str, catalogue: DataFrame, catalogue_key: str
) -> DataFrame:
    # A plain literal would be constant-folded into the join condition, forcing a nested loop join.
    with_doc_type = with_computed_columns(df, tipo_documento=lit(doc_type))
    return attach_requirements(
        with_doc_type, catalogue, "tipo_documento", catalogue_key
    )

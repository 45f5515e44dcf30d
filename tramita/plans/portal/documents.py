"""Select the documents required by the portals from the signature and folder reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tramita.functions.dates import Period, is_malformed_timestamp, stamp
from tramita.functions.values import map_value
from tramita.operators.shaping import union_by_name, with_computed_columns
from tramita.plans.landing.reports import read_report
from tramita.sources.tables import read_table

# HR system labels for a signed document, the risk-prevention kit and a custom annex.
SIGNED = "Firmado Colaborador"
SAFETY_KIT = "KIT PREVENCION DE RIESGOS"
CUSTOM_ANNEX = "AnexoPersonalizado"


@dataclass(frozen=True)
class DocumentReport:
    """A source report of documents, with the document types accepted by each portal endpoint."""

    table: str
    type_column: str
    name_column: str
    endpoints: Mapping[str, tuple[str, ...]]
    needs_signature: bool = False

    def doc_type(self) -> Column:
        """Return the normalized document type.

        Safety kits are often sent for signing as a custom annex with the kit's name, so those
        annexes are reclassified as kits.
        """
        raw_type = col(self.type_column)
        if not self.needs_signature:
            return raw_type
        is_kit = (raw_type == CUSTOM_ANNEX) & (col(self.name_column) == SAFETY_KIT)
        return when(is_kit, SAFETY_KIT).otherwise(raw_type)

    def served(self, endpoints: Iterable[str] | None) -> list[str]:
        """Return the endpoints this report feeds, restricted to ``endpoints`` unless it is None."""
        return [
            name for name in self.endpoints if endpoints is None or name in endpoints
        ]

    def endpoint_by_type(
        self, endpoints: Iterable[str] | None = None
    ) -> dict[str, str]:
        """Return a mapping from document type to endpoint for the selected endpoints."""
        return {
            doc_type: name
            for name in self.served(endpoints)
            for doc_type in self.endpoints[name]
        }

    def documents(
        self,
        df: DataFrame,
        endpoints: Iterable[str] | None = None,
        period: Period | None = None,
    ) -> DataFrame:
        """Return rows with a valid timestamp and an endpoint, in the schema both reports share."""
        selected = self._in_common_columns(
            df.filter(self._is_wanted(endpoints, period)), endpoints
        )
        return selected.filter(col("flog").isNotNull())

    def screened(
        self,
        df: DataFrame,
        endpoints: Iterable[str] | None = None,
        period: Period | None = None,
    ) -> DataFrame:
        """Return matching documents and malformed rows (with null ``flog``) in a single scan."""
        predicate = self._is_wanted(endpoints, period) | is_malformed_timestamp(
            col("flog")
        )
        return self._in_common_columns(df.filter(predicate), endpoints)

    def _is_wanted(
        self, endpoints: Iterable[str] | None, period: Period | None
    ) -> Column:
        """Build the document filter on raw columns to allow Parquet predicate pushdown."""
        types = list(self.endpoint_by_type(endpoints))
        flog = col("flog")
        raw_type = col(self.type_column)
        in_period = period.holds_text(flog) if period else flog.isNotNull()
        if not self.needs_signature:
            return in_period & raw_type.isin(types)
        signed = col("firma_del_colaborador") == SIGNED
        return (
            in_period
            & signed
            & raw_type.isin(*types, CUSTOM_ANNEX)
            & self.doc_type().isin(types)
        )

    def _in_common_columns(
        self, df: DataFrame, endpoints: Iterable[str] | None
    ) -> DataFrame:
        doc_type = self.doc_type()
        return with_computed_columns(df, stamp=stamp(col("flog"))).select(
            lit(self.table).alias("report"),
            "tenant",
            map_value(doc_type, self.endpoint_by_type(endpoints))
            .cast("string")
            .alias("endpoint"),
            "rut",
            doc_type.alias("doc_type"),
            col(self.name_column).alias("doc_name"),
            col("stamp").alias("flog"),
            col("flog").alias("raw_flog"),
            "landed_at",
        )


MALFORMED_SCHEMA = "report string, tenant string, rut string, doc_type string, doc_name string, raw_flog string"

# Each report maps portal endpoints to the HR system document types they accept.
SIGNATURES = DocumentReport(
    "signature_report",
    "tipo_del_documento",
    "nombre_del_documento",
    {"kpr": (SAFETY_KIT,), "contrato": ("Contrato",)},
    needs_signature=True,
)
FOLDERS = DocumentReport(
    "folder_report",
    "tipo_documento",
    "nombre_documento",
    {
        "finiquito": ("Finiquito",),
        "epp": ("Entrega de EPP",),
        "os10": ("Certificado Curso",),
        "antecedentes": ("Certificado Antecedentes",),
        "cedula": ("Cedula Identidad",),
        "cdrv": ("CARTAS DESPIDO", "RENUNCIA VOLUNTARIA"),
        "cuepp": ("Capacitacion Uso EPP",),
        "anexotraslado": ("AnexoTraslado",),
    },
)
DOCUMENT_REPORTS = (SIGNATURES, FOLDERS)
DOCUMENT_ENDPOINTS = (*SIGNATURES.endpoints, *FOLDERS.endpoints)


def read_documents(
    spark: SparkSession,
    data_dir: str,
    endpoints: Iterable[str] | None = None,
    period: Period | None = None,
    landed: str | None = None,
) -> DataFrame:
    """Read portal documents from both reports. A malformed log timestamp drops only that row."""
    read = partial(read_report, landed=landed) if landed else read_table
    return union_by_name(
        report.documents(read(spark, data_dir, report.table), endpoints, period)
        for report in DOCUMENT_REPORTS
        if report.served(endpoints)
    )

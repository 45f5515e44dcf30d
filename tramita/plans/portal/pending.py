"""Reconcile expected uploads against portal confirmations.

Both sides are unioned and aggregated by upload key. This is equivalent to a full outer join, but
duplicates and retries are partially aggregated before the shuffle.

Each job includes the rows in ``landed`` in the source reports, and treats the results in
``recorded`` as posted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    when,
)

from tramita.config import DEFAULT_RUN_DATE
from tramita.functions.dates import Period, stamp
from tramita.functions.identifiers import worker_key
from tramita.operators.joins import lookup_join
from tramita.operators.shaping import (
    filter_by_values,
    union_by_name,
    with_computed_columns,
    with_constants,
)
from tramita.plans.landing.reports import read_report
from tramita.plans.portal.documents import DOCUMENT_ENDPOINTS, read_documents
from tramita.plans.portal.feeds import is_enrolled
from tramita.plans.results.posts import read_portal_results
from tramita.sources.store import Store, Table

DOCUMENT_KEY = ("tenant", "endpoint", "worker_key", "doc_name", "doc_date")
SITE_UPLOAD_KEY = ("tenant", "endpoint", "instalacion", "cecos", "worker_key")

PENDING_UPLOADS = Table(
    "pending",
    "tenant string, endpoint string, worker_key string, doc_name string, doc_date date, "
    "failures bigint, last_tried timestamp_ntz",
    ("tenant", "endpoint"),
)
PENDING_SITE_UPLOADS = Table(
    "pending_for_sites",
    "tenant string, endpoint string, instalacion string, cecos string, worker_key string, "
    "nombre_archivo string, undated boolean, failures bigint, last_tried timestamp_ntz",
    ("tenant", "endpoint"),
)


def document_uploads(documents: DataFrame) -> DataFrame:
    """Project portal documents to the key columns used to match results, plus ``flog``."""
    doc_date = col("flog").cast("date").alias("doc_date")
    worker_key_col = worker_key("rut").alias("worker_key")
    return documents.select(
        "tenant", "endpoint", worker_key_col, "doc_name", doc_date, "flog"
    )


def document_attempts(results: DataFrame) -> DataFrame:
    """Return the portal results for worker documents, with the document key columns."""
    return (
        filter_by_values(results, "endpoint", DOCUMENT_ENDPOINTS)
        .select(
            col("cliente").alias("tenant"),
            "endpoint",
            worker_key("rut").alias("worker_key"),
            col("nombre_documento").alias("doc_name"),
            col("fecha_referencia").cast("date").alias("doc_date"),
            "post_id",
            "fecha_carga",
            "success",
        )
        .dropna(subset=["worker_key", "doc_name"])
    )


def find_unconfirmed_uploads(
    expected: DataFrame, attempts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return distinct expected uploads that never succeeded, with ``failures`` and ``last_tried``."""
    return (
        union_by_name([expected.select(*key_columns, lit(True).alias("due")), attempts])
        .groupBy(*key_columns)
        .agg(
            (bool_or("due") & (count_if("success") == 0)).alias("pending"),
            count("fecha_carga").alias("failures"),
            F.max("fecha_carga").alias("last_tried"),
        )
        .filter("pending")
        .drop("pending")
    )


def portal_uploads_pending(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    landed: str | None = None,
    recorded: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish last month's unconfirmed document uploads so they can be retried.

    Each row includes the failure count and last attempt time. Documents without a worker key or
    name cannot match any result and always remain pending.
    """
    period = Period.month_before(run_date)
    expected = document_uploads(
        read_documents(spark, data_dir, period=period, landed=landed)
    )
    attempts = document_attempts(read_portal_results(spark, data_dir, period, recorded))
    return Store(spark, output).publish(
        PENDING_UPLOADS, find_unconfirmed_uploads(expected, attempts, DOCUMENT_KEY)
    )


def site_uploads_pending(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    landed: str | None = None,
    recorded: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish last month's unconfirmed attendance books, payslips and transfer proofs.

    Payslips are expected per rostered site and cost centre, an attendance book per enrolled worker
    there, and a proof per transfer file logged in the month. Results with a reference date in the
    month are matched with a null-safe join on site and cost centre, plus worker for attendance
    books. File names are not part of the join key, because the upload bots rarely post the name
    used in the report.

    Workers without a RUT and proofs without a parseable log timestamp (``undated``) cannot match
    any result. They remain pending until the source report is corrected.
    """
    period = Period.month_before(run_date)
    endpoint = col("endpoint")
    roster = read_report(spark, data_dir, "roster_report", landed)
    transfers = read_report(spark, data_dir, "transfer_report", landed)
    proofs = with_computed_columns(
        transfers, undated=stamp(col("flog")).isNull()
    ).filter(col("undated") | period.holds_text(col("flog")))
    by_endpoint = {
        "asistencia": roster.filter(is_enrolled()).withColumn(
            "worker_key", worker_key("rut")
        ),
        "liquidaciones": roster,
        "transferencias": proofs.withColumnRenamed("codcecoscr", "cecos"),
    }
    expected = union_by_name(
        with_constants(df, {"endpoint": name}) for name, df in by_endpoint.items()
    )
    expected = (
        expected.select(*SITE_UPLOAD_KEY, "nombre_archivo", "undated")
        .fillna(False)
        .distinct()
    )
    attempt_stats = (
        filter_by_values(
            read_portal_results(spark, data_dir, period, recorded),
            "endpoint",
            by_endpoint,
        )
        .withColumnRenamed("cliente", "tenant")
        .withColumn("worker_key", when(endpoint == "asistencia", worker_key("rut")))
        .filter((endpoint != "asistencia") | isnotnull("worker_key"))
        .groupBy(*SITE_UPLOAD_KEY, lit(False).alias("undated"))
        .agg(
            bool_or("success").alias("confirmed"),
            count("*").alias("failures"),
            F.max("fecha_carga").alias("last_tried"),
        )
    )
    joined = lookup_join(
        expected, attempt_stats, [*SITE_UPLOAD_KEY, "undated"], "left", null_safe=True
    )
    pending = joined.fillna({"confirmed": False, "failures": 0}).filter(
        ~col("confirmed")
    )
    return Store(spark, output).publish(PENDING_SITE_UPLOADS, pending)


def unexpected_portal_successes(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: str | None = None,
    recorded: str | None = None,
) -> DataFrame:
    """Return unmatched or duplicate confirmed uploads, which a tenant's audit would flag.

    ``problem`` is ``no_document`` if no report contains the document, or ``uploaded_again`` if it
    was confirmed on multiple days, leaving duplicates in the portal.
    """
    documents = document_uploads(read_documents(spark, data_dir, landed=landed))
    results = read_portal_results(spark, data_dir, recorded=recorded)
    successes = document_attempts(results).filter("success")
    problem = when(col("documents") == 0, "no_document").when(
        datediff("last_confirmed", "first_confirmed") > 0, "uploaded_again"
    )
    return (
        union_by_name([documents, successes])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("flog").alias("documents"),
            count("fecha_carga").alias("successes"),
            F.min("fecha_carga").alias("first_confirmed"),
            F.max("fecha_carga").alias("last_confirmed"),
        )
        .withColumn("problem", problem)
        .dropna(subset=["problem"])
    )

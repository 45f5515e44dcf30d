"""Worker dossiers: one consolidated record per worker, for inspections and client audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
)

from tramita.operators.shaping import union_by_name
from tramita.operators.workers import with_worker_key
from tramita.plans.authority.filings import FILING_KEY, read_filings
from tramita.plans.portal.documents import read_documents
from tramita.plans.portal.pending import (
    DOCUMENT_KEY,
    document_attempts,
    document_uploads,
)
from tramita.plans.results.ledger import read_attempts_with_posted
from tramita.plans.results.posts import read_portal_results
from tramita.session import session_defaults
from tramita.sources.store import Store, Table
from tramita.sources.tables import read_table


def worker_dossiers(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    recorded: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write one row per worker with arrays of ``sites``, authority ``filings`` and ``portals``.

    Filing entries include the first registration time. Portal entries count the distinct documents
    per endpoint and how many are confirmed. The arrays are sorted, and empty if there are no
    entries. Entries are aggregated before being collected, so even for a generic RUT the array
    sizes are bounded by the number of sites, dates and endpoints.
    """
    roster = with_worker_key(read_table(spark, data_dir, "roster_report"))
    entries = [
        roster.select(
            "worker_key", struct("tenant", "instalacion").alias("sites")
        ).distinct(),
        _read_filing_entries(spark, data_dir, ledger),
        _read_portal_entries(spark, data_dir, recorded),
    ]
    array_aggs = [
        sort_array(collect_list(c)).alias(c) for c in ("sites", "filings", "portals")
    ]
    # Repartition before aggregating. A worker's few entries are spread across tasks, so map-side
    # aggregation would shuffle each as a single-element array plus two empty arrays.
    partitioned = (
        union_by_name(entries)
        .repartition("worker_key")
        .sortWithinPartitions("worker_key")
    )
    dossiers = partitioned.groupBy("worker_key").agg(*array_aggs)
    # Without this setting, the partial and final aggregations would each re-sort the partition.
    with session_defaults(
        spark, {"spark.sql.execution.replaceHashWithSortAgg": "true"}
    ):
        return Store(spark, output).publish(
            Table("dossiers", dossiers.schema), dossiers
        )


def _read_filing_entries(
    spark: SparkSession, data_dir: str, ledger: str | None
) -> DataFrame:
    successes = read_attempts_with_posted(spark, data_dir, ledger).filter("success")
    successes = successes.withColumnRenamed("ledger_key", "filing_id")
    registered_at = F.min("fecha_carga").alias("registered_at")
    entry = struct("flow", F.min("event_date").alias("event_date"), registered_at)
    return (
        union_by_name([read_filings(spark, data_dir), successes])
        .groupBy(FILING_KEY)
        .agg(F.min("worker_key").alias("worker_key"), entry.alias("filings"))
        .dropna(subset=["worker_key"])
    )


def _read_portal_entries(
    spark: SparkSession, data_dir: str, recorded: str | None
) -> DataFrame:
    documents = document_uploads(read_documents(spark, data_dir))
    results = read_portal_results(spark, data_dir, recorded=recorded)
    entry = struct(
        "tenant",
        "endpoint",
        count("*").alias("documents"),
        count_if("success").alias("confirmed"),
        F.max("flog").alias("last_stamp"),
    )
    return (
        union_by_name([documents, document_attempts(results).filter("success")])
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max("flog").alias("flog"), bool_or("success").alias("success"))
        .dropna(subset=["worker_key", "flog"])
        .groupBy("worker_key", "tenant", "endpoint")
        .agg(entry.alias("portals"))
    )

"""Checks for the onboarding documents that a worker needs before entering a tenant's site.

A worker's documents are encoded as a bitmask over the onboarding endpoints, so they aggregate to
one small row before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_or, col, count, count_if, explode, lit

from tramita.functions.values import map_value
from tramita.operators.joins import broadcast_if_small, lookup_join
from tramita.operators.quantiles import with_ranks
from tramita.operators.shaping import union_by_name
from tramita.operators.workers import with_worker_key
from tramita.plans.portal.documents import DOCUMENT_REPORTS, read_documents
from tramita.plans.portal.feeds import is_enrolled
from tramita.sources.scratch import materialize
from tramita.sources.tables import read_table

ONBOARDING_ENDPOINTS = (
    "kpr",
    "contrato",
    "epp",
    "os10",
    "antecedentes",
    "cedula",
    "cuepp",
)
ALL_DOCUMENTS_MASK = (1 << len(ONBOARDING_ENDPOINTS)) - 1
BIT_BY_DOC_TYPE = {
    doc_type: 1 << ONBOARDING_ENDPOINTS.index(endpoint)
    for report in DOCUMENT_REPORTS
    for endpoint in report.served(ONBOARDING_ENDPOINTS)
    for doc_type in report.endpoints[endpoint]
}


def _read_onboarding_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = with_worker_key(read_documents(spark, data_dir, ONBOARDING_ENDPOINTS))
    document_bit = map_value(col("doc_type"), BIT_BY_DOC_TYPE)
    return documents.select("tenant", "worker_key", document_bit.alias("held"))


def worker_requirement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requirements for which a rostered worker has no document with that tenant.

    ``held_elsewhere`` flags requirements that a document from another tenant would satisfy.
    """
    rostered = with_worker_key(read_table(spark, data_dir, "roster_report")).select(
        "tenant", "worker_key", lit(0).alias("held"), lit(True).alias("rostered")
    )
    # Each window partition is small: one row per tenant for a given worker.
    workers = (
        union_by_name([_read_onboarding_documents(spark, data_dir), rostered])
        .groupBy("tenant", "worker_key")
        .agg(bit_or("held").alias("held"), bool_or("rostered").alias("rostered"))
        .withColumn(
            "held_anywhere", bit_or("held").over(Window.partitionBy("worker_key"))
        )
        .filter(col("rostered") & (col("held") != ALL_DOCUMENTS_MASK))
    )
    # Any of several document types may satisfy a requirement. Their lowest bit is the join key.
    requirements = (
        read_table(spark, data_dir, "requirement_catalogue")
        .withColumn("bit", map_value(col("documento_cr_carpeta2"), BIT_BY_DOC_TYPE))
        .groupBy("requisito")
        .agg(F.min("bit").alias("bit"), bit_or("bit").alias("fulfilled_by"))
    )

    def meets_requirement(mask_column: str) -> Column:
        return col(mask_column).bitwiseAND(col("fulfilled_by")) != 0

    return (
        workers.withColumn("bit", explode(lit(sorted(set(BIT_BY_DOC_TYPE.values())))))
        .join(broadcast_if_small(requirements), "bit")
        .filter(~meets_requirement("held"))
        .withColumn("held_elsewhere", meets_requirement("held_anywhere"))
        .select("tenant", "worker_key", "requisito", "held_elsewhere")
    )


def site_compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tenant's sites by the share of workers who have all onboarding documents."""
    join_keys = ["tenant", "worker_key"]
    compliant_workers = (
        _read_onboarding_documents(spark, data_dir)
        .groupBy(join_keys)
        .agg(bit_or("held").alias("held"))
        .filter(col("held") == ALL_DOCUMENTS_MASK)
    )
    roster = with_worker_key(read_table(spark, data_dir, "roster_report")).select(
        *join_keys, "instalacion", is_enrolled().alias("enrolled")
    )
    sites = materialize(
        lookup_join(roster, compliant_workers, join_keys, "left")
        .groupBy(*join_keys, "instalacion", "held")
        .agg(bool_or("enrolled").alias("enrolled"))
        .groupBy("tenant", "instalacion")
        .agg(
            count("*").alias("workers"),
            count_if("enrolled").alias("enrolled"),
            count("held").alias("complete"),
        )
        .withColumn("share", col("complete") / col("workers"))
    )
    # Rank the distinct shares to avoid sorting all of a tenant's sites in a single task.
    share_counts = sites.groupBy("tenant", "share").agg(count("*").alias("n"))
    higher_ranked_count = col("total") - col("below") - col("n")
    ranks = with_ranks(share_counts, ["tenant"], "share").select(
        "tenant", "share", (higher_ranked_count + 1).cast("int").alias("site_rank")
    )
    return lookup_join(sites, ranks, ["tenant", "share"])

"""Checks for document types missing from the catalogue and sites with no portal alias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, lower, struct

from tramita.functions.text import fold, site_key
from tramita.operators.joins import broadcast_if_small
from tramita.operators.shaping import union_by_name
from tramita.operators.similarity import find_fuzzy_matches
from tramita.plans.portal.documents import DOCUMENT_REPORTS
from tramita.plans.portal.feeds import site_aliases
from tramita.sources.scratch import materialize
from tramita.sources.tables import read_table


def uncatalogued_document_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document types missing from the requirement catalogue, with suggested corrections.

    A catalogue type is suggested if it differs only in case, accents or whitespace padding.
    """
    documents = union_by_name(
        read_table(spark, data_dir, report.table).select(
            lit(report.table).alias("report"),
            "tenant",
            report.doc_type().alias("doc_type"),
        )
        for report in DOCUMENT_REPORTS
    )
    catalogue = read_table(spark, data_dir, "requirement_catalogue")
    known_types = catalogue.select(col("documento_cr_carpeta2").alias("doc_type"))
    normalized_type = lower(fold("doc_type"))
    suggestions = (
        known_types.withColumn("spelling", normalized_type)
        .groupBy("spelling")
        .agg(F.min("doc_type").alias("suggestion"))
    )
    return (
        documents.groupBy("report", "doc_type")
        .agg(count("*").alias("n_rows"), count_distinct("tenant").alias("tenants"))
        .join(broadcast_if_small(known_types), "doc_type", "left_anti")
        .withColumn("spelling", normalized_type)
        .join(broadcast_if_small(suggestions), "spelling", "left")
        .select("report", "doc_type", "n_rows", "tenants", "suggestion")
    )


def site_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with no portal alias and their closest fuzzy match among known sites, if any.

    Only tenants whose portal has its own site names are checked.
    """
    site_cols = ["tenant", "instalacion"]
    aliases = site_aliases(read_table(spark, data_dir, "code_labels"))
    known_sites = materialize(aliases.withColumn("other", site_key("instalacion")))
    reported_sites = union_by_name(
        read_table(spark, data_dir, table).select(site_cols).dropna()
        for table in ("roster_report", "transfer_report")
    )
    unmapped_sites = materialize(
        reported_sites.groupBy(site_cols)
        .agg(count("*").alias("n_rows"))
        .join(broadcast_if_small(known_sites), "tenant", "left_semi")
        .join(broadcast_if_small(known_sites), site_cols, "left_anti")
        .withColumn("text", site_key("instalacion"))
    )
    matches = find_fuzzy_matches(
        unmapped_sites.select("tenant", "text").distinct(),
        known_sites.select("tenant", col("other").alias("text")).distinct(),
        ["tenant"],
    )
    best_matches = (
        matches.join(broadcast_if_small(known_sites), ["tenant", "other"])
        .groupBy("tenant", "text")
        .agg(F.min(struct("distance", "instalacion", "alias")).alias("best"))
    )
    return unmapped_sites.join(best_matches, ["tenant", "text"], "left").select(
        *site_cols,
        "n_rows",
        col("best.instalacion").alias("suggested_code"),
        col("best.alias").alias("suggested_alias"),
        "best.distance",
    )

"""Ledger audits for duplicate and failed filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from tramita.functions.text import message_pattern
from tramita.operators.joins import join_key_summary
from tramita.plans.results.ledger import RETRY_SECONDS, read_attempts

LEDGER_FILING_KEY = ["flow", "ledger_key"]


def double_filings(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Return filings that were resubmitted after the ledger had already recorded a success.

    Rows loaded within ``RETRY_SECONDS`` of the first success are retried appends, not new filings.
    """
    attempts = read_attempts(spark, data_dir, ledger).select(
        *LEDGER_FILING_KEY, "fecha_carga", "success"
    )
    retry_cutoff = col("first_success") + expr(f"INTERVAL {RETRY_SECONDS} SECONDS")
    summary = attempts.groupBy(LEDGER_FILING_KEY).agg(
        count("*").alias("n_rows"),
        F.min(when(col("success"), col("fecha_carga"))).alias("first_success"),
        F.max("fecha_carga").alias("last_load"),
    )
    group_cols = [*LEDGER_FILING_KEY, "first_success", "last_load"]
    return (
        join_key_summary(
            attempts, summary, LEDGER_FILING_KEY, keep=col("last_load") > retry_cutoff
        )
        .filter(col("fecha_carga") > retry_cutoff)
        .groupBy(*group_cols, "fecha_carga")
        .agg(bool_or("success").alias("success"))
        .groupBy(group_cols)
        .agg(
            count("*").alias("later_loads"),
            count_if("success").alias("later_successes"),
        )
        .select(
            *LEDGER_FILING_KEY,
            "first_success",
            "later_loads",
            "later_successes",
            "last_load",
        )
    )


def filing_error_patterns(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Group the authority's error messages by flow and pattern, and count unresolved filings."""
    attempts = read_attempts(spark, data_dir, ledger)
    failures = attempts.filter(~col("success")).select(
        *LEDGER_FILING_KEY, "detalle", "last_copy", "copies"
    )
    summary = attempts.groupBy(LEDGER_FILING_KEY).agg(
        count_if(~col("success")).alias("n_rows"), bool_or("success").alias("resolved")
    )
    return (
        join_key_summary(failures, summary, LEDGER_FILING_KEY, keep=col("n_rows") > 0)
        .withColumn("pattern", message_pattern("detalle"))
        .groupBy(*LEDGER_FILING_KEY, "pattern", "resolved")
        .agg(F.sum("copies").alias("failures"), F.max("last_copy").alias("last_seen"))
        .groupBy("flow", "pattern")
        .agg(
            F.sum("failures").alias("failures"),
            count("*").alias("filings"),
            count_if(~col("resolved")).alias("unresolved"),
            F.max("last_seen").alias("last_seen"),
        )
    )

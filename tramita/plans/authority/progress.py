"""Reconcile the filings required by the reports with the ledger."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tramita.config import DEFAULT_RUN_DATE, HISTORY_START
from tramita.functions.dates import truncate_to_month
from tramita.functions.identifiers import normalize_rut, extract_worker_key
from tramita.operators.joins import is_hot_key, join_key_summary, lookup_join
from tramita.operators.quantiles import quantile_from_histogram, with_ranks
from tramita.operators.shaping import union_by_name
from tramita.operators.timelines import join_nearest_facts
from tramita.plans.authority.filings import FILING_KEY, FLOWS, HIRE, read_filings
from tramita.plans.results.ledger import read_attempts
from tramita.sources.scratch import materialize

# Statutory deadline for registering a contract, in days.
DEADLINE_DAYS = 15


def filing_outcomes(filings: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row per flow and ID in either input, using an aggregation as a full outer join."""
    attempt_rows = attempts.select(
        "flow",
        col("ledger_key").alias("filing_id"),
        "fecha_contrato",
        when(col("success"), col("fecha_carga").cast("date")).alias("filed_on"),
        lit(False).alias("reported"),
    )
    report_rows = filings.filter(col("worker_key").isNotNull()).select(
        "flow", "filing_id", "event_date", lit(True).alias("reported")
    )
    return (
        union_by_name([report_rows, attempt_rows])
        .groupBy("flow", "filing_id")
        .agg(
            bool_or("reported").alias("reported"),
            bool_or(~col("reported")).alias("tried"),
            F.min("event_date").alias("event_date"),
            F.min("fecha_contrato").alias("ledger_date"),
            F.min("filed_on").alias("filed_on"),
            count("filed_on").alias("successes"),
        )
    )


def _read_outcomes(spark: SparkSession, data_dir: str, ledger: str | None) -> DataFrame:
    return filing_outcomes(
        read_filings(spark, data_dir), read_attempts(spark, data_dir, ledger)
    )


def ledger_reconciliation(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Count filed, failed, unattempted and ledger-only filings per flow and month."""
    is_reported = col("reported")
    is_attempted = col("tried")
    is_filed = col("filed_on").isNotNull()
    event_date = when(is_reported, col("event_date")).otherwise(col("ledger_date"))
    return (
        _read_outcomes(spark, data_dir, ledger)
        .groupBy("flow", truncate_to_month(event_date).alias("month"))
        .agg(
            count_if(is_reported & is_filed).alias("filed"),
            count_if(is_reported & is_attempted & ~is_filed).alias("failed"),
            count_if(~is_attempted).alias("never_tried"),
            count_if(~is_reported).alias("ledger_only"),
        )
    )


def filing_delay_by_month(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Summarize days from event to registration, and on-time counts, per flow and month."""
    delay, filed_count = col("delay"), col("n")
    histogram = (
        _read_outcomes(spark, data_dir, ledger)
        .filter(col("event_date").isNotNull())
        .groupBy(
            "flow",
            truncate_to_month(col("event_date")).alias("month"),
            datediff("filed_on", "event_date").alias("delay"),
        )
        .agg(count("*").alias("filings"), count("filed_on").alias("n"))
    )
    return (
        with_ranks(histogram, ["flow", "month"], "delay")
        .groupBy("flow", "month")
        .agg(
            F.sum("filings").alias("filings"),
            F.sum(filed_count).alias("filed"),
            F.sum(when(delay <= DEADLINE_DAYS, filed_count).otherwise(0)).alias(
                "within_15"
            ),
            quantile_from_histogram("delay", 1, 2).alias("median_days"),
            quantile_from_histogram("delay", 9, 10).alias("p90_days"),
        )
    )


def daily_filing_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    run_date: date = DEFAULT_RUN_DATE,
    ledger: str | None = None,
) -> DataFrame:
    """Return opened, closed and end-of-day backlog counts per flow and day before ``run_date``."""
    end_date = run_date - timedelta(days=1)
    close_date = when(col("filed_on").isNotNull(), greatest("filed_on", "event_date"))

    def build_change(change_date: Column, opened: int, closed: int) -> Column:
        return struct(
            change_date.alias("on_date"),
            lit(opened).alias("opened"),
            lit(closed).alias("closed"),
        )

    opening = build_change(col("event_date"), 1, 0)
    closing = build_change(close_date, 0, 1)
    changes = (
        _read_outcomes(spark, data_dir, ledger)
        .filter(col("event_date").isNotNull())
        .select("flow", inline(array(opening, closing)))
    )
    date_spine = spark.range((run_date - since).days, numPartitions=1).select(
        explode(lit(list(FLOWS))).alias("flow"),
        date_add(lit(since), col("id").cast("int")).alias("on_date"),
        lit(0).alias("opened"),
        lit(0).alias("closed"),
    )
    cumulative_window = Window.partitionBy("flow").orderBy("on_date")
    return (
        union_by_name([changes, date_spine])
        .filter(col("on_date") <= end_date)
        .groupBy("flow", "on_date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
        .filter(col("on_date") >= since)
    )


def filings_awaiting_hire(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Return pending annexes and terminations blocked by a hire that must be registered first.

    Each filing is matched to the worker's latest hire on or before its event date. ``hire_tried``
    distinguishes a failed hire filing from one that was never submitted.
    """
    is_hire = col("flow") == HIRE
    is_pending = col("filed_on").isNull()
    hire = when(
        is_hire, struct("event_date", "filing_id", "tried", is_pending.alias("pending"))
    )
    # Each worker's partition has at most one row per flow and day.
    worker_window = Window.partitionBy(extract_worker_key(col("filing_id"))).orderBy(
        "event_date"
    )
    return (
        _read_outcomes(spark, data_dir, ledger)
        .filter(col("event_date").isNotNull() & (is_hire | is_pending))
        .withColumn("hire", F.max(hire).over(worker_window))
        .filter(~is_hire & col("hire.pending"))
        .select(
            *FILING_KEY,
            "event_date",
            col("hire.filing_id").alias("hire_id"),
            col("hire.tried").alias("hire_tried"),
        )
    )


def refiling_risks(
    spark: SparkSession,
    data_dir: str,
    *,
    max_days_apart: int = 10,
    ledger: str | None = None,
) -> DataFrame:
    """Find pending filings that were probably filed with a different RUT format or a nearby date.

    Candidate matches are successful ledger entries with no matching report row. Each pending
    filing is paired with the candidate closest in date.
    """
    is_reported = col("reported")
    is_filed = col("n_rows") > 0
    outcomes = _read_outcomes(spark, data_dir, ledger).select(
        *FILING_KEY, is_reported, "event_date", col("successes").alias("n_rows")
    )
    unmatched_or_hot_keys = materialize(
        outcomes.filter((is_reported != is_filed) | is_hot_key(col("n_rows")))
    )
    normalized_rut = normalize_rut(extract_worker_key(col("filing_id"))).alias("rut")
    event_date = col("event_date").alias("day")
    pending = (
        unmatched_or_hot_keys.filter(~is_filed)
        .select(*FILING_KEY, normalized_rut, event_date)
        .dropna()
    )
    successes = read_attempts(spark, data_dir, ledger).filter("success")
    successes = successes.withColumnRenamed("ledger_key", "filing_id")
    candidates = join_key_summary(
        successes, unmatched_or_hot_keys, FILING_KEY, keep=~is_reported
    ).select(
        "flow",
        normalize_rut("rut").alias("rut"),
        col("fecha_contrato").alias("day"),
        col("filing_id").alias("suspect"),
    )
    nearest_matches = join_nearest_facts(
        pending,
        candidates.dropna(),
        ["flow", "rut"],
        days_before=max_days_apart,
        days_after=max_days_apart,
    ).dropna(subset=["suspect"])
    return lookup_join(pending, nearest_matches, ["flow", "rut", "day"]).select(
        *FILING_KEY, col("suspect.value").alias("ledger_key"), "suspect.days_apart"
    )

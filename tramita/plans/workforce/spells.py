"""Employment spells, and the headcount and tenure metrics derived from them.

The reports are first aggregated to one row per worker and day, so the size of every window
partition is bounded by the number of calendar days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    last,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tramita.config import DEFAULT_RUN_DATE, HISTORY_START
from tramita.functions.dates import (
    Period,
    loose_date,
    truncate_to_month,
    month_sequence,
)
from tramita.operators.joins import lookup_join
from tramita.operators.shaping import listed, union_by_name
from tramita.operators.workers import with_worker_key
from tramita.plans.authority.filings import ENDED_ON, HIRE, STARTS_ON
from tramita.plans.portal.feeds import is_enrolled
from tramita.sources.tables import read_table


def read_starts_and_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read employment start and end events with their ``day``; end events include ``causal``."""
    hires = read_table(spark, data_dir, "contract_report").filter(col("flow") == HIRE)
    terminations = read_table(spark, data_dir, "termination_report")
    starts = with_worker_key(hires, "rut_trabajador", day=loose_date(col(STARTS_ON)))
    ends = with_worker_key(terminations, day=loose_date(col(ENDED_ON)))
    termination_reason = col("descripcion_causal").alias("causal")
    return union_by_name(
        [
            starts.select("worker_key", "day", lit(True).alias("is_start")),
            ends.select(
                "worker_key", "day", lit(False).alias("is_start"), termination_reason
            ),
        ]
    )


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build employment spells by matching each hire to the termination that ended it.

    A spell with no reported termination is ``superseded`` if the worker has a later spell, and
    ``open`` otherwise.
    """
    daily_events = (
        read_starts_and_ends(spark, data_dir)
        .groupBy("worker_key", "day")
        .agg(
            bool_or("is_start").alias("starts"),
            bool_or(~col("is_start")).alias("ends"),
            F.min("causal").alias("causal"),
        )
    )
    # Sorting by descending date turns the next-event lookup into a single-pass running aggregate.
    desc_window = Window.partitionBy("worker_key").orderBy(desc("day"))
    after_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    on_or_after_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_day = when(col("starts"), col("day"))
    end_event = when(col("ends"), struct("day", "causal"))
    spells = daily_events.withColumns(
        {
            "next_start": F.min(start_day).over(after_window),
            "next_end": last(end_event, ignorenulls=True).over(on_or_after_window),
            "spell_no": count(start_day).over(full_window)
            - count(start_day).over(after_window),
        }
    ).filter("starts")

    next_start = col("next_start")
    next_end = col("next_end.day")
    is_terminated = next_end.isNotNull() & (
        next_start.isNull() | (next_end < next_start)
    )
    end_status = when(is_terminated, "terminated").when(
        next_start.isNotNull(), "superseded"
    )
    return spells.select(
        "worker_key",
        col("day").alias("start_date"),
        col("spell_no").cast("int"),
        when(is_terminated, next_end)
        .otherwise(date_sub(next_start, 1))
        .alias("end_date"),
        end_status.otherwise("open").alias("ending"),
        when(is_terminated, col("next_end.causal")).alias("causal"),
    )


def monthly_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compute starts, exits, month-end headcount and turnover for each completed month."""
    last_month = Period.month_before(run_date).first_day
    months = month_sequence(lit(since.replace(day=1)), lit(last_month))
    start_month = col("began")
    end_month = col("ended")
    month = col("month")
    cohorts = (
        employment_spells(spark, data_dir)
        .groupBy(
            truncate_to_month(col("start_date")).alias("began"),
            truncate_to_month(col("end_date")).alias("ended"),
        )
        .count()
    )
    placeholder_cohort = listed(spark, lit(0).alias("count"))

    def count_spells(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        union_by_name([cohorts, placeholder_cohort])
        .withColumn("month", explode(months))
        .groupBy("month")
        .agg(
            count_spells(start_month == month).alias("starts"),
            count_spells(end_month == month).alias("exits"),
            count_spells(
                (start_month <= month) & (end_month.isNull() | (end_month > month))
            ).alias("headcount"),
        )
        .withColumn("turnover", try_divide("exits", col("headcount") + col("exits")))
    )


def continuous_service(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    max_gap_days: int = 7,
) -> DataFrame:
    """Merge consecutive spells into service periods, counting days employed before ``run_date``."""
    worker_window = Window.partitionBy("worker_key").orderBy("start_date")
    gap_days = datediff("start_date", lag("end_date").over(worker_window))
    capped_end_date = least("end_date", lit(run_date - timedelta(days=1)))
    days_employed = greatest(datediff(capped_end_date, "start_date") + 1, lit(0))
    all_ended = count("end_date") == count("*")
    return (
        employment_spells(spark, data_dir)
        .withColumn("after_break", gap_days > max_gap_days)
        .withColumn("period", count_if("after_break").over(worker_window))
        .groupBy("worker_key", "period")
        .agg(
            F.min("start_date").alias("service_start"),
            when(all_ended, F.max("end_date")).alias("service_end"),
            count("*").cast("int").alias("contracts"),
            F.sum(days_employed).alias("days_employed"),
        )
        .drop("period")
    )


def terminated_still_on_roster(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find terminated workers still on the roster, for whom attendance books would be filed."""
    is_start, day = col("is_start"), col("day")
    last_start = col("last_start")
    last_end = col("last_end")
    terminated_workers = (
        read_starts_and_ends(spark, data_dir)
        .groupBy("worker_key")
        .agg(
            F.max(when(is_start, day)).alias("last_start"),
            F.max(when(~is_start & (day < run_date), day)).alias("last_end"),
        )
        .filter(last_end.isNotNull() & (last_start.isNull() | (last_start <= last_end)))
    )
    roster = with_worker_key(read_table(spark, data_dir, "roster_report"))
    return (
        lookup_join(roster, terminated_workers, ["worker_key"])
        .groupBy("tenant", "worker_key", "last_start", "last_end")
        .agg(
            count_distinct("instalacion").alias("sites"),
            bool_or(is_enrolled()).alias("enrolled"),
        )
    )

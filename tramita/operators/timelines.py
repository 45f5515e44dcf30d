"""As-of joins and sessionization over time-ordered events per key.

Rows are pre-aggregated into time buckets, which parallelizes like any other aggregation. Window
functions then process one row per bucket, regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    last,
    least,
    lit,
    struct,
    when,
)

from tramita.functions.dates import to_wall_clock_seconds
from tramita.operators.shaping import union_by_name

Aggregate = Callable[[str], Column]


def join_nearest_facts(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    days_before: int,
    days_after: int,
) -> DataFrame:
    """Match each probe to its nearest facts by date, using a bidirectional as-of join.

    Both DataFrames have the keys and a non-null ``day``. Every other column of ``facts`` holds one
    fact type and is null in rows of other types. The result has one row per distinct probe and, per
    fact column, a struct of ``days_apart`` and ``value``, or null if no such fact is within the
    given range. Ties go to the smallest value. Probe-fact pairs are never generated.
    """
    fact_columns = [name for name in facts.columns if name not in (*keys, "day")]
    daily = (
        union_by_name([probes.select(*keys, "day", lit(True).alias("_probed")), facts])
        .groupBy(*keys, "day")
        .agg(
            F.max("_probed").alias("_probed"),
            *[F.min(name).alias(name) for name in fact_columns],
        )
    )

    def find_last_fact(column: str, order: Column, max_days: int) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        fact_day = last(
            when(col(column).isNotNull(), col("day")), ignorenulls=True
        ).over(window)
        value = last(column, ignorenulls=True).over(window)
        days_apart = F.abs(datediff(fact_day, "day"))
        return when(
            days_apart <= max_days,
            struct(days_apart.alias("days_apart"), value.alias("value")),
        )

    def find_nearest_fact(column: str) -> Column:
        next_fact = find_last_fact(column, desc("day"), days_after)
        return (
            least(find_last_fact(column, asc("day"), days_before), next_fact)
            if days_before
            else next_fact
        )

    matched = daily.select(
        *keys,
        "day",
        "_probed",
        *[find_nearest_fact(name).alias(name) for name in fact_columns],
    )
    return matched.filter("_probed").drop("_probed")


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge each key's ``start`` to ``end`` intervals that are at most ``gap_seconds`` apart.

    An event is a zero-length interval. ``measures`` maps other columns to aggregate functions that
    can be reapplied to their own results, such as sum, min and max. The output has the same columns
    as the input, so stored sessions can be merged incrementally with new events.
    """
    aggregations = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[agg_fn(name).alias(name) for name, agg_fn in measures.items()],
    ]
    # Intervals that start in the same bucket of width gap_seconds always belong to one session.
    time_bucket = floor(to_wall_clock_seconds(col("start")) / gap_seconds)
    bucketed = intervals.groupBy(*keys, time_bucket.alias("_slot")).agg(*aggregations)

    window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("start") > max_previous_end + expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    session_id = count_if("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn("_opens", is_new_session)
        .withColumn("_session", session_id)
        .groupBy(*keys, "_session")
        .agg(*aggregations)
        .drop("_session")
    )

"""Exact order statistics from histograms: one row per group and value, with its count ``n``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from tramita.operators.joins import equi_join

# Buckets are log-scaled: each spans about 0.1% of the magnitude of its values.
BUCKETS_PER_LOG_UNIT = 1000


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``below``, the number of smaller values in the group, and the group's ``total``.

    Sorts each group's distinct values in one task, so it suits values from a bounded range.
    """
    window = Window.partitionBy(*keys).orderBy(value_column)
    running_count = F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {"below": running_count - col("n"), "total": F.sum("n").over(full_window)}
    )


def contains_rank(rank: Column) -> Column:
    """Return whether a row of a ranked histogram covers the given 1-based rank."""
    return (rank > col("below")) & (rank <= col("below") + col("n"))


def quantile_from_histogram(
    value_column: str, numerator: int, denominator: int
) -> Column:
    """Aggregate a ranked histogram to its nearest-rank ``numerator / denominator`` quantile."""
    rank = ceil(col("total") * numerator / denominator)
    return F.max(when(contains_rank(rank), col(value_column)))


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, for groups of any size.

    Values are counted in narrow buckets, and only the one or two buckets that contain the middle
    ranks are sorted. The histogram is read twice.
    """
    bucket = floor(
        signum(value_column) * log1p(F.abs(value_column)) * BUCKETS_PER_LOG_UNIT
    )
    bucketed = histogram.filter(col(value_column).isNotNull()).select(
        *keys, value_column, "n", bucket.alias("band")
    )
    bucket_counts = bucketed.groupBy(*keys, "band").agg(F.sum("n").alias("n"))

    lower_rank = ceil(col("total") / 2)
    upper_rank = floor(col("total") / 2) + 1
    median_buckets = (
        with_ranks(bucket_counts, keys, "band")
        .filter(contains_rank(lower_rank) | contains_rank(upper_rank))
        .select(
            *keys,
            "band",
            (lower_rank - col("below")).alias("lower"),
            (upper_rank - col("below")).alias("upper"),
        )
    )
    candidates = equi_join(
        bucketed, median_buckets, [*keys, "band"], "inner", null_safe=True
    )
    return (
        with_ranks(candidates, [*keys, "band"], value_column)
        .filter(contains_rank(col("lower")) | contains_rank(col("upper")))
        .groupBy(*keys)
        .agg((F.min(value_column) / 2 + F.max(value_column) / 2).alias("median"))
    )

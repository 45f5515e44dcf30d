"""Skew-aware joins that broadcast only tables known to be small.

When both sides grow with the data, hot keys are salted: their rows are split into buckets (slices),
and the matching rows on the other side are replicated once per bucket. The choice of hot keys
affects only partitioning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tramita.operators.shaping import union_by_name
from tramita.sources.scratch import materialize

# Broadcast threshold for catalogues and dictionaries, in stored bytes.
SMALL_TABLE_BYTES = 8 << 20

# Tables up to this many stored bytes fit in a single task regardless of key skew. The second
# threshold is for joins that can fan out.
ONE_TASK_BYTES = 16 << 20
ONE_TASK_MULTIPLIED_BYTES = 1 << 20

# A key that produces more joined rows than this is salted into up to MAX_SLICES buckets per side.
ROWS_PER_SLICE = 50_000
MAX_SLICES = 4096

# Only this many of the hottest keys are salted. Any other key is less than 0.1% of the work.
MAX_HOT_KEYS = 1000

# Sample fraction that is enough to detect hot keys in joins without fan-out.
PROBE_SHARE = 0.01

_SLICE_COUNTS = ("_left_slices", "_right_slices")
_SLICES = ("_slice_of_left", "_slice_of_right")


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of a DataFrame's source tables without triggering a Spark job.

    An input without size statistics is treated as very large.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a lookup table is small enough to broadcast."""
    return estimate_input_bytes(rows) <= SMALL_TABLE_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is small; otherwise Spark plans a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named key columns, preserving the left column order. Does not handle skew.

    With ``null_safe``, null matches null. Raises if the sides share a non-key column, which would
    be ambiguous.
    """
    if ambiguous_columns := sorted(set(left.columns) & set(right.columns) - set(on)):
        raise ValueError(f"both sides of the join have: {', '.join(ambiguous_columns)}")
    key_aliases = {name: f"_right_{name}" for name in on}
    key_pairs = [(col(name), col(alias)) for name, alias in key_aliases.items()]
    conditions = [
        lhs.eqNullSafe(rhs) if null_safe else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join to a lookup table with one row per key, as ``inner``, ``left`` or ``left_anti``."""
    if estimate_input_bytes(rows) <= ONE_TASK_BYTES:
        return equi_join(rows, lookup, on, how, null_safe=null_safe)
    if is_broadcastable(lookup):
        return equi_join(rows, broadcast(lookup), on, how, null_safe=null_safe)
    hot_keys = _hot_keys(on, _key_counts(on, PROBE_SHARE, left=rows))
    return _salted_join(
        rows, lookup, on, how, null_safe, hot_keys, salt=spark_partition_id()
    )


def is_hot_key(row_count: Column) -> Column:
    """Return whether a key has too many rows to join in a single task."""
    return row_count > ROWS_PER_SLICE


def join_key_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    keep: Column,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join rows to their per-key ``summary``, returning only the keys that satisfy ``keep``.

    The summary's ``n_rows`` counts are used to detect hot keys, which avoids rescanning the rows.
    """
    hot_keys = None
    if is_large := estimate_input_bytes(rows) > ONE_TASK_BYTES:
        summary = materialize(summary.filter(keep | is_hot_key(col("n_rows"))))
    filtered_summary = summary.filter(keep).drop("n_rows")
    if is_large and is_broadcastable(summary):
        filtered_summary = broadcast(filtered_summary)
    elif is_large:
        counts = summary.withColumns({"left_rows": col("n_rows"), "right_rows": lit(0)})
        hot_keys = _hot_keys(on, counts)
    return _salted_join(
        rows,
        filtered_summary,
        on,
        "inner",
        null_safe,
        hot_keys,
        salt=spark_partition_id(),
    )


def anti_join(
    rows: DataFrame, excluded: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key doesn't appear in ``excluded``."""
    return lookup_join(
        rows, excluded.select(*on).distinct(), on, "left_anti", null_safe=null_safe
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many ``inner`` or ``left`` join, salting hot keys.

    With fan-out, a few hundred rows per side are enough to make a key hot. Rows are therefore
    counted in full, and even rows from the same input partition are salted into different buckets.
    Pass precomputed ``counts`` (``left_rows`` and ``right_rows`` per key) to skip the counting pass.
    """
    if (
        max(estimate_input_bytes(left), estimate_input_bytes(right))
        <= ONE_TASK_MULTIPLIED_BYTES
    ):
        return equi_join(left, right, on, how, null_safe=null_safe)
    hot_keys = _hot_keys(
        on, _key_counts(on, 1.0, left=left, right=right) if counts is None else counts
    )
    salt = F.hash("*").cast("long") + spark_partition_id()
    return _salted_join(left, right, on, how, null_safe, hot_keys, salt)


def _key_counts(on: Sequence[str], fraction: float, **sides: DataFrame) -> DataFrame:
    """Estimate ``left_rows`` and ``right_rows`` per key from a sample of each side."""
    sample = union_by_name(
        df.select(*on, lit(side).alias("_side")).sample(fraction, seed=0)
        for side, df in sides.items()
    )
    counts = {
        side: count_if(col("_side") == side) / fraction for side in ("left", "right")
    }
    return sample.groupBy(*on).agg(
        *(count.alias(f"{side}_rows") for side, count in counts.items())
    )


def _hot_keys(on: Sequence[str], counts: DataFrame) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` hot keys with per-side bucket counts, or None if none is hot."""

    def bucket_count(own: str, other: str) -> Column:
        own_rows = col(f"{own}_rows")
        other_rows = col(f"{other}_rows")
        # When both sides are large, equal bucket sizes on each side minimise replication.
        fan_out = least(greatest(other_rows, lit(1)), lit(math.sqrt(ROWS_PER_SLICE)))
        num_buckets = greatest(ceil(own_rows * fan_out / ROWS_PER_SLICE), lit(1))
        return least(num_buckets, lit(MAX_SLICES)).cast("int").alias(f"_{own}_slices")

    num_tasks = col("_left_slices") * col("_right_slices")
    bucket_counts = counts.select(
        *on, bucket_count("left", "right"), bucket_count("right", "left")
    )
    hot_keys = (
        bucket_counts.filter(num_tasks > 1)
        .orderBy(num_tasks.desc())
        .limit(MAX_HOT_KEYS)
    )
    # Collect once, so both sides are salted with exactly the same list of keys.
    collected = hot_keys.toArrow()
    return (
        hot_keys.sparkSession.createDataFrame(collected, hot_keys.schema)
        if collected.num_rows
        else None
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    hot_keys: DataFrame | None,
    salt: Column,
) -> DataFrame:
    """Join two DataFrames, salting the given hot keys.

    The salt must be deterministic and independent of row order, or a task retry could lose rows.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"hot keys can't be spread in a join of type {how}")
    if hot_keys is None:
        return equi_join(left, right, on, how, null_safe=null_safe)
    salted_right = _add_salt_buckets(
        right, hot_keys, on, salt, own="right", other="left"
    ).drop(*_SLICE_COUNTS)
    joined = equi_join(
        _add_salt_buckets(left, hot_keys, on, salt, own="left", other="right"),
        salted_right.withColumn("_matched", lit(True)),
        [*on, *_SLICES],
        how,
        null_safe=null_safe,
    )
    if how == "left":
        joined = joined.filter(
            col("_matched").isNotNull() | _is_unmatched(on, null_safe)
        )
    return joined.drop("_matched", *_SLICES, *_SLICE_COUNTS)


def _add_salt_buckets(
    rows: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    salt: Column,
    own: str,
    other: str,
) -> DataFrame:
    """Assign each row one salt bucket on its own side and replicate it across the other side's."""
    own_buckets, other_buckets = (
        coalesce(f"_{side}_slices", lit(1)) for side in (own, other)
    )
    bucket_id = when(own_buckets > 1, pmod(salt, own_buckets)).otherwise(0)
    return (
        equi_join(rows, broadcast(hot_keys), on, "left", null_safe=True)
        .withColumn(f"_slice_of_{own}", bucket_id.cast("int"))
        .withColumn(f"_slice_of_{other}", explode(sequence(lit(0), other_buckets - 1)))
    )


def _is_unmatched(on: Sequence[str], null_safe: bool) -> Column:
    """Return whether an unmatched replica represents a left row with no match in any bucket.

    A key that is hot on the right always matches in some bucket, unless it contains a null and the
    join is not null-safe. In that case only the first replica is kept.
    """
    not_replicated = coalesce("_right_slices", lit(1)) == 1
    if null_safe:
        return not_replicated
    has_null_key = array_contains(array(*[col(name).isNull() for name in on]), True)
    return not_replicated | (has_null_key & (col("_slice_of_right") == 0))

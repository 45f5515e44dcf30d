"""Curriculum data mixing, with source weights that vary over training.

Each source has a piecewise-linear schedule, given as weights at evenly spaced knots from the start
of training to the end. The schedule's integral determines how many words the source contributes,
and the integral up to a given time is its cumulative demand. Each source's documents are shuffled,
and that order is repeated on every pass. Inverting the cumulative demand at a document's word
offset within its source gives its scheduled time, and from that its global position in the mix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    size,
    spark_partition_id,
    sqrt,
    transform,
    try_divide,
)

from tramita.llm.documents import (
    WHITESPACE_CHAR_CLASS,
    alias_input_columns,
    draw,
    restore_input_columns,
    text_or_empty,
)
from tramita.operators.joins import equi_join
from tramita.operators.shaping import with_computed_columns
from tramita.sources.scratch import materialize

# The plan has one row per source and is broadcast, so mixes with more sources are rejected.
MAX_SOURCES = 100_000

# Each source is split into this many ranges per shuffle partition to parallelize its running sum.
RANGES_PER_PARTITION = 4

Schedules = Callable[[list[str | None]], Sequence[Sequence[float]]]


class MixPlan:
    """A planned data mix whose approximate total word count is ``words``."""

    def __init__(self, docs: DataFrame, positioned_df: DataFrame, words: float):
        self._docs = docs
        self._placed = positioned_df
        self.words = words

    def by_document(self) -> DataFrame:
        """Return every input row with its ``size`` and its source's ``source_size`` and ``target``.

        ``positions`` holds the word offset of the document's midpoint in the mix, once for each
        time it is sampled. Input columns with these names are overwritten.
        """
        results = {
            name: col(name) for name in ("size", "source_size", "target", "positions")
        }
        return self._placed.select(restore_input_columns(self._docs, **results))

    def in_training_order(self, shards: int | None = None) -> DataFrame:
        """Return one row per sampled occurrence of a document, globally sorted by position.

        Positions are word offsets, so equal-width ranges give balanced ``shards`` and the sort
        needs no sampling pass. Defaults to one shard per shuffle partition.
        """
        shards = shards or _get_shuffle_partitions(self._docs)
        exploded_df = self._placed.withColumn("position", explode("positions"))
        shard_id = floor(col("position") / (self.words + 1) * shards).cast("int")
        sharded_df = exploded_df.repartitionById(shards, shard_id)
        sorted_df = sharded_df.sortWithinPartitions("position", "number", "draw")
        return sorted_df.select(restore_input_columns(self._docs))


def plan_mix(
    docs: DataFrame,
    schedules: Schedules,
    budget: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count across the values of ``source``.

    ``schedules`` receives the sources sorted by code point, nulls last, and returns one schedule
    each. All schedules must have the same length, with at least two weights and none negative. A
    source is read at most ``max_passes`` times; any shortfall is redistributed to the others by
    weight. Documents are never split, so a source misses its target by at most half a document.

    A null source is treated as a separate source. Null, empty and blank texts have size 0 and are
    never sampled. Long texts are not truncated. Rows with null or duplicate ids are treated like
    any other document. Empty input produces an empty mix. All input columns are preserved,
    regardless of name. The result depends on ``seed``, but not on partitioning.
    """
    num_ranges = RANGES_PER_PARTITION * _get_shuffle_partitions(docs)
    sized_df = docs.select(
        *alias_input_columns(docs),
        "doc_id",
        col("source").cast("string").alias("source"),
        regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHAR_CLASS}]+"))
        .cast("long")
        .alias("size"),
        draw(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("stretch", floor(col("draw") * num_ranges))
    totals_df = materialize(
        sized_df.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    )
    sources_df, total_rates = _plan_sources(totals_df, schedules, budget, max_passes)

    def with_partition_key(df: DataFrame) -> DataFrame:
        """Combine source and range into one key, so the join and the window share a shuffle."""
        source_ids_df = broadcast(sources_df.select("source", "number"))
        joined_df = equi_join(df, source_ids_df, ["source"], "inner", null_safe=True)
        return joined_df.withColumn("cell", col("number") * num_ranges + col("stretch"))

    range_offsets_df = with_partition_key(totals_df).select(
        "cell",
        _exclusive_running_sum(
            "words", Window.partitionBy("number").orderBy("stretch")
        ).alias("start"),
    )
    offset_in_range = _exclusive_running_sum(
        "size", Window.partitionBy("cell").orderBy("draw", "doc_id", "size")
    )
    doc_offsets_df = (
        with_partition_key(sized_df)
        .join(range_offsets_df, "cell", "left")
        .withColumn("middle", col("start") + offset_in_range + col("size") / 2)
        .join(broadcast(sources_df.drop("source")), "number")
    )
    offsets = array(
        *(col("middle") + col("source_size") * n for n in range(max_passes))
    )
    sampled_offsets = F.filter(
        offsets, lambda x: (col("size") > 0) & (x < col("target"))
    )
    positions = transform(
        sampled_offsets, lambda x: _compute_global_position(x, total_rates)
    )
    positioned_df = with_computed_columns(doc_offsets_df, positions=positions)
    return MixPlan(docs, positioned_df, float(_integrate(total_rates)[-1]))


def with_training_order(mix_df: DataFrame) -> DataFrame:
    """Add ``shard`` and ``place`` (row index within the shard) to ``in_training_order`` output.

    Spark reads files in arbitrary order, so for a saved mix both come from the file metadata.
    """
    try:
        metadata = mix_df.metadataColumn("_metadata")
    except AnalysisException:
        shard_id, row_index = spark_partition_id(), monotonically_increasing_id() % (
            1 << 33
        )
    else:
        shard_id = regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
            "int"
        )
        row_index = metadata["row_index"]
    return mix_df.withColumns({"shard": coalesce(shard_id, lit(0)), "place": row_index})


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing the excess until no target exceeds its cap."""
    is_capped = np.zeros(len(weights), dtype=bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        scale = (
            (total - caps[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, caps, weights * scale)
        if (targets <= caps).all():
            return targets
        is_capped |= targets > caps


def _plan_sources(
    totals_df: DataFrame, schedules: Schedules, budget: float, max_passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each source's target, ``rates`` and cumulative ``demand``, plus the summed rates."""
    sizes_df = totals_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = (
        sizes_df.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if sources.num_rows > MAX_SOURCES:
        raise ValueError(f"a mix can't have more than {MAX_SOURCES} sources")
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()

    weights = np.array(schedules(names), dtype=float) if names else np.zeros((0, 2))
    if weights.ndim != 2 or len(weights) != len(names) or weights.shape[1] < 2:
        raise ValueError("every source needs a schedule of two or more weights")
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    areas = _integrate(weights)[:, -1]
    targets = allocate_capped_targets(
        areas, max_passes * sizes.astype(float), budget * sizes.sum()
    )
    rates = weights * (targets / np.where(areas > 0, areas, 1))[:, None]

    curve_type = pa.list_(pa.float64())
    plan = {
        "source": sources["source"],
        "number": np.arange(len(names)),
        "source_size": sizes,
        "target": targets,
        "rates": pa.array(rates.tolist(), curve_type),
        "demand": pa.array(_integrate(rates).tolist(), curve_type),
    }
    return totals_df.sparkSession.createDataFrame(pa.table(plan)), rates.sum(axis=0)


def _integrate(rates: np.ndarray) -> np.ndarray:
    """Compute the cumulative trapezoidal integral of each schedule, with unit knot spacing."""
    areas = (rates[..., :-1] + rates[..., 1:]) / 2
    return np.concatenate(
        [np.zeros_like(rates[..., :1]), np.cumsum(areas, axis=-1)], axis=-1
    )


def _compute_global_position(offset: Column, total_rates: np.ndarray) -> Column:
    """Return the total cumulative demand at the time the row's source reaches ``offset``."""
    knots_passed = size(F.filter("demand", lambda knot_demand: knot_demand < offset))
    phase = least(knots_passed, lit(len(total_rates) - 1)) - 1
    remainder = offset - col("demand")[phase]
    rate0 = col("rates")[phase]
    rate1 = col("rates")[phase + 1]
    # Demand is quadratic within a phase. This form of the root also works for a constant rate.
    rate_at_offset = sqrt(
        greatest(rate0 * rate0 + 2 * (rate1 - rate0) * remainder, lit(0.0))
    )
    elapsed = coalesce(try_divide(2 * remainder, rate0 + rate_at_offset), lit(0.0))

    rates = lit(total_rates.tolist())
    demand = lit(_integrate(total_rates).tolist())
    mean_rate = rates[phase] + (rates[phase + 1] - rates[phase]) * elapsed / 2
    return floor(demand[phase] + mean_rate * elapsed)


def _exclusive_running_sum(column: str, window: Window) -> Column:
    cumsum = F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cumsum - col(column)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is a term with a dense posting list of one impact per candidate, sorted by id. Each
task scans its shard in windows. Within a window, a query's terms with the lowest score upper bounds
are non-essential as long as the sum of those bounds does not exceed its k-th best score. Only the
essential lists are traversed; the others are probed one at a time for candidates that can still
enter the top k. The per-shard results are then merged for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tramita.llm import arrays

# Approximate sizes, in vector components, of the candidate shard and query block held by a task.
SHARD_COMPONENTS = 1 << 21
BLOCK_COMPONENTS = 1 << 16

# Maximum number of queries and candidates that a task scores at a time.
QUERIES_PER_STEP = 64
MAX_WINDOW = 2048

_NO_SCORE = np.iinfo(np.int64).min


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply components by ``scale`` and round down. Return null if any is null or non-finite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs must have ``vec_id`` and an integer ``vector``. Candidates with the query's own id
    are excluded, and ties go to the smaller id. Raises if scores could overflow 64 bits.

    Rows with a null id, vector or component are dropped. Shorter or empty vectors are zero-padded.
    Duplicate candidates are ranked separately. Identical queries are deduplicated, while distinct
    queries that share an id are ranked independently. If either input is empty, the result is
    empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    n_blocks = _estimate_num_partitions(queries, BLOCK_COMPONENTS)
    n_shards = _estimate_num_partitions(candidates, SHARD_COMPONENTS)

    def partition_and_replicate(
        df: DataFrame, part_col: str, n_parts: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        # Include the partition id in the hash so that even identical rows are spread out.
        part_id = pmod(xxhash64("vec_id", "vector", spark_partition_id()), lit(n_parts))
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
        return df.withColumn(part_col, part_id.cast("int")).withColumn(
            replica_col, replica_id
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_idx, row_idx, score = _search_shard(block, shard, k)
        query_keys = block.select(["vec_id", "variant"]).rename_columns(
            ["query_id", "variant"]
        )
        matches = query_keys.take(query_idx).append_column(
            "vec_id", shard["vec_id"].take(row_idx)
        )
        return matches.append_column("score", pa.array(score))

    tile_keys = ["block", "shard"]
    query_groups = partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    )
    query_groups = query_groups.withColumn("variant", xxhash64("vector")).groupBy(
        tile_keys
    )
    candidate_groups = partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy(tile_keys)
    local_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_tile, "query_id long, variant long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    ranked = local_top_k.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _estimate_num_partitions(df: DataFrame, components_per_partition: int) -> int:
    n_rows, max_dim = df.agg(count("*"), F.max(size("vector"))).first()
    return max(1, math.ceil(n_rows * (max_dim or 1) / components_per_partition))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> tuple[np.ndarray, ...]:
    """Return query row indices, candidate row indices and scores for each query's top ``k``."""
    vectors = [arrays.flatten_lists(table["vector"]) for table in (block, shard)]
    n_terms = max(lengths.max(initial=0) for _, lengths in vectors)
    weights, impacts = (_to_padded_matrix(*vector, n_terms) for vector in vectors)
    postings = np.ascontiguousarray(impacts.T)
    score_bounds = abs(weights.astype(float)) @ abs(impacts.astype(float)).max(
        axis=0, initial=0
    )
    if score_bounds.max(initial=0) >= 2.0**62:
        raise OverflowError("the vectors are too large for 64-bit scores")
    # Doubles multiply much faster than integers, and are exact up to 2 ** 53.
    exact_dtype = np.float64 if score_bounds.max(initial=0) < 2.0**52 else np.int64

    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    top_scores = np.full((len(block), k), _NO_SCORE)
    top_rows = np.zeros((len(block), k), dtype=np.int64)
    start = 0
    while start < len(shard):
        # Start with small windows, since the initial thresholds are too low to prune much.
        window = postings[:, start : start + min(max(start, 2 * k), MAX_WINDOW)].astype(
            exact_dtype
        )
        for batch_start in range(0, len(block), QUERIES_PER_STEP):
            batch = slice(batch_start, batch_start + QUERIES_PER_STEP)
            query_idx, row_idx, score = _find_above_threshold(
                top_scores[batch, -1], weights[batch].astype(exact_dtype), window
            )
            not_self = candidate_ids[start + row_idx] != query_ids[batch][query_idx]
            _merge_top_k(
                top_scores[batch],
                top_rows[batch],
                query_idx[not_self],
                start + row_idx[not_self],
                score[not_self],
            )
        start += window.shape[1]
    query_idx, rank = np.nonzero(top_scores != _NO_SCORE)
    return query_idx, top_rows[query_idx, rank], top_scores[query_idx, rank]


def _to_padded_matrix(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    matrix = np.zeros((len(lengths), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _find_above_threshold(
    thresholds: np.ndarray, weights: np.ndarray, postings: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and scores of pairs above the query's threshold."""
    max_impacts = postings.max(axis=1, initial=0)
    min_impacts = postings.min(axis=1, initial=0)
    upper_bounds = np.maximum(weights * max_impacts, weights * min_impacts)
    term_order = np.argsort(upper_bounds, axis=1)
    # cum_bounds[q, n] is the maximum contribution of the n terms with the lowest bounds. A partial
    # score must exceed cutoffs[q, n] before those terms are added.
    cum_bounds = np.cumsum(np.take_along_axis(upper_bounds, term_order, axis=1), axis=1)
    cum_bounds = np.insert(cum_bounds, 0, 0, axis=1)
    cutoffs = np.maximum(thresholds, -(1 << 62))[:, None] - cum_bounds
    n_non_essential = (cutoffs[:, 1:] >= 0).sum(axis=1)

    is_essential = np.argsort(term_order, axis=1) >= n_non_essential[:, None]
    partial_scores = (weights * is_essential) @ postings
    query_idx, row_idx = np.nonzero(
        partial_scores > np.take_along_axis(cutoffs, n_non_essential[:, None], axis=1)
    )
    score = partial_scores[query_idx, row_idx]
    n_remaining = n_non_essential[query_idx]

    results = []
    while True:
        done = n_remaining == 0
        results.append((query_idx[done], row_idx[done], score[done].astype(np.int64)))
        if done.all():
            return tuple(np.concatenate(parts) for parts in zip(*results))
        n_remaining -= 1
        term_idx = term_order[query_idx, n_remaining]
        score += weights[query_idx, term_idx] * postings[term_idx, row_idx]
        active = np.flatnonzero(~done & (score > cutoffs[query_idx, n_remaining]))
        query_idx = query_idx[active]
        row_idx = row_idx[active]
        score = score[active]
        n_remaining = n_remaining[active]


def _merge_top_k(
    top_scores: np.ndarray,
    top_rows: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    score: np.ndarray,
) -> None:
    """Merge new candidates into each query's ``top_scores`` and ``top_rows``, in place."""
    n_queries, k = top_scores.shape
    query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    row_idx = np.concatenate([top_rows.ravel(), row_idx])
    score = np.concatenate([top_scores.ravel(), score])
    sort_order = np.lexsort((row_idx, ~score, query_idx))
    top_idx = sort_order[
        arrays.counts_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
    ]
    top_scores[:], top_rows[:] = score[top_idx], row_idx[top_idx]

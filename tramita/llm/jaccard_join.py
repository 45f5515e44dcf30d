"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Sketch each text. Matching shingle sets share at least one sketch block, even after each drops
   its ``spare`` most frequent blocks. Sets that share none of their remaining blocks cannot match
   and are filtered out.
2. Partition the remaining sets into cells of bounded size, co-locating similar sets, and fetch
   shingles for those sets only. Identical sets are deduplicated across documents.
3. Join the cells on their blocks. Each matching pair of cells forms a tile, in which a single task
   prunes candidate pairs by Hamming distance and verifies the rest.

Document pairs are never materialized as rows: a tile emits one link count and one edge per set. In
a large group of near-duplicates, the sets close to its core form a clique. They are guaranteed to
match, so pairwise comparisons between them are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tramita.llm.arrays import map_texts
from tramita.llm.documents import (
    ROW_KEY,
    draw,
    join_on_row_key,
    restore_input_columns,
    row_key,
    with_keep_decisions,
)
from tramita.llm.parity_sketch import ShingleSets, Similarity, get_size_band
from tramita.operators.components import connected_components, find_component_roots
from tramita.operators.joins import balanced_join, join_key_summary, lookup_join
from tramita.operators.shaping import union_by_name
from tramita.sources.scratch import materialize

# Approximate cell capacity in shingles or sets, whichever limit is reached first.
CELL_SHINGLES = 1 << 18
CELL_SETS = 512

# A block seen at least HOT_IN_PROBE times in a PROBE_SHARE sample of the texts is a hot key, too
# frequent to count in one task. Blocks outside the top MAX_HOT_BLOCKS account for too little of
# the work to cause stragglers.
PROBE_SHARE = 0.01
HOT_IN_PROBE = 8
MAX_HOT_BLOCKS = 100_000

_ENTRY = ["set_id", "band"]


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. ``component_id`` is the
    smallest id in the row's connected component, and ``n_links`` is the number of other rows it
    matches directly. The result is exact, barring 64-bit hash collisions between distinct words,
    shingles or sets of equal size.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated.
    Duplicate rows match each other, but a shared id alone is not a match. ``component_id`` is null
    only if the component has no non-null id. Empty input returns no rows. Other columns are
    ignored.
    """
    members, clusters = _similarity_join(docs, similarity)
    return lookup_join(members, clusters, ["set_id"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see ``cluster_near_duplicates``).

    All input columns are preserved. Rows without words match nothing, so they are always kept.
    """
    members, clusters = _similarity_join(docs, similarity)
    decisions = (
        lookup_join(members, clusters, ["set_id"])
        .groupBy(*ROW_KEY, (col("first") == _representative_sort_key()).alias("kept"))
        .agg(count("*").alias("repeats"))
    )
    return (
        with_keep_decisions(docs, decisions)
        .where("kept")
        .select(restore_input_columns(docs))
    )


def _similarity_join(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set id, and each linked set's link count and cluster representative."""
    texts = docs.select(*row_key(), "text")
    members = materialize(_assign_set_ids(texts, similarity))
    sets = members.where(col("size") > 0).groupBy("set_id", "size")
    sets = materialize(
        sets.agg(
            count("*").alias("copies"), F.min(_representative_sort_key()).alias("first")
        )
    )

    entries = materialize(
        _assign_candidate_groups(_select_rarest_blocks(texts, similarity)).join(
            sets, "set_id"
        )
    )
    cells = _populate_cells(entries, texts, similarity)
    duplicate_links = sets.where(col("copies") > 1).select(
        "set_id", "first", (col("copies") - 1).alias("links")
    )
    links = union_by_name(
        [
            duplicate_links,
            _count_clique_links(cells),
            _count_tile_links(cells, similarity),
        ]
    )
    return members, materialize(_build_clusters(materialize(links)))


def _representative_sort_key() -> Column:
    return struct(isnull("doc_id").alias("has_no_id"), *ROW_KEY)


def _set_id() -> Column:
    return concat_ws("/", F.hex("set_hash"), "size").alias("set_id")


def _assign_set_ids(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def fingerprint_chunk(chunk: pa.StringArray) -> list:
        sets = ShingleSets.of_texts(chunk, similarity.shingle_words)
        return [sets.fingerprints(), sets.sizes]

    fingerprints = map_texts(texts, fingerprint_chunk, "set_hash long, size long")
    return fingerprints.select(*ROW_KEY, _set_id(), "size")


def _explode_sketch_blocks(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per text, band and sketch block."""

    def sketch_chunk(chunk: pa.StringArray) -> list:
        sets = ShingleSets.of_texts(chunk, similarity.shingle_words)
        return [sets.fingerprints(), sets.sizes, similarity.signatures(sets)]

    entry_type = "struct<band: long, spare: long, signatures: array<long>>"
    return (
        map_texts(
            texts.select("text"),
            sketch_chunk,
            f"set_hash long, size long, entries array<{entry_type}>",
        )
        .select("set_hash", "size", inline("entries"))
        .select(
            "set_hash",
            "size",
            "band",
            "spare",
            explode("signatures").alias("signature"),
        )
    )


def _select_rarest_blocks(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the blocks each set shares with other sets, minus its ``spare`` most frequent ones.

    This is prefix filtering: all sets use the same block ordering, so two matching sets both keep
    their rarest shared block. Any consistent ordering works, so hot blocks can use an estimated
    frequency instead of being shuffled to one task for an exact count.
    """
    hot_blocks = materialize(
        _explode_sketch_blocks(texts.where(draw(*ROW_KEY) < PROBE_SHARE), similarity)
        .groupBy("signature")
        .count()
        .where(col("count") >= HOT_IN_PROBE)
        .orderBy(desc("count"), "signature")
        .limit(MAX_HOT_BLOCKS)
        .select("signature", ceil(col("count") / PROBE_SHARE).alias("estimate"))
    )
    is_hot = isnotnull("estimate")
    block_window = Window.partitionBy("signature", when(is_hot, spark_partition_id()))
    has_other_sets = F.min("set_hash").over(block_window) != F.max("set_hash").over(
        block_window
    )
    shared_blocks = (
        _explode_sketch_blocks(texts, similarity)
        .join(broadcast(hot_blocks), "signature", "left")
        .withColumns(
            {
                "frequency": coalesce("estimate", count("*").over(block_window)),
                "is_shared": is_hot | has_other_sets,
            }
        )
        .where("is_shared")
    )
    blocks_by_frequency = sort_array(
        collect_set(struct("frequency", "signature")), asc=False
    )
    rarest_blocks = F.slice("blocks", (col("spare") + 1).cast("int"), size("blocks"))
    return (
        shared_blocks.groupBy("set_hash", "size", "band", "spare")
        .agg(blocks_by_frequency.alias("blocks"))
        .where(size("blocks") > col("spare"))
        .select(
            _set_id(),
            "band",
            rarest_blocks[0].alias("label"),
            rarest_blocks["signature"].alias("signatures"),
        )
    )


def _assign_candidate_groups(entries: DataFrame) -> DataFrame:
    """Return entries that share a block, with the shared ``signatures`` and a ``family`` group key.

    The key is the most frequent block retained by the entry or any of its neighbours. Groups only
    control which sets are co-located, and a single round of label propagation cannot chain
    unrelated sets into one giant group.
    """
    postings = materialize(entries).select(
        *_ENTRY, "label", explode("signatures").alias("signature")
    )
    buckets = postings.groupBy("signature").agg(
        F.max("label").alias("label"), count("*").alias("n_rows")
    )
    return (
        join_key_summary(
            postings.drop("label"), buckets, ["signature"], keep=col("n_rows") > 1
        )
        .groupBy(*_ENTRY)
        .agg(
            F.max("label")["signature"].alias("family"),
            collect_list("signature").alias("signatures"),
        )
    )


def _populate_cells(
    entries: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``shingles``, ``cell`` and a nullable ``clique``, set only within multi-cell groups."""
    representative_keys = materialize(
        entries.select("first.doc_id", "first.text_hash", "set_id").distinct()
    )
    shingles = map_texts(
        join_on_row_key(texts, representative_keys).select("set_id", "text").distinct(),
        lambda chunk: [
            ShingleSets.of_texts(chunk, similarity.shingle_words).as_lists()
        ],
        "shingles array<long>",
    )
    cells = (
        _assign_cells(entries)
        .join(shingles, "set_id")
        .withColumn("clique", lit(None).cast("string"))
    )
    cells = materialize(cells)
    large_groups = cells.where(col("places") > 1)
    if large_groups.isEmpty():
        return cells

    def label_clique(cell: pa.Table) -> pa.Table:
        core, is_near_core = similarity.near_core(
            ShingleSets.of_lists(cell["shingles"])
        )
        labels = np.full(len(cell), f"core {core} in band {cell['band'][0]}")
        return cell.drop_columns("clique").append_column(
            "clique", pa.array(labels, mask=~is_near_core)
        )

    labelled = materialize(
        large_groups.groupBy("band", "cell").applyInArrow(label_clique, cells.schema)
    )
    group_key = when(isnull("clique"), col("family")).otherwise(xxhash64("clique"))
    regrouped = _assign_cells(labelled.drop("places").withColumn("family", group_key))
    return cells.where(col("places") == 1).unionByName(regrouped)


def _assign_cells(entries: DataFrame) -> DataFrame:
    """Salt each group into ``places`` cells according to its size, with ``place`` as the salt."""
    cell_fraction = greatest(col("size") / CELL_SHINGLES, lit(1 / CELL_SETS))
    cell_counts = entries.groupBy("family").agg(
        ceil(F.sum(cell_fraction)).alias("places")
    )
    return (
        lookup_join(
            entries,
            materialize(cell_counts.where(col("places") > 1)),
            ["family"],
            "left",
        )
        .fillna({"places": 1})
        .withColumn("place", pmod(xxhash64("set_id"), "places"))
        .withColumn("cell", xxhash64("family", "place"))
    )


def _count_clique_links(cells: DataFrame) -> DataFrame:
    """Count clique links without comparing sets. Each pair counts in its lowest shared band."""
    in_own_band = col("size") * 2 > F.pow(2, "band")
    members = cells.where(isnotnull("clique"))
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("everyone"),
        F.sum(when(in_own_band, col("copies")).otherwise(0)).alias("at_home"),
    )
    link_count = when(in_own_band, col("everyone") - col("copies")).otherwise(
        col("at_home")
    )
    return lookup_join(members, materialize(totals), ["clique"]).select(
        "set_id", "first", link_count.alias("links"), col("clique").alias("partner")
    )


def _tiles(cells: DataFrame) -> DataFrame:
    """Return the cell pairs that share a block, excluding pairs within the same clique.

    Each clique is joined as a single unit, so pairs of its own cells are never generated.
    """
    salt_range = when(isnull("clique"), array("place", "place"))
    salt_range = salt_range.otherwise(array(lit(0), col("places") - 1))
    join_units = cells.withColumn("one", struct("family", salt_range.alias("places")))
    signature = explode("signatures").alias("signature")
    postings = materialize(join_units.select("band", "one", signature).distinct())
    cross_pairs = (
        balanced_join(
            postings, postings.withColumnRenamed("one", "other"), ["band", "signature"]
        )
        .where(col("one") < col("other"))
        .select("band", "one", "other")
        .distinct()
    )
    for side in ("one", "other"):
        unit = col(side)
        salt = explode(sequence(unit["places"][0], unit["places"][1]))
        cross_pairs = cross_pairs.withColumn("place", salt)
        cross_pairs = cross_pairs.withColumn(
            side, xxhash64(unit["family"], "place")
        ).drop("place")
    non_clique_cells = cells.where(isnull("clique")).select("band", "cell").distinct()
    return cross_pairs.union(non_clique_cells.select("band", "cell", "cell"))


def _count_tile_links(cells: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the link count and local component root of each linked set in each tile."""

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        band, left_cell, right_cell = (value.as_py() for value in key)
        sets = ShingleSets.of_lists(tile["shingles"])
        cell_ids = tile["cell"].to_numpy()
        clique_ids = tile["clique"].to_pandas().factorize()[0]
        in_own_band = get_size_band(sets.sizes) == band
        pair_mask = (
            (cell_ids == left_cell)[:, None]
            & (cell_ids == right_cell)
            & (in_own_band[:, None] | in_own_band)
        )
        pair_mask &= (clique_ids[:, None] != clique_ids) | (clique_ids < 0)
        adjacency = similarity.links(
            sets, band, np.triu(pair_mask, 1) if left_cell == right_cell else pair_mask
        )

        roots = find_component_roots(len(tile), *np.nonzero(adjacency))
        link_counts = (adjacency | adjacency.T) @ tile["copies"].to_numpy()
        result = tile.select(["set_id", "first"]).append_column(
            "links", pa.array(link_counts)
        )
        return result.append_column("partner", tile["set_id"].take(roots)).filter(
            link_counts > 0
        )

    tile_cells = _tiles(cells).withColumn(
        "cell", explode(array_distinct(array("one", "other")))
    )
    payload = cells.select(
        "band", "cell", "set_id", "first", "copies", "clique", "shingles"
    )
    schema = (
        payload.select("set_id", "first")
        .schema.add("links", "long")
        .add("partner", "string")
    )
    tiles = balanced_join(payload, materialize(tile_cells), ["band", "cell"])
    return tiles.groupBy("band", "one", "other").applyInArrow(compare_tile, schema)


def _build_clusters(links: DataFrame) -> DataFrame:
    edges = links.select(col("set_id").alias("a"), col("partner").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    sets = materialize(
        links.groupBy("set_id")
        .agg(F.sum("links").alias("links"), F.min("first").alias("first"))
        .join(components, "set_id", "left")
        .withColumn("component", coalesce("component", "set_id"))
    )
    # AQE can split a large cluster's skewed join against a materialized table, not an aggregate.
    representatives = materialize(
        sets.groupBy("component").agg(F.min("first").alias("first"))
    )
    return lookup_join(sets.drop("first"), representatives, ["component"]).drop(
        "component"
    )

"""Fixity (integrity) audit of replicated WARC files using Merkle trees.

The leaves of a file's tree are its records. Internal nodes cover fixed byte ranges, so the trees of
two replicas stay aligned even if one is missing records. The audit compares the root hashes, then
descends only into mismatched subtrees to find the affected records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    isnull,
    lit,
    lower,
    map_from_entries,
    map_keys,
    map_values,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tramita.llm.warc import hash_records
from tramita.operators.joins import broadcast_if_small
from tramita.sources.scratch import materialize


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for all files: the leaf ``records`` and the nodes by level, roots last."""

    records: DataFrame
    levels: list[DataFrame]


def build_forest(
    files_df: DataFrame, range_bytes: int = 1 << 16, fan_out: int = 32
) -> MerkleForest:
    """Build a Merkle tree per file (``replica``, ``archive``, ``content``) in a single scan.

    Each bottom-level node hashes the records starting in one range of ``range_bytes``. Higher nodes
    hash up to ``fan_out`` children, in order. A single child's digest is promoted unchanged, so a
    root hash is independent of the other files and can be stored to verify the file later.
    """
    if range_bytes < 1 or fan_out < 2:
        raise ValueError("range_bytes must be positive, and fan_out at least 2")
    hashed_df = hash_records(files_df).withColumn(
        "parent", floor(col("offset") / range_bytes)
    )
    records_df = materialize(hashed_df)
    leaf_bytes = concat(concat("offset", lit(":")).cast("binary"), "digest")
    level_df = records_df.withColumns(
        {"node": col("offset"), "digest": _sha256(leaf_bytes, tag=b"\0")}
    )

    levels = []
    while not levels or not level_df.filter(col("node") > 0).isEmpty():
        children = sort_array(collect_set(struct("node", "digest")))["digest"]
        payload = aggregate(children, lit(b""), lambda acc, child: concat(acc, child))
        digest = when(size(children) == 1, children[0]).otherwise(
            _sha256(payload, tag=b"\1")
        )
        level_df = materialize(
            level_df.groupBy("replica", "archive", col("parent").alias("node"))
            .agg(digest.alias("digest"))
            .withColumn("parent", floor(col("node") / fan_out))
        )
        levels.append(level_df)
    return MerkleForest(records_df, levels)


def audit_replicas(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    """Return the ``root`` hash and status of each archive on each replica, one row per finding.

    A file is ``absent``, ``intact``, or has findings. Findings are decided per ``offset`` by
    majority vote among the replicas that have the file. A record that differs from the majority is
    ``altered``, ``missing`` or ``unexpected``. In that case ``length``, ``record_id`` and
    ``target_uri`` come from the majority's record, if any, and ``repair_from`` is the first replica
    in the majority. With no majority (e.g. a tie), the offset is ``disputed`` for all voters.
    Records shifted by deleted or inserted bytes are reported as missing at their old offsets and
    unexpected at the new ones.

    Null names and content are treated as empty, and an empty file is one zero-length record.
    Duplicate files count once. If different files share a name, the greatest record at each offset
    is used in the vote. Long records are not truncated. Empty input produces empty output, and
    extra columns are ignored.
    """
    by_replica = map_from_entries(
        collect_list(struct("replica", lower(F.hex("digest"))))
    )
    roots_df = forest.levels[-1].filter(col("replica").isin(list(replicas)))
    roots_df = materialize(roots_df.groupBy("archive").agg(by_replica.alias("roots")))
    mismatched_df = roots_df.filter(
        size(array_distinct(map_values("roots"))) > 1
    ).select(
        "archive",
        sort_array(map_keys("roots")).alias("holders"),
        lit(0).alias("parent"),
    )
    for level_df in reversed(forest.levels[:-1]):
        mismatched_df = materialize(
            _find_mismatched_nodes(_select_child_nodes(level_df, mismatched_df))
        )
    findings_df = _find_divergent_replicas(
        _select_child_nodes(forest.records, mismatched_df)
    )

    expected_replica = explode(lit(sorted(set(replicas))).cast("array<string>"))
    files_df = roots_df.withColumn("replica", expected_replica).select(
        "archive", "replica", col("roots")[col("replica")].alias("root")
    )
    default_status = when(isnull("root"), "absent").otherwise("intact")
    audit_df = files_df.join(findings_df, ["archive", "replica"], "left")
    return audit_df.withColumn("status", coalesce("status", default_status))


def _sha256(content: Column, tag: bytes) -> Column:
    """Hash with a domain separation tag, so a leaf can't be mistaken for an internal node."""
    return unhex(sha2(concat(lit(tag), content), 256))


def _select_child_nodes(level_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    children_df = level_df.join(broadcast_if_small(parents_df), ["archive", "parent"])
    return children_df.filter(array_contains("holders", col("replica")))


def _find_mismatched_nodes(nodes_df: DataFrame) -> DataFrame:
    is_mismatch = (F.min("digest") != F.max("digest")) | (count("*") < size("holders"))
    compared_df = nodes_df.groupBy("archive", "holders", "node").agg(
        is_mismatch.alias("differs")
    )
    return compared_df.filter("differs").select(
        "archive", "holders", col("node").alias("parent")
    )


def _find_divergent_replicas(records_df: DataFrame) -> DataFrame:
    """Find replicas outside the majority at each offset. A missing record counts as a vote."""
    record = struct("digest", "length", "record_id", "target_uri")
    votes = collect_set(struct("replica", record.alias("ballot")))

    def get_vote(replica: Column) -> Column:
        return array_max(
            F.filter("cast", lambda vote: vote["replica"] == replica)["ballot"]
        )

    def is_in_majority(_: Column, index: Column) -> Column:
        matching_votes = F.filter(
            "ballots", lambda vote: vote.eqNullSafe(col("ballots")[index])
        )
        return 2 * size(matching_votes) > size("holders")

    replica_record = get_vote(col("replica"))
    majority_record = get_vote(col("repair_from"))
    status = (
        when(isnull("repair_from"), "disputed")
        .when(isnull("own"), "missing")
        .when(isnull("agreed"), "unexpected")
        .otherwise("altered")
    )
    return (
        records_df.groupBy("archive", "holders", "offset")
        .agg(votes.alias("cast"))
        .withColumn("ballots", transform("holders", get_vote))
        .withColumn("majority", F.filter("holders", is_in_majority))
        .withColumn("repair_from", get("majority", 0))
        .withColumn("replica", explode(array_except("holders", "majority")))
        .withColumns({"own": replica_record, "agreed": majority_record})
        .withColumns({"status": status, "record": coalesce("agreed", "own")})
        .select("archive", "replica", "status", "offset", "record.*", "repair_from")
        .drop("digest")
    )

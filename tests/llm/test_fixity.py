"""Tests for WARC replica fixity audits. All pages and corruption are synthetic."""

import gzip

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.llm.corpora import with_conflicting_columns
from tests.support import to_sorted_tuples
from tramita.llm.fixity import MerkleForest, audit_replicas, build_forest
from tramita.llm.warc import read_replicas, split_records

FINDING_COLUMNS = ("archive", "replica", "status", "offset", "record_id", "repair_from")


def record(index, body=b"<p>page</p>"):
    header = f"WARC/1.1\r\nWARC-Record-ID: r{index:03}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


RECORD_SIZE = len(record(0))
INTACT_ARCHIVE = b"".join(record(index) for index in range(100))


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def make_forest(spark, **archives):
    """Build a Merkle forest from each archive's contents in replicas a, b and c.

    Pass ``False`` for a replica that is missing the file.
    """
    rows = [
        (replica, name, content)
        for name, copies in archives.items()
        for replica, content in zip("abc", copies)
        if content is not False
    ]
    files_df = spark.createDataFrame(
        rows, "replica string, archive string, content binary"
    ).coalesce(2)
    return build_forest(files_df, range_bytes=4 * RECORD_SIZE, fan_out=4)


def test_audit_reports_corrupt_records_and_repair_source(spark):
    forest = make_forest(
        spark,
        clean=(INTACT_ARCHIVE, INTACT_ARCHIVE, INTACT_ARCHIVE),
        body=(
            flip_bit(INTACT_ARCHIVE, 38 * RECORD_SIZE - 6),
            INTACT_ARCHIVE,
            flip_bit(INTACT_ARCHIVE, 91 * RECORD_SIZE - 6),
        ),
        header=(
            INTACT_ARCHIVE,
            flip_bit(INTACT_ARCHIVE, 64 * RECORD_SIZE),
            INTACT_ARCHIVE,
        ),
        cut=(INTACT_ARCHIVE, INTACT_ARCHIVE, INTACT_ARCHIVE[: 96 * RECORD_SIZE - 9]),
        tail=(INTACT_ARCHIVE + b"junk", INTACT_ARCHIVE, INTACT_ARCHIVE),
        tie=(INTACT_ARCHIVE, False, flip_bit(INTACT_ARCHIVE, RECORD_SIZE - 6)),
    )
    audit_df = audit_replicas(forest, "abc")
    assert to_sorted_tuples(
        audit_df.filter("status != 'intact'"), *FINDING_COLUMNS
    ) == [
        ("body", "a", "altered", 37 * RECORD_SIZE, "r037", "b"),
        ("body", "c", "altered", 90 * RECORD_SIZE, "r090", "a"),
        ("cut", "c", "altered", 95 * RECORD_SIZE, "r095", "a"),
        *[
            ("cut", "c", "missing", n * RECORD_SIZE, f"r0{n}", "a")
            for n in range(96, 100)
        ],
        ("header", "b", "altered", 64 * RECORD_SIZE, "r064", "a"),
        ("tail", "a", "unexpected", 100 * RECORD_SIZE, None, "b"),
        ("tie", "a", "disputed", 0, "r000", None),
        ("tie", "b", "absent", None, None, None),
        ("tie", "c", "disputed", 0, "r000", None),
    ]
    intact_roots = to_sorted_tuples(audit_df.filter("status = 'intact'"), "root")
    assert len(intact_roots) == 10 and len(set(intact_roots)) == 1


def test_audit_skips_records_in_matching_subtrees(spark):
    forest = make_forest(
        spark,
        one=(flip_bit(INTACT_ARCHIVE, RECORD_SIZE - 6), INTACT_ARCHIVE, INTACT_ARCHIVE),
    )
    in_matching_subtree = (col("replica") == "b") & (col("offset") >= 4 * RECORD_SIZE)
    records_df = forest.records.withColumn(
        "digest", when(~in_matching_subtree, col("digest"))
    )
    audit_df = audit_replicas(MerkleForest(records_df, forest.levels), "abc")
    assert to_sorted_tuples(audit_df, "replica", "status") == [
        ("a", "altered"),
        ("b", "intact"),
        ("c", "intact"),
    ]


def test_matches_gzipped_files_by_relative_path(spark, tmp_path):
    members = [gzip.compress(record(index), mtime=0) for index in range(3)]
    archive = b"".join(members)
    replica_dirs = {name: tmp_path / f"{name} [1]" for name in "abc"}
    for name, path in replica_dirs.items():
        (path / "2025").mkdir(parents=True)
        content = flip_bit(archive, len(members[0]) + 20) if name == "c" else archive
        (path / "2025" / "x.warc.gz").write_bytes(content)
    files_df = read_replicas(
        spark, {name: str(path) for name, path in replica_dirs.items()}
    )
    assert to_sorted_tuples(
        audit_replicas(build_forest(files_df), "abc").filter("status != 'intact'"),
        *FINDING_COLUMNS,
    ) == [("2025/x.warc.gz", "c", "altered", len(members[0]), "r001", "a")]


def test_edge_case_files_are_intact_and_root_hash_is_independent_of_other_archives(
    spark,
):
    large_archive = record(0, INTACT_ARCHIVE * 500) + record(1)
    rows = [
        ("a", None, None),
        ("b", "", b""),
        ("a", "long", large_archive),
        ("b", "long", large_archive),
    ]
    rows += [
        ("a", "twice", INTACT_ARCHIVE),
        ("a", "twice", INTACT_ARCHIVE),
        ("b", "twice", INTACT_ARCHIVE),
        (None, "twice", b""),
    ]
    files_df = spark.createDataFrame(
        rows, "replica string, archive string, content binary"
    )
    audit_df = audit_replicas(build_forest(with_conflicting_columns(files_df)), "ab")
    assert to_sorted_tuples(audit_df, "status") == [("intact",)] * 6
    isolated_audit_df = audit_replicas(
        build_forest(files_df.filter("archive = 'twice'")), "ab"
    )
    assert to_sorted_tuples(isolated_audit_df, "root") == to_sorted_tuples(
        audit_df.filter("archive = 'twice'"), "root"
    )


def test_handles_empty_input(spark):
    assert audit_replicas(make_forest(spark), "abc").count() == 0


archive_parts = st.sampled_from(
    [record(1), record(2, record(3)), gzip.compress(record(4)), record(5)[:40]]
)


@settings(max_examples=200, deadline=None)
@given(st.lists(archive_parts | st.binary(max_size=9), max_size=8).map(b"".join))
def test_split_records_covers_every_byte_exactly_once(content):
    starts, ends, _ = zip(*split_records(memoryview(content)))
    assert [*starts, len(content)] == [0, *ends]

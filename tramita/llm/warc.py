"""WARC record reader that tolerates corrupt data."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramita.operators.shaping import union_by_name
from tramita.sources.files import Folder, escape_glob

RECORDS_PER_BATCH = 10_000

# Chunk size for decompressing gzipped records, and the maximum header size.
_READ_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n|" + re.escape(_GZIP_MAGIC))
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_RECORD_SCHEMA = (
    "replica string, archive string, offset long, length long, digest binary, "
    "record_id string, target_uri string"
)


def read_replicas(
    spark: SparkSession, folders: Mapping[str, str], name_glob: str = "*"
) -> DataFrame:
    """Read the files under each replica's folder as ``replica``, ``archive`` and ``content``.

    ``archive`` is the path relative to that folder. ``name_glob`` filters by file name.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    return union_by_name(
        reader.load(escape_glob(folder)).select(
            lit(replica).alias("replica"),
            Folder(spark, folder).relative(col("path")).alias("archive"),
            "content",
        )
        for replica, folder in folders.items()
    )


def hash_records(files_df: DataFrame) -> DataFrame:
    """Compute the ``offset``, ``length`` and SHA-256 ``digest`` of each record's stored bytes.

    Every byte of a file is covered by exactly one row: a corrupt range also gets a row, with null
    ``record_id`` and ``target_uri``. Each task holds one file in memory at a time.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for replica, archive, raw_content in zip(*batch.columns):
                content = memoryview(raw_content.as_buffer()).cast("B")
                for start, end, fields in split_records(content):
                    identifiers = fields.get("warc-record-id"), fields.get(
                        "warc-target-uri"
                    )
                    digest = hashlib.sha256(content[start:end]).digest()
                    yield replica.as_py(), archive.as_py(), start, end - start, digest, *identifiers

    def iter_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_records(batches)
        while batch := list(islice(rows, RECORDS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), schema=arrow_schema)

    key_cols = (
        coalesce(col(name).cast("string"), lit("")) for name in ("replica", "archive")
    )
    return files_df.select(*key_cols, coalesce("content", lit(b""))).mapInArrow(
        iter_record_batches, schema
    )


def split_records(content: memoryview) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Yield the start, end and header fields of each plain or gzipped record and of each gap."""
    last_end = pos = 0
    while match := _RECORD_START_PATTERN.search(content, pos):
        parse = (
            _parse_gzipped_record if match[0] == _GZIP_MAGIC else _parse_plain_record
        )
        if record := parse(content, match.start()):
            if last_end < match.start():
                yield last_end, match.start(), {}
            yield match.start(), *record
            last_end = pos = record[0]
        else:
            pos = match.end()
    if last_end < len(content) or not len(content):
        yield last_end, len(content), {}


def _parse_plain_record(
    content: memoryview, start: int
) -> tuple[int, dict[str, str]] | None:
    header = _HEADER_PATTERN.match(content, start, start + _MAX_HEADER_BYTES)
    fields = _fields(header)
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    end = header.end() + int(fields["content-length"]) + len(_RECORD_END)
    return (
        (end, fields) if content[end - len(_RECORD_END) : end] == _RECORD_END else None
    )


def _parse_gzipped_record(
    content: memoryview, start: int
) -> tuple[int, dict[str, str]] | None:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    head = b""
    pos = start
    while not decompressor.eof and pos < len(content):
        chunk = content[pos : pos + _READ_CHUNK_BYTES]
        try:
            head += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(head)]
        except zlib.error:
            return None
        pos += len(chunk)
    return (
        (pos - len(decompressor.unused_data), _fields(_HEADER_PATTERN.match(head)))
        if decompressor.eof
        else None
    )


def _fields(header: re.Match | None) -> dict[str, str]:
    lines = header[1].decode(errors="replace").split("\r\n") if header else []
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}

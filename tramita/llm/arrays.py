"""Vectorized text processing within a task, using flat arrays with one segment per text."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Limits per Arrow batch and per processing chunk. A text over the limit is never split.
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap on the executor. The setting is not restored
    afterwards, because plans are evaluated lazily.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply ``func`` to chunks of texts, replacing ``text`` with the columns in ``result_ddl``.

    Null texts are passed to ``func`` as empty strings.
    """
    other_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType([*other_fields, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.string()).fill_null("")
            for chunk in iter_chunk_slices(
                pc.binary_length(texts).to_numpy(), chunk_bytes, chunk_rows
            ):
                columns = [
                    *(batch[field.name][chunk] for field in other_fields),
                    *func(texts[chunk]),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)
            # Python workers are reused and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def iter_chunk_slices(
    sizes: np.ndarray, max_size: int, max_items: int
) -> Iterator[slice]:
    """Yield consecutive slices within both limits. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the segment lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of numeric lists and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def unique_per_segment(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, and its distinct count."""
    values = values.copy()
    offsets = counts_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, dtype=bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def to_utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and each text's offset. Texts must be non-null."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and each text's length. Texts must be non-null."""
    joined = to_utf8_bytes(texts)[0].tobytes().decode()
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def unicode_categories() -> np.ndarray:
    """Return the general category of each code point through the last plane containing letters.

    Used to build lookup tables before a job starts. Clip higher code points to the last entry.
    """
    return np.array(
        [unicodedata.category(chr(code_point)) for code_point in range(0x40000)]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(*hash_arrays: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = hash_arrays[0].astype(np.uint64)
    for hashes in hash_arrays[1:]:
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes
    return splitmix64(combined)


def hash_words(
    texts: pa.StringArray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the word count of each text.

    Texts are split on the ASCII ``separators``. Words of any length are hashed in 8-byte blocks.
    """
    data, offsets = to_utf8_bytes(
        pc.binary_join_element_wise(texts, chr(separators[0]) * 8, "")
    )
    word_byte_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), dtype=bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]

    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * counts_to_segment_positions(
        block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - block_starts
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    blocks = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[block_starts]
        << excess_bits
    )
    block_hashes = splitmix64(splitmix64(blocks) + remaining_bytes.astype(np.uint64))
    word_hashes = np.add.reduceat(block_hashes, counts_to_offsets(block_counts)[:-1])
    return word_hashes, np.diff(np.searchsorted(starts, offsets))

"""Task-local shingling, parity sketching and exact Jaccard verification.

A set's sketch is an array of blocks. Each shingle hash is assigned to one block and XORed into it.
Shared shingles cancel out between two sketches, so their Hamming distance, in blocks or in bits, is
a lower bound on the size of the symmetric difference. Sets are sketched per size band, because the
number of blocks must exceed the maximum symmetric difference between two matching sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tramita.llm import arrays
from tramita.llm.documents import WHITESPACE_BYTES

# Ratio of allocated blocks to the minimum required by the pigeonhole principle. The extra blocks
# let a set skip its most frequent ones, such as those that are empty or contain only boilerplate.
BLOCKS_PER_NEEDED_BLOCK = 1.25

# Number of distinct shingles per matrix product when computing intersection sizes.
SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted ascending and concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.StringArray, shingle_words: int) -> ShingleSets:
        """Hash each text's distinct word n-grams. Short texts yield one, and empty texts none."""
        word_hashes, word_counts = arrays.hash_words(
            pc.ascii_lower(texts), WHITESPACE_BYTES
        )
        padding = shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), padding), 0)
        ngrams = arrays.combine_hashes(
            *(padded[i : len(padded) - padding + i] for i in range(padding + 1))
        )
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        starts = np.repeat(
            arrays.counts_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
        return cls(
            *arrays.unique_per_segment(
                ngrams[starts + arrays.counts_to_segment_positions(shingle_counts)],
                shingle_counts,
            )
        )

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray) -> ShingleSets:
        """Build sets from an Arrow list column. Inverse of ``as_lists``."""
        hashes, sizes = arrays.flatten_lists(lists)
        return cls(hashes.view(np.uint64), sizes.astype(np.int64))

    def as_lists(self) -> pa.ListArray:
        """Convert the sets to a Spark-compatible Arrow list array."""
        return arrays.as_lists(self.hashes.view(np.int64), self.sizes)

    def select(self, mask: np.ndarray) -> ShingleSets:
        """Filter the sets by a boolean mask."""
        return ShingleSets(self.hashes[np.repeat(mask, self.sizes)], self.sizes[mask])

    def fingerprints(self) -> np.ndarray:
        """Return one hash per set, computed as a single-block sketch."""
        return self.sketches(
            np.ones(len(self.sizes), dtype=np.int64), self.hashes
        ).view(np.int64)

    def sketches(self, block_counts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Build each set's sketch by XORing the per-shingle ``values`` into their blocks."""
        widths = np.repeat(block_counts, self.sizes)
        block_ids = (self.hashes >> np.uint64(34)).view(np.int64) * widths >> 30
        block_ids += np.repeat(arrays.counts_to_offsets(block_counts)[:-1], self.sizes)
        # Block ids come from the high bits of sorted hashes, so a block's shingles are contiguous.
        offsets = arrays.counts_to_offsets(
            np.bincount(block_ids, minlength=block_counts.sum())
        )
        prefix_xor = np.bitwise_xor.accumulate(np.insert(values, 0, 0))[offsets]
        return prefix_xor[1:] ^ prefix_xor[:-1]


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity >= ``min_percent`` on ``shingle_words``-word shingles."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )

    def max_difference(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (
            (left_sizes + right_sizes)
            * (100 - self.min_percent)
            // (100 + self.min_percent)
        )

    def blocks_in(self, bands: np.ndarray) -> np.ndarray:
        """Return the block count per band. Band ``b`` covers sets of up to ``2 ** b`` shingles."""
        required_blocks = self.max_difference(1 << bands, 1 << bands) + 1
        return np.ceil(required_blocks * BLOCKS_PER_NEEDED_BLOCK).astype(np.int64)

    def signatures(self, sets: ShingleSets) -> pa.ListArray:
        """Return, per set, an entry for each band where it can be the smaller or larger of a match.

        An entry's ``signatures`` hash each block's value and position. After dropping any ``spare``
        of them, the rest still outnumber the blocks in which a matching set can differ, so at least
        one is shared.
        """
        max_match_sizes = sets.sizes * 100 // self.min_percent
        min_band = get_size_band(sets.sizes)
        max_band = get_size_band(max_match_sizes)
        entry_counts = np.where(sets.sizes > 0, max_band - min_band + 1, 0)
        set_ids = arrays.counts_to_segment_ids(entry_counts)
        bands = min_band[set_ids] + arrays.counts_to_segment_positions(entry_counts)
        sizes = sets.sizes[set_ids]
        starts = np.repeat(arrays.counts_to_offsets(sets.sizes)[set_ids], sizes)
        entry_sets = ShingleSets(
            sets.hashes[starts + arrays.counts_to_segment_positions(sizes)], sizes
        )

        block_counts = self.blocks_in(bands)
        position_hashes = arrays.splitmix64(
            arrays.counts_to_segment_positions(block_counts) << 6
            | np.repeat(bands, block_counts)
        )
        signatures = arrays.combine_hashes(
            position_hashes, entry_sets.sketches(block_counts, entry_sets.hashes)
        )
        required_blocks = (
            self.max_difference(sizes, np.minimum(max_match_sizes[set_ids], 1 << bands))
            + 1
        )
        fields = {
            "band": bands,
            "spare": block_counts - required_blocks,
            "signatures": arrays.as_lists(signatures.view(np.int64), block_counts),
        }
        return arrays.as_lists(
            pa.StructArray.from_arrays(fields.values(), list(fields)), entry_counts
        )

    def links(
        self, sets: ShingleSets, band: int, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Filter a square mask of candidate pairs by size, sketch distance, then exact overlap."""
        left_sizes = sets.sizes[:, None]
        right_sizes = sets.sizes[None, :]
        max_diff = self.max_difference(left_sizes, right_sizes)
        is_match = candidate_mask & (abs(left_sizes - right_sizes) <= max_diff)

        shingle_bits = np.uint64(1) << (sets.hashes & np.uint64(63))
        block_counts = self.blocks_in(np.full(len(candidate_mask), band))
        bit_sketches = sets.sketches(block_counts, shingle_bits).reshape(
            len(candidate_mask), -1
        )
        for row in np.flatnonzero(is_match.any(axis=1)):
            columns = np.flatnonzero(is_match[row])
            distance = np.bitwise_count(bit_sketches[columns] ^ bit_sketches[row]).sum(
                axis=1, dtype=np.int64
            )
            is_match[row, columns] = distance <= max_diff[row, columns]

        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        if len(rows):
            symmetric_diff = (
                left_sizes[rows]
                + right_sizes[:, columns]
                - 2 * _compute_intersection_sizes(sets, rows, columns)
            )
            is_match[np.ix_(rows, columns)] &= (
                symmetric_diff <= max_diff[np.ix_(rows, columns)]
            )
        return is_match

    def near_core(self, sets: ShingleSets) -> tuple[str, np.ndarray]:
        """Return a key for the core (shingles in a majority of sets) and a mask of sets near it.

        A set is near the core if their symmetric difference is within that set's share of
        ``max_difference``. By the triangle inequality, any two sets near the same core match.
        """
        shingles, inverse, counts = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        in_core = 2 * counts > len(sets.sizes)
        core_overlap = np.add.reduceat(
            in_core[inverse], arrays.counts_to_offsets(sets.sizes)[:-1], dtype=np.int64
        )
        symmetric_diff = sets.sizes + in_core.sum() - 2 * core_overlap
        core_key = f"{np.bitwise_xor.reduce(shingles[in_core]):x}/{in_core.sum()}"
        return core_key, symmetric_diff <= self.max_difference(sets.sizes, 0)


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the lowest band that covers each set size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _compute_intersection_sizes(
    sets: ShingleSets, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes as incidence matrix products. Not valid for self-pairs."""
    _, inverse, counts = np.unique(sets.hashes, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    set_ids = arrays.counts_to_segment_ids(sets.sizes)[is_shared]
    chunk_ids, positions = np.divmod(
        (np.cumsum(counts > 1) - 1)[inverse[is_shared]], SHINGLES_PER_PRODUCT
    )
    overlaps = np.zeros((len(rows), len(columns)), dtype=np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros(
            (len(sets.sizes), positions[in_chunk].max() + 1), dtype=np.float32
        )
        incidence[set_ids[in_chunk], positions[in_chunk]] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps

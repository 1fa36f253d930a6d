"""Word shingle sets as sorted hash arrays, with bitmap signatures and pairwise comparison within a tile."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from metricloom.llm.batches import offsets_to_segment_ids, segment_sums, prefix_sums
from metricloom.llm.byte_words import WordBuffer, expand_spans, count_remaining_words
from metricloom.llm.words import HASH_BASE, splitmix64_mix

# Minimum signature bits per shingle. Rounding up to a power of two gives fewer than twice as many.
BITS_PER_SHINGLE = 2
# Maximum number of array elements processed per vectorised batch.
MAX_BATCH_ELEMENTS = 2**19


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``shingle_words`` is one shingle."""
    words = WordBuffer.of(texts)
    word_hashes = words.hashes()
    remaining_words = count_remaining_words(words.texts)
    n_words = np.diff(words.texts)
    rolling_hashes = np.zeros(len(words), np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= np.uint64(HASH_BASE)
        rolling_hashes += np.roll(word_hashes, -offset) * (remaining_words > offset)
    shingles = splitmix64_mix(rolling_hashes).view(np.int64)
    ends = words.texts[:-1] + np.maximum(n_words - shingle_words + 1, n_words > 0)
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(words.texts.tolist(), ends.tolist())
    ]


def compute_signature(shingles: np.ndarray) -> bytes:
    """Return an XOR bitmap in which each shingle toggles the bit indexed by its hash (Sandes et al., 2020).

    Shared shingles cancel out, so the Hamming distance between two signatures is a lower bound on the size of the
    sets' symmetric difference. The width is a power of two, so a signature can be XOR-folded to any narrower one.
    """
    width = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(shingles & (width - 1), minlength=width) & 1, bitorder="little"
    ).tobytes()


def min_required_overlap(
    combined_sizes: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return the minimum intersection size at which two sets of this combined size meet the Jaccard threshold."""
    return -(-threshold_percent * combined_sizes // (100 + threshold_percent))


def find_candidate_pairs(
    signatures: Sequence[bytes],
    sizes: np.ndarray,
    is_second_block: np.ndarray,
    threshold_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs in a tile whose signature-based upper bound on overlap meets the threshold.

    The tile's first block is compared with its second block, or with itself if there is no second block.
    """
    width = min(map(len, signatures)) // 8
    bitmaps = [
        np.bitwise_xor.reduce(np.frombuffer(signature, np.uint64).reshape(-1, width))
        for signature in signatures
    ]
    bitmaps = np.array(bitmaps)
    first_block = np.flatnonzero(~is_second_block)
    is_diagonal = not is_second_block.any()
    second_block = first_block if is_diagonal else np.flatnonzero(is_second_block)
    left_batches, right_batches = [], []
    batch_size = max(MAX_BATCH_ELEMENTS // (len(second_block) * width), 1)
    for start in range(0, len(first_block), batch_size):
        rows = first_block[start : start + batch_size, None]
        columns = second_block[start * is_diagonal :]
        combined_sizes = sizes[rows] + sizes[columns]
        hamming_distances = np.bitwise_count(bitmaps[rows] ^ bitmaps[columns]).sum(
            axis=2, dtype=np.int64
        )
        max_overlap = np.minimum(
            (combined_sizes - hamming_distances) // 2,
            np.minimum(sizes[rows], sizes[columns]),
        )
        left, right = np.nonzero(
            (max_overlap >= min_required_overlap(combined_sizes, threshold_percent))
            & ((rows < columns) | (not is_diagonal))
        )
        left_batches.append(rows[left, 0])
        right_batches.append(columns[right])
    return np.concatenate(left_batches), np.concatenate(right_batches)


def are_similar(
    sets: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    threshold_percent: int,
) -> np.ndarray:
    """Check exactly whether each pair of sorted sets meets the Jaccard similarity threshold.

    Each set is first delta-encoded against the shingles present in a majority of the sets. Two sets have the
    same symmetric difference as their deltas, and for near-duplicates the deltas are much cheaper to intersect.
    """
    shingles, doc_frequencies = np.unique(np.concatenate(sets), return_counts=True)
    majority_shingles = shingles[2 * doc_frequencies > len(sets)]
    deltas = [
        np.searchsorted(
            shingles, np.setxor1d(shingle_set, majority_shingles, assume_unique=True)
        )
        for shingle_set in sets
    ]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    delta_sizes = np.array([len(delta) for delta in deltas])
    combined_sizes = sizes[left] + sizes[right]
    # This is a lower bound; each element shared by both deltas adds one to it.
    overlap = (combined_sizes - delta_sizes[left] - delta_sizes[right]) // 2
    required_overlap = min_required_overlap(combined_sizes, threshold_percent)
    unresolved_pairs = np.flatnonzero(overlap < required_overlap)
    overlap[unresolved_pairs] += _intersection_sizes(
        deltas, len(shingles), left[unresolved_pairs], right[unresolved_pairs]
    )
    return overlap >= required_overlap


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _intersection_sizes(
    arrays: Sequence[np.ndarray], upper_bound: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shared elements of each pair of sorted arrays by binary search. Values are below ``upper_bound``."""
    lengths = np.array([len(array) for array in arrays])
    offsets = prefix_sums(lengths)
    values = np.concatenate(arrays)
    keys = offsets_to_segment_ids(offsets) * upper_bound + values
    counts = np.zeros(len(left), np.int64)
    batch_size = max(MAX_BATCH_ELEMENTS // max(lengths.max(), 1), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        sizes = lengths[left[batch]]
        lookup_keys = (
            np.repeat(right[batch] * upper_bound, sizes)
            + values[expand_spans(offsets[left[batch]], sizes)]
        )
        is_found = (
            keys.take(np.searchsorted(keys, lookup_keys), mode="clip") == lookup_keys
        )
        counts[batch] = segment_sums(is_found, prefix_sums(sizes))
    return counts


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]

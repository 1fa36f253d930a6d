"""Generate contiguous and gapped word n-gram seeds, and extract candidate passages around seed hits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import offsets_to_segment_ids, prefix_sums
from metricloom.llm.words import HASH_BASE, splitmix64_mix, hash_words

MATCH, MISMATCH, GAP = 2, -1, -1

# Number of one-byte slots per Bloom filter, regardless of benchmark size. Beyond a few million seeds,
# more false positives reach the join, which increases runtime but never drops a match.
FILTER_SLOTS = 2**24
_MAX_FILTER_VALUE = np.iinfo(np.int8).max

ITEM_SEEDS_SCHEMA = (
    "item_words array<long>, seeds array<struct<seed: long, place: long, width: long>>"
)
PASSAGES_SCHEMA = "passages array<struct<start: long, words: array<long>, hits: array<struct<seed: long, at: long, support: long>>>>"


@dataclass(frozen=True)
class SeedPattern:
    """Offsets of a seed's words from its first word, in a benchmark item and in a text that copies the item."""

    in_item: tuple[int, ...]
    in_text: tuple[int, ...]
    is_whole_item: bool = False


def build_seed_patterns(n: int, min_item_words: int) -> list[SeedPattern]:
    """Build patterns for contiguous n-grams, gapped seeds that tolerate dense edits, and items under ``n`` words."""
    half = (n + 1) // 2
    contiguous = tuple(range(n))
    ungapped = tuple(range(2 * half))
    strided = tuple(range(0, 4 * half, 2))
    gapped = tuple(offset for offset in range(2 * half + 1) if offset != half)
    substitution = SeedPattern(gapped, gapped)
    insertion = SeedPattern(ungapped, gapped)
    deletion = SeedPattern(gapped, ungapped)
    whole_items = [
        SeedPattern(contiguous[:size], contiguous[:size], is_whole_item=True)
        for size in range(max(min_item_words, 1), n)
    ]
    return [
        SeedPattern(contiguous, contiguous),
        substitution,
        insertion,
        deletion,
        SeedPattern(ungapped, strided),
        *whole_items,
    ]


@dataclass(frozen=True)
class ValueBloomFilter:
    """Bloom filter with byte values. Lookups return at least the stored value, and almost always 0 for absent hashes."""

    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, seeds_df: DataFrame, value: Column) -> ValueBloomFilter:
        """Store a ``value`` from 1 to 127 for each ``seed``. Collects at most :data:`FILTER_SLOTS` rows to the driver."""
        probes = F.array(
            *(
                F.shiftrightunsigned("seed", shift).bitwiseAND(FILTER_SLOTS - 1)
                for shift in (40, 16)
            )
        )
        slots_df = (
            seeds_df.select(F.explode(probes).alias("slot"), value.alias("value"))
            .groupBy("slot")
            .agg(F.max("value"))
        )
        slots, values = (
            slots_df.toDF("slot", "value")
            .selectExpr("int(slot)", "tinyint(value)")
            .toArrow()
            .columns
        )
        return cls(slots.to_numpy(), values.to_numpy())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the hashes that pass the filter."""
        first_probe = self._table.take((hashes >> 40) & (FILTER_SLOTS - 1))
        indices = np.flatnonzero(first_probe)
        second_probe = self._table.take((hashes[indices] >> 16) & (FILTER_SLOTS - 1))
        return indices[second_probe > 0], np.minimum(
            first_probe[indices], second_probe
        )[second_probe > 0].astype(np.int64)

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(FILTER_SLOTS, np.int8)
        table[self.slots] = self.values
        return table


@dataclass(frozen=True)
class PassageFinder:
    """Extracts candidate passages for the join using three fixed-size Bloom filters."""

    shapes: Sequence[SeedPattern]
    # Log2 of the maximum distance a match can extend from a seed, which is twice the item length.
    reach: ValueBloomFilter
    rare: ValueBloomFilter
    # Minimum support for a common seed, subtracted from _MAX_FILTER_VALUE so collisions can only lower the threshold.
    common: ValueBloomFilter

    @classmethod
    def of(cls, shapes: Sequence[SeedPattern], seeds_df: DataFrame) -> PassageFinder:
        """Build a finder from the columns ``seed``, ``length`` (of the item) and ``min_support`` (0 for rare seeds)."""
        return cls(
            shapes,
            ValueBloomFilter.of(seeds_df, F.ceil(F.log2(2 * F.col("length")))),
            ValueBloomFilter.of(seeds_df.filter("min_support = 0"), F.lit(1)),
            ValueBloomFilter.of(
                seeds_df.filter("min_support > 0"),
                F.greatest(_MAX_FILTER_VALUE - F.col("min_support"), F.lit(1)),
            ),
        )

    def passages(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's passages around rare seeds and common seeds with enough support, merging overlaps."""
        word_hashes, offsets = hash_words(texts)
        positions, row_ids, widths, seeds, log_reach = self._hits(word_hashes, offsets)
        common_indices, filter_values = self.common.find(seeds)
        support = np.zeros(len(positions), np.int64)
        keep_mask = np.zeros(len(positions), bool)
        support[common_indices] = compute_chain_scores(
            positions[common_indices], widths[common_indices], row_ids[common_indices]
        )
        keep_mask[common_indices] = (
            support[common_indices] >= _MAX_FILTER_VALUE - filter_values
        )
        keep_mask[self.rare.find(seeds)[0]] = True
        positions = positions[keep_mask]
        row_ids = row_ids[keep_mask]
        margins = 1 << log_reach[keep_mask]

        lower_bounds = np.minimum.accumulate(
            np.maximum(positions - margins, offsets[row_ids])[::-1]
        )[::-1]
        upper_bounds = np.maximum.accumulate(
            np.minimum(positions + margins, offsets[row_ids + 1])
        )
        is_passage_start = lower_bounds >= np.append(0, upper_bounds)[:-1]
        hit_offsets = np.append(np.flatnonzero(is_passage_start), len(positions))
        starts = lower_bounds[is_passage_start]
        ends = upper_bounds[hit_offsets[1:] - 1]
        row_ids = row_ids[is_passage_start]

        word_offsets = prefix_sums(ends - starts)
        word_indices = np.arange(word_offsets[-1]) + np.repeat(
            starts - word_offsets[:-1], ends - starts
        )
        relative_positions = positions - starts[offsets_to_segment_ids(hit_offsets)]
        return [
            _build_struct_lists(
                np.searchsorted(row_ids, np.arange(len(texts) + 1)),
                start=starts - offsets[row_ids],
                words=pa.ListArray.from_arrays(
                    word_offsets, word_hashes[word_indices].view(np.int64)
                ),
                hits=_build_struct_lists(
                    hit_offsets,
                    seed=seeds[keep_mask],
                    at=relative_positions,
                    support=support[keep_mask],
                ),
            )
        ]

    def _hits(self, word_hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        hit_tables = []
        for text_pattern in sorted({shape.in_text for shape in self.shapes}):
            hashes = _compute_seed_hashes(word_hashes, text_pattern, text_pattern)
            positions, log_reach = self.reach.find(hashes)
            row_ids = np.searchsorted(offsets, positions, "right") - 1
            widths = np.full(len(positions), text_pattern[-1] + 1)
            in_bounds = positions + widths <= offsets[row_ids + 1]
            hit_tables.append(
                [
                    values[in_bounds]
                    for values in (
                        positions,
                        row_ids,
                        widths,
                        hashes[positions],
                        log_reach,
                    )
                ]
            )
        return _concat_sorted_by_position(hit_tables)


def item_seeds(shapes: Sequence[SeedPattern], texts: pa.Array) -> tuple:
    """Return each item's word hashes and seeds, with each seed's position in the item and width in a matching text."""
    word_hashes, offsets = hash_words(texts)
    row_ids = offsets_to_segment_ids(offsets)
    item_lengths = np.diff(offsets)[row_ids]
    remaining_words = offsets[row_ids + 1] - np.arange(len(word_hashes))
    seed_tables = []
    for shape in shapes:
        in_bounds = remaining_words > shape.in_item[-1]
        positions = np.flatnonzero(
            in_bounds & (item_lengths == len(shape.in_item))
            if shape.is_whole_item
            else in_bounds
        )
        hashes = _compute_seed_hashes(word_hashes, shape.in_item, shape.in_text)
        seed_tables.append(
            [
                positions,
                hashes[positions],
                np.full(len(positions), shape.in_text[-1] + 1),
            ]
        )
    positions, hashes, widths = _concat_sorted_by_position(seed_tables)
    relative_positions = positions - offsets[row_ids[positions]]
    seeds = _build_struct_lists(
        np.searchsorted(positions, offsets),
        seed=hashes,
        place=relative_positions,
        width=widths,
    )
    return pa.ListArray.from_arrays(offsets, word_hashes.view(np.int64)), seeds


def compute_chain_scores(
    positions: np.ndarray, widths: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the score of the best chain through each hit, within its row. Hits must be sorted by position.

    As in local alignment, words covered by a hit count as matches and words between hits as mismatches.
    """
    ends = np.maximum.accumulate(positions + widths)
    previous_ends = np.append(0, ends)[:-1]
    gains = MATCH * (ends - np.maximum(previous_ends, positions))
    # The penalty at a row boundary exceeds the total gain, so chains never span rows.
    penalties = np.where(
        np.diff(row_ids, prepend=-1) > 0,
        -gains.sum() - 1,
        MISMATCH * np.maximum(positions - previous_ends, 0),
    )
    cumulative_scores = np.cumsum(penalties + gains)
    return np.maximum.accumulate(cumulative_scores[::-1])[::-1] - np.minimum.accumulate(
        cumulative_scores - gains
    )


def _compute_seed_hashes(
    word_hashes: np.ndarray, pattern: Sequence[int], text_pattern: Sequence[int]
) -> np.ndarray:
    """At each start position, hash the words at the ``pattern`` offsets, salted with their spacing in ``text_pattern``."""
    count = max(len(word_hashes) - pattern[-1], 0)
    hashes = np.full(
        count, sum(1 << offset for offset in text_pattern) % 2**64, np.uint64
    )
    for offset in pattern:
        hashes *= np.uint64(HASH_BASE)
        hashes += word_hashes[offset : offset + count]
    return splitmix64_mix(hashes).view(np.int64)


def _concat_sorted_by_position(tables: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the tables and return their columns, sorted by the first column."""
    columns = [np.concatenate(parts) for parts in zip(*tables)]
    order = np.argsort(columns[0], kind="stable")
    return [values[order] for values in columns]


def _build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )

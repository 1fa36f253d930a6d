"""Quality filters for repetitive text, based on rolling hashes of word n-grams."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    SMALL_SLICE_BYTES,
    get_byte_buffer,
    get_offsets,
    offsets_to_segment_ids,
    segment_sums,
    sanitize_text,
    with_arrow_columns,
)
from metricloom.llm.words import HASH_BASE, hash_ngrams, splitmix64_mix

SYMBOLS = b"#*$%&|<>"
# The n-gram length used by the base rule.
REPEAT_WINDOW = 8

# Maximum fraction of characters in duplicate n-grams, keyed by n, from Rae et al. (2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = "n_words word_chars n_symbols n_lines n_dup_lines dup_line_chars n_repeat_words".split()


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A text exactly at a threshold passes."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_dup_line_share: float = 0.30
    max_dup_line_char_share: float = 0.20
    max_ngram_char_shares: Mapping[int, float] = field(
        default_factory=NGRAM_LIMITS.copy
    )


def measure_repetition(
    documents: DataFrame, lengths: tuple[int, ...], text: str = "text"
) -> DataFrame:
    """Add repetition counts computed over the full text, splitting words on ASCII whitespace.

    ``n_words``, ``word_chars``  number of words, and of code points in those words
    ``n_symbols``                number of characters that are in :data:`SYMBOLS`
    ``n_lines``                  number of non-blank lines
    ``n_dup_lines``              non-blank duplicates of earlier lines; ``dup_line_chars`` counts their word code points
    ``n_repeat_words``           words covered by repeated 8-word windows, including the first occurrence
    ``dup_<n>gram_chars``        word code points covered by duplicate n-grams, excluding the first occurrence

    All counts are 0 for null or empty text. Each row is processed independently.
    """
    col_names = [*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in lengths)]
    schema = ", ".join(f"{name} long" for name in col_names)
    return with_arrow_columns(
        documents,
        sanitize_text(text),
        partial(_measure_batch, lengths),
        schema,
        SMALL_SLICE_BYTES,
    )


def apply_repetition_rules(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add the counts from :func:`measure_repetition` and the results of evaluating ``rules``.

    ``base_failed`` flags texts that are too short (including null and empty ones) or have too many words in
    repeated windows. ``failed_rule`` names the first rule that fails, and ``kept`` is true if all rules pass.
    """
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )

    def ratio_exceeds(numerator: str, denominator: str, limit: float) -> Column:
        return F.try_divide(numerator, denominator) > limit

    violations = {
        "too_short": too_short,
        "repeated_windows": too_repetitive,
        "dup_lines": ratio_exceeds("n_dup_lines", "n_lines", rules.max_dup_line_share),
        "dup_line_chars": ratio_exceeds(
            "dup_line_chars", "word_chars", rules.max_dup_line_char_share
        ),
        **{
            f"dup_{n}gram_chars": ratio_exceeds(
                f"dup_{n}gram_chars", "word_chars", limit
            )
            for n, limit in rules.max_ngram_char_shares.items()
        },
    }
    failed_rule = F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in violations.items())
    )
    result_cols = {
        "base_failed": too_short | too_repetitive,
        "kept": failed_rule.isNull(),
        "failed_rule": failed_rule,
    }
    return measure_repetition(
        documents, tuple(rules.max_ngram_char_shares), text
    ).withColumns(result_cols)


def _measure_batch(lengths: tuple[int, ...], texts: pa.Array) -> list[np.ndarray]:
    lines, line_offsets = _flatten(pc.split_pattern(texts, "\n"))
    tokens, token_offsets = _flatten(pc.ascii_split_whitespace(lines))
    token_chars = pc.utf8_length(tokens).to_numpy()
    line_chars = segment_sums(token_chars, token_offsets)
    is_dup_line = np.zeros(len(lines), bool)
    is_dup_line[
        _find_duplicate_positions(
            _hash_strings_per_text(lines, offsets_to_segment_ids(line_offsets))
        )[1]
    ] = True
    is_dup_line &= line_chars > 0

    is_word = token_chars > 0
    word_offsets = np.searchsorted(np.flatnonzero(is_word), token_offsets[line_offsets])
    word_chars = token_chars[is_word]
    word_text_ids = offsets_to_segment_ids(word_offsets)
    word_hashes = _hash_strings_per_text(
        tokens, offsets_to_segment_ids(token_offsets[line_offsets])
    )[is_word]
    repeated_starts, duplicate_starts = _find_repeated_ngrams(
        word_hashes, word_offsets[word_text_ids + 1], {*lengths, REPEAT_WINDOW}
    )

    def sum_per_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(word_text_ids[positions], weights, len(texts)).astype(
            np.int64
        )

    covered_positions = {
        n: _get_covered_positions(duplicate_starts[n], n) for n in lengths
    }
    data, byte_offsets = get_byte_buffer(texts)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    return [
        np.diff(word_offsets),
        segment_sums(line_chars, line_offsets),
        np.diff(np.searchsorted(symbol_positions, byte_offsets)),
        segment_sums(line_chars > 0, line_offsets),
        segment_sums(is_dup_line, line_offsets),
        segment_sums(line_chars * is_dup_line, line_offsets),
        sum_per_text(
            _get_covered_positions(repeated_starts[REPEAT_WINDOW], REPEAT_WINDOW)
        ),
        *(
            sum_per_text(covered_positions[n], word_chars[covered_positions[n]])
            for n in lengths
        ),
    ]


def _flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    offsets = get_offsets(lists)
    return lists.flatten(), offsets - offsets[0]


def _hash_strings_per_text(strings: pa.Array, texts: np.ndarray) -> np.ndarray:
    """Return hashes that are equal if and only if the strings are equal and belong to the same text."""
    return splitmix64_mix(texts << 32 | strings.dictionary_encode().indices.to_numpy())


def _find_repeated_ngrams(
    word_hashes: np.ndarray, text_ends: np.ndarray, lengths: set[int]
) -> tuple[dict, dict]:
    """Return the start positions of repeated n-grams, keyed by length, with and without first occurrences.

    An n-gram can only repeat if its first n - 1 words do, so only the hashes of repeated n-grams are extended.
    """
    hashes = hash_ngrams(word_hashes, min(lengths))
    starts = np.arange(len(hashes))
    repeated_starts, duplicate_starts = {}, {}
    for n in range(min(lengths), max(lengths) + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        if n > min(lengths):
            hashes = hashes * np.uint64(HASH_BASE) + word_hashes[starts + n - 1]
        repeated_indices, duplicate_indices = _find_duplicate_positions(hashes)
        repeated_starts[n], duplicate_starts[n] = (
            starts[repeated_indices],
            starts[duplicate_indices],
        )
        starts = repeated_starts[n]
        hashes = hashes[repeated_indices]
    return repeated_starts, duplicate_starts


def _find_duplicate_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions of repeated values, with and without each value's first occurrence."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance, so each first occurrence raises the running maximum.
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return np.flatnonzero(np.bincount(codes)[codes] > 1), np.flatnonzero(~is_first)


def _get_covered_positions(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the distinct positions covered by the n-grams at ``starts``, which must be sorted ascending."""
    spans = np.minimum(np.diff(starts, append=starts[-1:] + n), n)
    return np.repeat(starts - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())

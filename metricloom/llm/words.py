"""Convert texts to arrays of code points and 64-bit word hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from metricloom.llm.batches import prefix_sums

# Sentinel codes that a character normaliser returns for word separators and for characters to drop.
SEPARATOR = 0
INVISIBLE = 1

# Must be odd so that its powers are invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def fold_letter(character: str) -> int:
    """Return the normalised lowercase code point of a letter, digit or mark, e.g. ``a`` for a full-width ``A``."""
    category = unicodedata.category(character)
    if category == "Cf":
        return INVISIBLE
    if category[0] not in "LMN":
        return SEPARATOR
    normalised = unicodedata.normalize("NFKC", character)
    return ord((normalised if len(normalised) == 1 else character).lower()[0])


def normalise_code_points(
    texts: pa.Array, normaliser: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, mapped by ``normaliser``, and each text's offset.

    Each text is padded with a separator at both ends. ``normaliser`` is called once per distinct character.
    """
    padded_texts = [
        f" {unicodedata.normalize('NFC', text)} " for text in texts.to_pylist()
    ]
    offsets = prefix_sums(
        np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
    )
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    is_present = np.zeros(max(128, int(code_points.max(initial=0)) + 1), bool)
    is_present[:128] = True
    is_present[code_points[code_points > 127]] = True
    lookup_table = np.zeros(len(is_present), np.uint32)
    lookup_table[is_present] = [
        normaliser(chr(code_point))
        for code_point in np.flatnonzero(is_present).tolist()
    ]
    codes = lookup_table.take(code_points)
    if (lookup_table == INVISIBLE).any():
        invisible_indices = np.flatnonzero(codes == INVISIBLE)
        return np.delete(codes, invisible_indices), offsets - np.searchsorted(
            invisible_indices, offsets
        )
    return codes, offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and each text's offset into that array. Hashes are stable across tasks.

    A word is a case-insensitive run of letters, digits and marks, or a single Chinese or Japanese character.
    """
    codes, offsets = normalise_code_points(texts, fold_letter)
    is_word_char = codes != SEPARATOR
    is_cjk = (codes >= 0x3040) & (codes <= 0x9FFF)
    word_starts = (
        np.flatnonzero(
            is_word_char[1:] & (~is_word_char[:-1] | is_cjk[1:] | is_cjk[:-1])
        )
        + 1
    )
    powers = np.cumprod(np.full(len(codes), HASH_BASE, np.uint64))
    sums = np.add.reduceat(powers * codes, word_starts)
    # Shift each word's polynomial to the same starting power so that its hash is position-independent.
    shifted = (
        sums
        * powers[len(codes) - word_starts]
        * np.uint64(pow(HASH_BASE, -len(codes), 2**64))
    )
    return splitmix64_mix(shifted), np.searchsorted(word_starts, offsets)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the rolling hash of every complete window of ``n`` consecutive words."""
    ngram_count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, n):
        hashes *= np.uint64(HASH_BASE)
        hashes += word_hashes[offset : offset + ngram_count]
    return hashes


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that diffuses each input bit across all 64 output bits."""
    mixed = values.astype(np.uint64) + np.uint64(HASH_BASE)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))

"""Store texts in one contiguous UTF-8 buffer in which every word is followed by exactly one space."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricloom.llm.batches import get_byte_buffer, prefix_sums
from metricloom.llm.words import splitmix64_mix

SPACE = ord(" ")
WHITESPACE = " \t\n\v\f\r"

_STOP_BYTE = ord("\n")


@dataclass(frozen=True)
class WordBuffer:
    """A byte buffer of words, where ``data[bounds[i]:bounds[i + 1]]`` is word ``i`` and its trailing space.

    ``texts`` holds the word offset of each text, and ``pieces`` the word offset of each segment between delimiters.
    """

    data: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: str = WHITESPACE, delimiters: str = "\n"
    ) -> WordBuffer:
        """Lowercase A-Z and split into words at ASCII ``separators`` and into segments at ASCII ``delimiters``.

        A space is always a separator and a newline is always a delimiter.
        """
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators + delimiters + "\n").encode(),
            (
                string.ascii_lowercase
                + " " * len(separators)
                + "\n" * len(delimiters)
                + "\n"
            ).encode(),
        )
        newline = pa.scalar("\n", texts.type)
        empty = pa.scalar("", texts.type)
        raw, offsets = get_byte_buffer(
            pc.binary_join_element_wise(texts, newline, empty)
        )
        normalized = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        is_delimiter = normalized == _STOP_BYTE
        keep_mask = ~is_delimiter & (normalized != SPACE)
        starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        keep_mask[ends] = True
        data = normalized[keep_mask]
        bounds = prefix_sums(ends - starts + 1)
        data[bounds[1:] - 1] = SPACE
        segment_offsets = np.searchsorted(
            starts, np.append(0, np.flatnonzero(is_delimiter))
        )
        return cls(data, bounds, np.searchsorted(starts, offsets), segment_offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks. Words are read in 8-byte chunks."""
        n_chunks = (np.diff(self.bounds) + 7) >> 3
        chunk_offsets = prefix_sums(n_chunks)
        chunk_indices = expand_spans(np.zeros(len(self), np.int64), n_chunks)
        starts = np.repeat(self.bounds[:-1], n_chunks) + 8 * chunk_indices
        excess_bits = 8 * np.maximum(
            starts + 8 - np.repeat(self.bounds[1:], n_chunks), 0
        )
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=1)[starts]
        chunks &= np.uint64(2**64 - 1) >> excess_bits.astype(np.uint64)
        salts = splitmix64_mix(np.arange(n_chunks.max(initial=0)))
        return np.add.reduceat(
            splitmix64_mix(chunks ^ salts[chunk_indices]), chunk_offsets[:-1]
        )


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """For each word, count the words from it (inclusive) to the end of its range in ``offsets``."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the spans defined by ``starts`` and ``lengths``."""
    offsets = prefix_sums(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one element per range in ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

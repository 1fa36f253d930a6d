"""Compute the CRC-32 of any substring from the CRCs of two prefixes.

A CRC is linear over GF(2): ``crc(a + b) = shift(crc(a), len(b)) ^ crc(b)``, where a shift by one byte
multiplies by x**8 modulo the CRC polynomial. XORing ``crc(a + b)`` with the shifted ``crc(a)`` therefore
gives ``crc(b)`` without reading the bytes of ``b``.
"""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np

# The CRC-32 polynomial in reflected bit order.
POLYNOMIAL = 0xEDB88320
# The scan is vectorised across lanes of this many bytes.
LANE_BYTES = 256
# Shifts are applied one digit of the length at a time in this base, so nearly every n-gram needs a single step.
RADIX = 64


def compute_prefix_crcs(data: np.ndarray) -> np.ndarray:
    """Return ``zlib.crc32(data[:k])`` for every ``k`` from 0 to ``len(data)`` inclusive."""
    lanes = np.append(
        data, np.zeros(LANE_BYTES - len(data) % LANE_BYTES, np.uint8)
    ).reshape(-1, LANE_BYTES)
    initial_crcs = accumulate(
        lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0
    )
    register = ~np.fromiter(initial_crcs, np.uint32, len(lanes))
    table = _shift_one_byte(np.arange(256, dtype=np.uint32))
    registers = np.empty((LANE_BYTES, len(lanes)), np.uint32)
    for position, byte in enumerate(np.ascontiguousarray(lanes.T)):
        registers[position] = register
        register = table.take(register.astype(np.uint8) ^ byte) ^ (register >> 8)
    return ~registers.T.ravel()[: len(data) + 1]


class CrcShifter:
    """Derives substring CRCs from prefix CRCs. Lookup tables (256 kB per digit of the length) are built lazily."""

    def __init__(self) -> None:
        self._tables: list[np.ndarray] = []

    def between(
        self, start_crcs: np.ndarray, end_crcs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the CRCs of substrings, given their ``lengths`` and the prefix CRCs at their start and end offsets."""
        return end_crcs ^ self._shifted(start_crcs, lengths, 0)

    def _shifted(self, crcs: np.ndarray, lengths: np.ndarray, digit: int) -> np.ndarray:
        shifted = _apply_linear_map(crcs, self._table(digit), lengths & (RADIX - 1))
        long_indices = np.flatnonzero(lengths >= RADIX)
        if len(long_indices):
            shifted[long_indices] = self._shifted(
                shifted[long_indices], lengths[long_indices] // RADIX, digit + 1
            )
        return shifted

    def _table(self, digit: int) -> np.ndarray:
        """Return the lookup table whose row ``k`` shifts each value of each CRC byte by ``k * RADIX**digit`` bytes."""
        if digit == len(self._tables):
            rows = [
                np.concatenate(
                    [np.arange(256, dtype=np.uint32) << bits for bits in (0, 8, 16, 24)]
                )
            ]
            unit_shift = self._tables[-1][RADIX] if digit else _shift_one_byte(rows[0])
            for _ in range(RADIX):
                rows.append(_apply_linear_map(rows[-1], unit_shift, np.int64(0)))
            self._tables.append(np.array(rows))
        return self._tables[digit]


def _apply_linear_map(
    crcs: np.ndarray, table: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Apply the linear map in the given table row to each CRC by XORing the lookups for its four bytes."""
    flat_table = table.ravel()
    row_offsets = row_indices * 1024
    product = np.zeros(len(crcs), np.uint32)
    for byte in range(4):
        product ^= flat_table[256 * byte :].take(
            row_offsets + (crcs >> 8 * byte).astype(np.uint8)
        )
    return product


def _shift_one_byte(crcs: np.ndarray) -> np.ndarray:
    for _ in range(8):
        crcs = (crcs >> 1) ^ (crcs & 1) * np.uint32(POLYNOMIAL)
    return crcs

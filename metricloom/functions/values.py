"""Strict numeric parsing for sample values, which are stored as strings exactly as received.

A plain cast is too lenient: it also accepts ``1d``, ``0x1p3`` and surrounding whitespace.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Fast path: nearly all values match this pattern and cannot overflow a double, so a single cast is enough.
BOUNDED_DECIMAL_PATTERN = r"\A-?[0-9]{1,300}(?:\.[0-9]+)?\z"

# String representations that monitoring servers use for non-finite and unknown values.
NON_FINITE_KINDS = {"NaN": "nan", "+Inf": "pos_inf", "-Inf": "neg_inf"}
UNKNOWN_VALUE_SENTINEL = "-1"

INT32_RANGE = (-(2**31), 2**31 - 1)


def is_decimal(text: Column) -> Column:
    """Check whether the text consists of digits with an optional sign, fraction and exponent."""
    return text.rlike(DECIMAL_PATTERN)


def finite(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid or out of range."""
    number = text.try_cast("double")
    return F.when(text.rlike(BOUNDED_DECIMAL_PATTERN), number).when(
        is_decimal(text) & (F.abs(number) <= sys.float_info.max), number
    )


def any_double(text: Column) -> Column:
    """Parse the text as a double, allowing ``NaN`` and infinities; return null if it is invalid."""
    return F.when(
        is_decimal(text) | text.isin(*NON_FINITE_KINDS), text.try_cast("double")
    )


def whole(text: Column) -> Column:
    """Parse the text as a bigint, returning null unless it is an integer that fits in 64 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def whole_int32(text: Column) -> Column:
    """Like :func:`whole`, for 32 bits. Check the range first, since overflows are common and slow in the cast."""
    in_range = (F.length(text) < 10) | text.try_cast("double").between(*INT32_RANGE)
    return F.when(text.rlike(INTEGER_PATTERN) & in_range, text.try_cast("int"))


def classify_value(text: Column, number: Column) -> Column:
    """Classify as ``finite``, ``nan``, ``pos_inf``, ``neg_inf`` or ``invalid``; ``number`` is ``finite(text)``."""
    kind = F.when(number.isNotNull(), "finite")
    for literal, kind_name in NON_FINITE_KINDS.items():
        kind = kind.when(text == literal, kind_name)
    return kind.otherwise("invalid")


def is_constant(text: Column) -> Column:
    """Check whether all strings in a group are equal, comparing 64-bit hashes to avoid a sort-based aggregation."""
    return F.min(F.xxhash64(text)) == F.max(F.xxhash64(text))


def stddev_or_null(column: str) -> Column:
    """Return the population standard deviation of a group, or null if all values are equal."""
    return F.when(F.min(column) < F.max(column), F.stddev_pop(column))


def is_counter(metric: Column) -> Column:
    """Check whether the metric name denotes a counter, which only increases until its process restarts."""
    return metric.endswith("_total")


def quoted(name: str) -> str:
    """Quote a metric name as a column identifier, since names may contain dots, colons or spaces."""
    return "`" + name.replace("`", "``") + "`"

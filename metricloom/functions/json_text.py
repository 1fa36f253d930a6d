"""Strict JSON parsing and encoding.

By default, ``from_json`` accepts single quotes, ignores text after the first value and returns
partial results for malformed documents, so a truncated response could be mistaken for a complete one.
These parsers wrap the text in an envelope whose trailing sentinel is reached only if the text is one complete value.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel key is random so that input text cannot close the envelope or inject another one.
_SENTINEL_KEY = f"k{uuid.uuid4().hex[:12]}"


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null unless the entire text is valid JSON of that type.

    The result is a generator expression that yields exactly one row. Filters cannot be pushed down through
    a generator, so the text is parsed once regardless of how many predicates reference the result.
    """
    parsed = F.transform(
        _parse_with_envelope(text, data_type),
        lambda envelope: F.when(
            _is_fully_parsed(envelope), F.get(envelope[_SENTINEL_KEY]["items"], 0)
        ),
    )
    return F.explode(parsed)


def parse_variant(text: Column) -> Column:
    """Parse the text as a schemaless ``VARIANT``, returning null unless the entire text is one JSON value.

    Like :func:`parse_json`, this returns a single-row generator. Objects with duplicate keys are rejected.
    """

    def unwrap(envelope: Column) -> Column:
        has_sentinel = F.try_variant_get(envelope, "$[1]", "string") == _SENTINEL_KEY
        return F.when(has_sentinel, F.variant_get(envelope, "$[0]", "variant"))

    return F.explode(
        F.transform(
            F.array(
                F.try_parse_json(
                    F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL_KEY}"]'))
                )
            ),
            unwrap,
        )
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists or dictionaries as a single literal, so that planning cost does not grow with their size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_json(text: Column) -> Column:
    """Check whether the entire text is valid JSON of any type."""
    return F.exists(_parse_with_envelope(text, StringType()), _is_fully_parsed)


def to_json_string(text: Column) -> Column:
    """Encode the text as a quoted and escaped JSON string."""
    return F.regexp_replace(F.to_json(F.array(text)), r"\A\[|\]\z", "")


def from_json_string(literal: Column) -> Column:
    """Decode a JSON string literal; the inverse of :func:`to_json_string`."""
    return F.get(
        F.from_json(F.concat(F.lit("["), literal, F.lit("]")), "array<string>"), 0
    )


def _parse_with_envelope(text: Column, data_type: DataType) -> Column:
    schema = (
        StructType()
        .add(_SENTINEL_KEY, MapType(StringType(), ArrayType(data_type)))
        .add("broken", StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"items":['),
        text,
        F.lit(f'],"{_SENTINEL_KEY}":[]}}}}'),
    )
    return F.array(
        F.from_json(
            wrapped,
            schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"},
        )
    )


def _is_fully_parsed(envelope: Column) -> Column:
    body = envelope[_SENTINEL_KEY]
    is_well_formed = (
        envelope["broken"].isNull()
        & (F.size(body) == 2)
        & body[_SENTINEL_KEY].isNotNull()
    )
    return F.coalesce(is_well_formed & (F.size(body["items"]) == 1), F.lit(False))

"""Schema evolution for messages: new keys become fields, and field types widen to fit the observed values.

The schema is a table with one row per field, so the number of fields is unbounded. Rows keep the types they
were written with and are never rewritten; they are upcast on read. Widening from ``bigint`` through ``double``
to ``string`` is lossless, because the raw text is stored whenever the numeric value might not round-trip.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.json_text import nested_literal
from metricloom.functions.names import disambiguate_names
from metricloom.functions.values import any_double, quoted, whole
from metricloom.operators.snapshots import (
    MESSAGE_ID,
    TIME_KEY,
    decode_keys,
    explode_snapshot_values,
)

# Ordered from narrowest to widest.
TYPE_WIDENING_ORDER = ("bigint", "double", "string")
# A field gets dedicated columns in a batch if it appears in at least 1 in DENSITY_FACTOR messages; otherwise it stays
# in the ``rare`` map. This caps a batch's width at DENSITY_FACTOR times that of its average message.
DENSITY_FACTOR = 8

FIELDS_SCHEMA = (
    "field_name string, field_type string, added_at timestamp, typed_at timestamp, "
    "version int, previous_type string, has_column boolean, was_rare boolean"
)
ENVELOPE_COLUMNS = (*MESSAGE_ID, "broker_ts", "snapshot_ts")

_ENVELOPE_SCHEMA = "server_id bigint, partition_no int, msg_offset bigint, broker_ts timestamp, snapshot_ts timestamp"
_WIDENING_EXPRESSIONS = {
    "bigint": "coalesce({long}, cast({text} as bigint))",
    "double": "coalesce({double}, cast({text} as double), cast({long} as double))",
    "string": "coalesce({text}, cast({long} as string))",
}


@dataclass(frozen=True)
class StoredField:
    """A field, with flags for whether any batch has stored it in dedicated columns or in the ``rare`` map."""

    name: str
    type: str
    has_column: bool
    was_rare: bool

    @property
    def stem(self) -> str:
        """Prefix of the stored column names. Hashed because names that differ only by case would collide in files."""
        return "f" + hashlib.sha256(self.name.encode()).hexdigest()[:24]

    def written(self, text: str) -> list[str]:
        """Return the SQL expressions for the columns that store ``text`` as the field's type."""
        typed_exprs = (
            []
            if self.type == "string"
            else [f"cast({text} as {self.type}) as {self.stem}_{self.type}"]
        )
        raw_expr = (
            f"nullif({text}, cast(cast({text} as bigint) as string))"
            if self.type == "bigint"
            else text
        )
        return [*typed_exprs, f"{raw_expr} as {self.stem}_string"]

    def read(self) -> str:
        """Return the SQL expression that reads the field, regardless of the type and location it was stored with."""
        long, double, text = (
            f"{self.stem}_{dtype}" if self.has_column else f"cast(null as {dtype})"
            for dtype in TYPE_WIDENING_ORDER
        )
        if self.was_rare:
            text = (
                f"coalesce({text}, rare[cast(x'{self.name.encode().hex()}' as string)])"
            )
        return _WIDENING_EXPRESSIONS[self.type].format(
            long=long, double=double, text=text
        )


def collect_stored_fields(fields: DataFrame) -> list[StoredField]:
    """Collect schema rows in the order they were added. They define columns, so they are needed on the driver."""
    ordered = fields.orderBy("added_at", "field_name").select(
        "field_name", "field_type", "has_column", "was_rare"
    )
    return [StoredField(*row) for row in ordered.collect()]


def infer_batch_schema(messages: DataFrame, n_messages: int) -> DataFrame:
    """Infer the schema of a single batch of decoded messages."""
    text = F.col("value_text")
    numeric_type = F.when(text.isNull() | whole(text).isNotNull(), "bigint").when(
        any_double(text).isNotNull(), "double"
    )
    type_stats = explode_snapshot_values(messages, "broker_ts").groupBy(
        F.col("metric").alias("field_name"),
        numeric_type.otherwise("string").alias("field_type"),
    )
    type_stats = type_stats.agg(
        F.min("broker_ts").alias("typed_at"), F.count("*").alias("n")
    )
    is_dense = F.sum("n") * DENSITY_FACTOR >= n_messages
    fields = type_stats.groupBy("field_name").agg(
        _widest_type(), F.min("typed_at").alias("added_at"), is_dense.alias("is_dense")
    )
    return fields.select(
        "field_name", "widest.field_type", "added_at", "widest.typed_at", "is_dense"
    )


def evolve_schema(
    fields: DataFrame, batch_schema: DataFrame, version: int
) -> DataFrame:
    """Merge the result of :func:`infer_batch_schema` into ``fields``; new and widened fields get ``version``.

    Types only widen and timestamps only move earlier, so neither depends on batch order or batch boundaries.
    """
    incoming = batch_schema.withColumns(
        {"has_column": F.col("is_dense"), "was_rare": ~F.col("is_dense")}
    )
    previous_state = F.when(
        F.col("version").isNotNull(), F.struct("field_type", "version", "previous_type")
    )
    merged = fields.unionByName(incoming, allowMissingColumns=True).groupBy(
        "field_name"
    )
    flags = (
        F.coalesce(F.bool_or(name), F.lit(False)).alias(name)
        for name in ("has_column", "was_rare", "is_dense")
    )
    merged = merged.agg(
        _widest_type(),
        F.min("added_at").alias("added_at"),
        F.max(previous_state).alias("before"),
        *flags,
    )
    is_same_type = F.col("widest.field_type") == F.col("before.field_type")
    return merged.select(
        "field_name",
        "widest.field_type",
        "added_at",
        "widest.typed_at",
        F.when(is_same_type, F.col("before.version"))
        .otherwise(version)
        .alias("version"),
        F.when(is_same_type, F.col("before.previous_type"))
        .otherwise(F.col("before.field_type"))
        .alias("previous_type"),
        "has_column",
        "was_rare",
        "is_dense",
    )


def to_stored(messages: DataFrame, dense_fields: Sequence[StoredField]) -> DataFrame:
    """Convert decoded messages to storage format: typed columns for ``dense_fields``, other keys in the ``rare`` map."""
    dense_names = [field.name for field in dense_fields]
    rare = F.map_filter(
        "fields",
        lambda key, text: (key != TIME_KEY) & (~key.isin(dense_names) | text.isNull()),
    )
    decoded = decode_keys(messages.withColumn("rare", rare), dense_names)
    columns = (
        column
        for index, field in enumerate(dense_fields)
        for column in field.written(f"texts.key_{index}")
    )
    return decoded.selectExpr(*ENVELOPE_COLUMNS, *columns, "rare")


def build_stored_schema(fields: Sequence[StoredField]) -> str:
    """Build a DDL schema covering every column that any batch may have stored for these fields."""
    columns = (
        f"{field.stem}_{dtype} {dtype}"
        for field in fields
        if field.has_column
        for dtype in TYPE_WIDENING_ORDER
    )
    return ", ".join([_ENVELOPE_SCHEMA, *columns, "rare map<string, string>"])


def to_named_columns(
    stored: DataFrame, fields: Sequence[StoredField], *extra_columns: str
) -> DataFrame:
    """Project rows of any schema version to one named column per field, cast to the field's current type."""
    field_exprs = (
        f"{field.read()} as {name}"
        for field, name in zip(fields, _quoted_column_names(fields))
    )
    return stored.selectExpr(*ENVELOPE_COLUMNS, *field_exprs, *extra_columns)


def to_long_format(
    stored: DataFrame, dense_fields: Sequence[StoredField], fields: DataFrame
) -> DataFrame:
    """Unpivot to one row per message and key, with the field's type, its timestamps and the value in a typed column.

    ``dense_fields`` are read from their named columns and the rest directly from the map, so the cost scales
    with the number of values rather than fields. A dense field can appear in every message, so its values are
    never shuffled by name. Its schema row, which already fits on the driver, is broadcast instead.
    """
    columns = list(zip(dense_fields, _quoted_column_names(dense_fields)))
    names = [field.name for field in dense_fields]
    sql_by_type = {
        dtype: ", ".join(
            name if field.type == dtype else "null" for field, name in columns
        )
        for dtype in TYPE_WIDENING_ORDER
    }
    arrays = (
        F.expr(f"cast(array({sql_by_type[dtype]}) as array<{dtype}>)").alias(
            f"as_{dtype}"
        )
        for dtype in TYPE_WIDENING_ORDER
    )
    cells = F.arrays_zip(
        nested_literal(names, "array<string>").alias("field_name"), *arrays
    )
    cells = F.filter(
        cells,
        lambda cell: cell.as_bigint.isNotNull()
        | cell.as_double.isNotNull()
        | cell.as_string.isNotNull(),
    )

    def entry_to_cell(entry: Column) -> Column:
        numeric_nulls = (
            F.lit(None).cast(dtype).alias(f"as_{dtype}")
            for dtype in TYPE_WIDENING_ORDER[:2]
        )
        return F.struct(
            entry["key"].alias("field_name"),
            *numeric_nulls,
            entry["value"].alias("as_string"),
        )

    rare_entries = F.map_entries(
        F.map_filter("rare", lambda key, text: ~key.isin(names) | text.isNull())
    )
    dense_values = to_named_columns(stored, dense_fields).select(
        *MESSAGE_ID, F.inline(cells)
    )
    dense_values = dense_values.join(
        F.broadcast(fields.filter(F.col("field_name").isin(names))), "field_name"
    )
    rare_values = stored.select(
        *MESSAGE_ID, F.inline(F.transform(rare_entries, entry_to_cell))
    ).join(fields, "field_name")
    sources = {"long": "as_bigint", "double": "as_double", "text": "as_string"}
    long, double, text = (
        F.expr(
            f"if(field_type = '{t}', {_WIDENING_EXPRESSIONS[t].format(**sources)}, null)"
        )
        for t in TYPE_WIDENING_ORDER
    )
    return dense_values.unionByName(rare_values).select(
        *MESSAGE_ID,
        "field_name",
        "field_type",
        "added_at",
        "typed_at",
        long.alias("long_value"),
        F.when(F.abs(double) < float("inf"), double).alias("double_value"),
        text.alias("text_value"),
    )


def _widest_type() -> Column:
    """Return an aggregate for the widest ``field_type`` and the earliest ``typed_at`` of that type."""
    type_rank = F.array_position(F.lit(list(TYPE_WIDENING_ORDER)), F.col("field_type"))
    return F.min(
        F.struct((-type_rank).alias("narrowness"), "typed_at", "field_type")
    ).alias("widest")


def _quoted_column_names(fields: Sequence[StoredField]) -> list[str]:
    return [
        quoted(name)
        for name in disambiguate_names(
            (field.name for field in fields), (*ENVELOPE_COLUMNS, "rare")
        )
    ]

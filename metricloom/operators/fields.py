"""Infer field types from historical samples and decode snapshots into typed columns."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.json_text import nested_literal
from metricloom.functions.names import disambiguate_names
from metricloom.functions.values import any_double, finite, quoted, whole, whole_int32
from metricloom.operators.series import filter_by_job, is_reserved
from metricloom.operators.snapshots import MESSAGE_ID, TIME_KEY, decode_keys

ENVELOPE_COLUMNS = (*MESSAGE_ID, "snapshot_ts", "misfits")
_TYPE_MISMATCH_SCHEMA = "struct<name: string, text: string>"
# Type ranks in widening order: each type can also hold the values of the previous one.
_INT32, _INT64, _DOUBLE, _TEXT = range(4)

TYPE_PARSERS = {
    "int": whole_int32,
    "bigint": whole,
    "double": any_double,
    "finite": finite,
    "string": lambda text: text,
}


@dataclass(frozen=True)
class Field:
    """A snapshot key and its type, which must be a key of :data:`TYPE_PARSERS`."""

    name: str
    type: str

    def __post_init__(self) -> None:
        if self.type not in TYPE_PARSERS:
            raise ValueError(
                f"the type of {self.name} must be one of {sorted(TYPE_PARSERS)}, not {self.type!r}"
            )

    def read(self, text: Column) -> Column:
        """Parse ``text`` as the field's type, returning null on a type mismatch."""
        return TYPE_PARSERS[self.type](text)


def infer_metric_types(
    samples: DataFrame, series: DataFrame, job: str, count_samples: bool = True
) -> DataFrame:
    """Infer, for each metric of the job, the narrowest type that holds all its samples.

    ``left_out`` gives the reason a metric cannot be a field: its name is ``reserved``, or it ``clashes``
    with a name that differs only by case (the last in byte order is kept). Counting distinct samples
    requires a full shuffle; with ``count_samples=False`` it is skipped and ``n_samples`` is null.
    """
    text = F.col("value_text")
    max_rank = F.max("width")
    type_rank = (
        F.when(whole_int32(text).isNotNull(), _INT32)
        .when(whole(text).isNotNull(), _INT64)
        .when(any_double(text).isNotNull(), _DOUBLE)
        .otherwise(_TEXT)
    )
    field_type = (
        F.when(max_rank <= _INT64, "bigint")
        .when(max_rank == _DOUBLE, "double")
        .otherwise("string")
    )
    sample_types = samples.select("series_id", "ts", type_rank.alias("width"))
    n_samples = F.count("*") if count_samples else F.lit(None).cast("bigint")
    per_series = (sample_types.distinct() if count_samples else sample_types).groupBy(
        "series_id"
    )
    metrics = (
        per_series.agg(max_rank.alias("width"), n_samples.alias("n_samples"))
        .join(filter_by_job(series, job), "series_id")
        .groupBy("metric")
        .agg(
            field_type.alias("field_type"),
            F.sum("n_samples").alias("n_samples"),
            F.count_distinct("server_id").alias("n_servers"),
            (max_rank == _INT32).alias("fits_int"),
        )
    )
    name_window = Window.partitionBy(
        F.translate("metric", string.ascii_uppercase, string.ascii_lowercase)
    )
    canonical_name = F.max(F.when(~is_reserved(), F.col("metric"))).over(name_window)
    exclusion_reason = F.when(is_reserved(), "reserved").when(
        F.col("metric") != canonical_name, "clashes"
    )
    return metrics.withColumn("left_out", exclusion_reason).withColumnRenamed(
        "metric", "field_name"
    )


def collect_fields(fields: DataFrame) -> list[Field]:
    """Collect a (field_name, field_pos, field_type) table in order. It defines a schema, so the driver needs it."""
    rows = (
        fields.select("field_pos", "field_name", "field_type")
        .orderBy("field_pos", "field_name")
        .collect()
    )
    return [
        Field(row.field_name, row.field_type)
        for row in rows
        if row.field_name != TIME_KEY
    ]


def column_names(fields: Iterable[Field], *reserved_names: str) -> list[str]:
    """Return the field names, appending underscores to those that would be ambiguous in Spark."""
    return disambiguate_names(
        (field.name for field in fields), (*ENVELOPE_COLUMNS, *reserved_names)
    )


def decode_wide(
    messages: DataFrame, fields: Sequence[Field], **extra_columns: Column
) -> DataFrame:
    """Decode each message into a row with one typed column per field. Supports streaming DataFrames.

    Keys are matched exactly. Missing keys are null, undeclared keys are dropped, and a message that is not a
    JSON object yields a row of nulls. A value that does not match its type is also null, but its raw text is
    kept in the ``misfits`` map. ``extra_columns`` may reference that map and the columns of :func:`decode_keys`.
    """
    decoded = decode_keys(messages, [field.name for field in fields])
    value_exprs = {}
    mismatches = [_typed_array([], _TYPE_MISMATCH_SCHEMA)]
    # Parse all fields of a type as one array, so the query plan does not grow a branch per field.
    for dtype in sorted({field.type for field in fields}):
        positions = [pos for pos, field in enumerate(fields) if field.type == dtype]
        decoded = decoded.withColumn(
            f"{dtype}_texts",
            _typed_array([f"texts.key_{pos}" for pos in positions], "string"),
        )
        decoded = decoded.withColumn(
            f"{dtype}_values", F.transform(f"{dtype}_texts", _get_parser(dtype))
        )
        value_exprs.update(
            {pos: f"{dtype}_values[{index}]" for index, pos in enumerate(positions)}
        )
        if dtype != "string":
            mismatches.append(
                _find_type_mismatches(dtype, [fields[pos].name for pos in positions])
            )

    decoded = decoded.withColumn("misfits", F.map_from_entries(F.concat(*mismatches)))
    columns = (
        f"{value_exprs[pos]} as {quoted(name)}"
        for pos, name in enumerate(column_names(fields, *extra_columns))
    )
    return decoded.withColumns(extra_columns).selectExpr(
        *MESSAGE_ID, "snapshot_ts", *columns, "misfits", *extra_columns
    )


def unpivot_typed_values(wide_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Unpivot the wide table to one row per message and field present in that message."""
    columns = [
        (quoted(name), field.type) for field, name in zip(fields, column_names(fields))
    ]
    arrays_df = wide_df.select(
        *MESSAGE_ID,
        F.map_keys("misfits").alias("misfit_names"),
        _typed_array([f"{name} is not null" for name, _ in columns], "boolean").alias(
            "fitting"
        ),
        _typed_array(
            [name if dtype in ("int", "bigint") else "null" for name, dtype in columns],
            "bigint",
        ).alias("longs"),
        _typed_array(
            [
                name if dtype in ("double", "finite") else "null"
                for name, dtype in columns
            ],
            "double",
        ).alias("doubles"),
    )
    names = _string_array_literal([field.name for field in fields])
    types = _string_array_literal([field.type for field in fields])

    def build_cell(is_valid: Column, index: Column) -> Column:
        double_value = F.col("doubles")[index]
        cell = F.struct(
            names[index].alias("field_name"),
            types[index].alias("field_type"),
            is_valid.alias("fits"),
            F.col("longs")[index].alias("long_value"),
            F.when(F.abs(double_value) < float("inf"), double_value).alias(
                "double_value"
            ),
        )
        return F.when(is_valid | F.array_contains("misfit_names", names[index]), cell)

    return arrays_df.select(
        *MESSAGE_ID, F.inline(F.array_compact(F.transform("fitting", build_cell)))
    )


def _get_parser(dtype: str) -> Callable[[Column], Column]:
    return lambda text: F.when(text.isNotNull(), TYPE_PARSERS[dtype](text))


def _find_type_mismatches(dtype: str, names: Sequence[str]) -> Column:
    def build_mismatch_entry(text: Column, index: Column) -> Column:
        is_mismatch = text.isNotNull() & F.col(f"{dtype}_values")[index].isNull()
        return F.when(
            is_mismatch,
            F.struct(
                _string_array_literal(names)[index].alias("name"), text.alias("text")
            ),
        )

    return F.array_compact(F.transform(f"{dtype}_texts", build_mismatch_entry))


def _typed_array(exprs: Sequence[str], element_type: str) -> Column:
    return F.expr(f"cast(array({', '.join(exprs)}) as array<{element_type}>)")


def _string_array_literal(values: Sequence[str]) -> Column:
    """Return the strings as a single array literal."""
    return nested_literal(list(values), "array<string>")

"""Helpers for applying vectorised functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricloom.session import tune_session

BATCH_BYTES = 4 * 2**20
# For functions that allocate several wide per-character arrays; this size keeps them in the CPU cache.
SMALL_SLICE_BYTES = 2**19


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and cap the Arrow batch size for memory-constrained workers."""
    return tune_session(
        tune_session(spark),
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    excluded_names = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded_names]


def generate_temp_names(df: DataFrame, *names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of ``df``."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``batch_fn`` returns in schema order for an array of strings or lists.

    Only ``input_col`` is sent to the Python workers, and no shuffle is required.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_schema))

    def to_struct_array(results: Sequence) -> pa.Array:
        arrays = [
            (
                result.cast(field.type)
                if isinstance(result, pa.Array)
                else pa.array(result, field.type)
            )
            for result, field in zip(results, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(output_schema)
    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(batch_fn(batch[row_slice]))
                for row_slice in slices(batch, slice_bytes)
            ]
        )

    configure_text_session(df.sparkSession)
    # The generator blocks predicate pushdown, so filtering on an output column cannot evaluate the UDF twice.
    return df.select(
        *columns_except(df, output_schema.names),
        F.inline(F.array(process_batch(input_col))),
    )


def slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Split the array into consecutive row slices, each exceeding ``size`` bytes or elements by at most one row."""
    slice_ids = get_offsets(values)[:-1] // size
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the array's flat storage, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    raw_offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        len(values) + values.offset + 1,
    )
    return raw_offsets[values.offset :].astype(np.int64)


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the offsets of the texts within it."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment boundaries in ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment delimited by ``offsets``; segments may be empty."""
    return np.diff(prefix_sums(values)[offsets])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero, which converts segment lengths to offsets."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums

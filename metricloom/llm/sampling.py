"""Bounded, deterministic stratified sampling of labelled rows for model fitting."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 10_000


def sample_per_label(df: DataFrame, sample_size: int) -> tuple[DataFrame, dict]:
    """Sample at most ``sample_size`` rows per non-null ``label``, selected by a hash of ``key``.

    Returns the sample and each label's total row count. Rows are downsampled before the shuffle,
    so a dominant label costs no more than any other.
    """
    counts = (
        df.filter(F.col("label").isNotNull())
        .groupBy("label")
        .count()
        .limit(MAX_LABELS + 1)
        .toArrow()
    )
    if counts.num_rows > MAX_LABELS:
        raise ValueError(
            f"more than {MAX_LABELS} different labels; is this the right column?"
        )
    fractions = pa.table(
        {
            "label": counts["label"],
            "share": pc.divide(2.0 * sample_size + 20, counts["count"]),
        }
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("key"), 11) / 2**53
    candidates_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(fractions)), "label"
    ).filter(uniform_hash < F.col("share"))
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(uniform_hash, F.xxhash64(*df.columns))
    )
    sample_df = (
        candidates_df.withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
        .select(df.columns)
    )
    return sample_df, dict(
        zip(counts["label"].to_pylist(), counts["count"].to_pylist())
    )

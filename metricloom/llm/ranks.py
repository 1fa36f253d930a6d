"""Skew-tolerant ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.batches import columns_except, generate_temp_names
from metricloom.session import materialize


def with_ranks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``rank``, a zero-based row number within each ``keys`` group, and ``n_ranks``, the group size.

    Null keys are grouped like any other value, and nulls sort first.

    Rows are range-partitioned and materialized, so a large group spans many partitions regardless of how
    ``order_by`` is distributed. A row's rank is its group's row count in earlier partitions plus its
    position within the group in its own partition.
    """
    group_col, partition_col, offset_col, total_col = generate_temp_names(
        df, "group", "stretch", "before", "total"
    )
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        partition_col, F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges").withColumn(
        group_col, F.struct(*keys)
    )
    group_window = Window.partitionBy(group_col)
    sums = {
        offset_col: F.sum("count").over(group_window.orderBy(partition_col))
        - F.col("count"),
        total_col: F.sum("count").over(group_window),
    }
    offsets_df = (
        partitioned_df.groupBy(group_col, partition_col)
        .count()
        .withColumns(sums)
        .drop("count")
    )
    rank = (
        F.col(offset_col)
        + F.row_number().over(
            Window.partitionBy(group_col, partition_col).orderBy(*order_by)
        )
        - 1
    )
    passthrough_cols = columns_except(df, ["rank", "n_ranks"])
    return partitioned_df.join(offsets_df, [group_col, partition_col]).select(
        *passthrough_cols, rank.alias("rank"), F.col(total_col).alias("n_ranks")
    )

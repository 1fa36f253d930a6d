"""Stratified sharding that preserves the source distribution in each shard by proportional interleaving."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    column,
    columns_except,
    configure_text_session,
    generate_temp_names,
)
from metricloom.session import materialize

# The per-source and global orderings are split into ranges of roughly this many rows at most, ranked in parallel.
ROWS_PER_RANGE = 100_000
MIN_RANGES = 1_024


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, the row's contiguous zero-based position in its shard.

    Rows are ranked within each source by a seeded hash of ``key``, ordered globally by rank divided by
    source size, and split into shards whose row counts differ by at most one. Every shard, and every
    contiguous range within one, therefore preserves the source proportions. Each source's ranks are offset
    by a seeded fraction so that large numbers of small sources do not cluster at the midpoint.

    No task processes an entire source: a rank is the row count of the preceding hash ranges plus the row's
    position in its own range. The result depends on the seed and the data, not on the input partitioning.
    Null sources and keys are treated as regular values. Rows with duplicate keys each get a slot and are
    adjacent within their source. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    configure_text_session(df.sparkSession)
    temp_cols = generate_temp_names(
        df, *"stratum draw tie range n before total fraction stretch place".split()
    )
    (
        stratum,
        key_hash,
        tiebreaker,
        hash_range,
        count,
        offset,
        total,
        fraction,
        global_range,
        position,
    ) = temp_cols
    n_rows = df.count()
    n_ranges = max(MIN_RANGES, math.ceil(n_rows / ROWS_PER_RANGE))

    def to_range_id(quantile: Column) -> Column:
        return F.least(F.floor(quantile * n_ranges), F.lit(n_ranges - 1))

    def to_fractional_rank(rank: Column) -> Column:
        return (
            rank + _hash_to_unit_interval(F.xxhash64(F.lit(seed), stratum))
        ) / F.col(total)

    def count_preceding_rows(window: Window) -> Column:
        return F.sum(count).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(count)

    hashable_cols = [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed_df = df.withColumns(
        {
            stratum: F.struct(column(source).alias("source")),
            key_hash: F.xxhash64(F.lit(seed), column(key)),
            tiebreaker: F.xxhash64(*hashable_cols),
        }
    ).withColumn(hash_range, to_range_id(_hash_to_unit_interval(F.col(key_hash))))
    source_window = Window.partitionBy(stratum)
    source_ranges_df = hashed_df.groupBy(stratum, hash_range).agg(
        F.count("*").alias(count)
    )
    source_ranges_df = source_ranges_df.withColumns(
        {
            offset: count_preceding_rows(source_window.orderBy(hash_range)),
            total: F.sum(count).over(source_window),
        }
    )
    source_ranges_df = materialize(source_ranges_df, "source-ranges")

    # Generate the ranks from the counts to avoid rescanning the input when sizing the global ranges.
    ranks_df = source_ranges_df.select(
        stratum,
        total,
        F.explode(F.sequence(offset, F.col(offset) + F.col(count) - 1)).alias(position),
    )
    global_ranges_df = ranks_df.groupBy(
        to_range_id(to_fractional_rank(F.col(position))).alias(global_range)
    ).agg(F.count("*").alias(count))
    global_ranges_df = global_ranges_df.select(
        global_range,
        count_preceding_rows(Window.partitionBy(F.lit(0)).orderBy(global_range)).alias(
            offset
        ),
    )
    global_ranges_df = materialize(global_ranges_df, "stretches")

    rank_in_hash_range = (
        F.row_number().over(
            Window.partitionBy(stratum, hash_range).orderBy(key_hash, tiebreaker)
        )
        - 1
    )
    ranked_df = hashed_df.join(source_ranges_df, [stratum, hash_range]).withColumn(
        fraction, to_fractional_rank(F.col(offset) + rank_in_hash_range)
    )
    ranked_df = ranked_df.drop(offset).withColumn(
        global_range, to_range_id(F.col(fraction))
    )
    rank_in_global_range = (
        F.row_number().over(Window.partitionBy(global_range).orderBy(fraction, stratum))
        - 1
    )
    positioned_df = ranked_df.join(global_ranges_df, global_range).withColumn(
        position, F.col(offset) + rank_in_global_range
    )

    shard_sql = f"({position} * {n_shards}L) div {max(n_rows, 1)}L"
    slot_sql = (
        f"{position} - (({shard_sql}) * {n_rows}L + {n_shards - 1}) div {n_shards}"
    )
    passthrough_cols = columns_except(df, ["shard", "slot"])
    return positioned_df.select(
        *passthrough_cols,
        F.expr(shard_sql).cast("int").alias("shard"),
        F.expr(slot_sql).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write Parquet to a new directory partitioned as ``shard=N/block=M``, one file per block, sorted by slot.

    An existing ``block`` column is preserved; the partition directories are then named ``block_=M``.
    """
    block_col = "block"
    while block_col in map(str.lower, sharded_df.columns):
        block_col += "_"
    partitioned_df = sharded_df.withColumn(
        block_col, F.expr(f"slot div {rows_per_file}")
    ).repartition("shard", block_col)
    partitioned_df.sortWithinPartitions("shard", block_col, "slot").write.parquet(
        path, partitionBy=["shard", block_col]
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a signed 64-bit hash to [0, 1), preserving order."""
    return F.shiftright(hash_value, 11) / 2**53 + 0.5

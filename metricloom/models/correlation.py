"""Find correlated metrics within each target.

A pairwise self-join would replicate every sample once per metric of its target. Instead, each target's
metrics are split into blocks, and each pair of blocks forms a tile. A tile is hash-partitioned by timestamp
into parts of bounded size, each part is reduced to a moment matrix, and the matrices are summed. No task
holds more than one tile, regardless of how many metrics or samples a target has.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.values import is_constant
from metricloom.models import kernels
from metricloom.operators.series import (
    TARGET_KEY,
    get_finite_samples,
    filter_scraped_series,
)
from metricloom.session import materialize

MIN_COMMON_SAMPLES = 30
# Approximate number of values reduced per part, regardless of target size.
PART_VALUES = 250_000
# A tile's moments take 48 bytes per metric pair, so this block size caps them at 13 MB.
METRICS_PER_BLOCK = 256

_TARGET_SCHEMA = "server_id bigint, instance string"
# A block is keyed by its first metric, and a tile by its two blocks.
_TILE_KEYS = (*TARGET_KEY, "low", "high")
_MOMENTS_SCHEMA = f"{_TARGET_SCHEMA}, low string, high string, names array<string>, origin array<double>, stats binary"


def find_correlated_pairs(
    samples: DataFrame,
    series: DataFrame,
    min_correlation: float = 0.87,
    min_common: int = MIN_COMMON_SAMPLES,
) -> DataFrame:
    """Return each target's metric pairs whose correlation strength over shared timestamps meets ``min_correlation``."""
    schema = "metric_a string, metric_b string, n_common bigint, correlation double"
    selected_df = _select_first_series(samples, series, min_common)
    return _apply_per_tile(
        samples, selected_df, kernels.strong_pairs, schema, min_common, min_correlation
    )


def find_redundant_groups(
    samples: DataFrame,
    series: DataFrame,
    min_correlation: float = 0.99,
    min_common: int = MIN_COMMON_SAMPLES,
) -> DataFrame:
    """Group each target's metrics into connected components of near-perfect correlation, with one representative each."""
    schema = f"{_TARGET_SCHEMA}, metric string, representative string, group_size int"
    selected_df = _select_first_series(samples, series, min_common)
    edge_schema = "metric_a string, metric_b string"
    edges_df = _apply_per_tile(
        samples,
        selected_df,
        kernels.spanning_links,
        edge_schema,
        min_common,
        min_correlation,
    )
    groups_df = edges_df.groupBy(*TARGET_KEY).applyInArrow(
        kernels.linked_groups, schema
    )
    return selected_df.join(groups_df, [*TARGET_KEY, "metric"], "left").select(
        *TARGET_KEY,
        "metric",
        F.coalesce("representative", "metric").alias("representative"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _select_first_series(
    samples: DataFrame, series: DataFrame, min_common: int
) -> DataFrame:
    """Select the first series per target and metric, with its ``n_values``, its ``block`` and the target's ``blocks``.

    Short or constant series cannot correlate with anything, so their ``n_values`` is set to 0.
    """
    is_eligible = (F.count("*") >= min_common) & ~is_constant(F.col("value_text"))
    counts_df = samples.groupBy("series_id").agg(
        F.when(is_eligible, F.count("*")).otherwise(0).alias("n_values")
    )
    first_series_df = (
        filter_scraped_series(series)
        .join(counts_df, "series_id")
        .groupBy(*TARGET_KEY, "metric")
        .agg(
            F.min("series_id").alias("series_id"),
            F.min_by("n_values", "series_id").alias("n_values"),
        )
    )
    target_window = Window.partitionBy(*TARGET_KEY)
    ordered_window = target_window.orderBy("metric")
    is_block_start = (F.row_number().over(ordered_window) - 1) % METRICS_PER_BLOCK == 0
    blocks_df = first_series_df.withColumn(
        "opener", F.when(is_block_start, F.col("metric"))
    ).withColumns(
        {
            "block": F.max("opener").over(ordered_window),
            "blocks": F.collect_list("opener").over(target_window),
        }
    )
    # Estimate the fraction of the target's values in one tile, which spans up to two blocks.
    tile_fraction = F.least(F.lit(1.0), 2 / F.size("blocks"))
    n_parts = F.ceil(
        F.sum("n_values").over(target_window) * tile_fraction / PART_VALUES
    )
    return materialize(blocks_df.withColumn("n_parts", n_parts), "series")


def _apply_per_tile(
    samples: DataFrame,
    selected_df: DataFrame,
    kernel: Callable,
    schema: str,
    min_common: int,
    min_correlation: float,
) -> DataFrame:
    def apply_kernel(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from kernel(key, batches, min_common, min_correlation).to_batches()

    eligible_df = selected_df.filter(F.col("n_values") > 0)
    tiles_df = eligible_df.withColumn("other", F.explode("blocks"))
    tiles_df = tiles_df.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    # Deduplicate samples while the rows are still narrow, before the join replicates them across tiles.
    values_df = get_finite_samples(samples, eligible_df).join(
        tiles_df.select("series_id", *_TILE_KEYS, "metric", "n_parts"), "series_id"
    )
    part = F.pmod(F.xxhash64("ts"), "n_parts").alias("part")
    moments_df = (
        values_df.select(
            *_TILE_KEYS, part, "metric", F.unix_millis("ts").alias("millis"), "value"
        )
        .groupBy(*_TILE_KEYS, "part")
        .applyInArrow(kernels.part_moments, _MOMENTS_SCHEMA)
    )
    return moments_df.groupBy(*_TILE_KEYS).applyInArrow(
        apply_kernel, f"{_TARGET_SCHEMA}, {schema}"
    )

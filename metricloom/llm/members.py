"""Skew-tolerant join of group-level columns onto member rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast regardless of corpus size. Each remaining group holds under 1 / MAX_BROADCAST_GROUPS of the rows.
MAX_BROADCAST_GROUPS = 4096


def skew_join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    size_col: str,
    n_large: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Left-join ``df`` to ``groups_df``, a narrow table with one row per ``key``. Null keys never match.

    The ``n_large`` largest groups by ``size_col`` are broadcast, so their member rows are never shuffled.
    Both inputs are scanned more than once and should be materialized.
    """
    large_groups_df = F.broadcast(
        groups_df.filter(F.col(size_col) > 1)
        .orderBy(F.desc(size_col), key)
        .limit(n_large)
    )
    return df.join(large_groups_df, key).unionByName(
        df.join(large_groups_df, key, "left_anti").join(groups_df, key, "left")
    )

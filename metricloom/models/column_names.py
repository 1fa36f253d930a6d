"""Infer the missing column names of headerless exports.

Each column is described by hashed features (``clues``) built from its position, its value profile and
the profiles of its neighbours. Exports with known names are used to learn the most likely name and a
weight for each feature. Each column is then assigned the name with the highest total weight. The model
is a DataFrame of feature weights, so it is applied with a join rather than collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.times import timestamp_literal
from metricloom.functions.values import UNKNOWN_VALUE_SENTINEL, finite
from metricloom.operators.export_lines import get_value_cells, is_filled, split_lines
from metricloom.operators.ordered import keep_first_with_ties
from metricloom.session import materialize


def predict_column_names(
    lines: DataFrame, runs: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Train on labelled exports run before ``train_cutoff`` and predict column names for all other exports.

    ``true_name`` is the recorded name, if any, and is returned only for evaluating the prediction.
    """
    is_training = F.col("column_names").isNotNull() & (
        F.col("run_at") < timestamp_literal(train_cutoff)
    )
    features_df = (
        _extract_features(_profile_columns(lines))
        .join(runs, "export_id")
        .select(
            "export_id",
            "column_no",
            "clues",
            is_training.alias("is_learning"),
            F.get("column_names", F.col("column_no") - 1).alias("true_name"),
        )
    )
    features_df = materialize(features_df, "columns").withColumn(
        "clue", F.explode("clues")
    )

    weights_df = materialize(
        _fit_feature_weights(
            features_df.filter(F.col("is_learning") & F.col("true_name").isNotNull())
        ),
        "clues",
    )
    group_keys = ["export_id", "column_no", "true_name"]
    votes = (
        features_df.filter(~F.col("is_learning"))
        .join(weights_df, "clue", "left")
        .groupBy(*group_keys, "name")
    )
    votes = votes.agg(F.round(F.sum("weight"), 9).alias("support"))
    return votes.groupBy(*group_keys).agg(
        F.max_by("name", F.struct("support", "name")).alias("predicted_name")
    )


def _profile_columns(lines: DataFrame) -> DataFrame:
    """Compute value statistics per export and column, using only lines with the most common field count."""
    cells_df = (
        split_lines(lines)
        .filter("has_time")
        .select(
            "export_id",
            (F.size("fields") - 1).alias("width"),
            F.posexplode_outer(get_value_cells(F.col("fields"))).alias("place", "cell"),
        )
    )
    text = F.when(is_filled(F.col("cell")), F.col("cell"))
    value = F.col("value")
    profiles_df = (
        cells_df.withColumn(
            "value", F.when(text != UNKNOWN_VALUE_SENTINEL, finite(text))
        )
        .groupBy("export_id", "width", (F.col("place") + 1).alias("column_no"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count(text).alias("n_filled"),
            F.count_if(text == UNKNOWN_VALUE_SENTINEL).alias("n_unknown"),
            F.count_if(value != F.rint(value)).alias("n_fractions"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    return keep_first_with_ties(
        profiles_df, ["export_id"], F.desc("n_lines"), F.desc("width")
    ).filter(F.col("column_no").isNotNull())


def _extract_features(profiles_df: DataFrame) -> DataFrame:
    magnitude = F.floor(F.log10(F.abs("greatest") + 1))
    kind = (
        F.when(F.col("n_filled") == 0, "blank")
        .when(2 * F.col("n_unknown") > F.col("n_filled"), "unknown")
        .when(F.col("greatest").isNull() | (F.col("n_fractions") > 0), "real")
        .when(magnitude < 5, "count")
        .otherwise("bytes")
    )
    enriched_df = profiles_df.withColumns(
        {
            "kind": kind,
            "shape": F.concat_ws(":", kind, magnitude.cast("string")),
            "constant": F.when(F.col("least") == F.col("greatest"), F.col("least")),
            "from_end": F.col("width") - F.col("column_no"),
        }
    )
    export_window = Window.partitionBy("export_id").orderBy("column_no")

    def get_context(col_name: str, radius: int) -> list[Column]:
        return [
            F.lead(col_name, offset).over(export_window)
            for offset in range(-radius, radius + 1)
        ]

    # A missing column shifts all later positions, so also measure the offset from the last column of a given kind.
    def get_offset_from(anchor_kind: str) -> Column:
        return F.col("column_no") - F.max(
            F.when(F.col("kind") == anchor_kind, F.col("column_no"))
        ).over(export_window)

    feature_templates = [
        [F.lit(0)],
        ["width", "column_no"],
        ["width", "column_no", "shape"],
        ["width", "column_no", *get_context("kind", 1)],
        ["width", "column_no", *get_context("kind", 3)],
        ["column_no", "shape"],
        ["from_end", "shape"],
        ["from_end", *get_context("kind", 2)],
        get_context("shape", 1),
        get_context("shape", 2),
        get_context("kind", 4),
        get_context("constant", 2),
        [
            "kind",
            get_offset_from("unknown"),
            get_offset_from("bytes"),
            get_offset_from("real"),
        ],
    ]
    feature_hashes = (
        F.xxhash64(F.lit(i), F.array(*map(_to_feature_string, parts)))
        for i, parts in enumerate(feature_templates)
    )
    return enriched_df.select(
        "export_id", "column_no", F.array(*feature_hashes).alias("clues")
    )


def _to_feature_string(part: Column | str) -> Column:
    return F.coalesce(
        (F.col(part) if isinstance(part, str) else part).cast("string"), F.lit("-")
    )


def _fit_feature_weights(train_df: DataFrame) -> DataFrame:
    """Return the most frequent name for each feature, weighted by the smoothed odds that it is correct."""
    counts_df = train_df.groupBy("clue", "true_name").count()
    feature_stats_df = counts_df.groupBy("clue").agg(
        F.max_by("true_name", F.struct("count", "true_name")).alias("name"),
        F.max("count").alias("n_right"),
        F.sum("count").alias("n_seen"),
    )
    odds = F.col("n_right") / (F.col("n_seen") - F.col("n_right") + 1)
    return feature_stats_df.select("clue", "name", F.log1p(odds).alias("weight"))

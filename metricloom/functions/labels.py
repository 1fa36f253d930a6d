"""Column expressions for labels, which are arrays of entries in the series index and maps in responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_LABEL = "__name__"
TARGET_LABELS = ("job", "instance")


def get_series_label(name: str) -> Column:
    """Return a label value from a series index row, or null if absent. For duplicate entries, use the first."""
    if name == NAME_LABEL:
        return F.col("metric")
    if name in TARGET_LABELS:
        return F.col(name)
    return F.get(
        F.filter("other_labels", lambda entry: entry["label_name"] == name), 0
    )["label_value"]


def get_series_labels() -> Column:
    """Return the labels of a series index row as an array of entries, excluding null names and values."""
    target_entries = F.array(
        *(_entry(F.lit(name), F.col(name)) for name in TARGET_LABELS)
    )
    return _drop_null_entries(
        F.concat(target_entries, F.coalesce("other_labels", F.array()))
    )


def label_map_to_entries(labels: Column) -> Column:
    """Convert a response's label map to the format returned by :func:`get_series_labels`."""
    entries = F.transform(
        F.map_entries(labels), lambda entry: _entry(entry["key"], entry["value"])
    )
    return _drop_null_entries(F.coalesce(entries, F.array()))


def label_text(entries: Column) -> Column:
    """Build the key that identifies a series within its metric: sorted, comma-separated ``name=value`` pairs."""
    sorted_entries = F.sort_array(
        F.filter(entries, lambda entry: entry["label_name"] != NAME_LABEL)
    )
    pairs = F.transform(
        sorted_entries,
        lambda entry: F.concat(entry["label_name"], F.lit("="), entry["label_value"]),
    )
    return F.array_join(pairs, ",")


def _entry(name: Column, value: Column) -> Column:
    return F.struct(name.alias("label_name"), value.alias("label_value"))


def _drop_null_entries(entries: Column) -> Column:
    return F.filter(
        entries,
        lambda entry: entry["label_name"].isNotNull()
        & entry["label_value"].isNotNull(),
    )

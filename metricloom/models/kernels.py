"""Numerical kernels that run inside Spark tasks, on groups whose size is bounded upstream.

This module is pickled by value, so the library does not need to be installed on the executors.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round gains to this many decimals before comparing, so floating-point noise does not break ties.
GAIN_DECIMALS = 9
# Row limit for a dense timestamp-by-metric matrix, regardless of how sparse the metrics are.
MAX_TIMESTAMPS_PER_TABLE = 8_192


@dataclass
class Moments:
    """Pairwise moments of a set of metrics. Entry [a, b] describes a over the timestamps it shares with b.

    ``stats`` stacks the count, mean, sum of squared deviations, co-moment, minimum and maximum. Means are
    relative to ``origin``, an observed value of the metric, to avoid losing precision on large offsets.
    """

    names: list[str]
    origin: np.ndarray
    stats: np.ndarray

    @classmethod
    def of(cls, names: list[str], matrix: np.ndarray) -> Moments:
        """Compute moments from a timestamp-by-metric matrix in which NaN marks missing values."""
        present = ~np.isnan(matrix)
        origin = matrix[present.argmax(axis=0), np.arange(len(names))]
        shifted = np.where(present, matrix - origin, 0.0)
        stats = _empty_moments(len(names))
        for a in range(len(names)):
            rows = present[:, a]
            overlap = present[rows]
            shifted_a = shifted[rows, a][:, None]
            raw_a = matrix[rows, a][:, None]
            count = overlap.sum(axis=0)
            mean = (shifted_a * overlap).sum(axis=0) / np.maximum(count, 1)
            deviation_a = (shifted_a - mean) * overlap
            deviation_b = shifted[rows] - shifted[rows].sum(axis=0) / np.maximum(
                count, 1
            )
            stats[:, a] = (
                count,
                mean,
                (deviation_a * deviation_a).sum(axis=0),
                (deviation_a * deviation_b).sum(axis=0),
                np.where(overlap, raw_a, np.inf).min(axis=0),
                np.where(overlap, raw_a, -np.inf).max(axis=0),
            )
        return cls(names, origin, stats)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of timestamps (Chan, Golub and LeVeque, 1979)."""
        origins = {
            **dict(zip(other.names, other.origin)),
            **dict(zip(self.names, self.origin)),
        }
        names = sorted(origins)
        origin = np.array([origins[name] for name in names])
        (n1, mean1, sq1, co1, min1, max1), (n2, mean2, sq2, co2, min2, max2) = (
            part._widened(names, origin) for part in (self, other)
        )
        weight = n2 / np.maximum(n1 + n2, 1)
        delta = mean2 - mean1
        stats = (
            n1 + n2,
            np.where(n1 > 0, mean1 + delta * weight, mean2),
            sq1 + sq2 + delta * delta * n1 * weight,
            co1 + co2 + delta * delta.T * n1 * weight,
            np.minimum(min1, min2),
            np.maximum(max1, max2),
        )
        return Moments(names, origin, np.array(stats))

    def correlations(self, min_common: int) -> np.ndarray:
        """Return Pearson's r per pair, or NaN if too few timestamps overlap or a metric is constant over them."""
        count, _, sum_squares, sum_products, minimum, maximum = self.stats
        has_variance = minimum < maximum
        with np.errstate(all="ignore"):
            r = np.clip(
                sum_products / (np.sqrt(sum_squares) * np.sqrt(sum_squares.T)), -1, 1
            )
        return np.where(
            (count >= min_common) & has_variance & has_variance.T, r, np.nan
        )

    def _widened(self, names: list[str], origin: np.ndarray) -> np.ndarray:
        index_by_name = {name: index for index, name in enumerate(names)}
        indices = np.array([index_by_name[name] for name in self.names])
        rebased = self.stats.copy()
        rebased[1] += (self.origin - origin[indices])[:, None]
        stats = _empty_moments(len(names))
        stats[:, indices[:, None], indices] = rebased
        return stats


def _empty_moments(n_metrics: int) -> np.ndarray:
    stats = np.zeros((6, n_metrics, n_metrics))
    stats[4], stats[5] = np.inf, -np.inf
    return stats


def part_moments(key: tuple, values: pa.Table) -> pa.Table:
    """Aggregate one time partition of a tile's (metric, millis, value) into a row of partial :class:`Moments`."""
    encoded = values["metric"].combine_chunks().dictionary_encode()
    names, name_indices = np.unique(
        encoded.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )
    column_indices = name_indices[encoded.indices.to_numpy()]
    sample_values = values["value"].to_numpy()
    _, row_indices = np.unique(values["millis"].to_numpy(), return_inverse=True)
    chunk_ids, row_indices = np.divmod(row_indices, MAX_TIMESTAMPS_PER_TABLE)

    def compute_chunk_moments(chunk_id: int) -> Moments:
        in_chunk = chunk_ids == chunk_id
        present, local_indices = np.unique(
            column_indices[in_chunk], return_inverse=True
        )
        matrix = np.full((row_indices[in_chunk].max() + 1, len(present)), np.nan)
        matrix[row_indices[in_chunk], local_indices] = sample_values[in_chunk]
        return Moments.of(names[present].tolist(), matrix)

    moments = reduce(add, map(compute_chunk_moments, range(chunk_ids.max() + 1)))
    tile = {"low": pa.repeat(key[2], 1), "high": pa.repeat(key[3], 1)}
    return _build_target_table(
        key,
        1,
        **tile,
        names=[moments.names],
        origin=[moments.origin],
        stats=[moments.stats.tobytes()],
    )


def strong_pairs(
    key: tuple, parts: Iterable[pa.RecordBatch], min_common: int, min_strength: float
) -> pa.Table:
    moments, r, a, b = _find_strong_correlations(key, parts, min_common, min_strength)
    names = pa.array(moments.names)
    n_common = moments.stats[0, a, b].astype(np.int64)
    return _build_target_table(
        key,
        len(a),
        metric_a=names.take(a),
        metric_b=names.take(b),
        n_common=n_common,
        correlation=r[a, b],
    )


def spanning_links(
    key: tuple, parts: Iterable[pa.RecordBatch], min_common: int, min_strength: float
) -> pa.Table:
    """Reduce a tile's strongly correlated pairs to at most one edge per metric, preserving connected components."""
    moments, _, a, b = _find_strong_correlations(key, parts, min_common, min_strength)
    roots = _label_connected_components(len(moments.names), a, b)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    names = pa.array(moments.names)
    return _build_target_table(
        key,
        len(non_roots),
        metric_a=names.take(roots[non_roots]),
        metric_b=names.take(non_roots),
    )


def linked_groups(key: tuple, links: pa.Table) -> pa.Table:
    """Label each linked metric of a target with its connected component's size and alphabetically first metric."""
    endpoints = np.array(
        links["metric_a"].to_pylist() + links["metric_b"].to_pylist(), object
    )
    names, node_ids = np.unique(endpoints, return_inverse=True)
    roots = _label_connected_components(len(names), *node_ids.reshape(2, -1))
    sizes = np.bincount(roots)[roots].astype(np.int32)
    return _build_target_table(
        key, len(names), metric=names, representative=names[roots], group_size=sizes
    )


def _find_strong_correlations(
    key: tuple, parts: Iterable[pa.RecordBatch], min_common: int, min_strength: float
) -> tuple:
    """Return a tile's moments, correlations and strong pairs. Off-diagonal tiles keep only cross-block pairs."""
    moments = _merge_moments(parts)
    r = moments.correlations(min_common)
    a, b = np.nonzero(np.triu(np.abs(r) >= min_strength, k=1))
    low, high = key[2].as_py(), key[3].as_py()
    split_index = bisect_left(moments.names, high)
    in_tile = (a < split_index) & (b >= split_index) | (low == high)
    return moments, r, a[in_tile], b[in_tile]


def _label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_moments(batches: Iterable[pa.RecordBatch]) -> Moments:
    total = None
    for batch in batches:
        for row in batch.select(["names", "origin", "stats"]).to_pylist():
            stats = np.frombuffer(row["stats"]).reshape(6, len(row["names"]), -1)
            part = Moments(row["names"], np.array(row["origin"]), stats)
            total = part if total is None else total + part
    return total


def _build_target_table(key: tuple, n_rows: int, **columns) -> pa.Table:
    return pa.table(
        {
            "server_id": pa.repeat(key[0], n_rows),
            "instance": pa.repeat(key[1], n_rows),
            **columns,
        }
    )


def find_stable_segments(
    values: np.ndarray, min_values: int, min_gain: float
) -> Iterator[tuple[int, int]]:
    """Run binary segmentation, yielding (start, stop) for each segment with no split gain above ``min_gain``."""
    pending_segments = [(0, len(values))]
    while pending_segments:
        start, stop = pending_segments.pop()
        n = stop - start
        n_left = np.arange(min_values, n - min_values + 1)
        cusum = np.cumsum(values[start:stop] - values[start:stop].mean())[n_left - 1]
        gains = np.round(cusum * cusum * n / n_left / (n - n_left), GAIN_DECIMALS)
        if len(gains) and gains.max() > min_gain:
            split_index = start + int(n_left[gains.argmax()])
            pending_segments += [(split_index, stop), (start, split_index)]
        else:
            yield start, stop


def segment_series(points: pa.Table, min_values: int, min_gain: float) -> pa.Table:
    """Apply :func:`find_stable_segments` to one series' (series_id, server_id, ts, value) and summarize each segment."""
    points = points.sort_by("ts")
    values = points["value"].to_numpy()
    timestamps = points["ts"].cast(pa.timestamp("us", "UTC"))
    starts, stops = np.array(list(find_stable_segments(values, min_values, min_gain))).T
    return pa.table(
        {
            "series_id": points["series_id"].take(starts),
            "first_ts": timestamps.take(starts),
            "last_ts": timestamps.take(stops - 1),
            "server_id": points["server_id"].take(starts),
            "n_values": stops - starts,
            "mean_load": np.add.reduceat(values, starts) / (stops - starts),
        }
    )

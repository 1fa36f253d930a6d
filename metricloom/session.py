"""Spark session configuration and temporary storage in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from metricloom.sources.files import SharedPath

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without this, Spark averages block sizes above 2,000 shuffle partitions, which can hide a skewed key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

TUNING_SETTINGS = {
    # Split a skewed join key even if that adds a shuffle. Otherwise, a window or aggregation after
    # a join with the series index would process a hot series in a single task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # When the index is too large to broadcast, an 8 MB Bloom filter on the selected series still drops
    # other series' samples before the shuffle. Above 1 GB of index, the filter would be too saturated to help.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(64 * 2**20),
    # Metrics compress so well that a partition of the default 1 MB is a lot of work for one core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # An export has one folder per server, and listing a folder is much cheaper than launching a task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A response body can reach 0.5 MB, so the default batch of 4,096 rows would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Shuffled metrics expand 10x or more in a sort, so a task of the default 64 MB would spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Metrics read from files expand 40x in a sort or aggregation, so the default 128 MB is also too large.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}

# On-disk table bytes per shuffle partition, about half a million samples.
BYTES_PER_PARTITION = 2 * 2**20

MAX_CONCURRENT_WRITES = 4

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_workspace_folders: ContextVar[list[str] | None] = ContextVar(
    "workspace_folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. To configure an existing session, see :func:`tune_session`."""
    builder = SparkSession.builder.appName("metricloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def tune_session(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Apply the tuning settings that are not already set on the session. They do not affect results."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Increase the shuffle partition count if it is too low for a table of the given on-disk size.

    Spark coalesces small partitions but does not split large ones for a sort or aggregation, so with a fixed
    count every task would grow with the input. This does not affect results.
    """
    required_partitions = -(-table_bytes // BYTES_PER_PARTITION)
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set("spark.sql.shuffle.partitions", required_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_without_coalescing(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into the full shuffle partition count, for sorting highly compressible rows.

    AQE coalesces partitions by compressed size, which is a poor estimate of the memory needed to sort them.
    An explicit partition count prevents that. A window or aggregation on the keys needs no further shuffle.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is created.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="metricloom-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new work folder inside the shared folder."""
    return f"{get_shared_folder(spark)}/metricloom/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, split_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer the actual
    size, so later joins broadcast the result only if it really is small. For larger results, Spark can
    split a skewed join key, which it cannot do when joining directly with an aggregation on that key.

    The files remain until the result is passed to :func:`release_materialized` or the enclosing
    :func:`workspace` exits.
    """
    folder = new_work_folder(rows.sparkSession, purpose)
    if (tracked_folders := _workspace_folders.get()) is not None:
        tracked_folders.append(folder)
    materialized_df = _write_and_read(rows, folder, split_by)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Call :func:`materialize` on the result of ``build``, then delete the intermediates that ``build`` materialized."""
    outer_context = copy_context()
    with workspace(spark):
        return outer_context.run(materialize, build(), purpose)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _delete_work_folder(df.sparkSession, _materialized_folders.pop(df))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Track the data that this thread materializes inside the block and delete it on exit.

    Operators return lazy DataFrames that read this data, so write or collect the results inside the block.
    """
    tracked_folders: list[str] = []
    token = _workspace_folders.set(tracked_folders)
    try:
        yield
    finally:
        _workspace_folders.reset(token)
        for folder in tracked_folders:
            _delete_work_folder(spark, folder)


@contextmanager
def staged(
    rows: DataFrame, purpose: str, split_by: str | None = None
) -> Iterator[DataFrame]:
    """Stage ``rows`` like :func:`materialize`, but delete the staged files when the block exits."""
    folder = new_work_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_read(rows, folder, split_by)
    finally:
        _delete_work_folder(rows.sparkSession, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for repeated reads inside the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently, so that small writes use the cores a large write leaves idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


def _write_and_read(
    rows: DataFrame, folder: str, split_by: str | None = None
) -> DataFrame:
    rows.write.parquet(folder, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _delete_work_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a work folder. Only pass paths returned by :func:`new_work_folder` in this process."""
    path = SharedPath(spark, folder)
    path.filesystem.delete(path.location, True)

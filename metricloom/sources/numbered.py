"""Output storage in numbered, immutable folders that Spark writes once."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricloom.sources.files import SharedPath


class NumberedFolderStore:
    """A single-writer store of ``<name>=<number>/attempt=<n>`` folders under ``path``.

    Each folder contains several tables, and ``last`` names the one written last. An attempt is complete once that
    table has Spark's ``_SUCCESS`` marker. A failed writer leaves an attempt without the marker, which readers skip.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, last: str):
        self.root = SharedPath(spark, path.rstrip("/"))
        self.name = name
        self.last = last

    def finished(self, number: int) -> str | None:
        """Return the path of the successful attempt for ``number``, or ``None`` if there is none."""
        parent_folder = self.root / f"{self.name}={number}"
        attempt_folders = (parent_folder / attempt for attempt in parent_folder.names())
        return next(
            (
                folder.path
                for folder in attempt_folders
                if (folder / f"{self.last}/_SUCCESS").exists()
            ),
            None,
        )

    def all_finished(self) -> list[int]:
        """Return the numbers that have a successful attempt, in ascending order."""
        return [number for number in self._numbers() if self.finished(number)]

    def latest(self) -> int | None:
        """Return the highest number that has a successful attempt."""
        return next(
            (number for number in reversed(self._numbers()) if self.finished(number)),
            None,
        )

    def new_attempt(self, number: int | None = None) -> str:
        """Return an unused attempt path for ``number``, which defaults to the latest number plus one."""
        if number is None:
            number = (self.latest() or 0) + 1
        parent_folder = self.root / f"{self.name}={number}"
        return f"{parent_folder.path}/attempt={max(map(int, parent_folder.partition_values('attempt')), default=0) + 1}"

    def read(
        self,
        table_name: str,
        schema: StructType | str,
        numbers: Sequence[int] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a Parquet table from the given completed folders (default: all) in one scan. Missing columns are null.

        If ``partitions`` such as ``day=2025-03-01`` are given, all others are pruned before their files are listed.
        """
        spark = self.root.spark
        folders = map(self.finished, self._numbers() if numbers is None else numbers)
        paths = [f"{folder}/{table_name}" for folder in folders if folder]
        if partitions is not None:
            paths = [
                f"{path}/{partition}"
                for path in paths
                for partition in SharedPath(spark, path).names()
                if partition in partitions
            ]
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _numbers(self) -> list[int]:
        return sorted(map(int, self.root.partition_values(self.name)))

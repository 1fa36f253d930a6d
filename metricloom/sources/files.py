"""Small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def normalize_uri(uri: Column | str) -> Column:
    """Normalize ``file:///a`` to ``file:/a``, since Spark and Hadoop use both forms for the same path."""
    return F.regexp_replace(uri, r"^(\w+):///", "$1:/")


class SharedPath:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.filesystem = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, escaped URI, in the form Spark reports for files."""
        return self.filesystem.makeQualified(self.location).toUri().toString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.location)

    def make_folder(self) -> None:
        self.filesystem.mkdirs(self.location)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self.filesystem.listStatus(self.location)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the ``column=value`` partition folders under this path."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def read_json(self) -> dict:
        stream = self.filesystem.open(self.location)
        try:
            return json.loads(
                getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
            )
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_file = SharedPath(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self.filesystem.create(temp_file.location, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if self.exists() or not self.filesystem.rename(
            temp_file.location, self.location
        ):
            raise FileExistsError(
                f"{self.path} was written by someone else in the meantime"
            )


class CommitLog:
    """A log of versioned JSON entries, where the latest entry defines the current contents of an output.

    A job writes its data to a new folder and then commits an entry that references it. A failed job
    therefore leaves the output unchanged, and overwriting data never deletes a file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = SharedPath(spark, path.rstrip("/"))

    def latest(self) -> dict | None:
        """Return the latest entry, including its ``version``, or ``None`` if the log is empty."""
        upper = 1
        while self._entry(upper).exists():
            upper *= 2
        lower = upper // 2
        version = lower + bisect_left(
            range(lower + 1, upper), True, key=lambda n: not self._entry(n).exists()
        )
        return self._entry(version).read_json() if version else None

    def new_folder(self) -> str:
        """Return a unique name for a new data folder under the root."""
        return f"commit={uuid.uuid4().hex}"

    def commit(self, entry: dict, previous_commit: dict | None) -> dict:
        """Commit ``entry`` as the version after ``previous_commit``; fail if another writer committed it first."""
        entry = {
            **entry,
            "version": previous_commit["version"] + 1 if previous_commit else 1,
        }
        self._entry(entry["version"]).create_json(entry)
        return entry

    def _entry(self, version: int) -> SharedPath:
        return self.root / f"_log/{version:010d}.json"

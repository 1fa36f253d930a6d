"""Parquet tables with atomic overwrites and idempotent upserts, for clusters without a table format."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.values import quoted
from metricloom.session import run_writes_concurrently
from metricloom.sources.files import CommitLog

Transform = Callable[[DataFrame], DataFrame]

# Number of same-level segments compacted into one, so a row is rewritten only log(batches) times.
COMPACTION_FAN_IN = 8


class Table:
    """A single-writer, merge-on-read Parquet table, optionally partitioned by the date column ``day``.

    ``merge`` reduces the versions of each key to a single row. It must be associative and preserve
    the schema, and all versions of a key must be in the same partition. An upsert then writes only
    the incoming rows as new segments, and ``merge`` is applied on read or during compaction.

    With ``sort_by``, overwritten and compacted rows are shuffled into sorted files to enable data skipping.
    If ``time`` names a timestamp column in the key, reads merge only the time range in which upserts overlap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        day: str | None = None,
        merge: Transform | None = None,
        sort_by: Sequence[str] = (),
        time: str | None = None,
    ):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.path = self.log.root.path
        self.day = day
        self.merge = merge
        self.sort_by = tuple(sort_by)
        self.time = time

    def exists(self) -> bool:
        return self.log.latest() is not None

    def days(self) -> list[date]:
        """Return the sorted partition dates of a table that is partitioned by day."""
        return sorted(
            {
                date.fromisoformat(segment["day"])
                for segment in (self.log.latest() or {}).get("pieces", [])
            }
        )

    def read(
        self, days: Collection[date] | None = None, key_filter: Transform | None = None
    ) -> DataFrame:
        """Read the latest snapshot. ``key_filter`` may drop entire keys before their versions are merged."""
        snapshot = self.log.latest()
        if snapshot is None:
            raise FileNotFoundError(
                f"nothing has been written to the table {self.path} yet"
            )
        selected_days = None if days is None else {day.isoformat() for day in days}
        merged_segments, unmerged_segments = [], []
        for day, segments in _group_by_day(snapshot["pieces"]).items():
            if selected_days is None or day in selected_days:
                (
                    unmerged_segments
                    if self.merge and len(segments) > 1
                    else merged_segments
                ).extend(segments)
        key_filter = key_filter or (lambda df: df)
        merged_df = key_filter(self._scan(snapshot, merged_segments))
        if not unmerged_segments:
            return merged_df
        unmerged_df = key_filter(self._scan(snapshot, unmerged_segments))
        if self.time:
            needs_merge = self._overlap(snapshot, unmerged_segments)
            merged_df = merged_df.unionByName(unmerged_df.filter(~needs_merge))
            unmerged_df = unmerged_df.filter(needs_merge)
        return merged_df.unionByName(self.merge(unmerged_df))

    def replace(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Overwrite the table with ``df``. In a partitioned table, overwrite only the days present in ``df``.

        If ``gathered`` is set, the rows are already partitioned by day and are sorted without another shuffle.
        """
        snapshot = self.log.latest()
        new_segments = self._write(
            self._clustered(df, gathered) if self.sort_by else df
        )
        replaced_days = {segment["day"] for segment in new_segments}
        retained_segments = [
            segment
            for segment in (snapshot or {}).get("pieces", [])
            if segment["day"] not in replaced_days
        ]
        self.log.commit(
            {
                **(snapshot or {}),
                "schema": df.schema.jsonValue(),
                "pieces": retained_segments + new_segments,
            },
            snapshot,
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``df``, which must already be merged by key, and return its rows as stored.

        Streaming callers pass ``batch_id``, which makes replaying the last batch a no-op.
        """
        snapshot = self.log.latest()
        last_batch_id = snapshot.get("batch_id") if snapshot else None
        if None not in (batch_id, last_batch_id) and batch_id <= last_batch_id:
            if batch_id < last_batch_id:
                raise ValueError(
                    f"{self.path} already holds batch {last_batch_id}, so batch {batch_id} is out of turn"
                )
            return self._scan(snapshot, snapshot["batch"])
        existing_segments = self._folded(snapshot) if snapshot else []
        new_segments = self._write(df)
        entry = {
            **(snapshot or {}),
            "schema": df.schema.jsonValue(),
            "pieces": existing_segments + new_segments,
        }
        if batch_id is not None:
            entry.update(batch_id=batch_id, batch=new_segments)
        return self._scan(self.log.commit(entry, snapshot), new_segments)

    def compact(self, days: Collection[date] | None = None) -> None:
        """Compact the given days (default: all) into one segment each, so that reading them needs no merge."""
        df = self.read(days)
        self.replace(df if self.sort_by else self._clustered(df))

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted data folders, which can be deleted once no job reads or writes the table."""
        snapshot = self.log.latest() or {}
        referenced_folders = {
            segment["folder"]
            for segment in snapshot.get("pieces", []) + snapshot.get("batch", [])
        }
        folders = (
            f"commit={commit_id}"
            for commit_id in self.log.root.partition_values("commit")
        )
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in referenced_folders
        ]

    def _overlap(self, snapshot: dict, segments: list[dict]) -> Column:
        """Build a predicate for rows whose timestamp is null or within the range spanning all segment overlaps."""
        time_micros = F.unix_micros(self.time)
        min_max_dfs = (
            self._scan(snapshot, [segment]).agg(F.min(time_micros), F.max(time_micros))
            for segment in segments
        )
        time_ranges = [
            row
            for row in reduce(lambda acc, df: acc.union(df), min_max_dfs).collect()
            if row[0] is not None
        ]
        overlaps = [
            (max(a[0], b[0]), min(a[1], b[1])) for a, b in combinations(time_ranges, 2)
        ]
        overlaps = [
            bound for start, end in overlaps if start <= end for bound in (start, end)
        ]
        return (
            time_micros.isNull() | time_micros.between(min(overlaps), max(overlaps))
            if overlaps
            else time_micros.isNull()
        )

    def _folded(self, snapshot: dict) -> list[dict]:
        result = []
        for segments in _group_by_day(snapshot["pieces"]).values():
            while (
                len(segments) >= COMPACTION_FAN_IN
                and len({segment["level"] for segment in segments[-COMPACTION_FAN_IN:]})
                == 1
            ):
                segments, to_compact = (
                    segments[:-COMPACTION_FAN_IN],
                    segments[-COMPACTION_FAN_IN:],
                )
                df = self._scan(snapshot, to_compact)
                segments += self._write(
                    self._clustered(self.merge(df) if self.merge else df),
                    to_compact[0]["level"] + 1,
                )
            result += segments
        return result

    def _clustered(self, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Rebalance each day into files of the advisory partition size; a large day is split across tasks."""
        partition_cols = [self.day] if self.day else []
        df = df if gathered else df.hint("rebalance", *partition_cols)
        return (
            df.sortWithinPartitions(*partition_cols, *self.sort_by)
            if self.sort_by
            else df
        )

    def _write(self, df: DataFrame, level: int = 0) -> list[dict]:
        folder = self.log.new_folder()
        df.write.parquet(f"{self.path}/{folder}", partitionBy=self.day)
        days = (
            (self.log.root / folder).partition_values(self.day) if self.day else [None]
        )
        return [{"folder": folder, "day": day, "level": level} for day in days]

    def _scan(self, snapshot: dict, segments: list[dict]) -> DataFrame:
        schema = StructType.fromJson(snapshot["schema"])
        if not segments:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [
            f"{self.path}/{segment['folder']}"
            + (f"/{self.day}={segment['day']}" if self.day else "")
            for segment in segments
        ]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.selectExpr(*map(quoted, schema.names))


def overwrite_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> None:
    """Concurrently overwrite unpartitioned tables under ``folder``, using each keyword as the table name."""
    run_writes_concurrently(
        spark,
        *(
            partial(Table(spark, f"{folder}/{name}").replace, df)
            for name, df in tables.items()
        ),
    )


def _group_by_day(segments: list[dict]) -> dict[str | None, list[dict]]:
    segments_by_day = defaultdict(list)
    for segment in segments:
        segments_by_day[segment["day"]].append(segment)
    return segments_by_day

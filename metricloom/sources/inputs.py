"""Batch and streaming readers for the input tables, always with explicit schemas."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricloom.sources.files import SharedPath
from metricloom.sources.landing import BATCH_BYTES, MAX_FILE_AGE, LandingFolder

SCHEMAS = {
    "metric_series": (
        "series_id bigint, server_id bigint, metric string, job string, instance string, "
        "other_labels array<struct<label_name: string, label_value: string>>"
    ),
    "metric_samples": "series_id bigint, server_id bigint, ts timestamp, value_text string, received_at timestamp",
    "catalog_responses": "response_id bigint, server_id bigint, fetched_at timestamp, http_status int, body string",
    "range_responses": (
        "response_id bigint, server_id bigint, metric string, range_start timestamp, range_end timestamp, "
        "http_status int, body string"
    ),
    "range_slices": (
        "response_id bigint, server_id bigint, metric string, slice_start timestamp, slice_end timestamp, "
        "http_status int, body string"
    ),
    "instant_responses": (
        "response_id bigint, server_id bigint, tick timestamp, metric string, http_status int, body string"
    ),
    "snapshot_messages": (
        "server_id bigint, topic string, partition_no int, msg_offset bigint, broker_ts timestamp, ts_type int, "
        "msg_key binary, payload binary"
    ),
    "snapshot_fields": "field_name string, field_pos int, field_type string",
    "export_runs": "export_id bigint, server_id bigint, run_at timestamp, column_names array<string>",
    "export_lines": "export_id bigint, file_name string, line_no int, line_text string",
}


class Inputs:
    """Reads the input tables from a folder, each stored as a ``<name>.parquet`` file or folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def read_checked(self, table_name: str) -> DataFrame:
        """Like :meth:`read`, but validate the schema first, since mismatched columns would be read as nulls."""
        validate_schema(
            self.spark.read.parquet(f"{self.folder}/{table_name}.parquet"), table_name
        )
        return self.read(table_name)

    def largest_bytes(self) -> int:
        """Return the on-disk size in bytes of the largest existing table."""
        table_paths = (
            SharedPath(self.spark, f"{self.folder}/{table_name}.parquet")
            for table_name in SCHEMAS
        )
        sizes = (
            path.filesystem.getContentSummary(path.location).getLength()
            for path in table_paths
            if path.exists()
        )
        return max(sizes, default=0)

    def stream(self, table_name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the table as a stream that picks up new files."""
        return self.landing(table_name, batch_bytes=batch_bytes).stream(self.spark)

    def landing(
        self,
        table_name: str,
        max_file_age: timedelta = MAX_FILE_AGE,
        batch_bytes: int | None = BATCH_BYTES,
    ) -> LandingFolder:
        """Return the table as a landing folder for incremental file ingestion."""
        if not SharedPath(self.spark, f"{self.folder}/{table_name}.parquet").exists():
            raise FileNotFoundError(f"{self.folder} has no table {table_name}")
        # A file stream accepts a literal path only if it is a folder; a glob pattern also matches a single file.
        return LandingFolder(
            f"{self.folder}/{{{table_name}}}.parquet",
            SCHEMAS[table_name],
            max_file_age,
            batch_bytes,
        )

    @property
    def series(self) -> DataFrame:
        return self.read("metric_series")

    @property
    def samples(self) -> DataFrame:
        return self.read("metric_samples")

    @property
    def catalog_responses(self) -> DataFrame:
        return self.read("catalog_responses")

    @property
    def range_responses(self) -> DataFrame:
        return self.read("range_responses")

    @property
    def range_slices(self) -> DataFrame:
        return self.read("range_slices")

    @property
    def instant_responses(self) -> DataFrame:
        return self.read("instant_responses")

    @property
    def messages(self) -> DataFrame:
        return self.read("snapshot_messages")

    @property
    def declared_fields(self) -> DataFrame:
        return self.read("snapshot_fields")

    @property
    def export_runs(self) -> DataFrame:
        return self.read("export_runs")

    @property
    def export_lines(self) -> DataFrame:
        return self.read("export_lines")


def validate_schema(df: DataFrame, table_name: str) -> None:
    """Raise ``ValueError`` listing every column of ``table_name`` that is missing or has the wrong type in ``df``."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{table_name} has the wrong schema: {'; '.join(mismatches)}")

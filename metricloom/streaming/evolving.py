"""A consumer with schema evolution: it needs no initial schema, and adds columns and widens types as it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.operators import evolution
from metricloom.operators.evolution import (
    ENVELOPE_COLUMNS,
    FIELDS_SCHEMA,
    collect_stored_fields,
    build_stored_schema,
)
from metricloom.operators.snapshots import decode
from metricloom.session import cached
from metricloom.streaming.job import BatchFolderJob


class EvolvingTable(BatchFolderJob):
    """Stores one row per JSON object message, with a typed column for every key seen so far.

    Each batch commits its rows and the updated schema atomically. Readers therefore never see a value that
    is incompatible with their schema, and a restart resumes from the last committed schema.
    """

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            decode(stream)
            .filter(F.col("fields").isNotNull())
            .select(*ENVELOPE_COLUMNS, "payload", "fields")
        )

    def write(self, batch: DataFrame, batch_id: int, folder: str) -> None:
        previous_fields = self.batches.read("fields", FIELDS_SCHEMA, [batch_id - 1])
        version = (previous_fields.agg(F.max("version")).first()[0] or 0) + 1
        with cached(batch):
            evolved_fields = evolution.evolve_schema(
                previous_fields,
                evolution.infer_batch_schema(batch, batch.count()),
                version,
            )
            evolved_fields.write.parquet(f"{folder}/fields")
            dense_fields = collect_stored_fields(
                self.spark.read.schema(evolved_fields.schema)
                .parquet(f"{folder}/fields")
                .filter("is_dense")
            )
            evolution.to_stored(batch, dense_fields).write.parquet(f"{folder}/rows")

    def fields(self) -> DataFrame:
        """Return the current schema: each field's type, when it was added and when it first required that type."""
        return self._present()[0].select(
            "field_name", "field_type", "added_at", "typed_at", "version"
        )

    def versions(self) -> DataFrame:
        """Return the changes in each schema version; ``previous_type`` is null for newly added fields."""
        schema_history = self.batches.read("fields", FIELDS_SCHEMA)
        return schema_history.select(
            "version", "field_name", "previous_type", "field_type"
        ).distinct()

    def table(self, *names: str) -> DataFrame:
        """Return the rows of all schema versions as one table, with a column per requested field (default: all)."""
        fields, batch_ids = self._present()
        selected_fields = collect_stored_fields(
            fields.filter(F.col("field_name").isin(*names)) if names else fields
        )
        if unknown := set(names) - {field.name for field in selected_fields}:
            raise KeyError(f"no message has had the keys {sorted(unknown)}")
        selected_fields.sort(key=lambda field: names.index(field.name) if names else 0)
        return evolution.to_named_columns(
            self.batches.read("rows", build_stored_schema(selected_fields), batch_ids),
            selected_fields,
        )

    def values(self) -> DataFrame:
        """Return the table in long format, with one row per key present in each message."""
        fields, batch_ids = self._present()
        dense_fields = collect_stored_fields(fields.filter("has_column"))
        return evolution.to_long_format(
            self.batches.read("rows", build_stored_schema(dense_fields), batch_ids),
            dense_fields,
            fields,
        )

    def result(self) -> DataFrame:
        return self.table()

    def _present(self) -> tuple[DataFrame, range]:
        """Return the latest schema and the batch IDs it covers, as a consistent view unaffected by concurrent commits."""
        latest_batch_id = self.batches.latest()
        batch_ids = range(0 if latest_batch_id is None else latest_batch_id + 1)
        return self.batches.read("fields", FIELDS_SCHEMA, batch_ids[-1:]), batch_ids

"""Infer the consumer's schema from stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.fields import Field, collect_fields, infer_metric_types
from metricloom.operators.ordered import number_rows
from metricloom.session import staged
from metricloom.sources.tables import Table


class InferredSchema:
    """The tables ``fields`` and ``left_out`` (reserved or clashing names) under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.fields = Table(spark, f"{path}/fields")
        self.left_out = Table(spark, f"{path}/left_out")

    def learn(
        self,
        samples: DataFrame,
        series: DataFrame,
        job: str,
        count_samples: bool = True,
    ) -> None:
        with staged(
            infer_metric_types(samples, series, job, count_samples), "metrics"
        ) as metrics:
            is_field = F.col("left_out").isNull()
            self.left_out.replace(
                metrics.filter(~is_field).select(
                    "field_name", F.col("left_out").alias("reason")
                )
            )
            fields = number_rows(metrics.filter(is_field), "field_name", "field_pos")
            self.fields.replace(
                fields.select(
                    "field_name",
                    "field_pos",
                    "field_type",
                    "n_samples",
                    "n_servers",
                    "fits_int",
                )
            )

    def is_learned(self) -> bool:
        return self.fields.exists()

    def load(self) -> list[Field]:
        """Return the fields in the format that the decoder expects."""
        return collect_fields(self.fields.read())

"""Validate fetched responses, deduplicating retries and quarantining unusable responses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.operators.responses import (
    ResponseKind,
    is_usable,
    parse_responses,
    classify_response,
)
from metricloom.session import staged
from metricloom.sources.tables import Table

_RESPONSE_ID = ["kind", "response_id"]


def validate_responses(
    responses: Mapping[ResponseKind, DataFrame], output: str
) -> Table:
    """Write three tables under ``output`` and return the first:

    ``verdicts``    every response with its verdict and whether it was selected for its request
    ``quarantine``  the unusable responses, with body and reason
    ``in_use``      the latest usable response to each request

    Bodies are parsed once, and retries are deduplicated without shuffling them. The parsing pass also
    produces the quarantine, so bodies go through only one join, against the ids of unused responses.
    """
    spark = next(iter(responses.values())).sparkSession
    verdicts = Table(spark, f"{output}/verdicts")
    with staged(
        _union_by_name(_classify_responses(df, kind) for kind, df in responses.items()),
        "verdicts",
    ) as classified:
        latest = (
            classified.filter(is_usable())
            .groupBy("kind", "request")
            .agg(F.max("response_id").alias("response_id"))
        )
        flagged = classified.join(
            latest.select(*_RESPONSE_ID, F.lit(True).alias("is_used")),
            _RESPONSE_ID,
            "left",
        )
        verdicts.replace(flagged.drop("request", "rejected").fillna({"is_used": False}))
        rejected = classified.filter(~is_usable()).select(
            "kind", "rejected.*", F.col("verdict").alias("reason")
        )
        Table(spark, f"{output}/quarantine").replace(rejected)

    raw_responses = _union_by_name(
        df.withColumn("kind", F.lit(kind.name)) for kind, df in responses.items()
    )
    # Use a shuffle hash join with the ids as the build side. A sort-merge join would buffer all bodies to sort them.
    unused_ids = (
        verdicts.read().filter("not is_used").select(*_RESPONSE_ID).hint("shuffle_hash")
    )
    in_use = raw_responses.join(unused_ids, _RESPONSE_ID, "left_anti")
    Table(spark, f"{output}/in_use").replace(in_use)
    return verdicts


def _classify_responses(responses: DataFrame, kind: ResponseKind) -> DataFrame:
    request_key = [
        F.unix_micros(name) if name == "tick" else F.col(name) for name in kind.request
    ]
    return parse_responses(responses, kind).select(
        F.lit(kind.name).alias("kind"),
        "response_id",
        "server_id",
        "http_status",
        classify_response().alias("verdict"),
        F.array_size("entries").alias("n_entries"),
        F.array(*(column.cast("string") for column in request_key)).alias("request"),
        F.when(F.col("entries").isNull(), F.struct(*responses.columns)).alias(
            "rejected"
        ),
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

"""Exact Jaccard similarity join on word shingles, using size-banded tiles and bitmap signatures.

Similar sets fall in the same or adjacent size bands. Each band is split into blocks of bounded size, and a tile
is a pair of blocks, so every pair of sets belongs to exactly one tile. A tile first receives only the signatures,
whose popcounts give an upper bound on each pair's overlap. The sorted sets are then joined in only for members
that still have a candidate match. A tile emits a spanning forest and link counts, never the pairs themselves.

Processing every tile would take quadratic time. Similar sets must share one of their rarest shingles (prefix
filtering; Bayardo et al., 2007; Xiao et al., 2008), so a set is compared only with the blocks that contain one
of those. This pruning produces no false negatives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricloom.llm.batches import (
    SMALL_SLICE_BYTES,
    column,
    prefix_sums,
    sanitize_text,
    with_arrow_columns,
)
from metricloom.llm.components import find_connected_components
from metricloom.llm.members import skew_join_groups
from metricloom.llm.shingle_sets import (
    are_similar,
    find_candidate_pairs,
    build_shingle_sets,
    compute_signature,
    find_component_roots,
)
from metricloom.session import materialize, release_materialized

# Approximate limits on the sets and shingles per block. Neither affects results.
MAX_SETS_PER_BLOCK = 1024
MAX_SHINGLES_PER_BLOCK = 2**18

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TILE_KEYS = ("first_block", "second_block")
_MEMBER_COLUMNS = ("node", "is_second", "n_shingles", "signature")


def similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    text: str = "text",
    key: str = "doc_id",
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` (the smallest key in its component) and ``n_links``.

    Text is split on ASCII whitespace, with A to Z lower-cased. Two rows are linked if the Jaccard similarity of
    their shingle sets is at least ``percent`` percent; shingles are compared by 64-bit hash. A text shorter than
    ``shingle_words`` forms a single shingle. A text that is null or has no words has no shingles and no links.

    Every row counts as a document, including duplicate rows and rows with a null or duplicate key; a component
    with only null keys has a null id. Other columns are not read, and empty input returns no rows. Identical
    sets are deduplicated before the join. A cluster of distinct near-duplicates is spread across tiles, but
    counting its links takes quadratic time.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and percent must lie above 0 and not above 100"
        )
    texts = documents.select(column(key).alias("id"), sanitize_text(text).alias("text"))
    with _eager_shuffle_cleanup(documents.sparkSession):
        set_sizes, candidates = _find_candidates_by_sketch(
            texts, shingle_words, percent
        )
        sets = _deduplicate_sets(texts, candidates, shingle_words, percent)
        tile_links = _join_tiles(sets, percent, block_sets)

    roots = find_connected_components(tile_links.select("node", "root"))
    degrees = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = sets.select("node", "digest", "first_id", "copies").join(
        roots, "node", "left"
    )
    nodes = nodes.join(degrees, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    nodes = materialize(nodes, "shingle-classes")
    component_ids = nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("n_sets")
    )
    component_ids = materialize(component_ids, "component-ids")
    labelled_nodes = skew_join_groups(nodes, component_ids, "root", "n_sets").select(
        "digest", "copies", "n_links", "component_id"
    )
    labelled_nodes = materialize(labelled_nodes, "named-classes")
    rows = skew_join_groups(
        set_sizes.where("n_shingles > 0"), labelled_nodes, "digest", "copies"
    )
    rows = rows.unionByName(set_sizes.where("n_shingles = 0"), allowMissingColumns=True)
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    groups = rows.select("id", "n_shingles", F.coalesce("component_id", "id"), n_links)
    groups = materialize(
        groups.toDF(key, "n_shingles", "component_id", "n_links"), "similar-groups"
    )
    release_materialized(
        set_sizes, candidates, sets, tile_links, nodes, component_ids, labelled_nodes
    )
    return groups


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files once it is materialized, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _compute_batch_sketches(shingle_words: int, percent: int, texts: pa.Array) -> tuple:
    """Return each text's set size, digest, probes (its smallest hashes) and the probe overlap a match requires.

    A set emits as many probes as a similar set could be missing, plus a margin. The margin guarantees a
    minimum number of probes in common.
    """

    def probe_margin(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(sizes // 20 + 8, sizes)

    sets = build_shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    min_overlap = -(-percent * sizes // 100)
    probes = [
        shingles[:length]
        for shingles, length in zip(sets, sizes - min_overlap + probe_margin(sizes))
    ]
    return (
        sizes,
        [_hash_shingle_set(shingles) for shingles in sets],
        _to_list_array(probes),
        probe_margin(min_overlap),
    )


def _compute_batch_sets(shingle_words: int, percent: int, texts: pa.Array) -> tuple:
    sets = build_shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    band_ends = [1]
    while band_ends[-1] < sizes.max(initial=0):
        band_ends.append(band_ends[-1] * 100 // min(percent, 90) + 1)
    bands = np.searchsorted(band_ends, sizes)
    return (
        [_hash_shingle_set(shingles) for shingles in sets],
        sizes,
        bands,
        [compute_signature(shingles) for shingles in sets],
        _to_list_array(sets),
    )


def _find_candidates_by_sketch(
    texts: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames: each row's set size and digest, and the keys whose probes allow a link."""
    schema = "n_shingles long, digest binary, probes array<long>, n_needed long"
    with_sketches = with_arrow_columns(
        texts,
        F.col("text"),
        partial(_compute_batch_sketches, shingle_words, percent),
        schema,
        SMALL_SLICE_BYTES,
    )
    sketches = materialize(with_sketches.drop("text"), "shingle-sketches")
    probes = sketches.select("id", F.explode("probes").alias("shingle"))
    singleton_probes = (
        probes.groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .where("n = 1")
    )
    probe_counts = sketches.where("n_shingles > 0").select(
        "id", F.size("probes").alias("n_shared"), "n_needed"
    )
    counts_by_id = probe_counts.unionByName(
        singleton_probes.select("id", F.lit(-1).alias("n_shared")),
        allowMissingColumns=True,
    ).groupBy("id")
    candidates = counts_by_id.agg(
        (F.sum("n_shared") >= F.min("n_needed")).alias("may_link")
    ).where("may_link")
    candidates = materialize(
        candidates.select(F.col("id").alias("suspect")), "suspects"
    )
    set_sizes = materialize(sketches.select("id", "n_shingles", "digest"), "set-sizes")
    release_materialized(sketches)
    return set_sizes, candidates


def _deduplicate_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Materialize one row per distinct shingle set among the candidates, with a unique ``node`` id."""
    # The candidates grow with the corpus, so force a sort-merge join rather than ever broadcasting them.
    candidate_texts = texts.join(
        candidates.hint("merge"), F.col("id").eqNullSafe(F.col("suspect")), "left_semi"
    )
    schema = "digest binary, n_shingles long, band int, signature binary, shingles array<long>"
    sets = with_arrow_columns(
        candidate_texts,
        F.col("text"),
        partial(_compute_batch_sets, shingle_words, percent),
        schema,
        SMALL_SLICE_BYTES,
    )
    first_aggs = (
        F.first(name).alias(name)
        for name in ("n_shingles", "band", "signature", "shingles")
    )
    sets = sets.where("n_shingles > 0").groupBy("digest")
    sets = sets.agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), *first_aggs
    )
    return materialize(
        sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )


def _compute_rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Materialize each set's ``prefix``: those of its rarest shingles that also occur in another set, if any.

    Two similar sets share a prefix shingle that is among the smaller set's first ``n_leading``. The blocking key
    ``family`` is the first shingle at the prefix's highest frequency level, which near-duplicates usually share.
    """
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").count().where("count > 1")
    frequency_levels = materialize(
        counts.select("shingle", F.ceil(F.log2("count")).cast("byte").alias("level")),
        "frequencies",
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("level", "shingle")))
    shared_shingles = (
        postings.join(frequency_levels, "shingle").repartition("node").groupBy("node")
    )
    shared_shingles = shared_shingles.agg(sorted_shingles.alias("shared")).join(
        sets.select("node", "n_shingles", "band", "signature"), "node"
    )

    def prefix_length(numerator: int, denominator: int) -> Column:
        min_overlap = F.call_function(
            "div", F.col("n_shingles") * numerator + denominator - 1, F.lit(denominator)
        )
        return (F.size("shared") - min_overlap + 1).cast("int")

    with_prefix = shared_shingles.where(prefix_length(percent, 100) > 0).withColumns(
        {
            "prefix": F.slice("shared", 1, prefix_length(percent, 100)),
            "n_leading": prefix_length(2 * percent, 100 + percent),
        }
    )
    blocking_key = F.filter(
        "prefix", lambda entry: entry["level"] == F.element_at("prefix", -1)["level"]
    )[0]["shingle"]
    with_prefix = with_prefix.withColumn("family", blocking_key).withColumn(
        "prefix", F.col("prefix.shingle")
    )
    prefixes = materialize(with_prefix.drop("shared"), "rare-prefixes")
    release_materialized(frequency_levels)
    return prefixes


def _tile_members(blocked: DataFrame) -> DataFrame:
    """Return one row per tile and set that shares a rare shingle with its other block, in the same or an adjacent band."""
    postings = blocked.select(
        "node",
        "block",
        "band",
        "n_leading",
        F.posexplode("prefix").alias("place", "shingle"),
    )
    postings = postings.select(
        "shingle",
        "node",
        "block",
        "band",
        (F.col("place") < F.col("n_leading")).alias("leads"),
    )
    block_index = postings.groupBy("shingle", "block", "band").agg(
        F.count("*"), F.bool_or("leads")
    )
    block_index = block_index.toDF(
        "shingle", "other_block", "other_band", "n_holders", "other_leads"
    )
    assignments = postings.join(block_index, "shingle").where(
        "abs(band - other_band) <= 1 and (leads or other_leads) and (block <> other_block or n_holders > 1)"
    )
    assignments = (
        assignments.select("node", "other_block").distinct().join(blocked, "node")
    )
    block_pair = F.least("block", "other_block"), F.greatest("block", "other_block")
    assignments = assignments.withColumns(
        {
            **dict(zip(_TILE_KEYS, block_pair)),
            "is_second": F.col("block") > F.col("other_block"),
        }
    )
    return assignments.select(*_TILE_KEYS, *_MEMBER_COLUMNS)


def _join_tiles(sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Materialize one row per tile and linked ``node``, with its component ``root`` and ``n_links`` within that tile."""
    prefixes = _compute_rare_prefixes(sets, percent)
    n_blocks = F.ceil(
        F.greatest(
            F.count("*") / block_sets, F.sum("n_shingles") / MAX_SHINGLES_PER_BLOCK
        )
    )
    oversized_groups = (
        prefixes.groupBy("family", "band")
        .agg(n_blocks.alias("n_blocks"))
        .where("n_blocks > 1")
    )
    oversized_groups = materialize(oversized_groups, "crowded-bands")
    salt = F.pmod(F.xxhash64("node"), F.coalesce("n_blocks", F.lit(1)))
    blocked = prefixes.join(oversized_groups, ["family", "band"], "left").withColumn(
        "block", F.xxhash64("family", "band", salt)
    )

    candidates = _apply_per_tile(
        _tile_members(blocked),
        partial(_filter_by_signature, percent),
        "node long, is_second boolean",
    )
    candidate_sets = candidates.join(
        sets.select("node", "n_shingles", "signature", "copies", "shingles"), "node"
    )
    tile_links = _apply_per_tile(
        candidate_sets,
        partial(_verify_pairs, percent),
        "node long, root long, n_links long",
    )
    tile_links = materialize(tile_links.drop(*_TILE_KEYS), "tile-links")
    release_materialized(prefixes, oversized_groups)
    return tile_links


def _apply_per_tile(
    members: DataFrame,
    func: Callable[[pa.StructArray], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile's members, sorted by node, and return its output rows with the tile keys."""
    output_schema = StructType.fromDDL(
        ", ".join([*(f"{name} long" for name in _TILE_KEYS), schema])
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = [func(tile.values) for tile in batch["members"]]
            tile_keys = batch.select(_TILE_KEYS).take(
                np.repeat(np.arange(len(batch)), [len(result[0]) for result in results])
            )
            yield pa.record_batch(
                [*tile_keys.columns, *map(np.concatenate, zip(*results))],
                schema=arrow_schema,
            )

    member = F.struct(
        "node", *(name for name in members.columns if name not in (*_TILE_KEYS, "node"))
    )
    tiles = (
        members.repartition(*_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )
    return tiles.mapInArrow(process_partition, output_schema)


def _filter_by_signature(percent: int, members: pa.StructArray) -> tuple:
    is_candidate = np.zeros(len(members), bool)
    for indices in _find_tile_candidate_pairs(members, percent):
        is_candidate[indices] = True
    return (
        _values(members, "node")[is_candidate],
        _values(members, "is_second")[is_candidate],
    )


def _verify_pairs(percent: int, members: pa.StructArray) -> tuple:
    left, right = _find_tile_candidate_pairs(members, percent)
    is_link = are_similar(
        [shingles.values.to_numpy() for shingles in members.field("shingles")],
        left,
        right,
        percent,
    )
    left, right = left[is_link], right[is_link]
    nodes = _values(members, "node")
    doc_counts = _values(members, "copies")
    n_links = np.zeros(len(members), np.int64)
    np.add.at(n_links, left, doc_counts[right])
    np.add.at(n_links, right, doc_counts[left])
    roots = nodes[find_component_roots(len(members), left, right)]
    return nodes[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def _find_tile_candidate_pairs(
    members: pa.StructArray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = _values(members, "n_shingles")
    is_second = _values(members, "is_second")
    return find_candidate_pairs(
        members.field("signature").to_pylist(), sizes, is_second, percent
    )


def _values(members: pa.StructArray, name: str) -> np.ndarray:
    return members.field(name).to_numpy(zero_copy_only=False)


def _hash_shingle_set(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    offsets = prefix_sums(np.array([len(array) for array in arrays], np.int64))
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.zeros(0, np.int64), *arrays])
    )

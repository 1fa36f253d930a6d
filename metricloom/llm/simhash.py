"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

If two fingerprints are within Hamming distance k and their bits are split into k + 1 blocks, at least one
block matches exactly. A self-join on blocks therefore finds every such pair. Only native Spark operators are used.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    column,
    sanitize_text,
    configure_text_session,
    generate_temp_names,
)
from metricloom.llm.components import find_connected_components
from metricloom.llm.members import skew_join_groups
from metricloom.session import materialize, release_materialized

# Buckets with more distinct fingerprints than this are split again by the pigeonhole principle before the join.
BUCKET_SIZE = 256


def compute_fingerprints(
    documents: DataFrame,
    shingle_words: int = 3,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return ``id`` and ``fingerprint``, the bitwise majority vote of the document's XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count once per occurrence.
    A text shorter than ``shingle_words`` is a single shingle; a null text or one without words has fingerprint 0.
    Rows that share a key are treated as one document with their shingles combined. Null keys are dropped.
    """
    lowercase_text = F.translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.array_remove(F.split(lowercase_text, r"[\x20\x09-\x0D]+"), "")
    tokenized_df = documents.filter(column(key).isNotNull()).select(
        column(key).alias("id"), words.alias("words")
    )
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    word_cols = [f"word{offset}" for offset in range(shingle_words)]
    shifted_words = [
        F.slice("words", offset + 1, n_shingles).alias(name)
        for offset, name in enumerate(word_cols)
    ]
    shingles_df = tokenized_df.select(
        "id", F.inline_outer(F.arrays_zip(*shifted_words))
    )
    shingle_hash = F.when(
        F.col("word0").isNotNull(), F.xxhash64(F.concat_ws(" ", *word_cols))
    ).otherwise(0)

    # Each sum packs the counters for two bit positions, one in each 32-bit half of a long.
    bit_sums = [
        F.expr(f"sum(shiftrightunsigned(hash, {bit}) & {2**32 + 1}) as ones{bit}")
        for bit in range(32)
    ]
    bit_counts_df = (
        shingles_df.select("id", shingle_hash.alias("hash"))
        .groupBy("id")
        .agg(F.count("*").alias("n"), *bit_sums)
    )
    fingerprint_sql = " | ".join(
        f"if(2 * (shiftrightunsigned(ones{bit % 32}, {bit // 32 * 32}) & {2**32 - 1}) > n, shiftleft(1L, {bit}), 0L)"
        for bit in range(64)
    )
    return bit_counts_df.select("id", F.expr(fingerprint_sql).alias("fingerprint"))


def find_close_pairs(
    distinct_df: DataFrame, max_distance: int = 2, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return all ID pairs ``a < b`` within Hamming distance ``max_distance``. Fingerprints must be distinct.

    Oversized buckets, whether caused by near-duplicates or by corpus size, are split recursively on the bits
    that vary among their members. This loses no pairs and keeps the join linear. Each pair is emitted only
    for its first matching block. A fingerprint has a bounded number of possible neighbours (2,080 at
    distance 2), so the output size is also linear.
    """
    masks = (
        sum(1 << bit for bit in range(block_index, 64, max_distance + 1))
        for block_index in range(max_distance + 1)
    )
    block_masks = F.array(
        *(F.lit(mask - (mask >> 63 << 64)).cast("bigint") for mask in masks)
    )
    empty_array = F.array().cast("array<bigint>")
    bucketed_df = _split_buckets(
        distinct_df.withColumns(
            {"bucket": F.lit(0), "earlier": empty_array, "blocks": block_masks}
        )
    )
    joinable_dfs = []
    while True:
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        bucket_stats_df = bucketed_df.groupBy("bucket").agg(
            F.count("*").alias("n"), varying_bits
        )
        oversized_df = bucket_stats_df.filter(
            (F.col("n") > bucket_size) & (F.bit_count("varying") > max_distance)
        )
        block_masks = F.expr(_build_block_masks_sql("varying", max_distance + 1)).alias(
            "blocks"
        )
        oversized_df = materialize(
            oversized_df.select("bucket", block_masks), "crowded-buckets"
        )
        if oversized_df.isEmpty():
            release_materialized(oversized_df)
            break
        joinable_dfs.append(bucketed_df.join(oversized_df, "bucket", "left_anti"))
        bucketed_df = _split_buckets(
            materialize(bucketed_df.join(oversized_df, "bucket"), "crowded-members")
        )

    bucketed_df = reduce(DataFrame.unionByName, joinable_dfs, bucketed_df)
    differing_bits = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    is_close_pair = (F.col("a.id") < F.col("b.id")) & (
        F.bit_count(differing_bits) <= max_distance
    )
    is_first_match = F.forall(
        "a.earlier", lambda block: differing_bits.bitwiseAND(block) != 0
    )
    same_bucket = F.col("a.bucket") == F.col("b.bucket")
    pairs_df = bucketed_df.alias("a").join(
        bucketed_df.alias("b"), same_bucket & is_close_pair & is_first_match
    )
    return pairs_df.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    text: str = "text",
    key: str = "doc_id",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one row per key with ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    See :func:`compute_fingerprints` for edge cases; all texts without words form one group. Fingerprints are
    deduplicated before the self-join, so a large group of exact duplicates costs the same as one document.
    """
    fingerprints_df, groups_df = _cluster_fingerprints(
        documents, shingle_words, max_distance, text, key, bucket_size
    )
    members_df = skew_join_groups(
        fingerprints_df,
        materialize(groups_df, "fingerprint-groups"),
        "fingerprint",
        "copies",
    )
    return members_df.select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest key and all columns. Rows with null keys are kept."""
    _, groups_df = _cluster_fingerprints(
        documents, shingle_words, max_distance, text, key, BUCKET_SIZE
    )
    canonical_keys_df = groups_df.filter("is_first").select(
        F.col("component_id").alias(key)
    )
    (row_number_col,) = generate_temp_names(documents, "place")
    key_window = Window.partitionBy(column(key)).orderBy(F.xxhash64(column(text)))
    deduplicated_df = documents.join(canonical_keys_df, key, "left_semi").withColumn(
        row_number_col, F.row_number().over(key_window)
    )
    deduplicated_df = deduplicated_df.filter(F.col(row_number_col) == 1).select(
        *map(column, documents.columns)
    )
    return deduplicated_df.union(documents.filter(column(key).isNull()))


def fingerprint_to_hex(fingerprint: str) -> Column:
    """Format a fingerprint column as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _cluster_fingerprints(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    text: str,
    key: str,
    bucket_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized output of :func:`compute_fingerprints` and one row per distinct fingerprint.

    The latter has ``copies`` (the document count), ``component_id`` and ``is_first`` (true for the component root).
    """
    configure_text_session(documents.sparkSession)
    fingerprints_df = materialize(
        compute_fingerprints(documents, shingle_words, text, key), "fingerprints"
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    roots_df = find_connected_components(
        find_close_pairs(distinct_df, max_distance, bucket_size)
    )
    groups_df = distinct_df.join(roots_df.withColumnRenamed("node", "id"), "id", "left")
    component_id = F.coalesce("root", "id").alias("component_id")
    is_root = F.col("root").isNull().alias("is_first")
    return fingerprints_df, groups_df.select(
        "fingerprint", "copies", component_id, is_root
    )


def _build_block_masks_sql(mask: str, n_blocks: int) -> str:
    """Build SQL that distributes the set bits of ``mask`` round-robin across an array of ``n_blocks`` masks."""
    return f"""transform(sequence(0, {n_blocks - 1}), block -> aggregate(
        filter(
            filter(sequence(0, 63), bit -> bit_get({mask}, bit) = 1),
            (bit, turn) -> turn % {n_blocks} = block
        ),
        0L, (dealt, bit) -> dealt | shiftleft(1L, bit)
    ))"""


def _split_buckets(members_df: DataFrame) -> DataFrame:
    """Explode to one row per member and block, bucketed by the block's bits; ``earlier`` lists the preceding masks."""
    exploded_df = members_df.select("*", F.posexplode("blocks").alias("turn", "block"))
    bucket = F.xxhash64(
        "bucket", "turn", F.col("fingerprint").bitwiseAND(F.col("block"))
    )
    preceding_masks = F.concat("earlier", F.slice("blocks", 1, F.col("turn")))
    return exploded_df.select(
        "id", "fingerprint", bucket.alias("bucket"), preceding_masks.alias("earlier")
    )

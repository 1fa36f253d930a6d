import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metricloom.llm import queries, sharding
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df

GROUP_SIZES = {"hot": 2_000, "news": 700, None: 250, "books": 49, "rare": 1}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in GROUP_SIZES.items() for _ in range(size)]
    return make_df(spark, "doc_id bigint, source string", enumerate(sources))


@pytest.fixture(scope="module")
def assigned(corpus):
    return sharding.assign_shards(corpus, 7, seed=5)


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    counts = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(counts) - min(counts) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]


def test_shard_order_matches_global_sort(corpus, assigned):
    hashed_rows = corpus.select(
        "*", F.xxhash64(F.lit(5), "doc_id"), F.xxhash64(F.lit(5), F.struct("source"))
    ).collect()
    source_counts, sort_keys = Counter(), {}
    for doc_id, source, _, source_hash in sorted(hashed_rows, key=lambda row: row[2]):
        sort_keys[doc_id] = (
            source_counts[source] + ((source_hash >> 11) / 2**53 + 0.5)
        ) / GROUP_SIZES[source]
        source_counts[source] += 1
    ordered_rows = assigned.orderBy("shard", "slot").collect()
    assert [row["doc_id"] for row in ordered_rows] == sorted(
        sort_keys, key=sort_keys.get
    )


def test_shards_are_stratified_by_source(assigned):
    rows = assigned.collect()
    assert_balanced_and_contiguous([(row["shard"], row["slot"]) for row in rows], 7)
    counts = Counter((row["shard"], row["source"]) for row in rows)
    assert all(
        abs(counts[shard, source] - size / 7) < 2
        for shard in range(7)
        for source, size in GROUP_SIZES.items()
    )


def test_assignment_depends_on_seed_but_not_partitioning(corpus, assigned):
    baseline = collect_by_id(assigned)
    assert (
        collect_by_id(sharding.assign_shards(corpus.repartition(5), 7, seed=5))
        == baseline
    )
    reseeded = collect_by_id(sharding.assign_shards(corpus, 7, seed=6))
    assert (
        sum(
            reseeded[doc_id]["shard"] == row["shard"]
            for doc_id, row in baseline.items()
        )
        < len(baseline) / 4
    )


def test_handles_edge_case_rows_and_small_or_empty_inputs(spark):
    docs_df = with_conflicting_columns(
        make_edge_case_documents(spark), "shard", "slot", "_range"
    ).withColumn("tags", F.create_map())
    result_df = sharding.assign_shards(docs_df, 24)
    assert result_df.columns == [
        name for name in docs_df.columns if name not in ("shard", "slot")
    ] + ["shard", "slot"]
    assignments = [tuple(row) for row in result_df.select("shard", "slot").collect()]
    assert len(assignments) == 10
    assert_balanced_and_contiguous(assignments, 24)
    assert sharding.assign_shards(make_documents(spark, []), 3).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, assigned, tmp_path):
    sharding.write_shards(assigned, str(tmp_path / "shards"), rows_per_file=300)
    (file,) = (tmp_path / "shards" / "shard=2" / "block=0").glob("*.parquet")
    assert [row["slot"] for row in spark.read.parquet(str(file)).collect()] == list(
        range(300)
    )
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 3_000


def test_write_shards_preserves_existing_block_column(spark, assigned, tmp_path):
    sharding.write_shards(
        assigned.withColumn("Block", F.lit("own")),
        str(tmp_path / "shards"),
        rows_per_file=300,
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.filter("Block = 'own' and block_ = slot div 300").count() == 3_000


def test_shard_manifest_has_expected_sizes_checksums_and_slots(spark):
    input_dir = data_dir("sf0.01")
    manifest = collect_by_id(queries.shard_manifest(spark, input_dir))
    texts = {
        doc_id: row["text"].encode()
        for doc_id, row in collect_by_id(
            queries.read_table(spark, input_dir, "documents")
        ).items()
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in manifest.items()
    } == expected
    assert_balanced_and_contiguous(
        [(row["shard"], row["slot"]) for row in manifest.values()], queries.N_SHARDS
    )

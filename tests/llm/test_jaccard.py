import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricloom.llm import jaccard, queries
from metricloom.llm.shingle_sets import (
    are_similar,
    find_candidate_pairs,
    build_shingle_sets,
    compute_signature,
)
from tests.llm.corpus import (
    make_documents,
    lower_ascii,
    random_string,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, data_dir, make_df, collect_sorted_rows


def make_shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    } - {()}


def is_similar(first, second, percent=80):
    overlap = len(first & second)
    return overlap > 0 and 100 * overlap >= percent * (
        len(first) + len(second) - overlap
    )


def brute_force_similar_pairs(rows, n=5, percent=80):
    """Compute the expected components and link counts by comparing all row pairs on unhashed word shingles."""
    shingle_sets = [make_shingles(text, n) for _, text in rows]
    components, n_links = [{i} for i in range(len(rows))], [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], percent):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components = [
                    merged if i in merged else component
                    for i, component in enumerate(components)
                ]
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), component_id, degree)
        for (doc_id, _), shingles, component_id, degree in zip(
            rows, shingle_sets, component_ids, n_links
        )
    ]


def apply_random_edits(base_words, seed, max_edits):
    rng = random.Random(str(seed))
    words = list(base_words)
    for _ in range(rng.randint(0, max_edits)):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = random_words(
            rng.random(), rng.randint(0, 2)
        )
    return " ".join(words)


def make_near_duplicates():
    lengths = [3, 6, 9, 14, 25, 40, 60, 90, 150, 400]
    return [
        apply_random_edits(random_words(length, length), (length, n), 1 + length // 30)
        for length in lengths
        for n in range(30)
    ]


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of members in each tile processed by the similarity join."""
    sizes = []
    original_tile_members = jaccard._tile_members

    def spy_tile_members(blocked_df):
        members_df = original_tile_members(blocked_df)
        sizes.extend(
            row["count"]
            for row in members_df.groupBy("first_block", "second_block")
            .count()
            .collect()
        )
        return members_df

    monkeypatch.setattr(jaccard, "_tile_members", spy_tile_members)
    return sizes


def test_shingle_sets_have_one_hash_per_distinct_shingle():
    alphabet = [*"aAÉé\x00\x1c  \t\n\v\f\r", "abcdefgh", "ijklmnop"]
    texts = [random_string(seed, alphabet, 120) for seed in range(500)]
    for n in (1, 2, 5):
        actual, expected = build_shingle_sets(pa.array(texts), n), [
            make_shingles(text, n) for text in texts
        ]
        assert [len(hashes) for hashes in actual] == [
            len(shingles) for shingles in expected
        ]
        assert len(set(np.concatenate(actual))) == len(set().union(*expected))


@pytest.mark.parametrize("length", [40, 132, 400])
def test_signature_filter_prunes_dissimilar_pairs_without_false_negatives(length):
    texts = [
        apply_random_edits(random_words(i // 30, length), i, 1 + length // 30)
        for i in range(150)
    ]
    hashed_sets = build_shingle_sets(pa.array(texts), 5)
    reference_sets = [make_shingles(text) for text in texts]
    expected_links = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(reference_sets[a], reference_sets[b])
    }
    sizes = np.array([len(hashes) for hashes in hashed_sets])
    left, right = find_candidate_pairs(
        [compute_signature(hashes) for hashes in hashed_sets],
        sizes,
        np.zeros(len(hashed_sets), bool),
        80,
    )
    assert len(left) > len(expected_links)
    assert all(
        is_similar(reference_sets[a], reference_sets[b], 50)
        for a, b in zip(left, right)
    )
    is_link = are_similar(hashed_sets, left, right, 80)
    assert set(zip(left[is_link], right[is_link])) == expected_links


@pytest.mark.parametrize(
    "n, percent, block_sets", [(5, 80, 1024), (5, 80, 4), (1, 35, 16), (3, 100, 1024)]
)
def test_components_and_link_counts_match_brute_force(spark, n, percent, block_sets):
    texts = make_near_duplicates()
    result_df = jaccard.similar_groups(
        make_documents(spark, texts).repartition(3), n, percent, block_sets=block_sets
    )
    assert_rows_equal(
        result_df, brute_force_similar_pairs(list(enumerate(texts)), n, percent)
    )


def test_pairs_at_exact_threshold_are_linked_across_size_bands(spark):
    sizes = [256, 320, 400, 500, 625, 782]
    texts = [" ".join(f"w{i}" for i in range(size + 4)) for size in sizes]
    result_df = jaccard.similar_groups(make_documents(spark, texts))
    assert_rows_equal(
        result_df, zip(range(6), sizes, [0, 0, 0, 0, 0, 5], [1, 2, 2, 2, 1, 0])
    )


def test_similar_documents_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    expected = brute_force_similar_pairs(
        collect_sorted_rows(
            pq.read_table(f"{input_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    assert any(n_links for *_, n_links in expected)
    assert_rows_equal(queries.similar_documents(spark, input_dir), expected)


def test_large_duplicate_groups_are_split_into_small_tiles(spark, tile_sizes):
    base_text = random_text("base", 80)
    texts = [*[base_text] * 3000, *(f"{base_text} end{i}" for i in range(1000))]
    result_df = jaccard.similar_groups(make_documents(spark, texts), block_sets=100)
    assert collect_sorted_rows(
        result_df.groupBy("component_id", "n_links").count()
    ) == [(0, 3999, 4000)]
    assert max(tile_sizes) < 300


def test_documents_sharing_only_a_long_passage_produce_no_tiles(spark, tile_sizes):
    passage = random_text("passage", 200)
    texts = [
        " ".join([passage, *(f"w{i}x{n}" for n in range(30 + i))]) for i in range(300)
    ]
    result_df = jaccard.similar_groups(make_documents(spark, texts))
    assert result_df.filter("n_links > 0 or component_id <> doc_id").isEmpty()
    assert tile_sizes == []


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    extra_rows = [
        (None, random_text(5, 40) + " x"),
        (9, random_text(7, 40, "ru") + " x"),
        (10, random_text(4, 150_000)[:-999]),
    ]
    docs_df = make_edge_case_documents(spark).unionByName(
        make_df(spark, "doc_id long, text string", extra_rows), allowMissingColumns=True
    )
    result_df = jaccard.similar_groups(
        with_conflicting_columns(
            docs_df, "id", "node", "digest", "n_links", "component_id"
        )
    )
    assert_rows_equal(
        result_df,
        brute_force_similar_pairs(
            collect_sorted_rows(docs_df.select("doc_id", "text"))
        ),
    )


def test_empty_input_returns_no_rows(spark):
    result_df = jaccard.similar_groups(make_documents(spark, []))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert result_df.isEmpty()

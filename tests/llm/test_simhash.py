import random
import re
from itertools import combinations

import pytest
import xxhash

from metricloom.llm import queries, simhash
from metricloom.llm.components import find_connected_components
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_string,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def test_fingerprints_match_reference_implementation(spark):
    fragments = [
        "a",
        "B",
        "É",
        "İ",
        "😀",
        " ",
        " ",
        "\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "Word ",
        "x" * 33,
    ]
    texts = [
        None,
        "",
        " ",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        *(random_string(seed, fragments, 120) for seed in range(300)),
    ]
    actual = dict(simhash.compute_fingerprints(make_documents(spark, texts)).collect())
    assert [actual[n] % 2**64 for n in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance, bucket_size", [(0, 256), (2, 12), (3, 256)])
def test_finds_each_close_pair_once_with_skewed_buckets(spark, distance, bucket_size):
    rng = random.Random(distance)
    variable_bits = rng.sample(range(64), 11) + [63]
    centres = [rng.getrandbits(64) for _ in range(3)]
    dense_cluster = {
        centres[0] ^ sum(1 << bit for bit in set(rng.choices(variable_bits, k=4)))
        for _ in range(300)
    }
    sparse_clusters = {
        centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for centre in centres
        for _ in range(40)
    }
    fingerprints = list(enumerate(dense_cluster | sparse_clusters))
    df = make_df(
        spark,
        "id bigint, fingerprint bigint",
        [(n, (value ^ 2**63) - 2**63) for n, value in fingerprints],
    )
    expected = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints, 2)
        if (x ^ y).bit_count() <= distance
    ]
    assert (
        sorted(
            map(tuple, simhash.find_close_pairs(df, distance, bucket_size).collect())
        )
        == expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(100, 200)]
        + [(7, 7), (900, 900)]
    )
    edges += [(rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(110)]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    actual = find_connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_components_match_brute_force(spark):
    input_dir = data_dir("sf0.01")
    documents = collect_by_id(queries.read_table(spark, input_dir, "documents"))
    fingerprints = {
        doc_id: plain_fingerprint(row["text"]) for doc_id, row in documents.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints, edges).items()
    ]
    assert sorted(
        map(tuple, queries.near_duplicate_components(spark, input_dir).collect())
    ) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    df = with_conflicting_columns(
        make_edge_case_documents(spark), "fingerprint", "component_id", "id"
    )
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(
        (row[0] for row in deduplicated_df.select("doc_id").collect()), key=str
    ) == [1, 4, 5, 6, None, None]
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).isEmpty()

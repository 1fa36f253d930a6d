import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricloom.llm import collocations, queries
from metricloom.llm.count_automata import CountAutomaton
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

TEXTS_SCHEMA = "lang string, text string"


def count_ngrams(rows, max_words=4):
    counts = defaultdict(Counter)
    for language, text in rows:
        lang_counts = counts["und" if language is None else language]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            lang_counts[()] += len(words)
            lang_counts.update(
                tuple(words[i : i + n])
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
    return counts


def brute_force_collocations(rows, top=2000, min_count=30):
    results = []
    for language, freq in count_ngrams(rows).items():
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        nested_pairs = (
            (p[i : i + n], p)
            for p in candidates
            for n in range(2, len(p))
            for i in range(len(p) - n + 1)
        )
        scored = []
        for phrase in candidates - {
            inner
            for inner, outer in nested_pairs
            if 100 * freq[outer] >= 80 * freq[inner]
        }:
            splits = [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, split = min(
                (2_000_000 * freq[phrase] // sum(split), k, split)
                for k, split in enumerate(splits)
            )
            scored.append((" ".join(phrase), freq[phrase], *split, freq[()], score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [(language, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return results


def make_random_rows():
    alphabet = [
        *"aB É語\x00\x1f ",
        *"    \t",
        *".,;:!?\n\v\f\r",
        " new York city ",
        " a a a a a ",
        " 😀 ￮ ",
    ]
    languages = ["en", "e n", "", None, "und"]
    return [
        (languages[seed % 5], random_string(seed, alphabet, 300)) for seed in range(300)
    ]


def test_union_sums_weights_of_matching_phrases():
    first, _ = CountAutomaton.of_phrases(
        pa.array(["a ", "a b ", "c d "]), np.array([5, 3, 2])
    )
    second, _ = CountAutomaton.of_phrases(
        pa.array(["a b ", "a ", "a c "]), np.array([1, 7, 2**40])
    )
    merged = CountAutomaton.union([first, second]).summed()
    actual = dict(zip(merged.phrases().to_pylist(), merged.weights))
    assert actual == {b"a ": 12, b"a b ": 4, b"a c ": 2**40, b"c ": 0, b"c d ": 2}


def test_compose_matches_only_whole_phrases():
    counts, _ = CountAutomaton.of_phrases(
        pa.array(["a ", "a b ", "b "]), np.array([5, 3, 4])
    )
    query, final_states = CountAutomaton.of_phrases(
        pa.array(["b ", "a b ", "x b ", "a b a ", "b a ", "a b "]), 1
    )
    assert query.compose(counts)[final_states].tolist() == [4, 3, 0, 0, 0, 3]


@pytest.mark.parametrize(
    "range_bytes, max_words, min_count", [(200, 4, 3), (5000, 6, 2), (2**23, 1, 1)]
)
def test_phrase_counts_are_exact_regardless_of_range_boundaries(
    spark, range_bytes, max_words, min_count
):
    df = make_df(spark, TEXTS_SCHEMA, make_random_rows()).repartition(5)
    result_df = collocations.phrase_counts(
        df, max_words, min_count, range_bytes=range_bytes
    )
    counts = count_ngrams(make_random_rows(), max_words)
    assert_rows_equal(
        result_df,
        [
            (lang, list(p), n)
            for lang, freq in counts.items()
            for p, n in freq.items()
            if n >= min_count
        ],
    )


def test_partial_aggregation_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "UNSUMMED_ARCS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    result_df = collocations.mine_collocations(
        make_df(session, TEXTS_SCHEMA, make_random_rows()).repartition(9), min_count=4
    )
    assert_rows_equal(
        result_df, brute_force_collocations(make_random_rows(), min_count=4)
    )


def test_top_phrases_match_brute_force(spark):
    result_df = collocations.mine_collocations(
        make_df(spark, TEXTS_SCHEMA, make_random_rows()),
        top=40,
        min_count=2,
        range_bytes=3000,
    )
    expected = brute_force_collocations(make_random_rows(), 40, 2)
    assert len(expected) == 4 * 40
    assert_rows_equal(result_df, expected)


def test_top_collocations_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    expected = brute_force_collocations(
        collect_sorted_rows(
            pq.read_table(f"{input_dir}/documents.parquet", columns=["lang", "text"])
        )
    )
    result_df = queries.top_collocations(spark, input_dir)
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert expected
    assert_rows_equal(result_df, expected)


def test_scores_are_correct_when_skewed_subphrase_lookup_spans_tasks(spark):
    rows = [("en", f"w{i} the. " * (2 + i % 3)) for i in range(200)]
    counts_df = collocations.phrase_counts(
        make_df(spark, TEXTS_SCHEMA, rows), min_count=2
    )
    materialized_df = make_df(
        spark,
        "lang string, words array<string>, count long",
        collect_sorted_rows(counts_df),
    )
    expected = [
        (row[0], *row[2:6], row[7])
        for row in brute_force_collocations(rows, min_count=2)
    ]
    assert_rows_equal(
        collocations.score_phrases(materialized_df, parts_per_task=20), expected
    )


def test_ngrams_with_hot_bigram_prefix_are_spread_across_ranges(spark):
    texts = [
        " ".join(f"of the {word}" for word in random_words(seed, 300))
        for seed in range(60)
    ]
    df = make_df(
        spark, "language string, text string", [("00 ", text) for text in texts]
    )
    boundaries = collocations._sample_range_boundaries(df, 4, range_bytes=5000)
    _, range_ids, _ = collocations._build_sorted_ngrams(
        df.toArrow().combine_chunks().to_batches()[0], boundaries, 4
    )
    assert np.bincount(range_ids).max() < len(range_ids) / 15


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 3 * 10**18 - 1
    left_count = 6 * 10**18
    right_count = 6 * 10**18
    counts = [
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
        ("en", ["x", "y"], phrase_count),
    ]
    scored_df = collocations.score_phrases(
        make_df(spark, "lang string, words array<string>, count long", counts)
    )
    assert_rows_equal(
        scored_df, [("en", "x y", phrase_count, left_count, right_count, 499_999)]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        make_edge_case_documents(spark), "phrase", "count", "words", "language", "range"
    )
    result_df = collocations.mine_collocations(df, min_count=2)
    assert_rows_equal(
        result_df,
        brute_force_collocations(
            collect_sorted_rows(df.select("lang", "text")), min_count=2
        ),
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None, "", " . "], [random_text(1, 50)]],
    ids=["no rows", "no words", "all rare"],
)
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    assert collocations.mine_collocations(make_documents(spark, texts)).isEmpty()

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from metricloom.llm import importance, queries
from metricloom.llm.prefix_crc import CrcShifter, compute_prefix_crcs
from tests.llm.corpus import (
    make_documents,
    lower_ascii,
    random_string,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, make_df, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def hash_ngrams(text, max_words, n_buckets):
    words = split_words(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_words + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def brute_force_resample(rows, targets, max_words=2, n_buckets=10_000, percent=25):
    """Compute the expected sample by hashing each n-gram individually and sorting eligible rows in memory."""
    features = [hash_ngrams(text, max_words, n_buckets) for _, text in rows]
    corpus_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, max_words, n_buckets)
    )
    corpus_total = corpus_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in corpus_counts
    }
    results, eligible = [], []
    for (doc_id, text), buckets in zip(rows, features):
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        uniform = (
            int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        results.append([doc_id, len(buckets), weight, score, None])
        if doc_id is not None and len(split_words(text)) >= 20:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return results


def run_resampling(
    docs_df, target_df, features=importance.HashedNgramFeatures(), percent=25
):
    return importance.sample_by_importance(
        importance.compute_importance_weights(
            docs_df, importance.fit_importance(docs_df, target_df, features)
        ),
        percent,
    )


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 300_000])
def test_substring_crc_from_prefix_crcs_matches_zlib(length):
    rng = random.Random(length)
    data = rng.randbytes(length)
    spans = [
        (0, length),
        *(sorted((rng.randint(0, length), rng.randint(0, length))) for _ in range(300)),
    ]
    starts, ends = np.array(spans).T
    crcs = compute_prefix_crcs(np.frombuffer(data, np.uint8))
    actual = CrcShifter().between(crcs[starts], crcs[ends], ends - starts)
    assert actual.tolist() == [zlib.crc32(data[start:end]) for start, end in spans]


@pytest.mark.parametrize("max_words, n_buckets", [(2, 10_000), (4, 97)])
def test_resampling_matches_brute_force(spark, max_words, n_buckets):
    alphabet = [*"abAZ09 \t\n_-.`{@[\x00\x7fÉß語😀 ", "x" * 70]
    texts = [random_string(n, alphabet, 200) for n in range(400)]
    targets = [random_string(-n, alphabet[:9], 90) for n in range(20)]
    features = importance.HashedNgramFeatures(max_words, n_buckets)
    result_df = run_resampling(
        make_documents(spark, texts).repartition(5),
        make_documents(spark, targets),
        features,
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        brute_force_resample(list(enumerate(texts)), targets, max_words, n_buckets),
    )


def test_importance_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    rows = collect_sorted_rows(
        pq.read_table(f"{input_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    targets = pq.read_table(f"{input_dir}/benchmark.parquet")["text"].to_pylist()
    result_df = queries.importance_draw(spark, input_dir)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert_rows_equal(result_df, brute_force_resample(rows, targets))


def test_resampling_favors_documents_similar_to_target(spark):
    texts = [random_text(i, 60, "ru" if i % 4 else "ka") for i in range(800)]
    target_df = make_documents(
        spark, [random_text(("target", i), 3000) for i in range(4)]
    )
    sampled_df = run_resampling(
        make_documents(spark, texts), target_df, importance.HashedNgramFeatures(1)
    ).filter("rank is not null")
    assert sampled_df.count() == 200
    assert sampled_df.filter("doc_id % 4 = 0").count() > 100


def test_ranks_are_contiguous_across_partitions_and_ties_break_by_doc_id(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    schema = "doc_id long, n_words long, weight long"
    noise_rows = collect_sorted_rows(
        importance.sample_by_importance(
            make_df(session, schema, [(n, 20, 0) for n in range(99)])
        ).select("doc_id", "score")
    )
    tied_df = importance.sample_by_importance(
        make_df(
            session, schema, [(doc_id, 20, -score) for doc_id, score in noise_rows]
        ),
        90,
    )
    assert_rows_equal(
        tied_df.select("doc_id", "score", "rank"),
        [(n, 0, n + 1 if n < 89 else None) for n in range(99)],
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_edge_case_documents(spark), "weight", "Score", "rank", "count"
    )
    targets = [None, "", random_text(1, 50)]
    result_df = run_resampling(docs_df, make_documents(spark, targets), percent=100)
    expected = brute_force_resample(
        collect_sorted_rows(docs_df.select("doc_id", "text")), targets, percent=100
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), expected)
    assert collect_sorted_rows(
        result_df.selectExpr("count", "`a.b`", "_place").distinct()
    ) == [("extra",) * 3]


def test_handles_empty_corpus_or_target(spark):
    empty_df = make_documents(spark, [])
    texts = [random_text(seed, 30) for seed in range(8)]
    assert run_resampling(empty_df, make_documents(spark, texts)).isEmpty()
    assert_rows_equal(
        run_resampling(make_documents(spark, texts), empty_df).select(*RESULT_COLUMNS),
        brute_force_resample(list(enumerate(texts)), []),
    )

"""Sample documents that resemble a target dataset by importance resampling on hashed n-grams (Xie et al., 2023).

The corpus is scanned twice, to count features and to compute weights, and no text is shuffled. Each pass
normalises a document and computes its prefix CRCs, which give every n-gram's bucket without building the
n-gram. Logarithms are stored as fixed-point integers (thousandths), so sums are order-independent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    column,
    columns_except,
    segment_sums,
    slices,
    sanitize_text,
    configure_text_session,
    generate_temp_names,
    with_arrow_columns,
)
from metricloom.llm.byte_words import WordBuffer, count_remaining_words
from metricloom.llm.prefix_crc import CrcShifter, compute_prefix_crcs
from metricloom.session import materialize, release_materialized

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
UNITS_PER_NAT = 1000
SLICE_BYTES = 2**20

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into buckets by CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or self.n_buckets < 1:
            raise ValueError("features need at least one word and one bucket")

    def buckets(self, words: WordBuffer, shifter: CrcShifter) -> Iterator[np.ndarray]:
        """For each n, yield the bucket of the n-gram starting at every word, or ``n_buckets`` if it overruns the text."""
        crcs = compute_prefix_crcs(words.data)
        n_remaining = count_remaining_words(words.texts)
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - 1
        start_crcs, end_crcs = crcs[starts], crcs[ends]
        for offset in range(min(self.max_words, len(words))):
            n_ngrams = len(words) - offset
            buckets = np.empty(len(words), np.int64)
            lengths = ends[offset:] - starts[:n_ngrams]
            buckets[:n_ngrams] = (
                shifter.between(start_crcs[:n_ngrams], end_crcs[offset:], lengths)
                % self.n_buckets
            )
            buckets[n_remaining <= offset] = self.n_buckets
            yield buckets


@dataclass(frozen=True)
class ImportanceModel:
    """A fitted model. ``gains`` holds each bucket's target-to-corpus log-likelihood ratio, in thousandths of a nat."""

    features: HashedNgramFeatures
    gains: np.ndarray


def count_bucket_features(
    documents: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    text: str = "text",
) -> np.ndarray:
    """Count the features in each bucket over all rows, including duplicates. Each task emits one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.n_buckets + 1, np.int64)
        shifter = CrcShifter()
        for (texts,) in (batch.columns for batch in batches):
            for chunk in slices(texts, SLICE_BYTES):
                for buckets in features.buckets(
                    WordBuffer.of(texts[chunk], SEPARATORS), shifter
                ):
                    totals += np.bincount(buckets, minlength=len(totals))
        nonempty_buckets = np.flatnonzero(totals[:-1])
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}
        )

    configure_text_session(documents.sparkSession)
    partial_counts = documents.select(sanitize_text(text).alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    nonempty_buckets, sums = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(features.n_buckets, np.int64)
    counts[nonempty_buckets.to_numpy()] = sums.to_numpy()
    return counts


def fit_importance(
    documents: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    *,
    text: str = "text",
    target_text: str = "text",
) -> ImportanceModel:
    """Fit per-bucket log-likelihood ratios of ``target`` to ``documents``, using all rows and add-one smoothing.

    Null and empty texts have no features, and a DataFrame with no features gets a uniform distribution.
    """
    corpus_counts = count_bucket_features(documents, features, text) + 1
    target_counts = count_bucket_features(target, features, target_text) + 1
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        features,
        np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
    )


def compute_importance_weights(
    documents: DataFrame, importance: ImportanceModel, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean log ratio of all the text's features, rounded down.

    Each row is weighted independently. A text that is null or has no words gets 0 in all three columns.
    """
    compute_weights = partial(_compute_batch_weights, importance, CrcShifter())
    return with_arrow_columns(
        documents,
        sanitize_text(text),
        compute_weights,
        "n_words long, n_features long, weight long",
        SLICE_BYTES,
    )


def sample_by_importance(
    weighted: DataFrame,
    percent: int = 25,
    *,
    min_words: int = 20,
    seed: int = 7,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``score`` and a one-based ``rank`` (null if not sampled) to the output of :func:`compute_importance_weights`.

    The score is the weight plus Gumbel noise derived from the seed and key, so the top scores form a sample
    without replacement. Of the rows with at least ``min_words`` words, ``percent`` are sampled, rounded down.
    Ties go to the smaller key, and duplicate rows are ranked separately. Rows with a null key get a null score
    and are ineligible. Empty input returns no rows. All columns go through the sort, so drop unneeded ones first.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    row_id_col, position_col, partition_col, offset_col, sample_size_col = (
        generate_temp_names(weighted, "row", "place", "part", "before", "n_drawn")
    )
    output_cols = [*columns_except(weighted, ["score", "rank"]), F.col("score")]
    score = (F.col("weight") + _gumbel_noise(seed, column(key))).alias("score")
    scored = materialize(
        weighted.select(
            *output_cols[:-1], score, F.monotonically_increasing_id().alias(row_id_col)
        ),
        "scores",
    )
    is_eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()

    # Number the rows within each range partition, so only the partition sizes pass through a single task.
    ordered = scored.filter(is_eligible).orderBy(
        F.desc("score"), column(key), row_id_col
    )
    ordered = ordered.withColumn(position_col, F.monotonically_increasing_id())
    numbered = materialize(
        ordered.union(
            scored.filter(~is_eligible).withColumn(position_col, F.lit(None))
        ),
        "ranks",
    )
    release_materialized(scored)
    numbered = numbered.withColumn(partition_col, F.shiftright(position_col, _ROW_BITS))
    partition_sizes = numbered.filter(is_eligible).groupBy(partition_col).count()
    window_spec = Window.orderBy(partition_col)
    total = F.sum("count").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offsets = partition_sizes.select(
        partition_col,
        (F.sum("count").over(window_spec) - F.col("count")).alias(offset_col),
        F.call_function("div", total * percent, F.lit(100)).alias(sample_size_col),
    )
    rank = F.col(offset_col) + F.col(position_col) % 2**_ROW_BITS + 1
    ranked = numbered.join(F.broadcast(offsets), partition_col, "left")
    return ranked.select(
        *output_cols, F.when(rank <= F.col(sample_size_col), rank).alias("rank")
    )


def _compute_batch_weights(
    importance: ImportanceModel, shifter: CrcShifter, texts: pa.Array
) -> tuple:
    words = WordBuffer.of(texts, SEPARATORS)
    log_ratios = np.append(importance.gains, 0)
    word_scores = np.zeros(len(words), np.int64)
    for buckets in importance.features.buckets(words, shifter):
        word_scores += log_ratios.take(buckets)
    n_words = np.diff(words.texts)
    n_features = sum(
        np.maximum(n_words - offset, 0)
        for offset in range(importance.features.max_words)
    )
    return (
        n_words,
        n_features,
        segment_sums(word_scores, words.texts) // np.maximum(n_features, 1),
    )


def _gumbel_noise(seed: int, key: Column) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))

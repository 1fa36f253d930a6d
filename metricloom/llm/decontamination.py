"""Detect benchmark items in training text, including edited or reworded copies.

Rare word n-grams of the items, both contiguous and gapped, serve as seeds. Passages around a seed are joined
to the items that contain it, and word-level Smith-Waterman alignment scores each candidate. The corpus is
scanned once, and only the passages that pass fixed-size filters are shuffled.

An n-gram that occurs in many items is not a seed on its own. It is chained with the common n-grams around it
in the text, and counts only if the chain reaches the match threshold. Boilerplate phrases therefore produce
no candidates, while a passage shared by many items is still matched to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    SMALL_SLICE_BYTES,
    column,
    columns_except,
    get_offsets,
    sanitize_text,
    configure_text_session,
    generate_temp_names,
    with_arrow_columns,
)
from metricloom.llm.seeds import (
    GAP,
    ITEM_SEEDS_SCHEMA,
    MATCH,
    MISMATCH,
    PASSAGES_SCHEMA,
    PassageFinder,
    item_seeds,
    build_seed_patterns,
)
from metricloom.llm.words import hash_words
from metricloom.session import materialize, release_materialized

# Number of words aligned in one vectorised batch.
MAX_ALIGNMENT_WORDS = 2**16
# Items that share a seed are salted so that each join key has about this many. Does not affect results.
ITEMS_PER_SALT = 16


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for selecting seed n-grams and accepting alignments as matches.

    Seeds are n-grams of ``seed_words`` words, plus gapped n-grams with shorter runs on both sides of an edited
    word. A seed is rare if it occurs in at most ``rare_items`` distinct items. Frequency is not measured in the
    corpus, where a large group of copies would inflate the counts of its own words and evade detection.

    A match must reach ``min_similarity`` of the item's self-alignment score, or the score of ``long_run``
    matching words. It must also reach the score of ``short_run`` matching words, or cover the whole item.

    An item such as "yes" would flag every text containing that word, so items shorter than ``min_item_words``
    are skipped; see :func:`find_skipped_items`. Lower it to search for them too, as whole-item matches.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    long_run: int = 13
    short_run: int = 6
    rare_items: int = 8
    min_item_words: int = 3

    def copy_score(self, length: Column) -> Column:
        """Return the minimum alignment score needed to match an item of ``length`` words."""
        # Round first so floating-point error cannot push a product such as 0.55 * 200 up to the next integer.
        similarity_score = F.ceil(F.round(length * (MATCH * self.min_similarity), 6))
        min_score = MATCH * F.least(length, F.lit(self.short_run))
        return F.greatest(
            F.least(similarity_score, F.lit(MATCH * self.long_run)), min_score, F.lit(1)
        )


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    rules: MatchRules = MatchRules(),
    *,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
) -> DataFrame:
    """Return one row per document key and matched benchmark item, with their best alignment.

    The columns are both keys, ``score``, ``similarity`` (a fraction of the item's self-alignment score), and the
    match's zero-based ``first_word`` and ``n_words`` in the document. Case, punctuation and other columns are
    ignored. Null and empty texts match nothing, and empty input returns no rows. Rows that share a key,
    including a null key, are aggregated together. See :func:`find_skipped_items` for very short items.
    """
    configure_text_session(documents.sparkSession)
    patterns = build_seed_patterns(rules.seed_words, rules.min_item_words)
    texts = documents.select(
        F.struct(column(key).alias("id")).alias("document"),
        sanitize_text(text).alias("text"),
    )
    item_texts = items.select(
        column(item_key).alias("item_id"), sanitize_text(item_text).alias("text")
    )
    hashed_items = with_arrow_columns(
        item_texts,
        F.col("text"),
        partial(item_seeds, patterns),
        ITEM_SEEDS_SCHEMA,
        SMALL_SLICE_BYTES,
    )
    length = F.size("item_words")
    item_cols = {
        "item": F.xxhash64("item_words"),
        "length": length,
        "copy_score": rules.copy_score(length),
    }
    hashed_items = materialize(
        hashed_items.filter(length >= rules.min_item_words)
        .withColumns(item_cols)
        .drop("text"),
        "benchmark",
    )

    common_seeds = materialize(
        _find_common_seeds(_build_seed_index(hashed_items), rules.rare_items),
        "common-seeds",
    )
    seeds = materialize(
        _add_seed_join_keys(_build_seed_index(hashed_items), common_seeds), "seeds"
    )
    doc_passages = with_arrow_columns(
        texts,
        F.col("text"),
        PassageFinder.of(patterns, seeds).passages,
        PASSAGES_SCHEMA,
        SMALL_SLICE_BYTES,
    )
    passages = materialize(
        doc_passages.select("document", F.inline("passages")), "passages"
    )

    windows = _build_candidate_windows(
        passages,
        seeds,
        common_seeds,
        hashed_items.select("item", "item_words").distinct(),
    )
    matches = _with_alignments(windows).filter(F.col("score") >= F.col("copy_score"))
    matches_with_ids = matches.join(
        hashed_items.select("item", "item_id").distinct(), "item"
    )
    similarity = (F.col("score") / (MATCH * F.col("length"))).alias("similarity")
    first_word = (F.col("window_start") + F.col("start")).alias("first_word")
    best_alignment = F.max(
        F.struct(
            "score",
            similarity,
            first_word,
            (F.col("end") - F.col("start")).alias("n_words"),
        )
    )
    best_matches = matches_with_ids.groupBy("document", "item_id").agg(
        best_alignment.alias("best")
    )
    best_matches = best_matches.select(
        F.col("document.id").alias(key), F.col("item_id").alias(item_key), "best.*"
    )
    best_matches = materialize(best_matches, "benchmark-copies")
    release_materialized(hashed_items, common_seeds, seeds, passages)
    return best_matches


def find_skipped_items(
    items: DataFrame, rules: MatchRules = MatchRules(), item_text: str = "text"
) -> DataFrame:
    """Return the items too short for :func:`find_contamination`, with their ``n_words`` (0 for null text)."""
    with_counts = with_arrow_columns(
        items,
        sanitize_text(item_text),
        lambda texts: [np.diff(hash_words(texts)[1])],
        "n_words long",
    )
    return with_counts.filter(F.col("n_words") < max(rules.min_item_words, 1))


def flag_contaminated(
    documents: DataFrame,
    matches: DataFrame,
    key: str = "doc_id",
    item_key: str = "item_id",
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the key and ``similarity`` of the most similar item.

    ``matches`` is the output of :func:`find_contamination`. Ties go to the largest item key. Clean documents
    get a null item key and a similarity of 0.
    """
    key_col, count_col, best_col = generate_temp_names(
        documents, "key", "count", "best"
    )
    best_match = F.max(F.struct("similarity", column(item_key).alias("item")))
    match_stats = matches.groupBy(column(key).alias(key_col)).agg(
        F.count("*").alias(count_col), best_match.alias(best_col)
    )
    new_cols = {
        "contaminated": F.col(count_col).isNotNull(),
        "n_items": F.coalesce(count_col, F.lit(0)),
        item_key: F.col(f"{best_col}.item"),
        "similarity": F.coalesce(f"{best_col}.similarity", F.lit(0.0)),
    }
    joined = documents.join(match_stats, column(key).eqNullSafe(F.col(key_col)), "left")
    return joined.select(
        *columns_except(documents, list(new_cols)),
        *(value.alias(name) for name, value in new_cols.items()),
    )


def drop_contaminated(
    documents: DataFrame, matches: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose key does not appear in ``matches``, unchanged."""
    (key_col,) = generate_temp_names(documents, "key")
    contaminated_keys = matches.select(column(key).alias(key_col))
    return documents.join(
        contaminated_keys, column(key).eqNullSafe(F.col(key_col)), "left_anti"
    )


def smith_waterman(items: pa.ListArray, windows: pa.ListArray) -> np.ndarray:
    """Return the best local alignment's score, and its start and end in the window, for each pair of word lists.

    Pairs of similar size are batched, and their scoring matrices are filled together one row at a time.
    """
    results = np.zeros((3, len(items)), np.int64)
    item_sizes = np.diff(get_offsets(items))
    window_sizes = np.diff(get_offsets(windows))
    size_classes = np.frexp(item_sizes)[1] * 64 + np.frexp(window_sizes)[1]
    for size_class in np.unique(size_classes):
        indices = np.flatnonzero(size_classes == size_class)
        n_batches = -(
            -len(indices) * (window_sizes[indices].max() + 1) // MAX_ALIGNMENT_WORDS
        )
        for pairs in np.array_split(indices, min(n_batches, len(indices))):
            results[:, pairs] = _align_batch(
                _pad_sequences(items.take(pairs), -1),
                _pad_sequences(windows.take(pairs), -2),
            )
    return results


def _align_batch(items: np.ndarray, windows: np.ndarray) -> tuple:
    # Each cell packs the score into its high 32 bits and the alignment start into its low 32, so one max selects both.
    score_unit = 1 << 32
    initial_row = np.arange(windows.shape[1] + 1)
    gap_penalties = initial_row * (-GAP * score_unit)
    row = best = np.tile(initial_row, (len(windows), 1))
    for words in items.T:
        next_row = np.maximum(row + GAP * score_unit, initial_row)
        diagonal = row[:, :-1] + np.where(
            windows == words[:, None], MATCH * score_unit, MISMATCH * score_unit
        )
        np.maximum(next_row[:, 1:], diagonal, out=next_row[:, 1:])
        row = np.maximum.accumulate(next_row + gap_penalties, axis=1) - gap_penalties
        best = np.maximum(best, row)
    ends = (best >> 32).argmax(axis=1)
    cells = best[np.arange(len(best)), ends]
    return cells >> 32, cells & (score_unit - 1), ends


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    sizes = np.diff(get_offsets(sequences))
    matrix = np.full((len(sequences), sizes.max()), pad_value, np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = sequences.flatten().to_numpy()
    return matrix


def _with_alignments(windows: DataFrame) -> DataFrame:
    @F.arrow_udf("score long, start long, end long")
    def align(item_words: pa.Array, window_words: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(smith_waterman(item_words, window_words)), ["score", "start", "end"]
        )

    return windows.select("*", F.inline(F.array(align("item_words", "window"))))


def _build_seed_index(items: DataFrame) -> DataFrame:
    """Return one row per ``seed`` and ``item``, with the seed's first and last position in the item."""
    occurrences = items.select("item", "length", "copy_score", F.inline("seeds"))
    position_aggs = F.min("place").alias("first_place"), F.max("place").alias(
        "last_place"
    )
    return occurrences.groupBy("seed", "width", "item", "length", "copy_score").agg(
        *position_aggs
    )


def _find_common_seeds(seed_index: DataFrame, rare_items: int) -> DataFrame:
    """Return the seeds that occur in more than ``rare_items`` items, with ``n_salts`` per seed and ``copy_score``."""
    seed_counts = seed_index.groupBy("seed", "copy_score").count()
    seed_counts = seed_counts.withColumn(
        "n_items", F.sum("count").over(Window.partitionBy("seed"))
    )
    n_salts = F.ceil(F.col("count") / ITEMS_PER_SALT).alias("n_salts")
    return seed_counts.filter(F.col("n_items") > rare_items).select(
        "seed", "copy_score", n_salts
    )


def _add_seed_join_keys(seed_index: DataFrame, common_seeds: DataFrame) -> DataFrame:
    """Add the remaining join keys: the ``min_support`` a hit needs for this item, and the item's ``salt``."""
    min_support = F.when(F.col("n_salts").isNotNull(), F.col("copy_score")).otherwise(0)
    join_keys = {
        "min_support": min_support,
        "salt": F.pmod("item", F.coalesce("n_salts", F.lit(1))),
    }
    return (
        seed_index.join(common_seeds, ["seed", "copy_score"], "left")
        .withColumns(join_keys)
        .drop("n_salts")
    )


def _join_hits_to_items(
    hits: DataFrame, seeds: DataFrame, common_seeds: DataFrame
) -> DataFrame:
    """Join each hit to the items for which its seed is rare or it has enough support, replicating it across salts."""
    hits = hits.join(common_seeds, "seed", "left").withColumn(
        "min_support", F.coalesce("copy_score", F.lit(0))
    )
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("n_salts", F.lit(1)) - 1))
    salted_hits = hits.filter(F.col("support") >= F.col("min_support")).withColumn(
        "salt", salts
    )
    return salted_hits.drop("n_salts", "copy_score", "support").join(
        seeds, ["seed", "min_support", "salt"]
    )


def _build_candidate_windows(
    passages: DataFrame, seeds: DataFrame, common_seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair an item's words with a passage window for each region where seed hits suggest the item starts."""
    passage_keys = ["document", "start"]
    hit_position = F.col("at")
    length = F.col("length")
    hits = _join_hits_to_items(
        passages.select(*passage_keys, F.inline("hits")), seeds, common_seeds
    )
    earliest_start = hit_position - F.col("last_place")
    latest_start = hit_position - F.col("first_place")
    regions = hits.groupBy(
        *passage_keys, "item", "length", "copy_score", F.floor(latest_start / length)
    ).agg(
        F.min(earliest_start).alias("first"),
        F.max(latest_start).alias("last"),
        F.min("min_support").alias("min_support"),
        F.min(hit_position).alias("low"),
        F.max(hit_position + F.col("width")).alias("high"),
        F.sum("width").alias("widths"),
    )
    # A chain may span the seeds of many items. Without a rare seed, the item's own seeds must reach the match threshold.
    pair_spec = Window.partitionBy(*passage_keys, "item")
    coverage = F.least(
        F.sum("widths").over(pair_spec),
        F.max("high").over(pair_spec) - F.min("low").over(pair_spec),
    )
    candidates = regions.withColumn("support", MATCH * coverage).filter(
        F.col("support") >= F.col("min_support")
    )
    # Join the passages last to avoid skew: an item found in many documents is then aligned across many tasks.
    joined = candidates.join(items, "item").join(
        passages.select(*passage_keys, "words"), passage_keys
    )
    margin = F.ceil(length / 2)
    offset = F.greatest(F.col("first") - margin, F.lit(0))
    window = F.slice(
        "words", _to_int(offset + 1), _to_int(F.col("last") + length + margin - offset)
    ).alias("window")
    window_start = (F.col("start") + offset).alias("window_start")
    return joined.select(
        "document", "item", "length", "copy_score", "item_words", window, window_start
    )


def _to_int(number: Column) -> Column:
    return number.cast("int")

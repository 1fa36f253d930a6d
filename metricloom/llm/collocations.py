"""Mine collocations (phrases whose parts rarely occur apart) from exact counts in weighted acyclic automata.

1. Each text shard sorts its n-grams, builds a count transducer from them, and splits it into prefix ranges.
2. Spark groups the transducers by range. Their union is summed, and infrequent branches are pruned.
3. Candidate phrases are split into parts, which also form automata and are composed with the counts.

Every path is prefixed with its language, so languages never mix and none is confined to a single task. A range
boundary can fall anywhere along a path, so even n-grams that start with a very common bigram span many tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    BATCH_BYTES,
    column,
    get_byte_buffer,
    slices,
    sanitize_text,
    configure_text_session,
)
from metricloom.llm.byte_words import WordBuffer, to_binary_array, count_remaining_words
from metricloom.llm.count_automata import (
    CountAutomaton,
    find_new_arcs,
    dictionary_encode_labels,
    argsort_paths,
    split_labels,
)
from metricloom.session import materialize, release_materialized, staged

SEPARATORS = " \t"
# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
UNDETERMINED_LANGUAGE = "und"
# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000

# These settings control task size and do not affect results. Each range holds the n-grams of about this much text.
RANGE_BYTES = 8 * 2**20
# The boundaries are sent to every task, so their number is capped; beyond 8 TB of text the ranges grow instead.
MAX_RANGES = 2**20
BOUNDARY_BYTES = 64
SAMPLES_PER_RANGE = 32
UNSUMMED_ARCS = 6_000_000
PARTS_PER_TASK = 250_000
RANKING_SALTS = 64

_TRANSDUCER_SCHEMA = "range long, depths binary, labels binary, weights binary"


def phrase_counts(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    *,
    text: str = "text",
    language: str = "lang",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for phrases of up to ``max_words`` seen at least ``min_count`` times.

    A-Z are lowercased, and overlapping occurrences are counted. The empty phrase holds the total word count of
    its language. A null language becomes ``und``, null text is treated as empty, and rows are not deduplicated.
    """
    configure_text_session(documents.sparkSession)
    language_col = F.coalesce(
        column(language).cast("string"), F.lit(UNDETERMINED_LANGUAGE)
    )
    texts = documents.select(
        _encode_path(language_col, F.array()).alias("language"),
        sanitize_text(text).alias("text"),
    )
    boundaries = _sample_range_boundaries(texts, max_words, range_bytes)

    def build_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in slices(batch["text"], BATCH_BYTES):
                yield _build_transducers(
                    *_build_sorted_ngrams(batch[shard_slice], boundaries, max_words)
                )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = _merge_transducers(batches).summed(min_count)
        yield pa.record_batch(
            {"path": counts.phrases().cast(pa.string()), "count": counts.weights}
        )

    range_counts = (
        texts.mapInArrow(build_partial_counts, _TRANSDUCER_SCHEMA)
        .groupBy("range")
        .applyInArrow(merge_partial_counts, "path string, count long")
    )
    # Only paths that are a prefix of a boundary appear in more than one range.
    counts = (
        range_counts.groupBy("path")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    labels = F.split("path", " ")
    lang = F.unhex(labels[0]).cast("string")
    words = F.slice(labels, 2, F.size(labels) - 2)
    return counts.select(lang.alias("lang"), words.alias("words"), "count")


def score_phrases(
    counts: DataFrame, contained_percent: int = 80, parts_per_task: int = PARTS_PER_TASK
) -> DataFrame:
    """Score each phrase in the materialized ``counts`` by its lowest-scoring split into two parts.

    Returns ``lang``, ``phrase``, the phrase count ``a``, the part counts ``l`` and ``r``, and ``score``.
    The score is the Dice coefficient, ``2a / (l + r)``, in millionths rounded down; ties go to the first
    split. A phrase is excluded if a longer phrase containing it has at least ``contained_percent`` percent
    of its occurrences.
    """
    n_words = F.size("words")
    # Counts never increase as a phrase grows, so it is enough to check phrases that are one word longer.
    subphrase = F.explode(
        F.array(F.slice("words", 1, n_words - 1), F.slice("words", 2, n_words - 1))
    )
    superphrase_counts = counts.filter(n_words > 2).select(
        "lang", subphrase.alias("words"), F.col("count").alias("longer")
    )
    phrases = (
        counts.filter(n_words > 1)
        .unionByName(superphrase_counts, allowMissingColumns=True)
        .groupBy("lang", "words")
    )
    phrases = phrases.agg(
        F.max("count").alias("a"), F.coalesce(F.max("longer"), F.lit(0)).alias("longer")
    )
    candidates = phrases.filter(
        100 * _to_decimal("longer") < contained_percent * _to_decimal("a")
    )

    part_counts = _with_part_counts(candidates, counts, parts_per_task).groupBy(
        "lang", "phrase", "a"
    )
    part_counts = part_counts.agg(
        F.sort_array(F.collect_list(F.struct("part_no", "count")))["count"].alias(
            "parts"
        )
    )

    def score_split(split_index: Column) -> Column:
        left = F.col("parts")[2 * split_index]
        right = F.col("parts")[2 * split_index + 1]
        score = F.call_function(
            "div", 2 * MAX_SCORE * _to_decimal("a"), left.cast("decimal(20,0)") + right
        )
        return F.struct(
            score.alias("score"),
            split_index.alias("place"),
            left.alias("l"),
            right.alias("r"),
        )

    weakest_split = F.array_min(
        F.transform(
            F.sequence(F.lit(0), F.shiftright(F.size("parts"), 1) - 1), score_split
        )
    )
    return part_counts.withColumn("cut", weakest_split).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def mine_collocations(
    documents: DataFrame,
    top: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
    contained_percent: int = 80,
    *,
    text: str = "text",
    language: str = "lang",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return each language's ``top`` rows of :func:`score_phrases`, with a 1-based ``rank`` and its word count ``n``.

    Rows are ranked by descending score, then descending count, then the phrase's bytes. Only the text and
    language columns are read; see :func:`phrase_counts` for how nulls and duplicates are handled. The result
    is empty if no phrase is frequent enough.
    """
    raw_counts = phrase_counts(
        documents,
        max_words,
        min_count,
        text=text,
        language=language,
        range_bytes=range_bytes,
    )
    counts = materialize(raw_counts, "phrase-counts")
    top_phrases = score_phrases(counts, contained_percent).withColumn(
        "salt", F.pmod(F.xxhash64("phrase"), RANKING_SALTS)
    )
    for partition_cols in (["lang", "salt"], ["lang"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        top_phrases = top_phrases.withColumn(
            "rank", F.row_number().over(rank_window)
        ).filter(F.col("rank") <= top)
    totals = counts.filter(F.size("words") == 0).select(
        "lang", F.col("count").alias("n")
    )
    top_phrases = top_phrases.join(totals, "lang").withColumn(
        "rank", F.col("rank").cast("long")
    )
    top_phrases = materialize(
        top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"),
        "collocations",
    )
    release_materialized(counts)
    return top_phrases


def _encode_path(language: Column, words: Column) -> Column:
    """Encode a path as the language (in hex, so it has no spaces) and the words, each followed by a space."""
    return F.concat(
        F.concat_ws(" ", F.hex(language), words.cast("array<string>")), F.lit(" ")
    )


def _to_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(20,0)")


def _sample_range_boundaries(
    texts: DataFrame, max_words: int, range_bytes: int
) -> pa.Array:
    """Sample the text uniformly for boundary paths that split the sorted n-grams into ranges of similar size."""
    n_bytes = F.octet_length("text")
    total_bytes = texts.agg(F.sum(n_bytes)).first()[0] or 1
    n_ranges = min(
        max(
            -(-total_bytes // range_bytes),
            texts.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_RANGES,
    )
    step = max(total_bytes // (n_ranges * SAMPLES_PER_RANGE), 1)
    sampled = texts.withColumn("first", F.floor(F.rand(0) * step) + 1).filter(
        F.col("first") <= n_bytes
    )
    sampled = sampled.withColumn("bytes", F.col("text").cast("binary"))
    snippets = F.transform(
        F.sequence("first", n_bytes.cast("long"), F.lit(step)),
        lambda pos: F.substring("bytes", pos.cast("int"), BOUNDARY_BYTES).cast(
            "string"
        ),
    )
    lowercased = F.translate(
        F.make_valid_utf8("snippet"), string.ascii_uppercase, string.ascii_lowercase
    )
    segment = F.regexp_extract(
        lowercased, f"[{SEPARATORS}{PHRASE_DELIMITERS}]+([^{PHRASE_DELIMITERS}]*)", 1
    )
    words = F.slice(
        F.array_remove(F.split(segment, f"[{SEPARATORS}]"), ""), 1, max_words
    )
    paths = sampled.select("language", F.explode(snippets).alias("snippet")).select(
        F.concat("language", F.concat_ws(" ", words, F.lit(""))).alias("path")
    )
    with staged(paths, "drawn-phrases") as staged_paths:
        boundaries = staged_paths.orderBy("path").filter(
            F.monotonically_increasing_id() % SAMPLES_PER_RANGE == 0
        )
        return boundaries.toArrow()["path"].combine_chunks().unique()


def _build_sorted_ngrams(
    shard: pa.RecordBatch, boundaries: pa.Array, max_words: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return sorted symbol rows (the language and longest n-gram at each word), their range ids and the alphabet."""
    words = WordBuffer.of(shard["text"], SEPARATORS, PHRASE_DELIMITERS)
    boundary_labels, boundary_offsets = split_labels(boundaries)
    languages = shard["language"].cast(pa.large_binary())
    symbols, alphabet = dictionary_encode_labels(
        pa.concat_arrays(
            [boundary_labels, languages, to_binary_array(words.data, words.bounds)]
        )
    )
    boundary_symbols, language_symbols, word_symbols = np.split(
        symbols, [len(boundary_labels), len(boundary_labels) + len(languages)]
    )

    # Sort the boundaries together with the n-grams; each boundary precedes any n-grams equal to it.
    paths = np.zeros((len(boundaries) + len(words), max_words + 1), np.int32)
    paths[: len(boundaries)][
        np.arange(max_words + 1) < np.diff(boundary_offsets)[:, None]
    ] = boundary_symbols
    ngrams = paths[len(boundaries) :]
    n_remaining = count_remaining_words(words.pieces)
    ngrams[:, 0] = np.repeat(language_symbols, np.diff(words.texts))
    for pos in range(max_words):
        ngrams[:, pos + 1] = np.roll(word_symbols, -pos) * (n_remaining > pos)
    order = argsort_paths(paths)
    is_ngram = order >= len(boundaries)
    return paths.take(order[is_ngram], axis=0), np.cumsum(~is_ngram)[is_ngram], alphabet


def _build_transducers(
    paths: np.ndarray, range_ids: np.ndarray, alphabet: pa.Array
) -> pa.RecordBatch:
    """Build one row per range with its arcs in depth-first order, weighted by the number of paths through them."""
    range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    is_new_arc = find_new_arcs(paths)
    is_new_arc[range_starts] = True
    weights = np.zeros(paths.shape, np.int32)
    for depth in range(paths.shape[1]):
        run_starts = np.flatnonzero(is_new_arc[:, depth])
        weights[run_starts, depth] = np.diff(run_starts, append=len(paths))
    arcs = np.flatnonzero(is_new_arc & (paths > 0))
    offsets = np.searchsorted(
        arcs, np.append(range_starts, len(paths)) * paths.shape[1]
    )
    label_bytes, label_offsets = get_byte_buffer(alphabet.take(paths.ravel()[arcs] - 1))
    columns = {
        "depths": to_binary_array((arcs % paths.shape[1]).astype(np.uint8), offsets),
        "labels": to_binary_array(label_bytes, label_offsets[offsets]),
        "weights": to_binary_array(weights.ravel()[arcs], offsets),
    }
    return pa.record_batch(
        {
            "range": range_ids[range_starts],
            **{name: values.cast(pa.binary()) for name, values in columns.items()},
        }
    )


def _merge_transducers(batches: Iterator[pa.RecordBatch]) -> CountAutomaton:
    """Union a range's transducers, summing incrementally so that a phrase found in every shard is stored once."""
    automata: list[CountAutomaton] = []
    for batch in batches:
        depths = get_byte_buffer(batch["depths"])[0]
        weights = get_byte_buffer(batch["weights"])[0].view(np.int32)
        automata.append(
            CountAutomaton.from_preorder(
                depths, split_labels(batch["labels"])[0], weights
            )
        )
        if sum(map(len, automata)) > max(UNSUMMED_ARCS, 2 * len(automata[0])):
            automata = [CountAutomaton.union(automata).summed()]
    return CountAutomaton.union(automata)


def _with_part_counts(
    candidates: DataFrame, counts: DataFrame, parts_per_task: int
) -> DataFrame:
    """Return one row per candidate and part with its ``count``; ``part_no`` orders parts by split, left part first.

    Parts and counts are cogrouped by a hash of their language and first two words. Skewed groups, where many
    candidates share a part, are salted across several tasks, and the counts are replicated to each.
    """
    n_words = F.size("words")
    splits = F.transform(
        F.sequence(F.lit(1), n_words - 1),
        lambda k: F.array(F.slice("words", 1, k), F.slice("words", k + 1, n_words)),
    )
    n_groups = max(
        4 * counts.count() // parts_per_task,
        counts.sparkSession.sparkContext.defaultParallelism,
    )

    def assign_groups(df: DataFrame, words: str, *columns: Column | str) -> DataFrame:
        group = F.pmod(F.xxhash64("lang", F.slice(words, 1, 2)), n_groups)
        return df.select(
            group.alias("group"),
            _encode_path(F.col("lang"), F.col(words)).alias("path"),
            *columns,
        )

    def explode_parts(phrases: DataFrame) -> DataFrame:
        return phrases.filter(n_words > 1).select(
            "*", F.posexplode(F.flatten(splits)).alias("part_no", "part")
        )

    def lookup_counts(parts_table: pa.Table, counts_table: pa.Table) -> pa.Table:
        part_automaton, final_states = CountAutomaton.of_phrases(
            parts_table["path"].combine_chunks(), 1
        )
        count_automaton, _ = CountAutomaton.of_phrases(
            counts_table["path"].combine_chunks(), counts_table["count"].to_numpy()
        )
        part_counts = pa.array(part_automaton.compose(count_automaton)[final_states])
        return parts_table.select(["lang", "phrase", "a", "part_no"]).append_column(
            "count", part_counts
        )

    salts_per_group = (
        assign_groups(explode_parts(counts), "part")
        .groupBy("group")
        .agg(F.ceil(F.count("*") / parts_per_task).alias("salts"))
    )
    candidate_parts = assign_groups(
        explode_parts(candidates),
        "part",
        "lang",
        F.array_join("words", " ").alias("phrase"),
        "a",
        "part_no",
    )
    n_salts = _lookup_by_task(salts_per_group.filter("salts > 1"), F.col("group"), 1)
    candidate_parts = candidate_parts.withColumn(
        "salt", F.pmod(F.xxhash64("phrase"), n_salts)
    )
    replicated_counts = assign_groups(counts, "words", "count").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    cogrouped = candidate_parts.groupBy("group", "salt").cogroup(
        replicated_counts.groupBy("group", "salt")
    )
    return cogrouped.applyInArrow(
        lookup_counts, "lang string, phrase string, a long, part_no int, count long"
    )


def _lookup_by_task(task_values: DataFrame, number: Column, default: int) -> Column:
    """Look up task ``number`` in a table of task ids and values (at most one row per task), or return ``default``."""
    task_ids, values = (col.to_numpy() for col in task_values.toArrow().columns)
    lookup_table = np.full(task_ids.max(initial=0) + 1, default)
    lookup_table[task_ids] = values
    lookup_array = F.from_json(F.lit(str(lookup_table.tolist())), "array<long>")
    return F.coalesce(F.get(lookup_array, number.cast("int")), F.lit(default))

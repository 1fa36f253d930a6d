"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on text normalised to undo obfuscation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    SMALL_SLICE_BYTES,
    column,
    prefix_sums,
    sanitize_text,
    with_arrow_columns,
)
from metricloom.llm.sampling import sample_per_label
from metricloom.llm.words import (
    INVISIBLE,
    SEPARATOR,
    fold_letter,
    normalise_code_points,
)
from metricloom.session import staged

# Cyrillic and Greek letters that resemble Latin letters in either lowercase or uppercase.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεζικμνορτυχ", "abezikmvoptux")),
}
# Leetspeak digits and symbols, mapped to the letters they represent.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "!": "i",
    "$": "s",
    "@": "a",
}
# Common benign phrases that contain an otherwise abusive word.
ALLOWLISTED_PHRASES = (
    "trash can",
    "trash bag",
    "trash bin",
    "pond scum",
    "soap scum",
    "clown fish",
    "idiot proof",
)

# Added to the word count when computing hits per 100 words, so that one match cannot dominate a very short text.
LENGTH_PADDING = 50
# Cap on a single term's hits per 100 words, regardless of how often it is repeated.
MAX_DENSITY = 3.0
STEM_LENGTHS = (4, 5, 6, 7)

_SUBSTITUTION_TABLE = np.array(
    [ord(SUBSTITUTIONS.get(chr(code), chr(code))) for code in range(ord("A"))],
    np.uint32,
)


@dataclass(frozen=True)
class Lexicon:
    """Term weights in log odds of toxicity per hit per 100 words; ``bias`` is the log odds with no matches.

    A term is a word or a phrase, and a trailing ``*`` makes it a prefix match. Matches contained in
    one of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    bias: float = -4.0

    def densities(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, term ID, hit count and length-normalised density of each matching (text, term) pair."""
        normalised_text, offsets, n_words = normalise_texts(texts)
        starts, term_ids = self.matches(normalised_text)
        packed_keys = (np.searchsorted(offsets, starts, "right") - 1) << 32 | term_ids
        packed_keys, hits = np.unique(packed_keys, return_counts=True)
        row_indices = packed_keys >> 32
        return (
            row_indices,
            packed_keys & 0xFFFFFFFF,
            hits,
            np.minimum(
                100 * hits / (n_words[row_indices] + LENGTH_PADDING), MAX_DENSITY
            ),
        )

    def matches(self, normalised_text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset of the leading space and the term ID of each match not covered by an exception."""
        hits = [
            (end - length + 1, end, term_id)
            for end, entries in (
                self._automaton.iter(normalised_text) if len(self._automaton) else ()
            )
            for length, term_id in entries
        ]
        starts, ends, term_ids = np.array(sorted(hits), np.int64).reshape(-1, 3).T
        is_exception = term_ids < 0
        max_exception_ends = np.maximum.accumulate(np.append(-1, ends[is_exception]))
        is_valid = ~is_exception & (
            ends
            > max_exception_ends[np.searchsorted(starts[is_exception], starts, "right")]
        )
        return starts[is_valid], term_ids[is_valid]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [*self.weights, *self.exceptions]
        for index, (entry, pattern) in enumerate(
            zip(entries, _normalise_to_list(pa.array(entries, pa.string())))
        ):
            if pattern.strip():
                pattern = pattern.rstrip() if entry.endswith("*") else pattern
                term_id = index if index < len(self.weights) else -1
                automaton.add_word(
                    pattern, [*automaton.get(pattern, []), (len(pattern), term_id)]
                )
        automaton.make_automaton()
        return automaton


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``n_hits`` (excluding exceptions).

    Each row is scored independently on its full text. Null or empty text is scored from the bias alone.
    """
    weights = np.array(list(lexicon.weights.values()), np.float64)

    def score_batch(texts: pa.Array) -> tuple:
        row_indices, term_ids, hits, densities = lexicon.densities(texts)
        scores = _sigmoid(
            lexicon.bias
            + np.bincount(row_indices, weights[term_ids] * densities, len(texts))
        )
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            np.bincount(row_indices, hits, len(texts)).astype(np.int64),
        )

    return with_arrow_columns(
        documents,
        sanitize_text(text),
        score_batch,
        "score double, predicted int, n_hits long",
        SMALL_SLICE_BYTES,
    )


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 3_000,
    max_terms: int = 2_000,
    exceptions: Iterable[str] = ALLOWLISTED_PHRASES,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
) -> Lexicon:
    """Learn terms, exceptions and weights from at most ``sample_rows`` documents per class (toxic and clean).

    The candidates are the ``max_terms`` words and stems most associated with toxic texts. Bigrams that contain
    a candidate and recur only in the sample's clean texts are added to ``exceptions``. Logistic regression
    then fits the weights and drops candidates that merely co-occur with the predictive terms.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate texts count once.
    If there are no toxic examples, the lexicon is empty and no text is predicted toxic.
    """
    labels_df = labels.select(
        column(key).alias("key"), column(label).cast("int").alias("label")
    )
    sampled_labels_df, population_counts = sample_per_label(
        labels_df.filter(F.col("label").isin(0, 1)), sample_rows
    )
    texts_df = documents.select(
        column(key).alias("key"), sanitize_text(text).alias("text")
    ).join(F.broadcast(sampled_labels_df), "key")
    normalised_df = with_arrow_columns(
        texts_df,
        F.col("text"),
        lambda batch: [_normalise_to_list(batch)],
        "text string",
        SMALL_SLICE_BYTES,
    )
    with staged(
        normalised_df.select("label", "text").distinct(), "toxicity-sample"
    ) as sample_df:
        class_counts = dict(sample_df.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return Lexicon({}, tuple(exceptions))
        # Inverse sampling rate of clean documents relative to toxic ones, which restores the corpus class balance.
        clean_weight = (population_counts[0] / class_counts[0]) / (
            population_counts[1] / class_counts[1]
        )
        candidates = _select_candidate_terms(
            sample_df, class_counts, clean_weight, max_terms
        )
        exceptions = (
            *exceptions,
            *_find_exception_bigrams(sample_df, Lexicon(candidates, ())),
        )
        weights, bias = _fit_weights(
            sample_df, Lexicon(candidates, exceptions), clean_weight
        )
    return Lexicon(
        {
            term: weight
            for term, weight in zip(candidates, weights.tolist())
            if weight > 0
        },
        exceptions,
        bias,
    )


def normalise_texts(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Return all texts as one string of lowercase, single-spaced words, with per-text offsets and word counts.

    Homoglyphs are mapped to Latin letters and invisible characters are removed. Leetspeak digits adjacent to a
    letter are decoded, as are symbols that precede a letter. Symbols that end a word are treated as punctuation.
    """
    codes, offsets = normalise_code_points(texts, _normalise_character)
    symbol_positions = np.flatnonzero(
        (codes != SEPARATOR) & (codes < len(_SUBSTITUTION_TABLE))
    )
    is_run_start = np.diff(symbol_positions, prepend=-2) > 1
    run_ids = np.cumsum(is_run_start) - 1
    has_letter_before = (codes[symbol_positions[is_run_start] - 1] != SEPARATOR)[
        run_ids
    ]
    has_letter_after = (
        codes[symbol_positions[np.roll(is_run_start, -1)] + 1] != SEPARATOR
    )[run_ids]
    symbol_codes = codes[symbol_positions]
    is_digit = (symbol_codes >= ord("0")) & (symbol_codes <= ord("9"))
    codes[symbol_positions] = np.where(
        has_letter_after | (has_letter_before & is_digit),
        _SUBSTITUTION_TABLE[symbol_codes],
        symbol_codes * is_digit,
    )

    is_letter = codes != SEPARATOR
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    codes = np.maximum(codes[keep_mask], np.uint32(ord(" ")))
    n_words = np.diff(np.searchsorted(np.flatnonzero(codes == ord(" ")), offsets)) - 1
    return codes.tobytes().decode("utf-32-le"), offsets, n_words


def _normalise_character(character: str) -> int:
    if character in SUBSTITUTIONS:
        return ord(character)
    # Drop combining marks left after Unicode normalisation, such as stacked diacritics and strikethroughs.
    if "\u0300" <= character <= "\u036f":
        return INVISIBLE
    folded_char = chr(fold_letter(character))
    return ord(HOMOGLYPHS.get(folded_char, folded_char))


def _normalise_to_list(texts: pa.Array) -> list[str]:
    normalised_text, offsets, _ = normalise_texts(texts)
    return [
        normalised_text[start:end]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]


def _select_candidate_terms(
    sample_df: DataFrame,
    class_counts: Mapping[int, int],
    clean_weight: float,
    limit: int,
) -> dict[str, float]:
    """Return words and stems found mostly in toxic texts, more often than chance, with their log-likelihood ratios.

    Terms that match the same words in toxic texts are deduplicated, preferring the fewest clean matches
    and then the longest term. For example, selecting "worthless" does not also select "worth*".
    """
    words_df = sample_df.select(
        "label", F.explode(F.array_distinct(F.split(F.trim("text"), " "))).alias("word")
    )
    word_counts_df = words_df.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    stems = [
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    terms_df = word_counts_df.withColumn(
        "term", F.explode(F.array("word", *stems))
    ).filter("term <> ''")

    toxic = F.col("toxic")
    clean = F.col("clean")
    total = F.col("toxic") + F.col("clean")
    # Words that share a stem are contiguous in sort order, so the minimum and maximum identify the matched set.
    word_range = F.struct(
        F.min(F.when(toxic > 0, F.col("word"))), F.max(F.when(toxic > 0, F.col("word")))
    ).alias("reach")
    term_counts_df = terms_df.groupBy("term").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"), word_range
    )
    most_specific_term = F.max(
        F.struct((-clean).alias("purity"), "term", toxic, clean)
    ).alias("narrowest")
    term_counts_df = (
        term_counts_df.filter(toxic > 0)
        .groupBy("reach")
        .agg(most_specific_term)
        .select("narrowest.*")
    )

    base_rate = class_counts[1] / (class_counts[0] + class_counts[1])
    log_likelihood_ratio = toxic * F.log(toxic / total / base_rate) + F.when(
        clean > 0, clean * F.log(clean / total / (1 - base_rate))
    ).otherwise(0)
    toxic_terms_df = term_counts_df.filter(
        (toxic >= 2) & (toxic >= clean * clean_weight) & (toxic > total * base_rate)
    )
    candidates_df = toxic_terms_df.select(
        "term", log_likelihood_ratio.alias("evidence")
    ).filter("evidence >= 5")
    return dict(
        candidates_df.orderBy(F.desc("evidence"), "term").limit(limit).collect()
    )


def _find_exception_bigrams(sample_df: DataFrame, lexicon: Lexicon) -> list[str]:
    """Return bigrams containing a matched word that occur in at least three clean texts and in no toxic text."""

    def extract_bigrams(text: str) -> list[str]:
        bigrams = set()
        for match_start in lexicon.matches(text)[0].tolist():
            word_end = text.index(" ", match_start + 1)
            bigrams.add(text[text.rfind(" ", 0, match_start) + 1 : word_end].strip())
            bigrams.add(text[match_start : text.find(" ", word_end + 1)].strip())
        return sorted(bigram for bigram in bigrams if " " in bigram)

    bigrams_df = with_arrow_columns(
        sample_df,
        F.col("text"),
        lambda batch: [list(map(extract_bigrams, batch.to_pylist()))],
        "pairs array<string>",
    )
    grouped_bigrams = bigrams_df.select(
        "label", F.explode("pairs").alias("pair")
    ).groupBy("pair")
    exceptions_df = grouped_bigrams.agg(
        F.count("*").alias("n"), F.max("label").alias("label")
    ).filter("label = 0 and n >= 3")
    return sorted(row["pair"] for row in exceptions_df.select("pair").collect())


def _extract_term_features(lexicon: Lexicon, texts: pa.Array) -> tuple:
    row_indices, term_ids, _, densities = lexicon.densities(texts)
    offsets = prefix_sums(np.bincount(row_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, term_ids), pa.ListArray.from_arrays(
        offsets, densities
    )


def _fit_weights(
    sample_df: DataFrame, lexicon: Lexicon, clean_weight: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression with non-negative weights on the sample's sparse document-term matrix.

    Each term's L1 penalty is inversely proportional to its log-likelihood ratio, which favours stronger terms.
    """
    schema = "terms array<int>, densities array<double>"
    features_df = with_arrow_columns(
        sample_df,
        F.col("text"),
        partial(_extract_term_features, lexicon),
        schema,
        SMALL_SLICE_BYTES,
    )
    table = features_df.select(
        "label", "terms", "densities", F.xxhash64("text").alias("order")
    ).toArrow()
    table = table.sort_by([("order", "ascending"), ("label", "ascending")])
    labels = table["label"].to_numpy()
    term_lists = table["terms"].combine_chunks()
    row_indices = term_lists.value_parent_indices().to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    densities = table["densities"].combine_chunks().flatten().to_numpy()
    sample_weights = np.where(labels == 1, 1.0, clean_weight)
    term_scores = np.array(list(lexicon.weights.values()), np.float64)

    weights = np.zeros(len(term_scores))
    bias = math.log(labels.sum() / sample_weights[labels == 0].sum())
    mean_sq_gradients = np.full(len(term_scores), 1e-9)
    mean_sq_bias_gradient = 1e-9
    for _ in range(600):
        errors = sample_weights * (
            _sigmoid(
                bias
                + np.bincount(row_indices, weights[term_ids] * densities, len(labels))
            )
            - labels
        )
        gradients = (
            np.bincount(term_ids, errors[row_indices] * densities, len(weights))
            + 0.003 * weights
            + 2 / term_scores
        )
        mean_sq_gradients = 0.95 * mean_sq_gradients + 0.05 * gradients**2
        mean_sq_bias_gradient = 0.95 * mean_sq_bias_gradient + 0.05 * errors.sum() ** 2
        weights = np.maximum(weights - 0.06 * gradients / np.sqrt(mean_sq_gradients), 0)
        bias -= 0.02 * errors.sum() / math.sqrt(mean_sq_bias_gradient)
    return weights, float(bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))

"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's reference text, using
a suffix automaton of the reference (one transition per byte). Cross entropy is estimated as the phrase
count times the bits needed to encode a reference position. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    column,
    get_byte_buffer,
    segment_sums,
    prefix_sums,
    sanitize_text,
    with_arrow_columns,
)
from metricloom.llm.sampling import sample_per_label

UNDETERMINED_LANGUAGE = "und"

# Parsing is vectorised over fixed-size windows. Each window's start state is predicted from the preceding
# WARMUP_BYTES, and mispredicted windows are reparsed, so these values only affect performance.
WINDOW_BYTES = 512
WARMUP_BYTES = 64

_SPACE = ord(" ")
# Pads the last window of each text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton of one language's reference text. Each row of ``edges`` is (state, byte, next state)."""

    language: str
    reference_bytes: int
    edges: np.ndarray

    def count_phrases(
        self, windows: np.ndarray, continuation_indices: Sequence[int] = ()
    ) -> np.ndarray:
        """Count the phrases that start in each window (a column of the byte matrix).

        Windows in ``continuation_indices`` resume from the previous window's end state.
        A byte that does not occur in the reference counts as its own phrase.
        """
        symbols, table = self._steps()

        def parse(
            byte_rows: np.ndarray, states: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            phrase_counts = np.zeros_like(states)
            for row in byte_rows:
                transitions = table.take(states + symbols.take(row))
                states = transitions >> 1
                phrase_counts = phrase_counts + (transitions & 1)
            return states, phrase_counts

        continuation_indices = np.asarray(continuation_indices, np.int64)
        start_states = np.zeros(windows.shape[1], np.int32)
        start_states[continuation_indices] = parse(
            windows[-WARMUP_BYTES:], start_states
        )[0][continuation_indices - 1]
        end_states, phrase_counts = parse(windows, start_states)
        transitions = memoryview(table)
        for window in continuation_indices.tolist():
            if (state := int(end_states[window - 1])) != start_states[window]:
                count = 0
                for symbol in symbols.take(windows[:, window]).tolist():
                    state, is_new_phrase = divmod(transitions[state + symbol], 2)
                    count += is_new_phrase
                end_states[window], phrase_counts[window] = state, count
        return phrase_counts

    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-symbol mapping and the dense transition table, indexed by state offset plus symbol.

        Each entry is twice the next state's offset, plus 1 if the transition starts a new phrase.
        The table is much larger than the edge list, so only one language's table is held in memory at a time.
        """
        states, edge_bytes, targets = self.edges.T
        alphabet = edge_bytes[states == 0]
        width = len(alphabet) + 2
        symbols = np.ones(256, np.int32)
        symbols[_PADDING] = 0
        symbols[alphabet] = np.arange(2, width)
        restart_row = np.concatenate(
            [[0, 1], targets[states == 0] * width * 2 + 1]
        ).astype(np.int32)
        table = np.tile(restart_row, targets.max() + 1)
        table[states * width + symbols[edge_bytes]] = targets * width * 2 + (
            states == 0
        )
        return symbols, table


def fit_language_model(
    labelled_df: DataFrame,
    *,
    sample_rows: int = 256,
    reference_bytes: int = 2**16,
    max_total_bytes: int = 2**22,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
) -> list[SuffixAutomaton]:
    """Build one automaton per language on the executors, from at most ``sample_rows`` documents each.

    Distinct sampled texts contribute equal shares to a reference of at most ``reference_bytes``.
    ``key`` is only used for sampling. Rows with a null language or no letters are ignored; if no rows
    remain, the model is empty.

    The model is shipped to every task and takes under 36 bytes per reference byte, so a ``ValueError``
    is raised if the combined size of all references could exceed ``max_total_bytes``.
    """
    training_df = labelled_df.select(
        column(key).alias("key"),
        column(language).alias("label"),
        sanitize_text(text).alias("text"),
    )
    sample_df, label_counts = sample_per_label(training_df, sample_rows)
    if len(label_counts) * reference_bytes > max_total_bytes:
        raise ValueError(
            f"{len(label_counts)} languages exceed max_total_bytes; raise it or lower reference_bytes"
        )
    excerpt_start = F.greatest((F.length("text") - reference_bytes) / 2, F.lit(1)).cast(
        "int"
    )
    excerpt = F.substring("text", excerpt_start, reference_bytes)

    def build_automaton(passages: pa.Table) -> pa.Table:
        reference = _build_reference(passages["text"].combine_chunks(), reference_bytes)
        edges = build_suffix_automaton(reference).tobytes()
        return pa.table(
            {"label": passages["label"][:1], "size": [len(reference)], "edges": [edges]}
        )

    passages_df = sample_df.select("label", excerpt.alias("text")).filter(
        F.col("text").rlike(r"\p{L}")
    )
    rows = (
        passages_df.groupBy("label")
        .applyInArrow(build_automaton, "label string, size long, edges binary")
        .collect()
    )
    return [
        SuffixAutomaton(name, n, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, n, edges in sorted(rows)
    ]


def identify_language(
    documents: DataFrame, model: list[SuffixAutomaton], text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``bits_per_byte``, the estimated cross entropy.

    The score is the predicted language's softmax probability over negated, normalised phrase counts.
    Ties resolve to the first language in byte order. Null texts, texts without letters, and all texts
    under an empty model get ``und`` with score 0. Each row is parsed independently and in full.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_arrow_columns(
        documents, sanitize_text(text), partial(_predict, model), schema
    )


def is_identified(min_score: float = 0.5) -> Column:
    """Return whether a language was predicted with a score of at least ``min_score``.

    The default requires it to be at least as likely as all other languages combined.
    """
    return (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (F.col("score") >= min_score)


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the edges of the suffix automaton of ``reference``, whose paths from state 0 match its substrings."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        length.append(length[state] + 1)
        suffix_link.append(0)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = edges[state][byte]
        if length[next_state] == length[state] + 1:
            suffix_link[last] = next_state
            continue
        clone = len(edges)
        edges.append(dict(edges[next_state]))
        length.append(length[state] + 1)
        suffix_link.append(suffix_link[next_state])
        suffix_link[next_state] = suffix_link[last] = clone
        while state >= 0 and edges[state].get(byte) == next_state:
            edges[state][byte] = clone
            state = suffix_link[state]
    rows = [
        (state, byte, target)
        for state, outgoing in enumerate(edges)
        for byte, target in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad texts, collapse runs of ASCII non-letters to a space, and return bytes and offsets."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    data, offsets = get_byte_buffer(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data > 127)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    new_offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return np.maximum(data * is_letter, np.uint8(_SPACE))[keep_mask], new_offsets


def _build_reference(passages: pa.Array, max_bytes: int) -> bytes:
    data, offsets = _normalise_texts(passages)
    texts = {data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])}
    reference = b""
    # Process the shortest texts first so their unused quota is redistributed to longer ones.
    for i, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
        quota = min(
            len(text), math.ceil((max_bytes - len(reference)) / (len(texts) - i))
        )
        start = (len(text) - quota) // 2
        reference += text[start : start + quota]
    return reference


def _build_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one padded window per column, and each text's column offset."""
    window_offsets = prefix_sums(-(-np.diff(offsets) // WINDOW_BYTES))
    padded = np.full(window_offsets[-1] * WINDOW_BYTES, _PADDING, np.uint8)
    for dest, start, end in zip(
        (window_offsets * WINDOW_BYTES).tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        padded[dest : dest + end - start] = data[start:end]
    return np.ascontiguousarray(padded.reshape(-1, WINDOW_BYTES).T), window_offsets


def _predict(model: list[SuffixAutomaton], texts: pa.Array) -> tuple:
    if not model:
        return (
            [UNDETERMINED_LANGUAGE] * len(texts),
            np.zeros(len(texts)),
            [None] * len(texts),
        )
    data, offsets = _normalise_texts(texts)
    windows, window_offsets = _build_windows(data, offsets)
    continuation_indices = np.setdiff1d(np.arange(window_offsets[-1]), window_offsets)
    phrase_counts = np.array(
        [
            segment_sums(
                automaton.count_phrases(windows, continuation_indices), window_offsets
            )
            for automaton in model
        ]
    )
    pointer_bits = np.log2([[automaton.reference_bytes + 1] for automaton in model])
    # A shorter reference needs fewer bits per phrase, but its phrases also tend to cover less of the text.
    bits = phrase_counts * pointer_bits
    min_bits = bits.min(axis=0)
    score = 1 / np.exp((min_bits - bits) / pointer_bits.max()).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    languages = pa.array(
        [*(automaton.language for automaton in model), UNDETERMINED_LANGUAGE]
    )
    predictions = languages.take(np.where(has_letter, bits.argmin(axis=0), len(model)))
    return (
        predictions,
        score * has_letter,
        pa.array(min_bits / np.diff(offsets), mask=~has_letter),
    )

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.llm import language, queries
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    make_documents,
    random_string,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df


@pytest.fixture(scope="module")
def model(spark):
    # One language has ten times as much training text as the others; the imbalance must not bias predictions.
    sizes = {"ka": 400, "lé": 40, "ru": 40}
    rows = [
        (n, random_text(n, sizes[lang], lang), lang, "web")
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    return language.fit_language_model(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, (99, "12", "digits", None), (98, "ka", None, None)],
        )
    )


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@pytest.mark.parametrize("seed", range(20))
def test_automaton_phrase_counts_match_greedy_substring_search(seed):
    reference = b"a" + random_string(seed, list("aab c"), 200).encode()
    automaton = language.SuffixAutomaton(
        "x", len(reference), language.build_suffix_automaton(reference)
    )
    texts = [
        random_string((seed, n), list("aabb cz"), 300).encode().ljust(300, b"a")
        for n in range(10)
    ]
    windows = np.array([list(text) for text in texts], np.uint8).T
    assert automaton.count_phrases(windows).tolist() == [
        count_greedy_phrases(text, reference) for text in texts
    ]


@pytest.mark.parametrize(
    "text",
    [
        random_text(2, 7000).replace("ra ", "RA!! 12 "),
        random_text(1, 300) * 3,
        "kakiku" * 2000,
    ],
    ids=["short matches", "matches across windows", "periodic"],
)
def test_cross_entropy_matches_greedy_search_over_full_text(spark, text):
    reference = f" {random_text(1, 300)} ".encode()
    model = [
        language.SuffixAutomaton(
            "ka", len(reference), language.build_suffix_automaton(reference)
        )
    ]
    (row,) = collect_by_id(
        language.identify_language(make_documents(spark, [text]), model)
    ).values()
    normalized = re.sub("[^a-z]+", " ", f" {text.lower()} ").encode()
    bits = count_greedy_phrases(normalized, reference) * math.log2(len(reference) + 1)
    assert row["bits_per_byte"] == pytest.approx(bits / len(normalized))


def test_fit_uses_requested_reference_size_or_raises(spark):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, random_text(n, 200), f"language {n}", "web") for n in range(40)],
    )
    assert [
        automaton.reference_bytes
        for automaton in language.fit_language_model(docs_df, reference_bytes=500)
    ] == [500] * 40
    with pytest.raises(ValueError, match="40 languages"):
        language.fit_language_model(docs_df, max_total_bytes=2**21)


def test_identifies_language_of_unseen_texts(spark, model):
    assert [automaton.language for automaton in model] == sorted(SYLLABLES)
    expected = list(SYLLABLES) * 10
    texts = [
        random_text(("new", n), 12, lang).upper() for n, lang in enumerate(expected)
    ]
    # The prediction must reflect the whole text, not just its prefix.
    texts.append(random_text(1, 500, "ru") + " " + random_text(2, 5_000, "lé"))
    actual = collect_by_id(
        language.identify_language(make_documents(spark, texts), model).filter(
            language.is_identified()
        )
    )
    assert [actual[n]["lang_pred"] for n in range(len(texts))] == [*expected, "lé"]


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        make_edge_case_documents(spark), "SCORE", "lang_pred"
    )
    result_df = language.identify_language(docs_df, model).select(
        "doc_id", "lang_pred", F.col("score") > 0.9, "`a.b`"
    )
    undetermined = [(doc_id, "und", False, "extra") for doc_id in (1, 2, 3, None)]
    identified = [
        (doc_id, "ru" if doc_id == 6 else "ka", True, "extra")
        for doc_id in (4, 5, 5, 6, 6, None)
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        undetermined + identified, key=str
    )


def test_handles_ties_non_alphabetic_text_and_empty_inputs(spark, model):
    actual = collect_by_id(
        language.identify_language(
            make_documents(spark, ["12 + 3 — ?", "語"]), model[:2]
        )
    )
    assert (actual[0]["lang_pred"], actual[0]["score"]) == ("und", 0)
    identical_automata = [
        language.SuffixAutomaton(lang, model[0].reference_bytes, model[0].edges)
        for lang in "ab"
    ]
    (tied_row,) = collect_by_id(
        language.identify_language(make_documents(spark, ["kaki"]), identical_automata)
    ).values()
    assert (tied_row["lang_pred"], tied_row["score"]) == ("a", 0.5)
    assert language.fit_language_model(make_documents(spark, [])) == []
    assert (
        collect_by_id(language.identify_language(make_documents(spark, ["ka"]), []))[0][
            "lang_pred"
        ]
        == "und"
    )
    assert language.identify_language(make_documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    predictions_df = queries.predicted_languages(spark, input_dir).join(
        queries.read_table(spark, input_dir, "documents"), "doc_id"
    )
    metrics = (
        predictions_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"))
        .first()
    )
    assert metrics[0] >= 0.98 and 200 < metrics[1] < 300

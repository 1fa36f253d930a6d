import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricloom.llm import queries, toxicity
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_string,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import data_dir, make_df

# Synthetic lexicon: "blost" and any word with the prefix "snarv" are toxic terms.
LEXICON = toxicity.Lexicon(
    {"blost": 3.0, "snarv*": 3.0, "go away": 1.0}, ["blost furnace"], bias=-4.0
)
LABELS_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATED_TERMS = ["BLOST!!", "bl0st", "8l05t", "blo$t$$$", "5n4rving", "go,\n away"]
# Unicode variants: Cyrillic homoglyphs, full-width letters, a zero-width space and strikethrough.
OBFUSCATED_TERMS += [
    "bl\u043e\u0455\u0442",
    "ＢＬＯＳＴ",
    "bl\u200bost",
    "b\u0336l\u0336o\u0336s\u0336t\u0336",
]


def count_lexicon_hits(text: str) -> int:
    return int(LEXICON.densities(pa.array([text]))[2].sum())


@pytest.mark.parametrize("text", OBFUSCATED_TERMS)
def test_detects_obfuscated_terms(text):
    assert count_lexicon_hits(f"you {text} you") == 1


@pytest.mark.parametrize(
    "text", ["blosts", "oblost", "unsnarv", "81057", "a Blost, furnace", "b lost", ""]
)
def test_other_words_and_exceptions_do_not_match(text):
    assert count_lexicon_hits(text) == 0


def test_exceptions_suppress_only_overlapping_hits_and_phrases_do_not_span_documents():
    assert count_lexicon_hits("blost blost furnace blost") == 2
    assert LEXICON.densities(pa.array(["go", "away blost", "furnace"]))[0].tolist() == [
        1
    ]


def test_scores_are_normalised_by_length_and_cover_the_whole_text(spark):
    texts = [
        f"{random_text(1, 48)} blost snarvy",
        f"{random_text(1, 948)} blost snarvy",
        random_text(2, 50_000) + " blost" * 1_000,
    ]
    actual = collect_by_id(
        toxicity.score_toxicity(make_documents(spark, texts), LEXICON)
    )
    assert actual[0]["score"] == pytest.approx(1 / (1 + math.exp(4 - 6 * 100 / 100)))
    assert [(actual[n]["predicted"], actual[n]["n_hits"]) for n in range(3)] == [
        (1, 2),
        (0, 2),
        (1, 1_000),
    ]


def plain_score(text: str) -> tuple[float, int]:
    """Return the score and hit count for LEXICON using a pure-Python reference implementation."""

    def decode_leetspeak(match: re.Match) -> str:
        letter_before = normalised[match.start() - 1].isalpha()
        letter_after = normalised[match.end()].isalpha()
        chars = match[0] if letter_after else re.sub(r"\D", " ", match[0])
        return (
            chars.translate(str.maketrans(toxicity.SUBSTITUTIONS))
            if letter_before or letter_after
            else chars
        )

    normalised = (
        f" {text} ".lower()
        .replace("\u200b", "")
        .translate(str.maketrans(toxicity.HOMOGLYPHS))
    )
    words = re.findall(r"[a-z0-9]+", re.sub(r"[0-9!$@]+", decode_leetspeak, normalised))
    bigrams = list(zip(words, [*words[1:], ""]))
    counts = {
        "blost": sum(
            word == "blost" and next_word != "furnace" for word, next_word in bigrams
        ),
        "snarv*": sum(word.startswith("snarv") for word in words),
        "go away": bigrams.count(("go", "away")),
    }
    log_odds = -4 + sum(
        LEXICON.weights[term] * min(100 * n / (len(words) + 50), 3)
        for term, n in counts.items()
    )
    return 1 / (1 + math.exp(-log_odds)), sum(counts.values())


def test_scores_match_reference_implementation(spark):
    fragments = [
        "blost",
        "BL0$T",
        "bl\u043e\u0455\u0442",
        "5n4rv",
        "furnace",
        "go",
        "@way",
        "kaki ",
        "42",
        "!",
        "\u200b",
    ]
    texts = [
        random_string(seed, fragments + [" "] * 8 + [",", "\n"], 20 + seed)
        for seed in range(400)
    ]
    actual = collect_by_id(
        toxicity.score_toxicity(make_documents(spark, texts), LEXICON)
    )
    expected = list(map(plain_score, texts))
    assert [actual[doc_id]["n_hits"] for doc_id in range(400)] == [
        n_hits for _, n_hits in expected
    ]
    assert [actual[doc_id]["score"] for doc_id in range(400)] == pytest.approx(
        [score for score, _ in expected]
    )
    assert {row["predicted"] for row in actual.values()} == {0, 1}


def test_handles_edge_case_rows_and_empty_input(spark):
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(make_edge_case_documents(spark), "score", "predicted"),
        LEXICON,
    )
    assert [
        tuple(row)
        for row in scored_df.select(F.round("score", 3), "predicted").collect()
    ] == [(0.018, 0)] * 10
    assert toxicity.score_toxicity(make_documents(spark, []), LEXICON).isEmpty()


def test_fit_lexicon_learns_terms_and_exceptions(spark):
    def make_text(doc_id: int) -> str:
        words = random_words(doc_id, 60)
        rng = random.Random(doc_id)
        if doc_id % 5 == 0:
            words[7], words[30] = "blost", "snarv" + rng.choice(
                ["y", "ed", "ing", "ola", "ik"]
            )
        elif doc_id % 25 == 1:
            words[9] = "blost furnace"
        return " ".join(words)

    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    lexicon = toxicity.fit_lexicon(
        make_documents(spark, [*map(make_text, range(300)), None]),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert "blost furnace" in lexicon.exceptions
    unseen_texts = [
        make_text(1_000),
        make_text(1_001),
        make_text(1_002),
        f"{random_text(1, 30)} bl0st snarvester",
    ]
    actual = collect_by_id(
        toxicity.score_toxicity(make_documents(spark, unseen_texts), lexicon)
    )
    assert [actual[n]["predicted"] for n in range(4)] == [1, 0, 0, 1]


def test_max_terms_does_not_limit_exceptions(spark):
    benign_phrases = [
        f"blost {noun}" for noun in ("furnace", "freezer", "radius", "shield")
    ]

    def make_text(doc_id: int) -> str:
        suffix = (
            "blost"
            if doc_id % 4 == 0
            else benign_phrases[doc_id // 20 % 4] if doc_id % 20 == 1 else ""
        )
        return f"{random_text(doc_id, 40)} {suffix}"

    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(320)]
    )
    lexicon = toxicity.fit_lexicon(
        make_documents(spark, list(map(make_text, range(320)))), labels_df, max_terms=1
    )
    assert len(lexicon.weights) == 1 and set(benign_phrases) <= set(lexicon.exceptions)


def test_learned_terms_do_not_match_benign_words_with_shared_prefix(spark):
    def make_text(doc_id: int) -> str:
        suffix = (
            "grumblewort plonk"
            if doc_id % 10 == 0
            else "plonk" if doc_id % 5 == 0 else "plonkery"
        )
        return (
            f"{random_text(doc_id, 40)} {suffix} {'grumblewort' * (doc_id % 15 == 0)}"
        )

    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(200)]
    )
    lexicon = toxicity.fit_lexicon(
        make_documents(spark, list(map(make_text, range(200)))), labels_df
    )
    unseen_texts = [
        f"{random_text(1, 40)} {f'{word} ' * 3}"
        for word in ("plonk", "plonkery", "plonge", "grumble", "grumpy")
    ]
    actual = collect_by_id(
        toxicity.score_toxicity(make_documents(spark, unseen_texts), lexicon)
    )
    assert [actual[n]["n_hits"] for n in range(5)] == [3, 0, 0, 0, 0]
    assert actual[0]["predicted"] == 1


def test_insufficient_labels_yield_empty_lexicon_and_no_toxic_predictions(spark):
    df = make_documents(spark, ["blost", "kaki"])
    for labels in ([], [(0, 1), (1, 0)]):
        lexicon = toxicity.fit_lexicon(df, make_df(spark, LABELS_SCHEMA, labels))
        assert lexicon.weights == {}
    empty_lexicon = toxicity.Lexicon({}, ())
    assert toxicity.score_toxicity(df, empty_lexicon).filter("predicted = 1").isEmpty()


def test_held_out_recall_and_precision(spark):
    input_dir = data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    confusion_matrix = {
        tuple(row[:2]): row[2]
        for row in scored_df.filter("held_out")
        .groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix.get(
        (1, 0), 0
    ) and confusion_matrix[1, 1] >= 19 * confusion_matrix.get((0, 1), 0)

import re
from collections import Counter

from metricloom.llm import queries, repetition
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_string,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_dir

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    dup_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def find_repeated_positions(n: int, include_first: bool) -> set[int]:
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        first_starts = {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        starts = [
            s
            for s, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or s > first_starts[ngram])
        ]
        return {start + offset for start in starts for offset in range(n)}

    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(dup_lines),
        "dup_line_chars": sum(map(len, WORD_PATTERN.findall(" ".join(dup_lines)))),
        "n_repeat_words": len(find_repeated_positions(8, True)),
        **{
            f"dup_{n}gram_chars": sum(
                len(words[p]) for p in find_repeated_positions(n, False)
            )
            for n in repetition.NGRAM_LIMITS
        },
    }


def assert_counts(actual: dict, texts: dict) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = compute_expected_counts(text)
        assert {name: actual[doc_id][name] for name in expected} == expected, text
        too_repetitive = 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
        assert actual[doc_id]["base_failed"] == (
            expected["n_words"] < 20 or too_repetitive
        )
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


def test_counts_match_reference_implementation(spark):
    fragments = [
        "a ",
        "a ",
        "a a a ",
        "é😀 ",
        "b",
        "\n",
        "a b\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "#|",
        "  ",
    ]
    texts = [random_string(seed, fragments[: 3 + seed % 11], 90) for seed in range(400)]
    assert_counts(
        collect_by_id(repetition.apply_repetition_rules(make_documents(spark, texts))),
        dict(enumerate(texts)),
    )


def test_repetition_query_matches_reference_implementation(spark):
    input_dir = data_dir("sf0.001")
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            queries.read_table(spark, input_dir, "documents")
        ).items()
    }
    assert_counts(collect_by_id(queries.repetition_verdicts(spark, input_dir)), texts)


def test_each_rule_enforces_its_threshold(spark):
    def make_distinct_words(start: int, n: int) -> str:
        return " ".join(f"w{i:03}" for i in range(start, start + n))

    cases = {
        make_distinct_words(0, 19): "too_short",
        make_distinct_words(0, 20): None,
        f"{make_distinct_words(0, 16)} {make_distinct_words(100, 68)} {make_distinct_words(0, 16)}": "repeated_windows",
        "a\n" * 5 + make_distinct_words(0, 60): "dup_lines",
        "\n".join(
            [
                "x" * 200,
                make_distinct_words(0, 20),
                make_distinct_words(20, 20),
                "x" * 200,
            ]
        ): "dup_line_chars",
        f"{make_distinct_words(0, 5)} {make_distinct_words(100, 23)} {make_distinct_words(0, 5)}": "dup_5gram_chars",
        f"{make_distinct_words(0, 10)} {make_distinct_words(100, 79)} {make_distinct_words(0, 10)}": "dup_10gram_chars",
        f"{make_distinct_words(0, 10)} {make_distinct_words(100, 80)} {make_distinct_words(0, 10)}": None,
    }
    actual = collect_by_id(
        repetition.apply_repetition_rules(make_documents(spark, list(cases)))
    )
    assert [(actual[n]["failed_rule"], actual[n]["kept"]) for n in range(8)] == [
        (rule, not rule) for rule in cases.values()
    ]


def test_handles_edge_case_rows(spark):
    result_df = repetition.apply_repetition_rules(
        with_conflicting_columns(make_edge_case_documents(spark), "kept", "n_words")
    )
    actual = sorted(map(tuple, result_df.select("n_words", "kept").collect()))
    assert actual == [(0, False)] * 4 + [(40, True)] * 5 + [(150_000, True)]
    assert repetition.apply_repetition_rules(make_documents(spark, [])).isEmpty()


def test_duplicates_across_rows_do_not_count_as_repetition(spark):
    assert (
        repetition.apply_repetition_rules(
            make_documents(spark, [random_text(1, 50)] * 3).coalesce(1)
        )
        .filter("kept")
        .count()
        == 3
    )

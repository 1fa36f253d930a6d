import random

import numpy as np
import pyarrow as pa
import pytest

from metricloom.llm import decontamination, queries, seeds
from metricloom.llm.words import hash_words
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import data_dir, make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def plain_score(item: list[int], window: list[int]) -> int:
    row, best = [0] * (len(window) + 1), 0
    for word in item:
        prev_row, row = row, [0]
        for pos, window_word in enumerate(window):
            row.append(
                max(
                    0,
                    prev_row[pos] + (2 if word == window_word else -1),
                    prev_row[pos + 1] - 1,
                    row[-1] - 1,
                )
            )
        best = max(best, *row)
    return best


def test_smith_waterman_matches_reference_implementation():
    rng = random.Random(1)
    items, windows = (
        [rng.choices(range(4), k=rng.randint(1, n)) for _ in range(300)]
        for n in (20, 50)
    )
    scores, starts, ends = decontamination.smith_waterman(
        pa.array(items), pa.array(windows)
    ).tolist()
    assert scores == list(map(plain_score, items, windows))
    assert scores == [
        plain_score(i, w[start:end])
        for i, w, start, end in zip(items, windows, starts, ends)
    ]


def test_word_hashes_ignore_position_case_and_punctuation():
    hashes, offsets = hash_words(
        pa.array(["Café — naïve", "", "“CAFÉ”na\u00adïve!", "中文 ab ba"])
    )
    assert offsets.tolist() == [0, 2, 2, 4, 8]
    assert (
        hashes[:2].tolist()
        == hashes[2:4].tolist()
        == hash_words(pa.array(["café naïve"]))[0].tolist()
    )
    assert len(set(hashes.tolist())) == 6


def test_detects_exact_edited_and_repeated_copies_without_false_positives(spark):
    item = random_words("item", 40, "lé")
    long_item = random_words("long", 300, "lé")
    with_substitutions = [
        "other" if pos % 5 == 4 else word for pos, word in enumerate(item)
    ]
    with_indels = [*item[:10], "and", "also", *item[10:22], *item[25:]]
    inserts = [
        item,
        [word.upper() + "," for word in item],
        with_substitutions,
        with_indels,
        long_item[100:120],
        item[:5],
        [],
    ]
    texts = [
        f"{random_text(n, 30)} {' '.join(insert)} {random_text(-n, 30)}"
        for n, insert in enumerate(inserts)
    ]
    texts += [
        " ".join(random.Random(1).sample(item, 40)),
        f"{random_text(1, 60_000)} {' '.join(item)}",
    ]
    # Duplicate one edited copy so that it makes up well over a third of the corpus.
    texts += [texts[2]] * 200
    item_rows = [
        (1, " ".join(item)),
        (2, " ".join(long_item)),
        (3, None),
        (4, ""),
        (5, "ka"),
        (1, " ".join(item)),
    ]
    matches_df = decontamination.find_contamination(
        make_documents(spark, texts), make_df(spark, ITEMS_SCHEMA, item_rows)
    )
    actual = {row["doc_id"]: tuple(row)[1:] for row in matches_df.collect()}
    assert sorted(actual) == [0, 1, 2, 3, 4, *range(8, 209)]
    assert actual[0] == actual[1] == (1, 80, 1.0, 30, 40)
    assert actual[2] == actual[208] == (1, 57, 57 / 80, 30, 39)
    assert actual[3] == (1, 69, 69 / 80, 30, 39)
    assert actual[4] == (2, 40, 40 / 600, 30, 20)
    assert actual[8] == (1, 80, 1.0, 60_000, 40)


@pytest.mark.parametrize("own_surroundings", [False, True])
def test_detects_large_groups_of_edited_or_partial_copies(spark, own_surroundings):
    # The items and their edits are synthetic test data.
    items = [random_words(f"item {i}", 40, "lé") for i in range(3)]
    inserts = [
        ["other" if pos % 5 == 4 else word for pos, word in enumerate(items[0])],
        ["other" if pos % 4 == 3 else word for pos, word in enumerate(items[1])],
        items[2][10:30],
    ]
    context_seeds = range(900) if own_surroundings else [0] * 900
    texts = [
        f"{random_text(n, 30)} {' '.join(inserts[doc_id % 3])} {random_text(-n, 30)}"
        for doc_id, n in enumerate(context_seeds)
    ]
    texts += [random_text(f"clean {n}", 100) for n in range(20)]
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    matches = (
        decontamination.find_contamination(make_documents(spark, texts), items_df)
        .select("doc_id", "item_id", "score")
        .collect()
    )
    assert len(matches) == 900
    assert sorted(map(tuple, matches)) == [
        (doc_id, doc_id % 3, (57, 51, 40)[doc_id % 3]) for doc_id in range(900)
    ]


def test_repetitive_item_is_fully_aligned(spark):
    repeated_phrase = random_text("refrain", 4, "lé")
    item = " ".join([repeated_phrase] * 30)
    texts = [
        f"{random_text(1, 300)} {item} {random_text(2, 300)}",
        " ".join([repeated_phrase] * 500),
        f"{random_text(3, 30)} {repeated_phrase}",
    ]
    matches_df = decontamination.find_contamination(
        make_documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    actual = collect_by_id(matches_df)
    assert {
        doc_id: (row["score"], row["n_words"]) for doc_id, row in actual.items()
    } == {0: (240, 120), 1: (240, 120)}
    assert actual[0]["first_word"] == 300


@pytest.mark.parametrize("n_items", [16, 17, 100])
def test_shared_passage_matches_every_item_containing_it(spark, n_items):
    # The passage and the questions are synthetic test data.
    passage = random_text("passage", 120, "lé")
    item_rows = [
        (item_id, f"{passage} {random_text(f'question {item_id}', 12, 'ru')}")
        for item_id in range(n_items)
    ]
    texts = [
        f"{random_text(1, 30)} {passage} {random_text(2, 30)}",
        item_rows[3][1],
        random_text(3, 180),
    ]
    matches = decontamination.find_contamination(
        make_documents(spark, texts), make_df(spark, ITEMS_SCHEMA, item_rows)
    ).collect()
    passage_only_matches = sorted(
        tuple(row)[1:] for row in matches if row["doc_id"] == 0
    )
    assert passage_only_matches == [
        (item_id, 240, 240 / 264, 30, 120) for item_id in range(n_items)
    ]
    assert [
        (row["doc_id"], row["item_id"]) for row in matches if row["similarity"] == 1
    ] == [(1, 3)]
    assert len(matches) == 2 * n_items


def test_chain_scores_match_max_subarray_containing_each_hit():
    rng = random.Random(2)
    hits = sorted(
        (60 * row + rng.randrange(50), rng.randint(1, 7), row)
        for row in range(30)
        for _ in range(7)
    )
    covered = {pos + offset for pos, width, _ in hits for offset in range(width)}
    position_scores = [2 if pos in covered else -1 for pos in range(60 * 30)]
    expected = [
        max(
            sum(position_scores[start:end])
            for start in range(60 * row, pos + 1)
            for end in range(pos + 1, 60 * row + 61)
        )
        for pos, _, row in hits
    ]
    assert seeds.compute_chain_scores(*np.array(hits).T).tolist() == expected


# Synthetic edit patterns. Each maps the word at a given position in an item to its replacement words.
EDITS = {
    "every third replaced": lambda rng, pos, word: ["other" if pos % 3 == 2 else word],
    "every third deleted": lambda rng, pos, word: [word] * (pos % 3 != 2),
    "one added after every second": lambda rng, pos, word: [word]
    + ["other"] * (pos % 2),
    "one added after each": lambda rng, pos, word: [word, "other"],
    "a quarter replaced": lambda rng, pos, word: [
        "other" if rng.random() < 0.25 else word
    ],
    "a third edited": lambda rng, pos, word: rng.choice(
        [[word]] * 6 + [[], ["other"], [word, "other"]]
    ),
}


@pytest.mark.parametrize("items_per_passage", [1, 12])
def test_recall_against_all_pairs_alignment(spark, items_per_passage):
    rng = random.Random(items_per_passage)
    passages = [
        random_words(f"passage {n}", rng.randint(12, 60), "lé") for n in range(24)
    ]
    items = [
        [*passage, f"q{n}", f"a{n}"]
        for passage in passages
        for n in range(items_per_passage)
    ]
    cases = [(name, passage) for name in EDITS for passage in passages]
    edited = [
        [word for pair in enumerate(passage) for word in EDITS[name](rng, *pair)]
        for name, passage in cases
    ]
    texts = [
        [*random_words(n, rng.randrange(40)), *copy, *random_words(-n, 20)]
        for n, copy in enumerate(edited)
    ]

    word_ids = {
        word: n
        for n, word in enumerate({word for text in (*items, *texts) for word in text})
    }
    item_lists, text_lists = (
        pa.array([list(map(word_ids.get, text)) for text in side])
        for side in (items, texts)
    )
    doc_ids, item_ids = np.divmod(np.arange(len(texts) * len(items)), len(items))
    scores = decontamination.smith_waterman(
        item_lists.take(item_ids), text_lists.take(doc_ids)
    )[0]
    scored_pairs = zip(doc_ids.tolist(), item_ids.tolist(), scores.tolist())
    expected = {
        (doc_id, item_id): score
        for doc_id, item_id, score in scored_pairs
        if score >= max(min(len(items[item_id]), 26), 12)
    }

    items_df = make_df(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    matches = decontamination.find_contamination(
        make_documents(spark, list(map(" ".join, texts))), items_df
    ).collect()
    actual = {(row["doc_id"], row["item_id"]): row["score"] for row in matches}
    assert actual.items() <= expected.items()
    for name in EDITS:
        expected_pairs = [pair for pair in expected if cases[pair[0]][0] == name]
        assert len(expected_pairs) >= 12 and sum(
            pair in actual for pair in expected_pairs
        ) >= 0.9 * len(expected_pairs), name


@pytest.mark.parametrize("n_items", [100, 1_000])
def test_boilerplate_phrases_do_not_trigger_alignment(spark, monkeypatch, n_items):
    alignment_counts = []
    original_with_alignments = decontamination._with_alignments
    monkeypatch.setattr(
        decontamination,
        "_with_alignments",
        lambda df: alignment_counts.append(df.count()) or original_with_alignments(df),
    )
    # The questions are synthetic test data. The last item is short enough to appear verbatim within the phrase.
    phrase = "which of the following statements is not true of the text"
    item_rows = [
        (n, f"{phrase} {random_text(f'question {n}', 30, 'lé')}")
        for n in range(n_items)
    ] + [(-1, "not true of")]
    texts = [
        f"{random_text(n, 30)} {phrase[: (22, 36)[n % 2]]} {random_text(-n, 30)}"
        for n in range(1_000)
    ]
    texts += [item_rows[7][1], phrase]
    matches_df = decontamination.find_contamination(
        make_documents(spark, texts), make_df(spark, ITEMS_SCHEMA, item_rows)
    )
    assert sorted(row[:2] for row in matches_df.collect()) == [
        (1_000, -1),
        (1_000, 7),
        (1_001, -1),
    ]
    assert alignment_counts[0] <= 20


def test_short_items_are_reported_as_skipped_or_matched_in_full(spark):
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, "Yes."), (2, "blue whale"), (3, None), (4, "a blue whale sings")],
    )
    docs_df = make_documents(
        spark, ["Oh, yes!", "The Blue Whale", "blue, not a whale", "yesterday"]
    )
    skipped = (
        decontamination.find_skipped_items(items_df)
        .select("item_id", "n_words")
        .collect()
    )
    assert sorted(map(tuple, skipped)) == [(1, 1), (2, 2), (3, 0)]
    rules = decontamination.MatchRules(min_item_words=1)
    assert [
        row["item_id"]
        for row in decontamination.find_skipped_items(items_df, rules).collect()
    ] == [3]
    matches = decontamination.find_contamination(docs_df, items_df, rules).collect()
    assert sorted(map(tuple, matches)) == [(0, 1, 2, 1.0, 1, 1), (1, 2, 4, 1.0, 1, 2)]


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        make_edge_case_documents(spark),
        "contaminated",
        "item_id",
        "document",
        "similarity",
    )
    item_rows = [
        (None, random_text(5, 20)),
        (7, random_text(8, 40)),
        (8, random_text(8, 40)),
    ]
    matches_df = decontamination.find_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, item_rows)
    )
    flagged_df = decontamination.flag_contaminated(docs_df, matches_df).filter(
        "contaminated"
    )
    actual = sorted(
        map(tuple, flagged_df.select("doc_id", "n_items", "item_id").collect()), key=str
    )
    assert actual == [(5, 1, None)] * 2 + [(None, 2, 8)] * 2
    clean_df = decontamination.drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == 6


def test_empty_inputs_return_no_matches(spark):
    assert decontamination.find_contamination(
        make_documents(spark, [random_text(1, 30)]), make_df(spark, ITEMS_SCHEMA, [])
    ).isEmpty()
    assert decontamination.find_contamination(
        make_documents(spark, []),
        make_df(spark, ITEMS_SCHEMA, [(1, random_text(1, 30))]),
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark):
    input_dir = data_dir("sf0.01")
    items = [
        " ".join(row["text"].split())
        for row in queries.read_table(spark, input_dir, "benchmark").collect()
    ]
    docs_by_id = collect_by_id(queries.read_table(spark, input_dir, "documents"))
    verbatim_ids = {
        doc_id
        for doc_id, row in docs_by_id.items()
        if any(item in " ".join(row["text"].split()) for item in items)
    }
    actual = collect_by_id(queries.benchmark_contamination(spark, input_dir))
    flagged_ids = {doc_id for doc_id, row in actual.items() if row["contaminated"]}
    assert (
        actual.keys() == docs_by_id.keys()
        and verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )

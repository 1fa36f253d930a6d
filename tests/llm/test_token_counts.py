import os
import random
from functools import cache

import pytest
from tokenizers import Tokenizer

from metricloom.llm import token_counts
from metricloom.llm.bpe import Vocabulary
from metricloom.llm.leaves import LeafSplitter
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_string,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df

EDITS_SCHEMA = "doc_id bigint, seq bigint, start bigint, n_deleted int, inserted string"
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "É",
    " ",
    " ",
    " ",
    "\n",
    "\n",
    "'s",
    "'",
    "12",
    ".",
    "\u0301",
    "😀",
    "<|endoftext|>",
    "<|",
]
# Fragments without spaces, including characters that Unicode normalisation composes, decomposes or expands.
UNSPACED_FRAGMENTS = [
    *"中文的字。aeqzİ7²'=!{\"\t\t\r\u3000\u0301\u0338\u0958\u1100\u1161\u11a8가😀",
    "re",
    "<|endoftext|>",
    "<|",
]
TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


@cache
def library(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def count(text: str, file: str = "byte_bpe_50k.json") -> int:
    return len(library(file).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "pieces", [TEXT_FRAGMENTS, UNSPACED_FRAGMENTS], ids=["spaced", "unspaced"]
)
@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_incremental_counts_match_full_reencoding(spark, tmp_path, file, pieces):
    vocabulary = Vocabulary.load(file)
    rng = random.Random(file)
    texts = [random_string(seed, pieces, 900) for seed in range(60)] + [""]
    index_df = token_counts.index_tokens(make_documents(spark, texts), vocabulary)
    for batch in range(2):
        previous_texts, edits = list(texts), []
        for seq in range(1_500):
            doc_id = rng.randrange(len(texts))
            start = rng.randint(0, len(texts[doc_id]))
            n_deleted = rng.choice([0, 0, 1, 2, 30, 700])
            inserted = random_string(
                (batch, seq), pieces, rng.choice([0, 1, 2, 2, 5, 900])
            )
            texts[doc_id] = (
                texts[doc_id][:start] + inserted + texts[doc_id][start + n_deleted :]
            )
            edits.append((doc_id, seq, start, n_deleted, inserted))
        rng.shuffle(edits)
        token_counts.apply_edits(
            index_df, make_df(spark, EDITS_SCHEMA, edits), vocabulary
        ).write.parquet(f"{tmp_path}/{batch}")
        index_df = spark.read.parquet(f"{tmp_path}/{batch}")
        for doc_id, row in collect_by_id(index_df).items():
            assert (row["text"], row["n_tokens"]) == (
                texts[doc_id],
                count(texts[doc_id], file),
            )
            assert row["token_change"] == row["n_tokens"] - count(
                previous_texts[doc_id], file
            )
            for tree in (row["length_tree"], row["token_tree"]):
                assert all(
                    tree[node] == tree[2 * node] + tree[2 * node + 1]
                    for node in range(1, len(tree) // 2)
                )


def test_handles_edge_case_rows_and_reencodes_only_near_edits(spark, vocabulary):
    index_df = token_counts.index_tokens(
        with_conflicting_columns(make_edge_case_documents(spark), "n_tokens", "seq"),
        vocabulary,
    )
    edits = [
        (1, None, None, None, "was null"),
        (2, 1, -9, -1, "b"),
        (2, 1, -9, -1, "b"),
        (2, 1, 99, 99, "c"),
        (3, 0, 0, 10**9, None),
        (4, 0, 400_000, 3, "xyz"),
        (77, 0, 0, 0, "no document"),
        (None, 0, 0, 0, "no key"),
    ]
    edited_rows = token_counts.apply_edits(
        index_df, make_df(spark, EDITS_SCHEMA, edits), vocabulary
    ).collect()
    assert sorted((row["doc_id"] for row in edited_rows), key=str) == [
        1,
        2,
        3,
        4,
        5,
        6,
        None,
        None,
    ]
    assert all(row["n_tokens"] == count(row["text"]) for row in edited_rows)
    rows_by_id = {row["doc_id"]: row for row in edited_rows}
    assert [rows_by_id[doc_id]["text"] for doc_id in (1, 2, 3, 5)] == [
        "was null",
        "bc",
        "",
        random_text(5, 40),
    ]
    assert (
        0 < rows_by_id[4]["encoded_chars"] < 3 * token_counts.LEAF_CHARS
        and rows_by_id[5]["encoded_chars"] == 0
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_tokens_do_not_span_leaf_boundaries(monkeypatch, file):
    monkeypatch.setattr("metricloom.llm.leaves.LEAF_CHARS", 1)
    splitter = LeafSplitter(Vocabulary.load(file))
    texts = [
        random_string(seed, UNSPACED_FRAGMENTS + TEXT_FRAGMENTS, 60) + "."
        for seed in range(600)
    ]
    leaves_per_text = list(map(splitter.split, texts))
    assert sum(map(len, leaves_per_text)) > 8 * len(texts)
    for text, leaves in zip(texts, leaves_per_text):
        assert sum(
            splitter.count(leaves, [leaf[:1] for leaf in (*leaves[1:], "")])
        ) == count(text, file), leaves


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_long_unspaced_text_is_reencoded_only_near_edit(spark, file):
    vocabulary = Vocabulary.load(file)
    rng = random.Random(1)
    chinese_text = "".join(chr(rng.randint(0x4E00, 0x5600)) for _ in range(280_000))
    texts = [
        chinese_text,
        "".join(f'\t\t"key{number}":{number},\n' for number in range(15_000)),
    ]
    index_df = token_counts.index_tokens(make_documents(spark, texts), vocabulary)
    edits_df = make_df(
        spark, EDITS_SCHEMA, [(doc_id, 0, 140_000, 2, "新x") for doc_id in range(2)]
    )
    rows_by_id = collect_by_id(token_counts.apply_edits(index_df, edits_df, vocabulary))
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id]["n_tokens"] == count(
            f"{text[:140_000]}新x{text[140_002:]}", file
        )
        assert 0 < rows_by_id[doc_id]["encoded_chars"] < 3 * token_counts.LEAF_CHARS


def test_repeated_inserts_at_same_offset_keep_leaves_small_and_trees_compact(
    spark, vocabulary
):
    text = random_text(1, 20_000)
    insertions = [f"{random_text(seq, 2)} " for seq in range(20_000)]
    index_df = token_counts.index_tokens(make_documents(spark, [text]), vocabulary)
    edits_df = make_df(
        spark,
        EDITS_SCHEMA,
        [(0, seq, 50_000, 0, inserted) for seq, inserted in enumerate(insertions)],
    )
    (row,) = token_counts.apply_edits(index_df, edits_df, vocabulary).collect()
    expected = text[:50_000] + "".join(insertions[::-1]) + text[50_000:]
    assert (row["text"], row["n_tokens"]) == (expected, count(expected))
    leaf_lengths = row["length_tree"][len(row["length_tree"]) // 2 :]
    assert max(leaf_lengths) < 5 * token_counts.LEAF_CHARS and len(
        leaf_lengths
    ) <= 4 * sum(map(bool, leaf_lengths))
    assert (
        row["encoded_chars"] < len(expected) - len(text) + 3 * token_counts.LEAF_CHARS
    )


def test_other_columns_pass_through(spark, vocabulary):
    df = with_conflicting_columns(
        make_documents(spark, ["one", "two"]), "kept", "key", "start"
    )
    df = df.selectExpr(
        "*", "map('k', array(doc_id)) as tags", "timestamp_millis(doc_id) as seen"
    )
    edits_df = make_df(spark, EDITS_SCHEMA, [(1, 0, 0, 1, "")])
    edited_df = token_counts.apply_edits(
        token_counts.index_tokens(df, vocabulary), edits_df, vocabulary
    )
    actual = collect_by_id(edited_df)
    expected = collect_by_id(df)
    expected[1]["text"] = "wo"
    assert {
        doc_id: {name: row[name] for name in df.columns}
        for doc_id, row in actual.items()
    } == expected


def test_handles_empty_input(spark, vocabulary):
    index_df = token_counts.index_tokens(make_documents(spark, []), vocabulary)
    assert token_counts.apply_edits(
        index_df, make_df(spark, EDITS_SCHEMA, [(1, 0, 0, 0, "a")]), vocabulary
    ).isEmpty()

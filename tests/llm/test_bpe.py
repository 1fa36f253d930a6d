import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricloom.llm import bpe, queries
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_string,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df

# Fragments covering every kind of token boundary: case, contractions, Unicode whitespace, combining marks and special tokens.
EDGE_CASE_ALPHABET = [
    *"aAéÉß İΣ中😀1.,!$<'",
    " ",
    "\n",
    "\n",
    "\t",
    "\r",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "\u0301",
]
EDGE_CASE_ALPHABET += ["'s", "th", "aaa", "qz", "<|endoftext|>", "<|startoftext|>"]


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return bpe.Vocabulary.load(request.param), Tokenizer.from_file(
        str(tokenizer_path(request.param))
    )


def test_encode_and_decode_match_reference_tokenizer(both):
    vocabulary, reference = both
    texts = [random_string(seed, EDGE_CASE_ALPHABET, 16) for seed in range(5_000)]
    texts += [
        "a" * 100_001,
        random_string("genome", list("acgt"), 50_000),
        random_string("letters", list("qzxjvkw"), 50_000),
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("n_passes", [0, 2, bpe.ARRAY_PASSES])
def test_token_ids_are_independent_of_heap_fallback_threshold(
    both, monkeypatch, n_passes
):
    vocabulary, reference = both
    monkeypatch.setattr(bpe, "ARRAY_PASSES", n_passes)
    texts = [random_string(seed, EDGE_CASE_ALPHABET, 16) for seed in range(500)] + [
        "a" * 1_001,
        random_string("run", list("etaoinshr"), 100_000),
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_no_token_spans_a_forced_boundary(both):
    vocabulary, reference = both
    assert 0 < vocabulary.joinable.mean() < 0.2
    for token in (
        reference.get_vocab(with_added_tokens=False).keys() - vocabulary.added.keys()
    ):
        token_bytes = (
            token.removesuffix("</w>").translate(vocabulary.to_latin1).encode("latin-1")
        )
        assert all(
            vocabulary.joinable[left << 8 | right]
            for left, right in zip(token_bytes, token_bytes[1:])
        )


def test_edge_case_rows_round_trip(spark):
    vocabulary = bpe.Vocabulary.load("byte_bpe_50k.json")
    documents_df = with_conflicting_columns(
        make_edge_case_documents(spark), "token_ids", "decoded"
    )
    decoded_df = bpe.decode_ids(bpe.encode_texts(documents_df, vocabulary), vocabulary)
    assert [
        row[0]
        for row in decoded_df.select(
            F.col("decoded") == F.coalesce("text", F.lit(""))
        ).collect()
    ] == [True] * 10
    assert bpe.encode_and_decode(make_documents(spark, []), vocabulary).isEmpty()
    invalid_ids_df = make_df(
        spark,
        "doc_id int, token_ids array<bigint>",
        [(0, None), (1, [64, None, -5, 10**6, 65])],
    )
    assert [
        row["decoded"]
        for row in collect_by_id(bpe.decode_ids(invalid_ids_df, vocabulary)).values()
    ] == ["", "ab"]


@pytest.mark.parametrize(
    "part, change",
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"add_prefix_space": True})],
)
def test_rejects_unsupported_tokenizer_configs(part, change):
    config = json.loads(tokenizer_path("byte_bpe_50k.json").read_text())
    config[part] |= change
    with pytest.raises(ValueError):
        bpe.Vocabulary(json.dumps(config))


def test_token_digests_match_reference_tokenizer(spark):
    folder = data_dir("sf0.001")
    reference = Tokenizer.from_file(str(tokenizer_path(queries.TOKENIZER_FILE)))
    actual = collect_by_id(queries.token_digests(spark, folder))
    for doc_id, row in collect_by_id(
        queries.read_table(spark, folder, "documents")
    ).items():
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        assert list(actual[doc_id].values()) == [
            doc_id,
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        ]

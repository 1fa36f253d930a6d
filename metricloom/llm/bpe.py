"""Byte-pair encoding (BPE) and decoding, vectorized by splitting at forced token boundaries.

Two bytes that are never adjacent in any vocabulary token can never be merged, so there is always a
token boundary between them. Words are split at all such boundaries, the fragments are merged
independently in array operations over the whole batch, and their token ids are concatenated.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricloom.llm.batches import (
    column,
    get_byte_buffer,
    get_offsets,
    prefix_sums,
    sanitize_text,
    with_arrow_columns,
)

# Limit the file size because the tokenizer is serialized with every task.
MAX_FILE_BYTES = 64 * 2**20
# Each pass scans a whole fragment to apply one merge rule, and a very long fragment needs thousands of
# rules. Fragments unfinished after this many passes fall back to a heap-based merge with the same result.
ARRAY_PASSES = 128

_NO_MERGE = np.iinfo(np.uint32).max
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Sample text used to check that the tokenizer's own splitting matches this implementation.
_PROBE_TEXT = (
    "It's  Él, he said:\n\nNo.\tWe'll pay$ 1234 (or\r\n 5.6)!\nCamelCase   naïve? "
)


def _build_byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    unprintable = [
        byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class Vocabulary:
    """A byte-level BPE model that loads a ``tokenizers`` file and produces the same ids as that library.

    The library is used only to normalize and pre-tokenize text that is not a plain Latin word. Files that
    need other features, such as dropout or a prefix space, are rejected with ``ValueError``.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _validate_tokenizer_config(config)
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.added = {token["content"]: token["id"] for token in added_tokens}
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.added, key=len)[::-1])) or '(?!)'})"
        )
        alphabet = _build_byte_alphabet()
        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.to_latin1 = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        self.byte_ids = np.array(
            [token_to_id[character] for character in alphabet], np.int64
        )
        self.last_byte_ids = np.array(
            [token_to_id[character + suffix] for character in alphabet], np.int64
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_ids = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in merges],
            np.int64,
        )
        left, right, self.merged = merge_ids.reshape(-1, 3).T
        self.pairs = left << 32 | right
        rank_by_id = np.full(max(token_to_id.values()) + 1, -1)
        rank_by_id[self.merged] = np.arange(len(merges))
        if (
            np.maximum(rank_by_id[left], rank_by_id[right]) >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")

        self.joinable = np.zeros(2**16, bool)
        merged_bytes = pa.array(
            [self._bytes_of((a + b).removesuffix(suffix)) for a, b in merges],
            pa.binary(),
        )
        data, offsets = get_byte_buffer(merged_bytes)
        self.joinable[np.delete(_pack_byte_pairs(data), offsets[1:-1] - 1)] = True

        id_to_token = {
            token_id: token for token, token_id in {**token_to_id, **self.added}.items()
        }
        self.decodes_bytes = config["decoder"] is not None
        to_bytes = self._bytes_of if self.decodes_bytes else str.encode
        self.spellings = pa.array(
            [
                to_bytes(id_to_token[n]) if n in id_to_token else None
                for n in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )

        added_token_bytes = "".join(self.added).encode()
        self.opens_word = ~_build_byte_mask(
            bytes(range(33))
            + _UNICODE_SPACE_LEAD_BYTES
            + bytes(a.encode()[0] for a in self.added)
        )
        self.closes_word = _build_byte_mask(b".,:;!?#$%&*") & ~_build_byte_mask(
            added_token_bytes
        )
        self.lowers, self.keeps_space = list(self.pre_tokens("A")) == [b"a"], list(
            self.pre_tokens(" a")
        ) == [b" a"]
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "the tokenizer joins text across white space or punctuation, or splits plain words"
            )

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> Vocabulary:
        """Load a local tokenizer file, resolving a relative path against ``folder`` or ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        return cls(path.read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece in the batch only once."""
        data, offsets = get_byte_buffer(texts)
        boundaries = self._piece_cuts(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            get_offsets(encoded)[np.searchsorted(boundaries, offsets)], encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list by concatenating token bytes, or joining tokens with spaces if there is no decoder."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = get_offsets(ids) - get_offsets(ids)[0]
        tokens = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        if tokens.null_count:
            offsets = prefix_sums(tokens.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens),
            b"" if self.decodes_bytes else b" ",
        )
        if self.decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def _piece_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find context-independent word boundaries: around whitespace before a word, and before punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[space_positions[self.opens_word[data[space_positions + 1]]]] = True
        is_boundary[offsets - 1] = False
        is_boundary[1:] |= is_boundary[:-1] & (data == ord("\n"))
        punct_positions = np.flatnonzero(self.closes_word.take(data[1:])) + 1
        is_boundary[
            punct_positions[
                _build_byte_mask(string.ascii_letters.encode())[
                    data[punct_positions - 1]
                ]
            ]
        ] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_latin = pc.match_substring_regex(pieces, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        latin_words = pieces.filter(is_latin)
        latin_words = pc.utf8_lower(latin_words) if self.lowers else latin_words
        latin_words = (
            latin_words if self.keeps_space else pc.ascii_ltrim(latin_words, " ")
        )
        pre_tokenized = [
            list(self.pre_tokens(piece))
            for piece in pieces.filter(~is_latin).to_pylist()
        ]
        other_words = [word for words in pre_tokenized for word in words]
        # Use a one-byte placeholder for each added token; its id is substituted below.
        other_bytes = pa.array(
            [b" " if isinstance(word, int) else word for word in other_words],
            pa.large_binary(),
        )
        data, word_offsets = get_byte_buffer(
            pa.concat_arrays([latin_words.cast(pa.large_binary()), other_bytes])
        )

        symbols = self.byte_ids.take(data)
        symbols[word_offsets[1:] - 1] = self.last_byte_ids[data[word_offsets[1:] - 1]]
        for word_index, word in enumerate(other_words, len(latin_words)):
            if isinstance(word, int):
                symbols[word_offsets[word_index]] = word
        is_fragment_start = np.zeros(len(data), bool)
        is_fragment_start[1:] = ~self.joinable.take(_pack_byte_pairs(data))
        is_fragment_start[word_offsets[:-1]] = True
        ids = self._merge(symbols, is_fragment_start)

        piece_offsets = word_offsets[
            prefix_sums(
                [1] * len(latin_words) + [len(words) for words in pre_tokenized]
            )
        ]
        encoded = pa.ListArray.from_arrays(
            prefix_sums(ids >= 0)[piece_offsets], ids[ids >= 0]
        )
        return encoded.take(
            np.where(
                is_latin, np.cumsum(is_latin), len(latin_words) + np.cumsum(~is_latin)
            )
            - 1
        )

    def _merge(self, symbols: np.ndarray, is_fragment_start: np.ndarray) -> np.ndarray:
        """Return each token's id at its first byte, and -1 elsewhere. Each pass applies every fragment's best merge."""
        ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        for _ in range(ARRAY_PASSES):
            if not len(symbols):
                return ids
            starts = np.flatnonzero(is_fragment_start)
            ranks = np.empty(len(symbols), np.uint32)
            ranks[:-1] = self._ranks.get_indexer(symbols[:-1] << 32 | symbols[1:])
            ranks[starts - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            ids[positions[finished]] = symbols[finished]
            to_merge = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of equal symbols, so merge every other pair, starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(to_merge, prepend=-2) > 1, to_merge, 0)
            )
            to_merge = to_merge[(to_merge - run_starts) & 1 == 0]
            symbols[to_merge] = self.merged[ranks[to_merge]]
            is_active[to_merge + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols.take(remaining)
            is_fragment_start = is_fragment_start.take(remaining)
            positions = positions.take(remaining)
        for start, end in pairwise([*np.flatnonzero(is_fragment_start), len(symbols)]):
            ids[positions[start:end]] = self._merge_from_heap(symbols[start:end])
        return ids

    def _merge_from_heap(self, fragment: np.ndarray) -> array:
        """Merge one fragment like :meth:`_merge`, using a heap of ranks with candidate positions for each rank."""
        symbols = array("i", fragment.astype(np.int32).tobytes())
        size = len(fragment)
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 1))
        rank_by_pair = self._rank_of
        positions_by_rank = {}
        rank_heap = []

        def enqueue_pair(pos: int) -> None:
            if (
                next_pos[pos] < size
                and (rank := rank_by_pair.get((symbols[pos], symbols[next_pos[pos]])))
                is not None
            ):
                if rank not in positions_by_rank:
                    positions_by_rank[rank] = array("i")
                    heapq.heappush(rank_heap, rank)
                positions_by_rank[rank].append(pos)

        for pos in range(size):
            enqueue_pair(pos)
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            pair = divmod(int(self.pairs[rank]), 2**32)
            merged_id = int(self.merged[rank])
            for pos in sorted(positions_by_rank.pop(rank)):
                if (right := next_pos[pos]) < size and (
                    symbols[pos],
                    symbols[right],
                ) == pair:
                    symbols[pos], symbols[right] = merged_id, -1
                    next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                    enqueue_pair(pos)
                    if pos:
                        enqueue_pair(prev_pos[pos])
        return symbols

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 2**32): rank for rank, pair in enumerate(self.pairs.tolist())
        }

    def pre_tokens(self, text: str) -> Iterator[bytes | int]:
        """Pre-tokenize ``text``, yielding the bytes of each word and the id of each added token."""
        for part in self.added_pattern.split(text):
            if part in self.added:
                yield self.added[part]
            elif part:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                yield from (
                    self._bytes_of(word)
                    for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
                )

    def _bytes_of(self, token: str) -> bytes:
        return (
            token.encode()
            if token in self.added
            else token.translate(self.to_latin1).encode("latin-1")
        )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column for the full text, without truncation, padding or surrounding special tokens.

    Null or empty text yields an empty array. Special tokens that appear literally in the text map to their own ids.
    """
    return with_arrow_columns(
        documents,
        sanitize_text(text),
        lambda texts: [vocabulary.encode(texts)],
        "token_ids array<int>",
    )


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column, keeping special tokens. Skip null or unknown ids and treat a null array as empty."""
    token_ids = F.coalesce(column(ids).cast("array<int>"), F.array().cast("array<int>"))
    return with_arrow_columns(
        encoded_df,
        token_ids,
        lambda batch: [vocabulary.decode(batch)],
        "decoded string",
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one Python worker to inspect a model's input."""

    def round_trip(texts: pa.Array) -> tuple:
        ids = vocabulary.encode(texts)
        return ids, vocabulary.decode(ids)

    return with_arrow_columns(
        documents,
        sanitize_text(text),
        round_trip,
        "token_ids array<int>, decoded string",
    )


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers are supported")
    if decoder is not None and decoder["type"] != "ByteLevel":
        raise ValueError(f"the decoder {decoder['type']} is not supported")
    if options := [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]:
        raise ValueError(f"the model uses {', '.join(options)}, which is not supported")
    for token in config["added_tokens"]:
        needs_context = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if needs_context or not re.fullmatch(r"[^\w\s]\S*", token["content"]):
            raise ValueError(
                f"the added token {token['content']!r} depends on the text around it"
            )

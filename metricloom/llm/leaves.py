"""Split text into chunks (leaves) whose token counts sum to the token count of the full text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from metricloom.llm.batches import get_offsets
from metricloom.llm.bpe import Vocabulary

LEAF_CHARS = 192
# Whether a token can span a split point depends on the preceding character and this many following ones.
SPLIT_CONTEXT_CHARS = 2

# Common case: a leaf ends at the first space or newline after LEAF_CHARS that is followed by a letter or digit.
_SPACE_DELIMITED_LEAF_RE = re.compile(
    rf".{{1,{LEAF_CHARS}}}.*?(?=[ \n][^\W_]|\Z)", re.DOTALL
)
_WHITESPACE = " \t\r\n"


class LeafSplitter:
    """Splits text at pre-token boundaries, or within a long pre-token between bytes that no token spans.

    A run with no safe split point, such as one repeated letter, stays a single leaf because an edit
    can shift all of its tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._context = lru_cache(2**16)(self._ask_tokenizer)

    def split(self, text: str, next_char: str = "") -> list[str]:
        """Split a text that starts and ends at split points into leaves; ``next_char`` is the character after it."""
        chunks = _SPACE_DELIMITED_LEAF_RE.findall(text)
        if max(map(len, chunks), default=0) <= 2 * LEAF_CHARS:
            return chunks
        next_chars = [*(leaf[0] for leaf in chunks[1:]), next_char]
        return [
            leaf
            for pair in zip(chunks, next_chars)
            for leaf in self._split_unspaced(*pair)
        ]

    def count(self, leaves: Sequence[str], next_chars: Sequence[str]) -> list[int]:
        """Count the tokens in each leaf, given the character (if any) that follows it in the source text."""
        contexts = [
            (
                ""
                if next_char in _WHITESPACE or not leaf
                else self._context(leaf[-1], next_char)
            )
            for leaf, next_char in zip(leaves, next_chars, strict=True)
        ]
        counts = self._n_tokens(list(map(str.__add__, leaves, contexts)))
        return (counts - self._n_tokens(contexts) if any(contexts) else counts).tolist()

    def _n_tokens(self, texts: list[str]) -> np.ndarray:
        return np.diff(
            get_offsets(self.vocabulary.encode(pa.array(texts, pa.large_string())))
        )

    def _split_unspaced(self, text: str, next_char: str) -> list[str]:
        leaves, start, end = [], 0, LEAF_CHARS
        while end < len(text) and len(text) - start > 2 * LEAF_CHARS:
            is_split_point = self._context(text[end - 1], text[end]) is not None
            if is_split_point and not _may_compose(
                text[end + 1 : end + 2] or next_char
            ):
                leaves.append(text[start:end])
                start, end = end, end + LEAF_CHARS
            else:
                end += 1
        return [*leaves, text[start:]]

    def _ask_tokenizer(self, left: str, right: str) -> str | None:
        """Return the context to append to a leaf ending between these characters, or ``None`` if a token may span them.

        The context is empty at a pre-token boundary. Within a pre-token it is the next character, which
        prevents the end of the leaf from being encoded as the end of a word.
        """
        # An apostrophe may start a contraction, which cannot be determined without more lookahead.
        if (
            "'" in (left, right)
            or _may_compose(left)
            or _may_compose(right)
            or unicodedata.category(left)[0] in "CZ"
        ):
            return None
        if any(
            right == token[0] or (left + right).lower() in token.lower()
            for token in self.vocabulary.added
        ):
            return None
        left_tokens, right_tokens, pair_tokens = (
            list(self.vocabulary.pre_tokens(text))
            for text in (left, right, left + right)
        )
        if pair_tokens == left_tokens + right_tokens:
            return ""
        is_one_word = len(left_tokens) == len(right_tokens) == 1 and pair_tokens == [
            left_tokens[0] + right_tokens[0]
        ]
        if (
            is_one_word
            and not left.isnumeric()
            and not self.vocabulary.joinable[
                left_tokens[0][-1] << 8 | right_tokens[0][0]
            ]
        ):
            return right
        return None


def _may_compose(character: str) -> bool:
    """Check for combining marks and Hangul jamo, which Unicode normalisation can compose with preceding characters."""
    return bool(character) and (
        unicodedata.category(character)[0] == "M" or "ᄀ" <= character <= "ᇿ"
    )

"""Incremental token counts, updated after edits without re-encoding entire documents.

Each document is split into leaves of a few dozen pre-tokens, at boundaries that no token can span. Two segment
trees store the subtree sums of the leaf lengths and token counts. An edit uses the length tree to locate the
affected leaves; only those are re-encoded, and their ancestors' sums are updated.

The index is a table with ``text``, ``n_tokens`` and both trees, meant to be persisted between batches of edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.llm.batches import (
    BATCH_BYTES,
    column,
    get_offsets,
    sanitize_text,
    configure_text_session,
    with_arrow_columns,
)
from metricloom.llm.bpe import Vocabulary
from metricloom.llm.leaves import SPLIT_CONTEXT_CHARS, LEAF_CHARS, LeafSplitter

# Rebalance with neighbouring leaves when an edit would grow leaves beyond this multiple of their normal size.
_MAX_GROWTH = 4

_TREES_SCHEMA = "n_tokens long, length_tree array<int>, token_tree array<int>"
_EDIT_STATS_SCHEMA = "n_edits long, token_change long, encoded_chars long"


class SegmentTree:
    """Sum segment tree in binary heap layout: node 1 is the root, and node i has children 2i and 2i + 1."""

    def __init__(self, nodes: list[int]):
        self.nodes, self.width = nodes, len(nodes) // 2

    @classmethod
    def over(cls, leaves: Sequence[int]) -> SegmentTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [0] * width + list(leaves) + [0] * (width - len(leaves))
        for node in range(width - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return cls(nodes)

    @property
    def total(self) -> int:
        return self.nodes[1]

    def leaves(self, start: int, end: int) -> list[int]:
        return self.nodes[self.width + start : self.width + end]

    def assign(self, start: int, values: Sequence[int]) -> None:
        """Set consecutive leaves beginning at ``start`` and update their ancestors' sums."""
        nodes, low = self.nodes, self.width + start
        high = low + len(values) - 1
        nodes[low : high + 1] = values
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]

    def find(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf whose prefix-sum range contains ``offset``."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + self.nodes[node]:
                start += self.nodes[node]
                node += 1
        return node - self.width, start, start + self.nodes[node]


# A leaf's text and token count. The count is None when stale.
_Leaf = tuple[str, int | None]


@dataclass
class _EditableDocument:
    key: object
    kept: pa.Array
    text: str
    lengths: SegmentTree
    tokens: SegmentTree
    tokens_before: int
    n_edits: int = 0
    # During editing, the text is stored as one string per leaf so that an edit copies only the affected leaves.
    pieces: list[str] = field(default_factory=list)
    stale: set[int] = field(default_factory=set)

    def edit(
        self, splitter: LeafSplitter, start: int | None, n_deleted: int, inserted: str
    ) -> None:
        if not self.n_edits:
            offsets = accumulate(self.lengths.leaves(0, self.lengths.width), initial=0)
            self.pieces = [self.text[low:high] for low, high in pairwise(offsets)]
        self.n_edits += 1
        text_length = self.lengths.total
        start = text_length if start is None else min(max(start, 0), text_length)
        end = min(start + max(n_deleted, 0), text_length)
        first_leaf, low, _ = self.lengths.find(max(start - SPLIT_CONTEXT_CHARS, 0))
        last_leaf, _, high = self.lengths.find(max(min(end, text_length - 1), 0))
        region = "".join(self.pieces[first_leaf : last_leaf + 1])
        pieces = splitter.split(
            region[: start - low] + inserted + region[end - low :],
            self._first_character(high),
        )
        n_pieces = len(pieces)
        n_slots = last_leaf + 1 - first_leaf
        if n_pieces > _MAX_GROWTH * n_slots:
            self._make_room(
                first_leaf, last_leaf + 1, [(piece, None) for piece in pieces]
            )
        else:
            merged_pieces = (
                "".join(pieces[i * n_pieces // n_slots : (i + 1) * n_pieces // n_slots])
                for i in range(n_slots)
            )
            self._place(first_leaf, [(piece, None) for piece in merged_pieces])

    def finish(self) -> list[tuple[int, str]]:
        """Rebuild the full text and return each stale leaf's index with the character that follows it."""
        if not self.n_edits:
            return []
        self.text, ends = "".join(self.pieces), list(accumulate(map(len, self.pieces)))
        return [
            (leaf_index, self.text[ends[leaf_index] : ends[leaf_index] + 1])
            for leaf_index in self.stale
        ]

    def _first_character(self, boundary: int) -> str:
        return (
            self.pieces[self.lengths.find(boundary)[0]][0]
            if boundary < self.lengths.total
            else ""
        )

    def _make_room(self, low: int, high: int, leaves: list[_Leaf]) -> None:
        """Replace ``[low, high)`` with more leaves by rebalancing the smallest subtree within its density threshold.

        Larger subtrees have lower thresholds, as in a packed-memory array, so even repeated insertions at one
        position move few leaves per edit. Rebalancing does not re-encode any text.
        """
        height = self.lengths.width.bit_length()
        for level in range(1, height):
            start = low - low % 2**level
            end = high + -high % 2**level
            leaves = [*self._filled(start, low), *leaves, *self._filled(high, end)]
            low, high = start, end
            if len(leaves) <= (high - low) * (1 - level / (2 * height)):
                break
        else:
            self.lengths, self.tokens = (
                SegmentTree.over([0] * 2 * len(leaves)) for _ in range(2)
            )
            low, high = 0, self.lengths.width
            self.pieces = [""] * high
        rebalanced: list[_Leaf] = [("", 0)] * (high - low)
        for i, leaf in enumerate(leaves):
            rebalanced[i * len(rebalanced) // len(leaves)] = leaf
        self._place(low, rebalanced)

    def _filled(self, start: int, end: int) -> list[_Leaf]:
        leaves = zip(
            range(start, end), self.pieces[start:end], self.tokens.leaves(start, end)
        )
        return [
            (piece, None if leaf_index in self.stale else n_tokens)
            for leaf_index, piece, n_tokens in leaves
            if piece
        ]

    def _place(self, start: int, leaves: list[_Leaf]) -> None:
        for leaf_index, (piece, n_tokens) in enumerate(leaves, start):
            self.pieces[leaf_index] = piece
            if n_tokens is None:
                self.stale.add(leaf_index)
            else:
                self.stale.discard(leaf_index)
        self.lengths.assign(start, [len(piece) for piece, _ in leaves])
        self.tokens.assign(start, [n_tokens or 0 for _, n_tokens in leaves])


def index_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` (the document total), ``length_tree`` and ``token_tree``. Null text is treated as empty."""
    return with_arrow_columns(
        documents, sanitize_text(text), partial(_index_batch, vocabulary), _TREES_SCHEMA
    )


def apply_edits(
    index_df: DataFrame,
    edits_df: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return the index with its text and trees updated, plus ``n_edits``, ``token_change`` and ``encoded_chars``.

    Each edit has the key, ``seq``, ``start``, ``n_deleted`` and ``inserted``. Offsets are zero-based code points
    into the text produced by the preceding edits, and ranges are clamped to that text. A null ``start`` appends;
    a null ``n_deleted`` or ``inserted`` deletes or inserts nothing. Ties on ``seq`` are broken by the other edit
    columns, and duplicate edits are applied once. Edits with a null or unmatched key are ignored. Documents that
    share a key are deduplicated, keeping the one whose text sorts last. Extra index columns are passed through,
    extra edit columns are ignored, and an empty index produces an empty result.

    Documents and edits are co-partitioned in a single shuffle and streamed in sorted order, so a task holds only
    a few megabytes of text at a time, regardless of the number of edits per document.
    """
    result_schema = StructType.fromDDL(f"{_TREES_SCHEMA}, {_EDIT_STATS_SCHEMA}")
    replaced_cols = {name.lower() for name in (key, text, *result_schema.names)}
    passthrough_cols = [
        name for name in index_df.columns if name.lower() not in replaced_cols
    ]
    passthrough_struct = F.struct(
        *(
            column(name).alias(f"c{i}")
            for i, name in enumerate([key, *passthrough_cols])
        )
    ).alias("kept")
    documents_df = index_df.select(
        column(key).alias("key"),
        passthrough_struct,
        sanitize_text(text).alias("text"),
        "length_tree",
        "token_tree",
    )
    documents_df = documents_df.withColumn("is_edit", F.lit(False))
    valid_edits_df = edits_df.filter(column(key).isNotNull()).select(
        column(key).alias("key"),
        F.lit(True).alias("is_edit"),
        "seq",
        F.col("start").cast("long"),
        F.coalesce(F.col("n_deleted").cast("long"), F.lit(0)).alias("n_deleted"),
        sanitize_text("inserted").alias("text"),
    )
    combined_df = documents_df.unionByName(valid_edits_df, allowMissingColumns=True)
    # Documents with null keys receive no edits, so they can be salted by text hash to avoid skew.
    combined_df = combined_df.repartition(
        "key", F.when(F.col("key").isNull(), F.xxhash64("text"))
    )
    combined_df = combined_df.sortWithinPartitions(
        "key", "is_edit", "seq", "start", "n_deleted", "text", F.to_json("kept")
    )
    configure_text_session(combined_df.sparkSession)
    schema = StructType(
        [combined_df.schema["kept"], combined_df.schema["text"], *result_schema]
    ).toNullable()
    edited_df = combined_df.mapInArrow(partial(_edit_partition, vocabulary), schema)
    passthrough_fields = (f"kept.c{i}" for i in range(1, len(passthrough_cols) + 1))
    return edited_df.select(
        "kept.c0", "text", *passthrough_fields, *result_schema.names
    ).toDF(key, text, *passthrough_cols, *result_schema.names)


def _index_batch(vocabulary: Vocabulary, texts: pa.Array) -> tuple:
    splitter = LeafSplitter(vocabulary)
    leaves_per_text = list(map(splitter.split, texts.to_pylist()))
    next_chars = [
        leaf[:1] for leaves in leaves_per_text if leaves for leaf in (*leaves[1:], "")
    ]
    counts = iter(
        splitter.count(
            [leaf for leaves in leaves_per_text for leaf in leaves], next_chars
        )
    )
    token_trees = [
        SegmentTree.over(list(islice(counts, len(leaves))))
        for leaves in leaves_per_text
    ]
    length_nodes = [
        SegmentTree.over(list(map(len, leaves))).nodes for leaves in leaves_per_text
    ]
    return (
        [tree.total for tree in token_trees],
        length_nodes,
        [tree.nodes for tree in token_trees],
    )


def _iter_lists(lists: pa.ListArray) -> Iterator[list[int]]:
    values = lists.values.to_numpy().tolist()
    offsets = get_offsets(lists).tolist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def _iter_edited_documents(
    splitter: LeafSplitter, batches: Iterable[pa.RecordBatch]
) -> Iterator[_EditableDocument]:
    document, last_edit = None, None
    for batch in batches:
        scalar_columns = (
            batch[name].to_pylist()
            for name in ("key", "is_edit", "seq", "start", "n_deleted", "text")
        )
        passthrough = batch["kept"]
        tree_columns = (
            _iter_lists(batch["length_tree"]),
            _iter_lists(batch["token_tree"]),
        )
        for row_index, (*row, length_nodes, token_nodes) in enumerate(
            zip(*scalar_columns, *tree_columns)
        ):
            key, is_edit, _, start, n_deleted, text = row
            if not is_edit:
                if document and (key is None or key != document.key):
                    yield document
                passthrough_row = passthrough.slice(row_index, 1)
                document = _EditableDocument(
                    key,
                    passthrough_row,
                    text,
                    SegmentTree(length_nodes),
                    SegmentTree(token_nodes),
                    token_nodes[1],
                )
            elif document and key == document.key and row != last_edit:
                document.edit(splitter, start, n_deleted, text)
                last_edit = row
    if document:
        yield document


def _edit_partition(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splitter = LeafSplitter(vocabulary)
    buffer = []
    buffer_size = 0
    for document in _iter_edited_documents(splitter, batches):
        buffer.append(document)
        buffer_size += document.lengths.total + document.kept.nbytes + LEAF_CHARS
        if buffer_size >= BATCH_BYTES:
            yield _recount_tokens(splitter, buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _recount_tokens(splitter, buffer)


def _recount_tokens(
    splitter: LeafSplitter, documents: list[_EditableDocument]
) -> pa.RecordBatch:
    """Re-encode the stale leaves of all documents in one call, once per leaf regardless of its number of edits."""
    stale_leaves = [
        (document, leaf_index, next_char)
        for document in documents
        for leaf_index, next_char in document.finish()
    ]
    counts = splitter.count(
        [document.pieces[leaf_index] for document, leaf_index, _ in stale_leaves],
        [next_char for *_, next_char in stale_leaves],
    )
    for (document, leaf_index, _), n_tokens in zip(stale_leaves, counts):
        document.tokens.assign(leaf_index, [n_tokens])
    tree_type = pa.list_(pa.int32())
    return pa.record_batch(
        {
            "kept": pa.concat_arrays([document.kept for document in documents]),
            "text": [document.text for document in documents],
            "n_tokens": [document.tokens.total for document in documents],
            "length_tree": pa.array(
                [document.lengths.nodes for document in documents], tree_type
            ),
            "token_tree": pa.array(
                [document.tokens.nodes for document in documents], tree_type
            ),
            "n_edits": [document.n_edits for document in documents],
            "token_change": [
                document.tokens.total - document.tokens_before for document in documents
            ],
            "encoded_chars": [
                sum(len(document.pieces[leaf_index]) for leaf_index in document.stale)
                for document in documents
            ],
        }
    )

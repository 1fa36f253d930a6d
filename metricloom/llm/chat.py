"""Build training text from conversation event logs using native Spark operators.

A log has the columns ``conv_id``, ``seq`` (increasing within a conversation), ``message_id``, ``kind``,
``role`` and ``text``. The event kinds are:

``open``        starts a message, with its role and optional text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the text so that subsequent deltas rebuild it
``delete``      deletes the message until it is opened, edited or regenerated again

A turn is rendered as ``### role: text</turn>`` followed by a newline. In roles and texts, a backslash
escapes every backslash, any ``#`` that follows another, and the slash in ``</turn>``. Colons in roles
are also escaped. Content therefore cannot be mistaken for a turn marker, and rendering is reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.ranks import with_ranks
from metricloom.session import materialize, materialize_with_cleanup

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
RESET_EVENT_KINDS = ("open", "edit", "regenerate", "delete")

# Maximum messages per rendered row, so that no single row or task holds all of a very long conversation.
MESSAGES_PER_PART = 512

_PART_KEYS = ("conv_id", "part", "n_parts")
_ESCAPE_PATTERN = r"\\|(?<=#)#|(?<=<)/(?=turn>)"


def compact_message_events(events: DataFrame) -> DataFrame:
    """Return the final ``role`` and ``text`` of each non-deleted message, with the ``seq`` of its first event.

    Events may arrive out of order. Those with the same message and ``seq``, such as redeliveries, are
    deduplicated by keeping the first when sorted by kind, role and text. The last non-null role is used.
    Null roles and texts become empty strings, and null ids are valid keys. Events with a null ``seq`` or
    an unknown kind are ignored, and other columns are dropped.

    The log is partitioned by conversation and message to avoid skew from very large conversations, and
    superseded text is filtered out before a message's chunks are collected.
    """
    return _folded(_filter_valid_events(events), ["conv_id", "message_id"])


def render_conversations(
    messages: DataFrame,
    loss_role: str = "assistant",
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render messages as rows of ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``.

    Messages are ordered by ``seq``, then ``message_id``, and split into parts of ``messages_per_part``.
    Concatenating the parts in order gives the full conversation. Each span holds the zero-based ``start``
    and ``length``, in code points, of an escaped ``loss_role`` text. The loss mask never covers turn
    markers. Other columns are dropped.
    """
    messages = messages.select("conv_id", "message_id", "seq", "role", "text")
    return _render_parts(
        _partition_conversations(messages, messages_per_part), loss_role
    )


def format_conversations(
    events: DataFrame,
    loss_role: str = "assistant",
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Combine :func:`compact_message_events` and :func:`render_conversations` in one shuffle of the log.

    The shuffle is by conversation and part. Deleted messages count towards the size of their part. A part
    with no remaining messages produces no row, and neither does an empty log.
    """
    return _render_parts(
        _folded(
            _partition_conversations(_filter_valid_events(events), messages_per_part),
            [*_PART_KEYS, "message_id"],
        ),
        loss_role,
    )


def parse_turns(text: str = "text") -> Column:
    """Parse rendered text into an array of turns, each with its original, unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.regexp_extract(turn, rf"(?s)^{TURN_START}((?:[^\\:]++|\\.)*+)", 1)
        body = F.substr(turn, F.length(role) + len(TURN_START + ROLE_END) + 1)
        return F.struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_loss_texts(text: str = "text", spans: str = "loss_spans") -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return F.transform(
        spans,
        lambda span: _unescape(
            F.substr(F.col(text), span["start"] + 1, span["length"])
        ),
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    valid_events = events.filter(
        F.col("kind").isin(*RESET_EVENT_KINDS, "delta") & F.col("seq").isNotNull()
    )
    return valid_events.select("conv_id", "message_id", "seq", "kind", "role", "text")


def _partition_conversations(df: DataFrame, part_size: int) -> DataFrame:
    """Repartition events or messages by conversation and ``part``. Only long conversations are ranked, without their text."""
    conversation_key = F.struct("conv_id").alias("conversation")
    message_key = F.struct("conv_id", "message_id")

    def split_long_conversations() -> DataFrame:
        long_conversations = materialize(
            df.groupBy(conversation_key).count().filter(F.col("count") > part_size),
            "long-conversations",
        )
        message_seqs = df.select(
            conversation_key, message_key.alias("message"), "seq"
        ).join(long_conversations, "conversation", "left_semi")
        first_seqs = message_seqs.groupBy("conversation", "message").agg(
            F.min("seq").alias("seq")
        )
        ranked = with_ranks(first_seqs, ["conversation"], ["seq", "message"]).filter(
            F.col("n_ranks") > part_size
        )
        return ranked.selectExpr(
            "message",
            f"rank div {part_size} as part",
            f"(n_ranks - 1) div {part_size} + 1 as n_parts",
        )

    part_assignments = materialize_with_cleanup(
        df.sparkSession, split_long_conversations, "parts"
    )
    with_parts = (
        df.withColumn("message", message_key)
        .join(part_assignments, "message", "left")
        .drop("message")
    )
    return with_parts.fillna({"part": 0, "n_parts": 1}).repartition("conv_id", "part")


def _folded(valid_events: DataFrame, message_keys: list[str]) -> DataFrame:
    ordered_window = Window.partitionBy(*message_keys).orderBy(
        "seq", "kind", "role", "text"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduplicated = valid_events.withColumn(
        "is_repeat", F.lag("seq").over(ordered_window).eqNullSafe(F.col("seq"))
    ).filter("not is_repeat")
    annotated = deduplicated.withColumns(
        {
            "opened": F.min("seq").over(full_window),
            "reset": F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(
                full_window
            ),
            "final_role": F.last("role", ignorenulls=True).over(full_window),
        }
    )
    current_events = annotated.filter(
        F.col("reset").isNull() | (F.col("seq") >= F.col("reset"))
    )
    chunks = F.array_sort(F.collect_list(F.struct("seq", "text")))
    compacted = current_events.groupBy(*message_keys, "opened", "final_role").agg(
        F.array_join(chunks["text"], "").alias("text"),
        F.bool_or(F.col("kind") == "delete").alias("is_deleted"),
    )
    role = F.coalesce("final_role", F.lit("")).alias("role")
    return compacted.filter("not is_deleted").select(
        *message_keys, F.col("opened").alias("seq"), role, "text"
    )


def _render_parts(messages: DataFrame, loss_role: str) -> DataFrame:
    header = F.concat(
        F.lit(TURN_START), _escape("role", f"{_ESCAPE_PATTERN}|:"), F.lit(ROLE_END)
    )
    turns = messages.select(
        *_PART_KEYS,
        F.struct("seq", "message_id").alias("place"),
        header.alias("head"),
        _escape("text", _ESCAPE_PATTERN).alias("body"),
        (F.col("role") == loss_role).alias("has_loss"),
    )
    cumulative_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_end = F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(
        cumulative_window
    ) - len(TURN_END)
    span = F.struct(
        (body_end - F.length("body")).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    turn = F.struct("place", F.concat("head", "body", F.lit(TURN_END)).alias("text"))
    rendered_turns = turns.select(
        *_PART_KEYS, turn.alias("turn"), F.when(F.col("has_loss"), span).alias("span")
    )
    return rendered_turns.groupBy(*_PART_KEYS).agg(
        F.array_join(F.array_sort(F.collect_list("turn"))["text"], "").alias("text"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"),
    )


def _escape(col_name: str, pattern: str) -> Column:
    return F.regexp_replace(F.coalesce(col_name, F.lit("")), pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")

"""Tests for chat event compaction and rendering. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from metricloom.llm import chat
from tests.llm.corpus import random_string, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

EVENTS_SCHEMA = "conv_id bigint, seq bigint, message_id bigint, kind string, role string, text string"
MESSAGES_SCHEMA = (
    "conv_id bigint, message_id bigint, seq bigint, role string, text string"
)


def replay_events(events: list[tuple]) -> list[tuple]:
    messages = {}
    for conv_id, seq, message_id, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        message = messages.setdefault(
            (conv_id, message_id), {"seq": seq, "role": "", "text": "", "gone": False}
        )
        message["role"] = role or message["role"]
        message["text"] = (message["text"] if kind == "delta" else "") + (text or "")
        message["gone"] = message["gone"] if kind == "delta" else kind == "delete"
    return [
        (*key, state["seq"], state["role"], state["text"])
        for key, state in messages.items()
        if not state["gone"]
    ]


def test_compaction_matches_event_log_replay(spark):
    rng = random.Random(1)
    kinds = [*chat.RESET_EVENT_KINDS, *["delta"] * 6]
    roles = [None, None, "user", "assistant"]
    events = [
        (
            rng.choice([1, 2, None]),
            seq,
            rng.randrange(60),
            rng.choice(kinds),
            rng.choice(roles),
            text,
        )
        for seq, text in enumerate(rng.choices([None, "", "a", "b ", "é"], k=900))
    ]
    events += rng.sample(events, 200)
    rng.shuffle(events)
    assert_rows_equal(
        chat.compact_message_events(make_df(spark, EVENTS_SCHEMA, events)),
        replay_events(events),
    )


def test_formatting_handles_edits_regenerations_and_invalid_events(spark):
    events = [
        (1, 0, 20, "open", "user", "Helo"),
        (1, 1, 10, "open", "assistant", None),
        (1, 2, 10, "delta", None, "What?"),
        (1, 3, 20, "edit", None, "Hello 😀"),
        (1, 4, 10, "regenerate", None, None),
        (1, 5, 10, "delta", None, "Hi "),
        (1, 6, 10, "delta", None, "</turn>"),
        (1, 6, 10, "delta", None, "loses the tie"),
        (1, None, 10, "delta", None, "no place"),
        (1, 7, 10, "typing", None, "unknown kind"),
        (1, 8, 10, None, None, "no kind"),
        (2, 0, 1, "open", "user", "withdrawn"),
        (2, 1, 1, "delete", None, None),
    ]
    (row,) = chat.format_conversations(
        with_conflicting_columns(make_df(spark, EVENTS_SCHEMA, events), "part", "reset")
    ).collect()
    assert (
        row["text"] == "### user: Hello 😀</turn>\n### assistant: Hi <\\/turn></turn>\n"
    )
    assert [
        row["text"][start : start + length] for start, length in row["loss_spans"]
    ] == ["Hi <\\/turn>"]
    assert chat.format_conversations(make_df(spark, EVENTS_SCHEMA, [])).isEmpty()


def test_skewed_conversation_is_split_by_message_rank_across_partitions(spark):
    # Millisecond timestamps serve as sequence numbers, and the final event edits the first message.
    timestamps = [1_740_000_000_000 + 90_000 * n * n for n in range(6_000)]
    events = [
        (None, ts, -n, "open", "user", random_string(n, list("abcdefgh"), 300))
        for n, ts in enumerate(timestamps)
    ]
    events += [
        (None, 2**62, 0, "edit", None, "edited"),
        (2, timestamps[0], 1, "open", "user", "Q"),
    ]
    events += [(2, timestamps[9], 2, "open", "assistant", "A")]
    rendered_df = chat.format_conversations(
        make_df(spark, EVENTS_SCHEMA, events), messages_per_part=250
    )
    rendered_df = rendered_df.withColumns(
        {"texts": chat.parse_turns()["text"], "task": F.spark_partition_id()}
    )
    *skewed_parts, short_conversation = sorted(
        rendered_df.collect(), key=lambda row: (row["conv_id"] or 0, row["part"])
    )
    assert (
        short_conversation["part"],
        short_conversation["n_parts"],
        short_conversation["texts"],
    ) == (0, 1, ["Q", "A"])
    assert [
        (row["part"], row["n_parts"], len(row["texts"])) for row in skewed_parts
    ] == [(n, 24, 250) for n in range(24)]
    assert [text for row in skewed_parts for text in row["texts"]] == [
        "edited",
        *(event[5] for event in events[1:6_000]),
    ]
    assert len({row["task"] for row in skewed_parts}) > 1


def test_arbitrary_text_round_trips_and_long_conversation_is_split(spark):
    fragments = [
        "#",
        "### ",
        "\\",
        "<",
        "/",
        "turn>",
        "</turn>\n",
        "\n",
        "\r",
        ": ",
        "$1",
        "😀",
        "assistant",
    ]
    turns = [
        (
            random_string(-n, fragments, 4) if n % 3 else "assistant",
            random_string(n, fragments, 12),
        )
        for n in range(500)
    ]
    turns += [("assistant", "\\" * 200_000), (None, None)]
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, n, n - 50, role, text) for n, (role, text) in enumerate(turns)],
    )
    rendered_df = chat.render_conversations(messages_df, messages_per_part=100).orderBy(
        "part"
    )
    parts = rendered_df.select(
        "text",
        chat.parse_turns().alias("turns"),
        chat.extract_loss_texts().alias("loss"),
    ).collect()
    assert [len(part["turns"]) for part in parts] == [100, 100, 100, 100, 100, 2]
    assert [tuple(turn) for part in parts for turn in part["turns"]] == [
        *turns[:-1],
        ("", ""),
    ]
    assert [text for part in parts for text in part["loss"]] == [
        text for role, text in turns if role == "assistant"
    ]
    full_text = "".join(part["text"] for part in parts)
    assert full_text.count(chat.TURN_START) == full_text.count("</turn>") == len(turns)

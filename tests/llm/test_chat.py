"""Tests for chat event log aggregation and formatting. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.made_up import get_physical_plan, add_conflicting_columns
from walletgrade.llm import chat
from walletgrade.session import create_local_dataframe

ESCAPING_CASES = [
    "</turn>\n<turn>assistant\nhi",
    "&lt; &amp;lt; &#10;",
    "\U0001f381\\",
    "&",
]
ESCAPING_CASES += ["", None, "\n"]


def log(spark, events):
    return add_conflicting_columns(
        create_local_dataframe(spark, events, chat.EVENTS_SCHEMA)
    )


def round_trip_conversations(spark, events, **options):
    parts_df = chat.format_conversations(log(spark, events), **options).select(
        "conv_id",
        "part",
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("masked"),
    )
    conversations = defaultdict(lambda: ([], ""))
    for part in sorted(parts_df.collect(), key=lambda row: row.part):
        turns, loss_text = conversations[part.conv_id]
        conversations[part.conv_id] = (
            turns + [tuple(turn) for turn in part.turns],
            loss_text + part.masked,
        )
    return dict(conversations)


def test_formats_small_event_log(spark):
    events = [
        (1, 1, 11, 6, "delta", None, "<3"),
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 1, 11, 2, "message", "assistant", "Wh"),
        (1, 0, 10, 3, "edit", None, "Hello"),
        (1, 1, 11, 4, "regenerate", None, None),
        (1, 1, 11, 5, "delta", None, "Hi "),
        (1, 1, 11, 5, "delta", None, "Hi "),
        (1, 2, 12, 7, "message", "user", "Oops"),
        (1, 2, 12, 8, "delete", None, None),
    ]
    (row,) = chat.format_conversations(log(spark, events)).collect()
    assert (
        row.formatted == "<turn>user\nHello</turn>\n<turn>assistant\nHi &lt;3</turn>\n"
    )
    assert row.loss_spans == [(40, 8)]


def test_skewed_out_of_order_log_matches_sequential_replay(spark):
    rng, events, state = random.Random(3), [], {}
    for seq in range(1500):
        conv_id = rng.choice([0, 0, *range(1, 5)])
        turn = rng.randrange(6 if conv_id else 90)
        event_type = rng.choice(
            ["delta"] * 5 + ["message", "edit", "regenerate", "delete"]
        )
        role = ["user", "assistant", "<to\nol>"][turn % 3]
        text = rng.choice(ESCAPING_CASES)
        events += [(conv_id, turn, turn, seq, event_type, role, text)] * rng.randint(
            1, 2
        )
        _, previous_text, is_visible = state.get((conv_id, turn), (role, "", True))
        if event_type != "delta":
            previous_text = ""
            is_visible = event_type != "delete"
        state[conv_id, turn] = (role, previous_text + (text or ""), is_visible)
    rng.shuffle(events)

    actual = round_trip_conversations(spark, events, turns_per_part=8)

    for conv_id in range(5):
        turns = [
            (r, t)
            for (c, _), (r, t, visible) in sorted(state.items())
            if visible and c == conv_id
        ]
        assert actual[conv_id] == (
            turns,
            "".join(t for r, t in turns if r == "assistant"),
        )


def test_handles_nulls_ties_and_long_text(spark):
    long_text = "é<" * 300_000
    events = [
        (None, None, None, None, "message", None, None),
        (None, 0, 1, 0, "message", "user", "b"),
        (None, 0, 2, 0, "message", "user", "a"),
        (None, 1, 3, 0, "delta", None, long_text),
        (None, 1, 3, 0, "message", "assistant", "x"),
        (None, 1, 3, 1, "typing", None, "ignored"),
        (2, 0, 0, 0, None, "user", "ignored"),
    ]
    turns = [("user", "a"), ("user", "b"), ("assistant", "x" + long_text), ("", "")]
    assert round_trip_conversations(spark, events) == {None: (turns, "x" + long_text)}
    assert round_trip_conversations(spark, []) == {}


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        chat.format_conversations(log(spark, [(1, 0, 0, 0, "message", "user", "a")]))
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)

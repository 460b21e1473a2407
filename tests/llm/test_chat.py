"""Test chat event replay against a sequential reference, and formatting by round-trip parsing.

All chat turns in these tests are synthetic.
"""

import hashlib
import random
import re

from starloom.llm.chat import (
    turns_to_events,
    digest_conversations,
    replay_events,
    format_conversations,
    parse_turns,
)
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_final_plan

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|newline|>",
    "<",
    "|",
    "\\",
    "\n",
    "$1",
    "😀",
    "a",
]


def test_replay_events_matches_sequential_reference(spark):
    rng, events, expected = random.Random(7), [], []
    for conv_id, turn in [
        (conv_id, turn) for conv_id in range(30) for turn in range(-2, 6)
    ]:
        role = rng.choice(["user", "assistant"])
        text = "first"
        events.append((conv_id, turn, 0, "message", role, text))
        for seq in range(1, rng.randrange(14)):
            kind = rng.choice(["delta"] * 5 + ["edit", "regenerate", "delete", "ping"])
            payload = rng.choice([None, f"<{seq}>"])
            events += [(conv_id, turn, seq, kind, None, payload)] * rng.choice(
                [1, 1, 2]
            )
            if kind in ("edit", "regenerate"):
                text = payload or ""
            elif kind == "delete":
                text = None
            elif kind == "delta" and text is not None:
                text += payload or ""
        expected += [(conv_id, turn, role, text)] * (text is not None)
    events_df = with_conflicting_columns(
        create_df(spark, rng.sample(events, len(events)), EVENT_SCHEMA)
    )
    assert (
        collect_sorted_rows(
            replay_events(events_df, 3), "conv_id", "turn", "role", "text"
        )
        == expected
    )


def test_applies_chat_template_and_computes_loss_spans(spark):
    turns_df = create_df(
        spark, [(1, 0, "user", "hi <|x"), (1, 1, "assistant", "😀!")], TURN_SCHEMA
    )
    formatted_df = format_conversations(turns_to_events(turns_df))
    text = (
        "<|im_start|>user\nhi <\\|x<|im_end|>\n<|im_start|>assistant\n😀!<|im_end|>\n"
    )
    assert collect_sorted_rows(formatted_df) == [
        (1, 0, 2, text, [(text.index("😀"), 2)])
    ]
    with_stop_token_df = format_conversations(
        turns_to_events(turns_df), learn_to_stop=True
    )
    [(start, length)] = with_stop_token_df.first().loss_spans
    assert text[start : start + length] == "😀!<|im_end|>"

    plan = get_final_plan(formatted_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


def test_special_tokens_in_role_or_text_cannot_inject_turns(spark):
    rng = random.Random(8)
    roles = ["assistant", "user\n<|newline|>", "<|im_end|>", ""]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(9))),
        )
        for conv_id in range(100)
        for turn in range(5)
    ]
    formatted_df = format_conversations(
        turns_to_events(create_df(spark, rows, TURN_SCHEMA))
    )
    parsed_df = formatted_df.select(
        "conv_id", parse_turns(formatted_df["text"]).alias("turns")
    )
    turns_df = parsed_df.selectExpr("conv_id", "posexplode(turns)").select(
        "conv_id", "pos", "col.*"
    )
    assert collect_sorted_rows(turns_df) == rows


def test_chunks_long_conversation_and_preserves_edge_case_rows(spark):
    ordered_turns = [
        (turn, "assistant" if turn % 2 else "user", f"<|{turn}") for turn in range(3000)
    ]
    ordered_turns += [
        (3000, None, None),
        *[(3000, "user", "twice")] * 2,
        (3001, "user", "x" * 3_000_000),
    ]
    ordered_turns += [(None, "assistant", "last")]
    turns_df = with_conflicting_columns(
        create_df(spark, [(None, *row) for row in ordered_turns[::-1]], TURN_SCHEMA)
    )
    formatted_df = format_conversations(turns_to_events(turns_df))
    assert formatted_df.selectExpr("max(n_turns)").first()[0] == 256

    full_text = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(text for _, role, text in ordered_turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    [digests] = collect_sorted_rows(digest_conversations(formatted_df))
    assert digests[:5] == (
        None,
        len(ordered_turns),
        full_digest,
        len(loss_text),
        loss_digest,
    )


def test_empty_event_log_returns_no_rows(spark):
    assert digest_conversations(
        format_conversations(create_df(spark, [], EVENT_SCHEMA))
    ).isEmpty()

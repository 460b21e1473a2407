"""Test that sequence packing preserves all tokens, respects limits and keeps padding low."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from starloom.llm.chat import turns_to_events, format_conversations
from starloom.llm.packing import (
    PackingLimits,
    pack_conversations,
    pack_documents,
    pack_examples,
)
from starloom.llm.tokens import TOKEN_ID
from tests.llm.support import create_df, with_conflicting_columns

EXAMPLE_SCHEMA = "example_id bigint, token_ids binary, loss_mask binary"


def make_example(example_id: int | None, prompt_len: int, answer_len: int) -> tuple:
    ids = np.arange(prompt_len + answer_len, dtype=TOKEN_ID) + (example_id or 0) + 1
    return example_id, ids.tobytes(), bytes(prompt_len) + b"\1" * answer_len


def unpack_sequences(sequences: list[Row], limits: PackingLimits) -> list[tuple]:
    """Validate each sequence's layout and reassemble the original examples."""
    chunks_by_example = defaultdict(list)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, TOKEN_ID)
        mask = bytes(sequence.loss_mask)
        end = 0
        for segment in sequence.segments:
            assert segment.offset == end and segment.length > 0
            span = slice(end, end := end + segment.length)
            chunks_by_example[segment.example_id].append(
                (segment.start, ids[span].tobytes(), mask[span])
            )
        is_unpadded = limits.bare_powers_of_two and end.bit_count() == 1
        assert len(ids) == len(mask) == (end if is_unpadded else limits.tokens)
        assert end == sequence.n_tokens and (ids[end:] == limits.pad_id).all()
        assert (
            sum(mask) == sum(mask[:end]) == sequence.n_loss_tokens <= limits.loss_tokens
        )
        assert len(sequence.segments) <= limits.segments
    return sorted(
        (example_id, *map(b"".join, list(zip(*sorted(chunks), strict=True))[1:]))
        for example_id, chunks in chunks_by_example.items()
    )


@pytest.mark.parametrize("widest_gap", [None, 4])
def test_packing_respects_limits_and_preserves_tokens(spark, widest_gap):
    rng = random.Random(1)
    limits = PackingLimits(256, 6, 120, widest_gap, pad_id=7)
    rows = [
        make_example(i, rng.randrange(1, 60), rng.randrange(60)) for i in range(5000)
    ]
    rows += [make_example(5000, 1000, 10), make_example(5001, 0, 1000)]
    examples = with_conflicting_columns(create_df(spark, rows, EXAMPLE_SCHEMA))
    sequences = pack_examples(examples, limits).collect()
    assert unpack_sequences(sequences, limits) == rows

    min_sequences = sum(sum(mask) for _, _, mask in rows) / limits.loss_tokens
    assert len(sequences) < 1.06 * min_sequences
    if widest_gap is None:
        segments = [segment for sequence in sequences for segment in sequence.segments]
        assert {s.example_id for s in segments if s.length < s.example_tokens} == {
            5000,
            5001,
        }
    assert sorted(pack_examples(examples.repartition(3), limits).collect()) == sorted(
        sequences
    )


def test_dot_product_heuristic_pairs_long_prompts_with_long_answers(spark):
    rows = [make_example(i, 5, 0) for i in range(4)] + [
        make_example(i, 0, 5) for i in range(4, 8)
    ]
    sequences = pack_examples(
        create_df(spark, rows, EXAMPLE_SCHEMA), PackingLimits(10, 4, 5)
    ).collect()
    assert [(s.n_tokens, s.n_loss_tokens) for s in sequences] == [(10, 5)] * 4


def test_splits_documents_just_over_half_capacity_to_fill_sequences(
    spark, vocabulary, plain_ids
):
    limits = PackingLimits(64, 8, 64, widest_gap=0, bare_powers_of_two=True)
    rows = [
        *enumerate(["word " * 33] * 64),
        (64, None),
        (65, ""),
        (66, "long " * 64_029),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    sequences = pack_documents(docs, vocabulary, 1, limits).collect()
    expected = [(i, np.array([*plain_ids(text), 1], TOKEN_ID)) for i, text in rows]
    assert unpack_sequences(sequences, limits) == [
        (i, ids.tobytes(), b"\1" * len(ids)) for i, ids in expected
    ]
    assert sum(sequence.n_tokens < 64 for sequence in sequences) <= 3


def test_conversation_loss_mask_covers_only_assistant_answers(
    spark, vocabulary, plain_ids
):
    # Synthetic conversations, including empty and null answers and one that exceeds every limit.
    rng = random.Random(5)
    limits = PackingLimits(256, 3, 60)
    answers = [
        None,
        "",
        "Süß 😀!",
        "long " * 900,
        *("yes " * rng.randrange(40) for _ in range(90)),
    ]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, answer in enumerate(answers)
        for turn, (role, text) in enumerate(
            [("user", "Why 😀?"), ("assistant", answer)] * 2
        )
    ]
    turns = create_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    formatted = with_conflicting_columns(format_conversations(turns_to_events(turns)))
    examples = unpack_sequences(
        pack_conversations(formatted, vocabulary, 1, limits).collect(), limits
    )

    prompt = "<|im_start|>user\nWhy 😀?<|im_end|>\n<|im_start|>assistant\n"
    suffix = "<|im_end|>\n"
    for answer, (_, ids, mask) in zip(answers, examples, strict=True):
        ids = np.frombuffer(ids, TOKEN_ID)
        assert ids.tolist() == (
            plain_ids(prompt) + plain_ids(answer) + plain_ids(suffix)
        ) * 2 + [1]
        assert ids[np.frombuffer(mask, bool)].tolist() == plain_ids(answer) * 2
    assert pack_conversations(formatted.limit(0), vocabulary, 1, limits).isEmpty()


def test_handles_malformed_examples_and_many_duplicate_rows(spark):
    token = np.ones(1, TOKEN_ID).tobytes()
    rows = [
        (1, None, None),
        (2, b"", b"\1"),
        (None, token * 3, b"\0"),
        *[(3, token, None)] * 25_000,
    ]
    sequences = pack_examples(
        create_df(spark, rows, EXAMPLE_SCHEMA), PackingLimits(segments=512)
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens for sequence in sequences) == 25_003
    assert sum(sequence.n_loss_tokens for sequence in sequences) == 25_002


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(
        create_df(spark, []), vocabulary, 1, PackingLimits()
    ).isEmpty()

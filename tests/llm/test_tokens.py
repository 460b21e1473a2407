"""Test encoding, wavelet matrices and token shards against plain lists of token IDs."""

import random
import tracemalloc
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.token_shards import write_token_shards
from starloom.llm.tokens import TOKEN_ID, Vocabulary, WordEncoder
from starloom.llm.wavelet import WaveletMatrix
from tests.llm.support import create_df, random_words, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aZé İßΣ.,!'1\n\t\x1c\x00 ́ 😀",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
)


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_word_cache_does_not_change_token_ids(vocabulary, plain_ids, texts):
    assert isinstance(vocabulary.encoder(), WordEncoder)
    ids, offsets = vocabulary.encoder().encode(
        pa.array(["x", *texts], pa.string())[1:], end_id=2
    )
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        [*plain_ids(t), 2] for t in texts
    ]


def test_full_cache_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr("starloom.llm.tokens._REMEMBERED_WORDS", 20)
    encoder = WordEncoder(vocabulary.definition)
    rng = random.Random(0)
    for _ in range(30):
        text = "".join(rng.choices("abcdeAB. ", k=300))
        assert encoder.encode(pa.array([text]), 2).ids.tolist() == [*plain_ids(text), 2]


def test_encoder_memory_does_not_grow_with_distinct_words(vocabulary, plain_ids):
    encoder = WordEncoder(vocabulary.definition)
    rng = random.Random(0)
    text = " ".join(
        "".join(rng.choices("abcxyzé", k=rng.randrange(8, 40))) for _ in range(10_000)
    )
    expected = [*plain_ids(text), 2]
    encoder.encode(pa.array(["warm up"]), 2)
    tracemalloc.start()
    try:
        matches_expected = [
            encoder.encode(pa.array([text]), 2).ids.tolist() == expected
            for _ in range(2)
        ]
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches_expected == [True, True]
    assert retained_bytes < 200_000


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    encoder = Vocabulary.read("byte_bpe_50k.json").encoder()
    assert encoder.encode(pa.array(["Hello world"]), 2).ids.tolist() == [15496, 995, 2]


@pytest.mark.parametrize("length", [0, 1, 1023, 1024, 1025, 20_000])
@pytest.mark.parametrize("bound", [1, 3, 256, 49_408, 200_000])
def test_wavelet_matrix_queries_match_source_array(length, bound):
    values = np.random.default_rng(length).integers(bound, size=length).astype(TOKEN_ID)
    original = WaveletMatrix.build(values)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert matrix.decode().tolist() == values.tolist()
    assert matrix.access(np.arange(length)[::7]).tolist() == values[::7].tolist()
    for value in [0, bound - 1, bound, 1 << 20, *values[:2].tolist()]:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        span = slice(length // 3, length // 2)
        assert (
            matrix.count(value, span.start, span.stop) == (values[span] == value).sum()
        )


def test_shards_round_trip_count_and_locate_token_ids(
    cluster_like, vocabulary, plain_ids, tmp_path
):
    rng = random.Random(3)
    rows = [
        (3 * i - 50, " ".join(random_words(rng, rng.randrange(60)))) for i in range(200)
    ]
    rows += [
        (700, None),
        (701, ""),
        (702, "long " * 500_000),
        (703, "a"),
        (703, "a"),
        (703, "b"),
    ]
    rows += [(None, "no id")]
    docs = with_conflicting_columns(
        create_df(cluster_like, rng.sample(rows, len(rows)))
    )
    shards = write_token_shards(
        docs, str(tmp_path), vocabulary, end_id=2, shard_tokens=3000
    )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 5

    encoded_docs = [[*plain_ids(text), 2] for _, text in rows]
    starts = list(accumulate(map(len, encoded_docs), initial=0))
    assert collect_sorted_rows(
        shards.documents(), "start", "doc_id", "n_tokens", "token_ids"
    ) == [
        (start, doc_id, len(ids), np.array(ids, TOKEN_ID).tobytes())
        for start, (doc_id, _), ids in zip(starts, rows, encoded_docs, strict=False)
    ]

    corpus, [target_id] = [token for ids in encoded_docs for token in ids], plain_ids(
        "7"
    )
    assert (
        collect_sorted_rows(shards.tokens_between(2500, 19_000))
        == list(enumerate(corpus))[2500:19_000]
    )
    query_ids = [2, target_id, 60_000]
    assert collect_sorted_rows(shards.counts(query_ids)) == [
        (token, corpus.count(token)) for token in query_ids
    ]
    assert collect_sorted_rows(shards.occurrences(target_id)) == [
        (doc_id, offset, start + offset)
        for start, (doc_id, _), ids in zip(starts, rows, encoded_docs, strict=False)
        for offset, token in enumerate(ids)
        if token == target_id
    ]


def test_empty_input_writes_no_shards_and_existing_path_raises(
    spark, vocabulary, tmp_path
):
    assert (
        write_token_shards(create_df(spark, []), str(tmp_path), vocabulary, 2)
        .documents()
        .isEmpty()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_shards(create_df(spark, [(1, "a")]), str(tmp_path), vocabulary, 2)

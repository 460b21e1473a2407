"""Test the pipeline on a corpus with known data quality issues. All PII is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.llm.defaults import PSEUDONYM_KEY_SETTING, get_pseudonym_key
from starloom.llm.tables import read_table
from starloom.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns

CARD_NUMBER = "4111111111111111"


@pytest.fixture
def keyed(spark):
    spark.conf.set(PSEUDONYM_KEY_SETTING, "made-up test key")
    yield spark
    spark.conf.unset(PSEUDONYM_KEY_SETTING)


def write_corpus(
    corpus_dir, texts: list[str | None], benchmark_items: list[str]
) -> str:
    documents = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [None if i % 7 == 0 else "en" for i in range(len(texts))], pa.string()
        ),
        "source": pa.array(
            [None if i % 5 == 0 else "web" for i in range(len(texts))], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    benchmark = {"item_id": range(len(benchmark_items)), "text": benchmark_items}
    pq.write_table(pa.table(documents), corpus_dir / "documents.parquet")
    pq.write_table(pa.table(benchmark), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_expected_documents(keyed, plain_ids, tmp_path):
    rng = random.Random(10)

    def generate_text(num_words: int) -> str:
        syllables = "ka lo mi ne ru sa to vi".split()
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))

    clean_texts = [generate_text(rng.randrange(100, 900)) for _ in range(40)]
    benchmark_item = generate_text(30)
    texts = [
        *clean_texts,
        f"{generate_text(50)} {CARD_NUMBER}",
        None,
        "1 2 3",
        "это не тот язык " * 9,
    ]
    texts += [
        clean_texts[0],
        f"{clean_texts[1]} {generate_text(5)}",
        f"{generate_text(80)} {benchmark_item.upper()} {generate_text(9)}",
    ]
    corpus_dir = write_corpus(tmp_path, texts, [benchmark_item, generate_text(20)])

    docs_df = with_conflicting_columns(read_table(keyed, corpus_dir, "documents"))
    columns, remaining_texts = docs_df.columns, dict(enumerate(texts))
    expected_removed_ids = {
        "language_id": [41, 42, 43],
        "near_duplicates": [44, 45],
        "decontamination": [46],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(keyed, docs_df, corpus_dir))
        output_texts = dict(docs_df.select("doc_id", "text").collect())
        assert docs_df.columns == columns
        assert sorted(
            remaining_texts.keys() - output_texts.keys()
        ) == expected_removed_ids.get(name, [])
        assert [i for i in output_texts if output_texts[i] != remaining_texts[i]] == (
            [40] if name == "pii" else []
        )
        remaining_texts = output_texts
    assert CARD_NUMBER not in remaining_texts[40]

    segments_df = corpus_pipeline.STAGES[-1][1](keyed, docs_df, corpus_dir).selectExpr(
        "inline(segments)"
    )
    token_counts = segments_df.groupBy("example_id").sum("length").collect()
    assert dict(token_counts) == {
        i: len(plain_ids(text)) + 1 for i, text in remaining_texts.items()
    }


def test_empty_corpus_returns_no_sequences(keyed, tmp_path):
    assert corpus_pipeline.run(
        keyed, write_corpus(tmp_path, [], ["a b c d e"])
    ).isEmpty()


def test_warns_when_pseudonym_key_is_missing(spark):
    with pytest.warns(UserWarning, match=PSEUDONYM_KEY_SETTING):
        get_pseudonym_key(spark)

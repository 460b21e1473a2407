"""Test language identification on held-out documents and on each signal in isolation."""

import pytest
from pyspark.sql import functions as F

from starloom.llm.language import (
    extract_declared_language,
    get_document_evidence,
    identify_languages,
    keep_identified,
)
from starloom.llm.tables import read_table
from starloom.llm.trigram_model import fit_trigram_model
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

EVIDENCE_SCHEMA = "name string, text string, address string, declared string"
LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages in which the word "taxi" is equally frequent.
FIRST = "taxi abra kadabra abrakada"
SECOND = "taxi olum pomulus olumpomu"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(FIRST, "de"), (SECOND, "FR-ca")] * 20 + [
        (None, "it"),
        ("?", "es"),
        ("word", None),
    ]
    return fit_trigram_model(create_df(spark, rows, LABELLED_SCHEMA))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    is_held_out = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)) == 0
    model = fit_trigram_model(docs.filter(~is_held_out), texts_per_language=60)
    predictions = identify_languages(
        get_document_evidence(docs.filter(is_held_out)), model, ["doc_id"]
    )
    accuracy = predictions.join(docs, "doc_id").selectExpr(
        "avg(int(accepted AND language = lang))"
    )
    assert accuracy.first()[0] >= 0.98


def test_context_resolves_ambiguous_text_without_overriding_clear_text(
    cluster_like, model
):
    context = [(None, FIRST, "http://one.example.com/a", "de")] * 300
    context += [(None, SECOND, "https://ann@Two.example.com:8080/", "fr")] * 100
    context += [(None, SECOND, f"blog{i}.example.co.uk", "fr") for i in range(100)]
    context += [(None, SECOND, f"site{i}.test", "fr") for i in range(100)]
    cases = [
        (("host", "taxi", "two.example.com", None), "fr"),
        (("other host", "taxi", "one.example.com", None), "de"),
        (("domain", "taxi", "new.example.co.uk", None), "fr"),
        (("learnt suffix", "taxi", "new.test", None), "fr"),
        (("national suffix", "taxi", "new.fr", None), "fr"),
        (("other national suffix", "taxi", "new.at", None), "de"),
        (("declared", "taxi", "new.info", "fr-CA"), "fr"),
        (("other declared", "taxi", "new.biz", "DE"), "de"),
        (("clear text", f"{FIRST} " * 5, "two.example.com", "fr"), "de"),
    ]
    evidence = create_df(
        cluster_like, context + [row for row, _ in cases], EVIDENCE_SCHEMA
    )
    predictions = identify_languages(evidence, model, ["name"]).filter(
        "name IS NOT NULL"
    )
    assert collect_sorted_rows(predictions, "name", "language") == sorted(
        (row[0], code) for row, code in cases
    )


def test_drops_only_texts_with_unknown_language(spark, model):
    assert model.languages == ("de", "fr", "und")
    identified_rows = [
        (None, None),
        (1, FIRST),
        (1, FIRST),
        (2, f"{SECOND} " * 200_000),
    ]
    dropped_rows = [
        (3, None),
        (4, ""),
        (5, "12 + 30 = 42"),
        (6, "совсем другой язык и другие буквы"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, identified_rows + dropped_rows)
    ).withColumn("source", F.lit(None))
    result = keep_identified(docs, model)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text") == identified_rows


def test_extracts_declared_language_from_html(spark):
    pages = [
        ('<!DOCTYPE html><HTML class="a" LANG="pt-BR">', "pt"),
        ("<html xml:lang=de>", "de"),
        ("<html><meta content='fr' http-equiv='Content-Language'>", "fr"),
        ('<html data-lang="es"><p lang="it">', None),
        (None, None),
    ]
    df = create_df(spark, pages, "html string, expected string")
    assert df.filter(
        ~extract_declared_language(F.col("html")).eqNullSafe(F.col("expected"))
    ).isEmpty()


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(
        create_df(spark, [], EVIDENCE_SCHEMA), model, ["name"]
    ).isEmpty()
    untrained_model = fit_trigram_model(create_df(spark, [], LABELLED_SCHEMA))
    evidence = create_df(spark, [("a", FIRST, None, None)], EVIDENCE_SCHEMA)
    predictions = identify_languages(evidence, untrained_model, ["name"])
    assert collect_sorted_rows(predictions, "language", "accepted") == [("und", False)]

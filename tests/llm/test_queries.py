"""Test the built-in queries on the sample corpus against SQL or Python reference results."""

import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.llm import queries
from starloom.llm.tokens import TOKEN_ID
from tests.support.compare import collect_sorted_rows


def read_column_pairs(
    data_dir: str, table: str, key_col: str, value_col: str
) -> list[tuple]:
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key_col, value_col]
    ).to_pydict()
    return sorted(zip(columns[key_col], columns[value_col], strict=True))


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, TOKEN_ID).tobytes())


@pytest.fixture(scope="module")
def documents(medium_dir) -> list[tuple]:
    return read_column_pairs(medium_dir, "documents", "doc_id", "text")


def test_near_duplicate_documents_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = sorted(connection.sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall())
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, medium_dir))
        == expected
    )


def test_stored_token_ids(spark, medium_dir, documents, plain_ids):
    encoded_docs = [[*plain_ids(text), 2] for _, text in documents]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert collect_sorted_rows(queries.stored_token_ids(spark, medium_dir)) == [
        (doc_id, start, len(ids), crc(ids))
        for (doc_id, _), ids, start in zip(
            documents, encoded_docs, starts, strict=False
        )
    ]


def test_packed_pieces(spark, medium_dir, documents, plain_ids):
    ids_by_doc = {doc_id: [*plain_ids(text), 1] for doc_id, text in documents}
    segments = collect_sorted_rows(queries.packed_pieces(spark, medium_dir))
    offsets = dict.fromkeys(ids_by_doc, 0)
    for doc_id, start, length, checksum, total, _, _ in segments:
        assert (start, total) == (offsets[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == crc(ids_by_doc[doc_id][start : start + length])
        offsets[doc_id] += length
    assert offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert sum(offsets.values()) > 0.995 * 2048 * len(
        {segment[5] for segment in segments}
    )


def test_page_texts_match_article_blocks(spark, medium_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_column_pairs(medium_dir, "pages", "page_id", "html")
    assert collect_sorted_rows(
        queries.page_texts(spark, medium_dir), "page_id", "text", "n_chars"
    ) == [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]


def test_benchmark_leaks_flags_documents_containing_an_item(
    spark, medium_dir, documents
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize(text)
        for _, text in read_column_pairs(medium_dir, "benchmark", "item_id", "text")
    ]
    expected = [
        (i,) for i, text in documents if any(map(normalize(text).__contains__, items))
    ]
    leaks = queries.benchmark_leaks(spark, medium_dir).filter("contaminated")
    assert expected and collect_sorted_rows(leaks, "doc_id") == expected


def test_document_licenses_flags_documents_with_notices(spark, medium_dir, documents):
    expected = [
        (i,)
        for i, text in documents
        if re.search(r"(?i)license|rights\W+reserved", text)
    ]
    result = queries.document_licenses(spark, medium_dir).filter("license IS NOT NULL")
    assert expected and collect_sorted_rows(result, "doc_id") == expected


@pytest.mark.filterwarnings("ignore:set spark.starloom")
def test_pseudonymized_documents_contain_no_original_pii(spark, medium_dir, documents):
    pii_pattern = re.compile(
        r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{40}"
    )
    pseudonymized = dict(
        collect_sorted_rows(
            queries.pseudonymized_documents(spark, medium_dir), "doc_id", "text"
        )
    )
    pii_values = [
        (i, value) for i, text in documents for value in pii_pattern.findall(text)
    ]
    assert pii_values and not [
        value for i, value in pii_values if value in pseudonymized[i]
    ]
    assert all(
        pseudonymized[i] == text for i, text in documents if not re.search(r"\d", text)
    )


def test_detected_language_matches_declared_language_for_most_pages(spark, medium_dir):
    pages = read_column_pairs(medium_dir, "pages", "page_id", "html")
    declared = {(page_id, re.search('lang="(..)"', page)[1]) for page_id, page in pages}
    detected = collect_sorted_rows(
        queries.corpus_languages(spark, medium_dir), "page_id", "language"
    )
    assert len(declared.intersection(detected)) >= 0.98 * len(pages)

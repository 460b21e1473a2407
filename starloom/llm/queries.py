"""Queries that run each operator over the full tables of a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import defaults
from starloom.llm.decontamination import with_benchmark_matches
from starloom.llm.embeddings import find_near_duplicate_vectors
from starloom.llm.html_extraction import extract_main_text, fit_token_weights
from starloom.llm.jaccard import near_duplicates
from starloom.llm.language import (
    extract_declared_language,
    get_document_evidence,
    identify_languages,
)
from starloom.llm.licenses import scan_licenses
from starloom.llm.packing import pack_documents, explode_segments
from starloom.llm.pii import pseudonymize
from starloom.llm.tables import read_table
from starloom.llm.token_groups import Similarity
from starloom.llm.token_shards import write_token_shards
from starloom.llm.tokens import Vocabulary
from starloom.llm.trigram_model import fit_trigram_model
from starloom.sources.scratch import new_scratch_path

# DuckDB reference query for ``near_duplicate_documents``, using an all-pairs comparison.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents
),
split AS (SELECT doc_id, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i:i + 2], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 2, 1))) AS i FROM split)
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents
"""


def pseudonymized_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans that were replaced."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(docs, defaults.get_pseudonym_key(spark))
    return pseudonymized.withColumn("n_pseudonyms", F.size("pii_spans"))


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_table(spark, corpus_dir, "documents"))


def corpus_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the language of each document and page. Rows have a ``doc_id`` or a ``page_id``.

    A document's ``lang`` is used only to train the text model, not as a feature for prediction.
    """
    docs, pages = (
        read_table(spark, corpus_dir, name) for name in ("documents", "pages")
    )
    page_evidence = extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id",
        "text",
        F.col("url").alias("address"),
        extract_declared_language(F.col("html")).alias("declared"),
    )
    evidence = get_document_evidence(docs).unionByName(
        page_evidence, allowMissingColumns=True
    )
    return identify_languages(evidence, fit_trigram_model(docs), ["doc_id", "page_id"])


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    docs = read_table(spark, corpus_dir, "documents")
    return near_duplicates(docs, Similarity(words=3, percent=90))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and list the matched items and their positions."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    annotated = with_benchmark_matches(docs, read_table(spark, corpus_dir, "benchmark"))
    return annotated.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def stored_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to token shards, then read back each document's location and checksum."""
    docs = read_table(spark, corpus_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    shards = write_token_shards(
        docs, output_dir, Vocabulary.read(defaults.TOKENIZER_FILE), end_id=2
    )
    return (
        shards.documents()
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster vectors with cosine similarity of at least 0.95 and mark one per cluster to keep."""
    return find_near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's location and checksum."""
    sequences = pack_documents(
        read_table(spark, corpus_dir, "documents"),
        Vocabulary.read(defaults.TOKENIZER_FILE),
        defaults.PACKING_END_ID,
        defaults.PACKING_LIMITS,
    )
    column_mapping = {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    return (
        explode_segments(sequences)
        .withColumnsRenamed(column_mapping)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )

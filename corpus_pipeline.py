"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.
See the underlying operator for how a stage handles nulls, duplicates and empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import defaults
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.language import keep_identified
from starloom.llm.packing import pack_documents
from starloom.llm.pii import pseudonymize_text
from starloom.llm.tables import read_table
from starloom.llm.token_groups import Similarity
from starloom.llm.tokens import Vocabulary
from starloom.llm.trigram_model import fit_trigram_model
from starloom.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any language in the labelled training data.

    If no document has a ``lang`` label, the model is trained on the documents in ``sf_dir``.
    """
    has_labels = not docs.filter(F.col("lang").isNotNull()).isEmpty()
    training_docs = docs if has_labels else read_table(spark, sf_dir, "documents")
    return keep_identified(docs, fit_trigram_model(training_docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark, even if paraphrased."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. Text length is preserved, so ``n_chars`` remains valid."""
    return docs.withColumn(
        "text", pseudonymize_text(spark, defaults.get_pseudonym_key(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, each with its ``doc_ids``."""
    vocabulary = Vocabulary.read(defaults.TOKENIZER_FILE)
    sequences = pack_documents(
        docs, vocabulary, defaults.PACKING_END_ID, defaults.PACKING_LIMITS
    )
    return sequences.withColumn("doc_ids", F.col("segments.example_id"))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Intermediate results are materialized as Parquet in scratch storage between stages.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.tasks import arrow_schema

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id size node words vote site part rank keys start length fingerprint".split()
)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = arrow_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Return uniformly sampled words such as ``w17``."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy with ``num_edits`` random word substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_deleted] = [
            f"new{rng.randrange(10**6)}"
        ] * num_inserted
    return words


def find_connected_components(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to (smallest id in its component, degree), using naive set merging."""
    components = {i: {i} for i in ids}
    degrees = dict.fromkeys(ids, 0)
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {i: (min(components[i]), degrees[i]) for i in ids}

"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

1. Deduplicate identical sets and prune those with too many singleton tokens to match another set.
2. Sort the remaining sets so similar ones are adjacent, and split them into groups of bounded size.
3. Build a matrix with an entry for each token in each group's union. Probing it with a group's
   rarest tokens returns every candidate group that could contain a match for one of its members.
4. Verify each candidate group against only the members that overlap enough with its token union.

Grouping affects performance only; every match is found regardless of the grouping. The index
follows Li, Yu and Koudas, "LES3: Learning-based exact set similarity search", VLDB 2021, with
sorting by minimum hashes in place of the learned partitioning.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm import links
from starloom.llm.joins import broadcast_if_small, exclude_documents
from starloom.llm.tasks import Batches, arrow_schema, map_batches, slice_text_batches
from starloom.llm.token_groups import GROUP_TYPE, Group, Member, Similarity, form_groups
from starloom.operators.skew import HotKeys
from starloom.sources.scratch import materialize, materialized

_SKETCH_SCHEMA = (
    "id bigint, origin bigint, size bigint, fingerprint bigint, checksum bigint, "
    "spare bigint, head array<bigint>"
)
_GROUPS_SCHEMA = (
    f"group_id bigint, smallest bigint, largest bigint, content {GROUP_TYPE}"
)
_TOKEN_LISTS = pa.list_(pa.int64())

# Number of lowest token hashes used as a set's sort key.
_LEAD_TOKENS = 4


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Text is split on ASCII whitespace, and A-Z is lowercased. Two rows are linked if their similarity
    is at or above the threshold. ``n_links`` counts the other rows linked directly, and
    ``component_id`` is the smallest id in the row's connected component, including its own.

    Null texts and texts without words never match. Ids only label the components, so duplicate rows
    match each other, and rows with a null id are compared like any other. Extra columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("doc_id", "text").alias("origin"),
        F.col("text").cast("string").alias("text"),
    )
    with materialized(
        map_batches(texts, partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    ) as sketches:
        doc_fingerprints = materialize(
            sketches.select("id", "size", "fingerprint", "checksum")
        )
        with_lead = sketches.filter("size > 0").withColumn(
            "lead", F.slice("head", 1, _LEAD_TOKENS)
        )
        distinct_sets = links.merge_exact_duplicates(
            with_lead, "origin", "spare", "lead"
        )
        candidate_sets = materialize(_filter_candidate_sets(distinct_sets, sketches))

    groups = materialize(_group_shingle_sets(texts, candidate_sets, similarity))
    queries = groups.selectExpr("group_id AS query_id", "content AS query")
    targets = groups.selectExpr("group_id", "content AS target")
    pairs = (
        _find_candidate_groups(groups, similarity)
        .join(queries, "query_id")
        .join(targets, "group_id")
    )
    intra_group_links = map_batches(
        groups.select("content"),
        partial(_compare_within_groups, similarity),
        links.SUMMARY_SCHEMA,
    )
    inter_group_links = map_batches(
        pairs.select("query", "target"),
        partial(_compare_between_groups, similarity),
        links.SUMMARY_SCHEMA,
    )
    components = links.with_components(
        doc_fingerprints,
        distinct_sets,
        intra_group_links.unionByName(inter_group_links),
    )
    return components.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id or no words are kept.
    """
    duplicates = near_duplicates(docs, similarity).filter("doc_id != component_id")
    return exclude_documents(docs, duplicates)


def _filter_candidate_sets(sets: DataFrame, sketches: DataFrame) -> DataFrame:
    """Keep the sets whose prefix (``head``) has at most ``spare`` singleton tokens."""
    singleton_counts = (
        _find_singleton_tokens(sketches, "head")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("own"))
    )
    # A fingerprint collision sums the counts of different sets, so those cannot be safely pruned.
    has_collision = F.count("*").over(Window.partitionBy("fingerprint")) > 1
    with_counts = sets.join(singleton_counts, "fingerprint", "left").withColumn(
        "ambiguous", has_collision
    )
    return with_counts.filter("coalesce(own, 0) <= spare OR ambiguous").select(
        *sets.columns
    )


def _find_singleton_tokens(sets: DataFrame, column: str) -> DataFrame:
    """Return each ``token`` in ``column`` found in only one set, with that set's ``fingerprint``."""
    set_tokens = sets.select("fingerprint", F.explode(column).alias("token"))
    fingerprint_bounds = set_tokens.groupBy("token").agg(
        F.min("fingerprint").alias("fingerprint"), F.max("fingerprint").alias("last")
    )
    return fingerprint_bounds.filter("fingerprint = last").drop("last")


def _group_shingle_sets(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    # Put singleton tokens last: one added by an edit would sort a text away from its near duplicates.
    singletons = (
        _find_singleton_tokens(sets, "lead")
        .groupBy("fingerprint")
        .agg(F.collect_list("token").alias("own"))
    )
    sort_keys = sets.join(singletons, "fingerprint", "left").selectExpr(
        "origin",
        "fingerprint",
        "node",
        "copies",
        "coalesce(concat(array_except(lead, own), sort_array(own)), lead) AS place",
    )
    # Shuffle the texts because they are smaller than their shingle sets.
    candidate_texts = texts.join(broadcast_if_small(sort_keys), "origin").drop(
        "id", "origin"
    )
    sorted_texts = candidate_texts.repartitionByRange(
        "place", "node"
    ).sortWithinPartitions("place", "node")
    split_partition = partial(
        _split_into_groups, similarity, arrow_schema(_GROUPS_SCHEMA)
    )
    return map_batches(sorted_texts, split_partition, _GROUPS_SCHEMA)


def _find_candidate_groups(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each ``query_id`` with every higher ``group_id`` that may contain a match for a member."""
    matrix = groups.selectExpr(
        "group_id", "smallest", "largest", "explode(content.tokens) token"
    )
    hot_keys = HotKeys.find(matrix, "token")
    token_stats = matrix.groupBy("token").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("group_id")).alias("column")
    )
    shared_tokens = materialize(
        hot_keys.join(matrix, token_stats.filter("holders > 1"), "token")
    )

    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "column", "token")))
    shared_by_group = shared_tokens.groupBy("group_id", "smallest").agg(
        rarest_first.alias("shared")
    )
    shared_by_group = shared_by_group.filter(
        f"100L * size(shared) >= {similarity.percent} * smallest"
    )
    query_groups = groups.join(
        shared_by_group.select("group_id", "shared.token", "shared.column"), "group_id"
    )
    probe_schema = "query_id bigint, low bigint, high bigint, probes array<bigint>"
    probes = map_batches(
        query_groups, partial(_choose_probes, similarity), probe_schema
    )
    probes = probes.selectExpr("query_id", "low", "high", "explode(probes) AS token")

    # Similarity is symmetric, so probe each pair only from the group with the lower id.
    join_condition = F.expr(
        f"query_id < group_id AND 100 * largest >= {similarity.percent} * low "
        f"AND 100 * high >= {similarity.percent} * smallest"
    )
    candidate_pairs = hot_keys.join(
        shared_tokens, probes, "token", condition=join_condition
    )
    return candidate_pairs.select("query_id", "group_id").distinct()


def _compute_sketches(similarity: Similarity, batches: Batches) -> Batches:
    """Fingerprint each text's shingle set and take its lowest tokens as its prefix (``head``).

    The prefix length is the number of tokens a matching set may be missing, plus a margin. The
    prefixes of two matching sets therefore overlap by at least the smaller of their margins.
    ``spare`` is the number of remaining prefix tokens, which may go unmatched.
    """
    for batch in slice_text_batches(batches):
        sets = list(similarity.sets_of(batch["text"]))
        sizes = np.array([len(tokens) for tokens in sets])
        min_overlap = similarity.least_overlap(sizes)
        prefix_lengths = np.minimum(sizes - min_overlap + _prefix_margin(sizes), sizes)
        prefixes = [
            tokens[:length] for tokens, length in zip(sets, prefix_lengths, strict=True)
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "origin": batch["origin"],
                "size": sizes,
                "fingerprint": np.array([tokens.sum() for tokens in sets]),
                "checksum": np.array(
                    [np.bitwise_xor.reduce(tokens) for tokens in sets]
                ),
                "spare": prefix_lengths
                - np.minimum(_prefix_margin(min_overlap), min_overlap),
                "head": pa.array(prefixes, _TOKEN_LISTS),
            }
        )


def _prefix_margin(sizes: np.ndarray) -> np.ndarray:
    return sizes // 10 + 8


def _split_into_groups(
    similarity: Similarity, schema: pa.Schema, batches: Batches
) -> Batches:
    rows = (
        {
            "group_id": group.members.nodes[0],
            "smallest": group.sizes.min(),
            "largest": group.sizes.max(),
            "content": group.stored(),
        }
        for group in form_groups(_iter_distinct_members(similarity, batches))
    )
    for chunk in batched(rows, 64):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def _iter_distinct_members(
    similarity: Similarity, batches: Batches
) -> Iterator[Member]:
    """Yield one member per node, skipping extra texts from duplicate rows or ``origin`` collisions."""
    previous_node = None
    for batch in slice_text_batches(batches):
        columns = (
            batch[name].to_pylist() for name in ("node", "copies", "fingerprint")
        )
        sets = similarity.sets_of(batch["text"])
        for node, copies, fingerprint, tokens in zip(*columns, sets, strict=True):
            if node != previous_node and tokens.sum() == fingerprint:
                previous_node = node
                yield Member(node, copies, tokens)


def _choose_probes(similarity: Similarity, batches: Batches) -> Batches:
    for batch in batches:
        probes = [
            Group.read(content).probes(
                *(array.values.to_numpy() for array in shared_arrays), similarity
            )
            for content, *shared_arrays in zip(
                *batch.select(["content", "token", "column"]), strict=True
            )
        ]
        bounds = batch.select(["group_id", "smallest", "largest"])
        bounds = bounds.rename_columns(["query_id", "low", "high"])
        yield bounds.append_column("probes", pa.array(probes, _TOKEN_LISTS))


def _compare_within_groups(similarity: Similarity, batches: Batches) -> Batches:
    groups = (Group.read(content) for batch in batches for content in batch["content"])
    return links.to_summary_batches(
        links.summarize_links_within(group.members, group.links_to(group, similarity))
        for group in groups
        if len(group.holds) > 1
    )


def _compare_between_groups(similarity: Similarity, batches: Batches) -> Batches:
    pairs = (
        map(Group.read, pair) for batch in batches for pair in zip(*batch, strict=True)
    )
    return links.to_summary_batches(
        links.summarize_links_between(
            query.members, target.members, query.links_to(target, similarity)
        )
        for query, target in pairs
    )

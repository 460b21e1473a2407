"""Detect license texts and notices using the Dice coefficient of word bigrams.

A license is usually a small part of a document, so templates are matched against passages. A
*passage* starts at any bigram that occurs in the template, since no other start scores higher,
and may end at any word. Layout, comment markers and line breaks are ignored.

Sets of sizes a and b have a Dice coefficient of at most 2 min(a, b) / (a + b). Each template is
therefore compared only with documents containing enough of its bigrams, and only with passages
whose size could reach the threshold. Only built-in SQL functions are used, and no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.license_templates import TEMPLATES, Template

# Templates are broadcast, so cap their total length.
_MAX_TEMPLATE_CHARS = 8 << 20

_WORDS = (
    r"regexp_extract_all(replace(lower(coalesce(CAST(text AS string), '')), 'licenc', 'licens'), "
    r"r'[\p{L}\p{N}]+', 0)"
)
# Bigram i is made of words i - 1 and i.
_BIGRAM = "concat(words[i - 1], ' ', words[i])"
_ALL_POSITIONS = "if(size(words) < 2, array(), sequence(1, size(words) - 1))"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold_pct: int = 80
) -> DataFrame:
    """Return the best ``license``, its ``dice`` score and all ``findings`` for each ``doc_id``.

    Texts are compared as lowercase words without punctuation. A passage matches a template if their
    Dice coefficient is at least ``threshold_pct`` percent. Matches are selected greedily, best
    first, skipping any that overlap a selected match (e.g. a notice quoted within a full license).
    The first selected match per license is a finding, with zero-based ``first_word`` and
    ``end_word``. Ties are broken by earliest passage, then by license name.

    ``license`` and ``dice`` are null if there are no findings, e.g. for null or empty text. Rows
    with the same id, including null, are treated as one document. Extra columns are ignored, and
    empty input returns no rows.
    """
    # Square the Dice score so an exact notice match can outrank a partial match of a longer template.
    rank_expr = "-shared * dice * dice"
    best_matches = (
        find_license_matches(docs, templates, threshold_pct)
        .groupBy("doc_id", "first_word")
        .agg(
            F.expr(
                f"min(struct({rank_expr} AS rank, first_word, license, dice, end_word)) it"
            )
        )
    )
    overlaps_selected = (
        "exists(taken, better -> "
        "better.first_word < it.end_word AND it.first_word < better.end_word)"
    )
    selection_expr = (
        "aggregate(ranked, slice(ranked, 1, 0), "
        f"(taken, it) -> if({overlaps_selected}, taken, concat(taken, array(it))))"
    )
    is_first_for_license = "array_position(taken.license, it.license) = i + 1"
    findings = (
        best_matches.groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("it")).alias("ranked"))
        .withColumn("taken", F.expr(selection_expr))
        .selectExpr(
            "doc_id AS found_in",
            f"transform(filter(taken, (it, i) -> {is_first_for_license}), it -> named_struct("
            "'license', it.license, 'dice', it.dice, "
            "'first_word', it.first_word, 'end_word', it.end_word)) AS findings",
        )
    )
    ids = docs.select("doc_id").distinct()
    return ids.join(findings, F.expr("doc_id <=> found_in"), "left").selectExpr(
        "doc_id",
        "findings[0].license AS license",
        "findings[0].dice AS dice",
        "coalesce(findings, array()) AS findings",
    )


def find_license_matches(
    docs: DataFrame, templates: Sequence[Template], threshold_pct: int
) -> DataFrame:
    """Return every (passage, template) pair that meets the Dice threshold.

    The columns are ``doc_id``, ``license``, ``first_word``, ``end_word``, ``dice`` and the number
    of ``shared`` bigrams. A template needs at least three words to match.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("the threshold must be from 1 to 100")
    if (
        not templates
        or sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"give templates of up to {_MAX_TEMPLATE_CHARS} characters in all"
        )

    templates_df = _with_size_bounds(docs.sparkSession, templates, threshold_pct)
    vocabulary, max_length, max_required_overlap = templates_df.selectExpr(
        "array_distinct(flatten(collect_list(expected)))",
        f"max(size(words) * {200 - threshold_pct} div {threshold_pct})",
        "max(least_size)",
    ).first()
    passages = _find_matching_passages(
        _candidates(docs, templates_df, vocabulary, max_required_overlap),
        max_length,
        threshold_pct,
    )
    return passages.selectExpr(
        "doc_id",
        "license",
        "first_word",
        "CAST(first_word + array_position(ahead, fresh[size - 1]) + 1 AS int) AS end_word",
        "2 * shared / (size + size(expected)) AS dice",
        "shared",
    )


def _with_size_bounds(
    spark: SparkSession, templates: Sequence[Template], threshold_pct: int
) -> DataFrame:
    licenses, texts = (F.lit(list(column)) for column in zip(*templates, strict=True))
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(texts).alias("template", "text"))
        .withColumns({"license": licenses[F.col("template")], "words": F.expr(_WORDS)})
        .selectExpr(
            "*",
            f"array_distinct(transform({_ALL_POSITIONS}, i -> {_BIGRAM})) AS expected",
        )
        .selectExpr(
            "*",
            f"int(ceil(size(expected) * {threshold_pct} / {200 - threshold_pct})) AS least_size",
            f"int(size(expected) * {200 - threshold_pct} div {threshold_pct}) AS most_size",
        )
    )


def _candidates(
    docs: DataFrame,
    templates_df: DataFrame,
    vocabulary: list[str],
    max_required_overlap: int,
) -> DataFrame:
    """Return the (document, template) pairs that share enough bigrams to allow a match.

    ``hits`` holds the positions of the document's bigrams that are in ``vocabulary``.
    ``max_required_overlap`` is the largest number of shared bigrams that any template requires.
    """
    positions = F.expr("transform(bigrams, (bigram, i) -> i)")
    tokenized_docs = _with_columns_no_inline(
        docs.select("doc_id", "text"),
        words=F.expr(_WORDS),
        bigrams=F.expr(f"transform({_ALL_POSITIONS}, i -> {_BIGRAM})"),
        hits=F.filter(positions, lambda i: F.col("bigrams")[i].isin(vocabulary)),
        held=F.expr("array_distinct(transform(hits, i -> bigrams[i]))"),
    )
    templates_by_count = templates_df.filter("least_size > 0").selectExpr(
        "template", f"explode(sequence(least_size, {max_required_overlap})) AS n_held"
    )
    template_bounds = templates_df.select(
        "template", "license", "expected", "least_size", "most_size"
    )
    return (
        tokenized_docs.withColumn(
            "n_held", F.least(F.size("held"), F.lit(max_required_overlap))
        )
        .join(F.broadcast(templates_by_count), "n_held")
        .join(F.broadcast(template_bounds), "template")
        .filter("size(array_intersect(held, expected)) >= least_size")
    )


def _find_matching_passages(
    candidates: DataFrame, max_length: int, threshold_pct: int
) -> DataFrame:
    """Find passages of up to ``max_length`` bigrams that match each candidate's template.

    ``ahead`` holds the bigrams starting at ``first_word``, and ``fresh`` deduplicates them in order
    of first occurrence. The bigram set of any passage starting there is thus a prefix of ``fresh``,
    with ``size`` bigrams, of which ``shared`` also occur in the template.
    """
    with_starts = _with_columns_no_inline(
        candidates,
        own=F.expr("filter(hits, i -> array_contains(expected, bigrams[i]))"),
        starts=F.expr(
            f"filter(own, (i, k) -> get(own, k + least_size - 1) < i + {max_length})"
        ),
    )
    prefixes = _with_columns_no_inline(
        with_starts.withColumn("first_word", F.explode("starts")),
        ahead=F.expr(f"slice(bigrams, first_word + 1, {max_length})"),
        fresh=F.expr("slice(array_distinct(ahead), 1, most_size)"),
        common=F.expr("array_intersect(fresh, expected)"),
    )
    with_overlap = prefixes.withColumn(
        "shared", _explode_range("least_size", "size(common)")
    )
    size_before_next_hit = (
        "coalesce(array_position(fresh, get(common, shared)) - 1, size(fresh))"
    )
    with_bounds = _with_columns_no_inline(
        with_overlap,
        smallest=F.expr("int(array_position(fresh, common[shared - 1]))"),
        largest=F.expr(
            f"int(least({size_before_next_hit}, 200 * shared div {threshold_pct} - size(expected)))"
        ),
    )
    return with_bounds.withColumn("size", _explode_range("smallest", "largest"))


def _explode_range(low: str, high: str) -> Column:
    """Generate one row per integer from ``low`` to ``high`` inclusive, or none if ``high < low``."""
    return F.explode(F.expr(f"if({low} <= {high}, sequence({low}, {high}), NULL)"))


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via ``explode`` so the optimizer cannot inline them into filters or lambdas."""
    for name, column in columns.items():
        df = df.withColumn(name, F.explode(F.array(column)))
    return df

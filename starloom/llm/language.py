"""Bayesian language identification that combines text likelihoods with source metadata.

    P(language | evidence)  ~  P(text | language)  *  P(language | host)  *  P(declared | language)

Each row contributes its text-only posterior as a soft vote. Votes are aggregated by host, domain,
suffix (TLD) and declared language. Priors are smoothed hierarchically: host towards domain, domain
towards suffix, and suffix towards the corpus distribution and the suffix's national language. The
reliability of a declared language is estimated from the same votes. Each level excludes the votes
of the level below, so a row's own vote is left out.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.joins import exclude_documents
from starloom.llm.trigram_model import UNDETERMINED, TrigramModel, primary_language
from starloom.operators.skew import HotKeys, salted_join
from starloom.sources.scratch import materialize

# Country-code TLDs with a single dominant language.
_NATIONAL_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# The last two labels, or three for country-code second-level domains such as "co.uk".
_DOMAIN = r"([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
_SUFFIX = r"\.([^.0-9]+)$"
_DECLARATIONS = (
    r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\s(?=[^<>]*content-language)[^<>]*?\bcontent\s*=\s*["']?\s*([a-z]+)""",
)
_LEVELS = ("host", "domain", "suffix", "declared")


@dataclass(frozen=True)
class FusionConfig:
    """Settings for combining text and metadata evidence.

    ``least_confidence`` is the minimum posterior needed to accept a row. ``smoothing`` is the weight
    of a level's parent prior, as a pseudo-count of votes. ``declared_trust`` and ``suffix_trust``
    are the prior reliabilities of the declared language and the suffix's national language.
    """

    least_confidence: float = 0.5
    smoothing: float = 10.0
    declared_trust: float = 0.8
    suffix_trust: float = 0.6


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    keys: list[str],
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return ``keys``, ``language``, ``confidence``, ``text_language`` and ``accepted`` per row.

    Reads the ``text``, ``address`` (URL or host name) and ``declared`` (language tag) columns.
    ``text_language`` is the text-only prediction. A row is rejected if its confidence is too low or
    its language is undetermined (``und``), meaning the text is null, has no letters, or is in a
    language the model does not support. Ties go to the language that sorts first.

    Rows without an address are grouped under one host, and a null ``declared`` is its own category.
    Duplicate rows each contribute a vote and each get a result. Extra columns are ignored, and
    empty input returns no rows.
    """
    address = F.lower(F.coalesce(F.col("address").cast("string"), F.lit("")))
    declared = primary_language(F.col("declared"))
    evidence = df.select(
        F.struct(*keys).alias("keys"),
        F.regexp_extract(address, _HOST, 1).alias("host"),
        F.when(declared.isin(*model.languages), declared)
        .when(declared.isNotNull(), UNDETERMINED)
        .otherwise("")
        .alias("declared"),
        F.col("text").cast("string").alias("text"),
    )
    scored = model.with_likelihoods(evidence).withColumns(
        {
            "site": F.xxhash64("host", "declared"),
            "vote": _scale_array(
                _softmax(F.col("log_likelihoods")), F.col("has_letters").cast("int")
            ),
        }
    )
    scored = materialize(scored)
    site_votes, corpus_prior = _count_votes_by_site(scored, len(model.languages))
    with_posterior = salted_join(scored, site_votes, "site").withColumn(
        "posterior", _softmax(_log_posterior(model.languages, corpus_prior, config))
    )

    def predict_language(scores_col: str) -> Column:
        best_position = F.array_position(scores_col, F.array_max(scores_col)).cast(
            "int"
        )
        language = F.element_at(F.lit(list(model.languages)), best_position)
        return F.when(F.col("has_letters"), language).otherwise(UNDETERMINED)

    confidence = F.when(
        F.col("has_letters"), F.round(F.array_max("posterior"), 6)
    ).otherwise(0.0)
    is_accepted = (predict_language("posterior") != UNDETERMINED) & (
        confidence >= config.least_confidence
    )
    return with_posterior.select(
        "keys.*",
        predict_language("posterior").alias("language"),
        confidence.alias("confidence"),
        predict_language("log_likelihoods").alias("text_language"),
        is_accepted.alias("accepted"),
    )


def get_document_evidence(docs: DataFrame) -> DataFrame:
    """Select the language evidence columns, using ``source`` as the host.

    Documents have no markup, so ``declared`` is null.
    """
    return docs.selectExpr(
        "doc_id", "text", "source AS address", "CAST(NULL AS string) declared"
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the language from the ``html`` tag, falling back to ``meta`` tags and then null."""
    declarations = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    )
    return F.lower(F.coalesce(*declarations))


def keep_identified(
    docs: DataFrame, model: TrigramModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Drop documents rejected by language identification, leaving the rest unchanged.

    Rows that share an id are all dropped if any of them is rejected. Rows with a null id are kept.
    """
    predictions = identify_languages(
        get_document_evidence(docs), model, ["doc_id"], config
    )
    return exclude_documents(docs, predictions.filter("NOT accepted"))


def _count_votes_by_site(
    scored: DataFrame, num_languages: int
) -> tuple[DataFrame, Column]:
    """Return per-level vote totals for each (host, declared) pair, along with the corpus prior."""
    vote_sum = F.array(*(F.sum(F.col("vote")[i]) for i in range(num_languages)))
    level_keys = {
        "host": F.col("host"),
        "domain": F.regexp_extract("host", _DOMAIN, 1),
        "suffix": F.regexp_extract("host", _SUFFIX, 1),
        "declared": F.col("declared"),
    }
    sites = scored.groupBy("site", "host", "declared").agg(vote_sum.alias("vote"))
    sites = sites.withColumns(
        {level: F.xxhash64(key) for level, key in level_keys.items()}
    )
    # Merge sites with colliding hashes so that joining on the site does not duplicate rows.
    sites = materialize(
        sites.groupBy("site").agg(
            vote_sum.alias("vote"), F.min(F.struct(*_LEVELS)).alias("levels")
        )
    ).select("site", "vote", "levels.*")

    hot_keys = HotKeys.find(sites, *_LEVELS)
    joined = sites.drop("vote")
    for level in _LEVELS:
        votes = sites.groupBy(level).agg(vote_sum.alias(f"{level}_votes"))
        joined = hot_keys.join(joined, votes, level)
    votes = [(count or 0) + 1 for count in sites.agg(vote_sum).first()[0]]
    return joined.drop(*_LEVELS), F.lit([count / sum(votes) for count in votes])


def _log_posterior(
    languages: tuple[str, ...], corpus_prior: Column, config: FusionConfig
) -> Column:
    def interpolate_prior(language: Column, weight: float) -> Column:
        return F.zip_with(
            corpus_prior,
            F.lit(list(languages)),
            lambda prob, name: (1 - weight) * prob
            + weight * name.eqNullSafe(language).cast("int"),
        )

    def smooth_votes(votes_col: str, excluded_col: str, parent_prior: Column) -> Column:
        other_votes = F.zip_with(
            votes_col,
            excluded_col,
            lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
        )
        return F.zip_with(
            other_votes,
            _normalize_weights(parent_prior),
            lambda n, prob: n + config.smoothing * prob,
        )

    pairs = (
        (s, name)
        for name, suffixes in _NATIONAL_SUFFIXES.items()
        for s in suffixes.split()
    )
    language_by_suffix = F.create_map(*map(F.lit, chain.from_iterable(pairs)))
    prior = interpolate_prior(
        language_by_suffix[F.regexp_extract("host", _SUFFIX, 1)], config.suffix_trust
    )
    prior = smooth_votes("suffix_votes", "domain_votes", prior)
    prior = smooth_votes("domain_votes", "host_votes", prior)
    prior = smooth_votes("host_votes", "vote", prior)

    # P(declared | language) is proportional to P(language | declared) / P(language).
    declared_votes = smooth_votes(
        "declared_votes",
        "vote",
        interpolate_prior(F.col("declared"), config.declared_trust),
    )
    declared_likelihood = F.zip_with(
        declared_votes, corpus_prior, lambda votes, prob: votes / prob
    )
    log_context = F.zip_with(prior, declared_likelihood, lambda a, b: F.log(a * b))
    return F.zip_with("log_likelihoods", log_context, lambda a, b: a + b)


def _softmax(logits: Column) -> Column:
    def shift_and_exp(values: Column) -> Column:
        return _let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalize_weights(_let(logits, shift_and_exp))


def _normalize_weights(weights: Column) -> Column:
    return _let(
        weights,
        lambda w: _scale_array(
            w, 1 / F.aggregate(w, F.lit(0.0), lambda acc, x: acc + x)
        ),
    )


def _scale_array(values: Column, factor: Column) -> Column:
    return _let(factor, lambda scale: F.transform(values, lambda value: value * scale))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]

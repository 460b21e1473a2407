"""Extract the main text of web pages by finding the maximum-scoring token span.

Words have positive scores and tags have negative scores, so the best contiguous span is one with
high text density. See Pasternack and Roth, "Extracting article text from the web with maximum
subsequence segmentation", WWW 2009. A token's *feature* is its kind (tag name, word or link word)
and its zone, as assigned by ``Page``. Tags ``inside`` an article carry almost no penalty, but
``unmarked`` text can still extend or outscore the article. If a fraction p of a feature's tokens is
content, a word scores p and a tag scores -(1 - p) / p.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.html_tokens import LAYOUT_BLOCKS, TEXT_BLOCKS, Page, Token, read_page
from starloom.llm.tasks import Batches, map_batches, make_text_udf, slice_text_batches

_WORD = "word"
_LINK_WORD = "link word"
_INLINE = "inline"

# Prior content probabilities, weighted by a pseudo-count of _PRIOR_TOKENS tokens.
_PRIOR_SHARES = {
    _WORD: 0.9,
    _LINK_WORD: 0.3,
    _INLINE: 0.95,
    "a": 0.8,
    **dict.fromkeys(TEXT_BLOCKS, 0.9),
    **dict.fromkeys(LAYOUT_BLOCKS, 0.3),
}
_ZONE_PRIOR_SHARES = {"inside": 0.999, "beside": 0.002}
_PRIOR_TOKENS = 50
# Limit the tag penalty in unmarked zones so that one tag cannot outweigh more than a few words.
_MIN_UNMARKED_SHARE = 0.25


@dataclass(frozen=True)
class TokenWeights:
    """Content and total counts of labelled tokens for each (zone, kind) feature."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def scores(self) -> dict[tuple[str, str], float]:
        """Return the score of a single word or tag for each (zone, kind) feature."""
        scores = {}
        for zone in ("inside", "beside", "unmarked"):
            for kind, prior in _PRIOR_SHARES.items():
                content_count, total_count = self.counts.get((zone, kind), (0, 0))
                pseudo_count = _ZONE_PRIOR_SHARES.get(zone, prior) * _PRIOR_TOKENS
                prob = (content_count + pseudo_count) / (total_count + _PRIOR_TOKENS)
                if zone == "unmarked":
                    prob = max(prob, _MIN_UNMARKED_SHARE)
                scores[zone, kind] = (
                    prob if kind in (_WORD, _LINK_WORD) else 1 - 1 / prob
                )
        return scores


def fit_token_weights(pages: DataFrame, max_pages: int = 5_000) -> TokenWeights:
    """Fit token weights on up to roughly ``max_pages`` full pages, sampled by a hash of ``html``.

    Labels come from ``content_start`` and ``content_end``, which give the content range in the page
    source as 0-based code point offsets. If they are missing or null, the page's ``article`` and
    ``main`` elements are used instead. Pages with neither are skipped.
    """
    label_exprs = [
        f"CAST({name if name in pages.columns else 'NULL'} AS bigint) AS {name}"
        for name in ("content_start", "content_end")
    ]
    labelled = pages.selectExpr("CAST(html AS string) AS text", *label_exprs)
    sample = labelled.filter(
        F.pmod(F.xxhash64("text"), F.lit(max(pages.count(), 1))) < max_pages
    )
    partial_counts = map_batches(
        sample, _count_features, "zone string, kind string, content long, n long"
    )
    counts = (
        partial_counts.groupBy("zone", "kind")
        .agg(F.sum("content"), F.sum("n"))
        .collect()
    )
    return TokenWeights(
        {(zone, kind): (content, n) for zone, kind, content, n in counts}
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each page's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and
    blocks are joined with newlines in document order. Ties go to the earliest span.

    Null, empty and boilerplate-only pages produce an empty string. Duplicate rows get identical
    results. Input columns are preserved, except that an existing ``text`` column is replaced. Empty
    input returns no rows.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, partial(_extract_main_texts, weights.scores()), "string"
    )
    return pages.withColumn("text", extract_udf(F.col("html").cast("string")))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no score is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best, best_sum = slice(start, end), running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best


def _extract_main_texts(
    scores: dict[tuple[str, str], float], pages: list[str | None]
) -> list[str]:
    texts = []
    for page in map(read_page, (html or "" for html in pages)):
        token_zones = zip(page.tokens, page.zones, strict=True)
        span = find_max_subarray(
            scores[zone, _token_kind(token)] * _token_weight(token)
            for token, zone in token_zones
        )
        blocks: list[list[str]] = [[]]
        for token in page.tokens[_expand_to_block_bounds(page.tokens, span)]:
            if token.starts_block:
                blocks.append([])
            blocks[-1].append(token.text)
        texts.append(
            "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))
        )
    return texts


def _expand_to_block_bounds(tokens: list[Token], span: slice) -> slice:
    """Expand a span to block boundaries, since it can start or end mid-block next to a link."""
    start, end = span.start, span.stop
    while start < end and start > 0 and not tokens[start].starts_block:
        start -= 1
    while start < end < len(tokens) and not tokens[end].starts_block:
        end += 1
    return slice(start, end)


def _count_features(batches: Batches) -> Batches:
    content_counts = Counter()
    total_counts = Counter()
    for batch in slice_text_batches(batches):
        for row in batch.to_pylist():
            page, label = read_page(row["text"] or ""), (
                row["content_start"],
                row["content_end"],
            )
            if None in label:
                content_mask = [zone == "inside" for zone in page.zones]
            else:
                content_mask = [token.offset in range(*label) for token in page.tokens]
            if not any(content_mask):
                continue
            for token, token_zone, is_content in zip(
                page.tokens, page.zones, content_mask, strict=True
            ):
                kind, weight = _token_kind(token), _token_weight(token)
                # Pages with semantic markup also serve as training data for the unmarked zone.
                for zone in {token_zone, "unmarked"}:
                    total_counts[zone, kind] += weight
                    content_counts[zone, kind] += weight * is_content
    if total_counts:
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "zone": zone,
                    "kind": kind,
                    "content": content_counts[zone, kind],
                    "n": n,
                }
                for (zone, kind), n in total_counts.items()
            ]
        )


def _token_kind(token: Token) -> str:
    if not token.name:
        return _LINK_WORD if token.in_link else _WORD
    is_feature_tag = (
        token.name in TEXT_BLOCKS or token.name in LAYOUT_BLOCKS or token.name == "a"
    )
    return token.name if is_feature_tag else _INLINE


def _token_weight(token: Token) -> int:
    return 1 if token.name else len(token.text.split())

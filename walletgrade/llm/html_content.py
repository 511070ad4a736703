"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

If a token with a given feature is content with probability p, a word scores -log(1 - p) and a tag
log(p). Words always score positive and tags negative, but words typical of menus and tags typical
of articles both score close to zero. A single pass finds the span with the highest total.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.workers import map_rows, sanitize_utf8, make_text_udf
from walletgrade.llm.html_tokens import Token, tokenize_page

Weights = Mapping[tuple[str, bool], float]

# Prior probability that each kind of token is content when it is outside the page's core.
_PRIOR_OUTSIDE_CORE = {
    "title_words": 0.95,
    "heading_words": 0.05,
    "paragraph_words": 0.04,
    "list_words": 0.01,
    "box_words": 0.02,
    "link_words": 0.001,
    "article_tag": 0.0001,
    "furniture_tag": 0.01,
    "box_tag": 0.02,
    "list_tag": 0.1,
    "title_tag": 0.8,
    "heading_tag": 0.3,
    "paragraph_tag": 0.5,
    "inline_tag": 0.5,
}
_PRIOR_IN_CORE = 0.98
# Pseudocount: each prior carries the weight of this many labelled tokens.
_PRIOR_TOKENS = 50


def weights_from_counts(counts: Mapping[tuple[str, bool], tuple[int, int]]) -> Weights:
    """Compute smoothed weights from each feature's content and total token counts."""
    weights = {}
    for kind, outside_prior in _PRIOR_OUTSIDE_CORE.items():
        for in_core, prior in ((False, outside_prior), (True, _PRIOR_IN_CORE)):
            content_count, total_count = counts.get((kind, in_core), (0, 0))
            p = (content_count + prior * _PRIOR_TOKENS) / (total_count + _PRIOR_TOKENS)
            weights[kind, in_core] = (
                -math.log1p(-p) if kind.endswith("_words") else math.log(p)
            )
    return weights


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum subarray as a slice, which is empty if no score is positive."""
    best_sum = 0.0
    best_span = slice(0, 0)
    current_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            current_sum, start = 0.0, end
        elif current_sum > best_sum:
            best_sum = current_sum
            best_span = slice(start, end)
    return best_span


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text of a page's highest-scoring span, one block per line."""
    tokens = tokenize_page(html)
    span = find_max_subarray(
        token.size * weights[token.kind, token.in_core] for token in tokens
    )
    blocks = "".join(token.text for token in tokens[span]).split("\n")
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _label_tokens(tokens: list[Token], reference_text: str | None) -> list[bool]:
    """Label content tokens by alignment with the reference text, or by ``declared`` without one."""
    if reference_text is None:
        return [token.declared for token in tokens]
    normalized = " ".join(reference_text.split())
    token_words = (token.text.split() for token in tokens)
    span = find_max_subarray(
        len(words) if " ".join(words) in normalized else -len(words)
        for words in token_words
    )
    return [span.start <= index < span.stop for index in range(len(tokens))]


def _count_features(rows: Iterator[tuple]) -> Iterator[tuple]:
    total_counts = Counter()
    content_counts = Counter()
    for html, reference_text in rows:
        tokens = tokenize_page(html)
        labels = _label_tokens(tokens, reference_text)
        for token, is_content in (
            zip(tokens, labels, strict=True) if any(labels) else ()
        ):
            total_counts[token.kind, token.in_core] += token.size
            content_counts[token.kind, token.in_core] += token.size * is_content
    return (
        (*feature, content_counts[feature], count)
        for feature, count in total_counts.items()
    )


def fit_weights(
    pages: DataFrame, label_column: str | None = None, sample_pages: int = 20_000
) -> Weights:
    """Fit feature weights on about ``sample_pages`` pages, sampled uniformly by HTML hash.

    Labels come from the ground-truth main text in ``label_column``. Without it, a page is labelled
    from its markup if it has a single ``article`` or ``main`` element containing no replies; other
    pages are skipped. Pages are not shuffled, and each task emits at most 28 rows of counts.
    """
    is_sampled = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < sample_pages
    reference_text = F.col(label_column) if label_column else F.lit(None).cast("string")
    counts_df = map_rows(
        pages.filter(is_sampled).select(
            sanitize_utf8("html").alias("html"), reference_text.alias("known_text")
        ),
        _count_features,
        "kind string, in_core boolean, content long, seen long",
    )
    totals = counts_df.groupBy("kind", "in_core").sum("content", "seen").collect()
    return weights_from_counts(
        {(kind, in_core): (content, total) for kind, in_core, content, total in totals}
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the main text of each full ``html`` value into ``text``, without a shuffle.

    Character references are decoded, whitespace is collapsed within each block, and boilerplate
    inside the selected span is dropped. Null, empty and boilerplate-only pages yield an empty
    string, and truncated pages are parsed up to the cut. All rows and other columns are preserved.
    """
    extract_udf = make_text_udf(
        pages.sparkSession,
        lambda batch: [extract_page_text(html, weights) for html in batch],
        "string",
    )
    return pages.withColumn("text", extract_udf("html"))

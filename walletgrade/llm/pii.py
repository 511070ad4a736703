"""Detect personally identifiable information (PII) using weak supervision.

A single pass over the texts extracts candidate spans and applies regex, gazetteer and context
labelers. Vote patterns are counted across the corpus, expectation-maximisation turns the counts
into soft labels, and a span classifier is trained on those labels. The staged candidates are then
scored with built-in Spark functions. No text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.workers import make_text_udf
from walletgrade.llm.pii_labelers import (
    KINDS,
    LABELERS,
    NUM_AUX_FEATURES,
    candidates,
    extract_aux_features,
)
from walletgrade.llm.weak_labels import (
    estimate_reliabilities,
    fit_logistic,
    soft_labels,
)
from walletgrade.storage.scratch import stage

# Feature vector layout: labeler votes, auxiliary features, then the one-hot encoded kind.
NUM_FEATURES = len(LABELERS) + NUM_AUX_FEATURES + len(KINDS)
_CANDIDATES_SCHEMA = "array<struct<kind string, start long, end long, base boolean, features array<byte>>>"


def voted_candidates(text: str) -> list[tuple]:
    """Return featurised candidates by start and kind, skipping non-base spans inside base spans."""
    sorted_spans = sorted(
        candidates(text), key=lambda span: (span.start, not span.base)
    )
    rows_by_key, max_base_end = {}, 0
    for span in sorted_spans:
        if span.base:
            max_base_end = max(max_base_end, span.end)
        elif span.end <= max_base_end:
            continue
        votes = [labeler(span) for labeler in LABELERS]
        kind_flags = [int(k == span.kind) for k in KINDS]
        key = (span.start, KINDS.index(span.kind), span.end)
        rows_by_key[key] = (
            span.kind,
            span.start,
            span.end,
            span.base,
            votes + extract_aux_features(span) + kind_flags,
        )
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its ``candidates`` with their feature vectors."""
    candidates_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: list(map(voted_candidates, texts)),
        _CANDIDATES_SCHEMA,
    )
    return docs.select("doc_id", candidates_udf("text").alias("candidates"))


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression trained on soft labels, with each labeler's estimated reliability."""

    reliabilities: dict[str, float]
    weights: list[float]

    @classmethod
    def fit(cls, candidate_spans: DataFrame) -> SpanClassifier:
        """Fit on all candidates. There are under 60,000 feature patterns at any corpus size."""
        features = candidate_spans.select(
            F.explode("candidates.features").alias("features")
        )
        patterns = sorted(features.groupBy("features").count().collect())
        matrix = np.array([features for features, _ in patterns], float).reshape(
            -1, NUM_FEATURES
        )
        counts = np.array([count for _, count in patterns], float)
        votes = matrix[:, : len(LABELERS)]
        reliabilities = estimate_reliabilities(votes, counts)
        # Use an unweighted majority vote as the prior.
        prior_weights = (np.arange(NUM_FEATURES) < len(LABELERS)).astype(float)
        weights = fit_logistic(
            matrix, soft_labels(votes, reliabilities), counts, prior_weights
        )
        names = (labeler.__name__ for labeler in LABELERS)
        return cls(
            dict(zip(names, reliabilities.tolist(), strict=True)), weights.tolist()
        )

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate is PII."""
        terms = F.zip_with(
            features, F.lit(self.weights), lambda value, weight: value * weight
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def find_personal_data(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return each row's PII ``spans``: ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    Base spans are well-formed e-mail addresses, IPv4 addresses, card numbers that pass the Luhn
    check and international phone numbers; they are always included. Other candidates must score at
    least ``threshold``. Offsets are in code points, end-exclusive, and spans are ordered by start
    and kind. Null or empty text has no spans. Duplicate rows and null ids get no special handling.
    """
    candidate_spans = stage(propose_spans(docs), "candidates").frame
    classifier = SpanClassifier.fit(candidate_spans)

    def score_span(span: Column) -> Column:
        probability = classifier.probability(span["features"])
        return span.withField("probability", probability).dropFields("features")

    spans = F.filter(
        F.transform("candidates", score_span),
        lambda span: span["base"] | (span["probability"] >= threshold),
    )
    return candidate_spans.select("doc_id", spans.alias("spans"))

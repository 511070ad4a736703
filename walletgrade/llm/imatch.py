"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon holds the terms within an inverse document frequency (IDF) range, which excludes stop
words at one end and typos and serial numbers at the other. A signature is the hash of a text's
sorted distinct terms in a lexicon. A fingerprint is the signature for the full lexicon, followed
by those for random subsets of decreasing size. An edit affects only the subsets containing an
edited term, so the fraction of matching signatures decreases gradually as texts diverge.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_hexdigest

from walletgrade.functions.workers import map_rows, make_text_udf
from walletgrade.llm.texts import tokenize_words
from walletgrade.operators.skew import lookup_join
from walletgrade.storage.scratch import StagedTable, stage

SUBSETS, SIGNATURE_DIGITS = 63, 8
EMPTY_SIGNATURE = "0" * SIGNATURE_DIGITS

# Term ids are 63-bit hashes, so a range of ids is a random subset of the lexicon. Each subset is 8%
# smaller than the previous one: large subsets distinguish short texts, and small ones long texts.
_CUMULATIVE_WEIGHTS = np.cumsum(0.92 ** np.arange(SUBSETS))
_SUBSET_ENDS = (
    _CUMULATIVE_WEIGHTS[:-1] / _CUMULATIVE_WEIGHTS[-1] * 2**20
).round().astype(np.int64) << 43


def term_ids(text: str) -> np.ndarray:
    """Return the sorted ids of a text's distinct terms."""
    terms = set(tokenize_words(text))
    hashes = np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms))
    return np.sort((hashes >> 1).astype("<i8"))


def fingerprint_of(kept: np.ndarray) -> str:
    """Return the concatenated hex signatures for ``kept``, a text's sorted lexicon term ids."""
    data = kept.tobytes()
    offsets = (np.searchsorted(kept, _SUBSET_ENDS) * 8).tolist()
    subsets = (
        data[start:end]
        for start, end in zip([0, *offsets], [*offsets, len(data)], strict=True)
    )
    return "".join(
        xxh32_hexdigest(terms) if terms else EMPTY_SIGNATURE
        for terms in (data, *subsets)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both fingerprints.

    Identical fingerprints always score 1.
    """
    signature_pattern = F.lit("." * SIGNATURE_DIGITS)
    signatures = (
        F.regexp_extract_all(fingerprint, signature_pattern, 0)
        for fingerprint in (left, right)
    )
    matches = F.array_compact(
        F.zip_with(
            *signatures,
            lambda a, b: F.when(
                (a != EMPTY_SIGNATURE) | (b != EMPTY_SIGNATURE), a == b
            ),
        )
    )
    match_ratio = F.size(F.array_remove(matches, False)) / F.size(matches)
    return F.when(left == right, 1.0).otherwise(match_ratio)


@dataclass(frozen=True)
class Lexicon:
    """A staged table of selected term ids, with a broadcast copy if it is small enough."""

    terms: StagedTable
    broadcast: Broadcast | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        min_idf: float = 0.2,
        max_idf: float = 0.85,
        max_broadcast_terms: int = 8_000_000,
    ) -> Lexicon:
        """Build a lexicon of the terms in ``docs`` with an IDF between ``min_idf`` and ``max_idf``.

        The IDF is ln((N + 1) / df) / ln(N + 1): near 0 for a term in all N rows, and 1 for a term
        in a single row. Null texts and duplicate rows are included in the counts.
        """
        spark, row_count = docs.sparkSession, docs.count()
        occurrences_df = docs.select(_explode_terms(docs, "text"))
        in_idf_range = F.col("count").between(
            (row_count + 1) ** (1 - max_idf), (row_count + 1) ** (1 - min_idf)
        )
        lexicon_df = (
            occurrences_df.groupBy("term")
            .count()
            .filter(in_idf_range & F.col("term").isNotNull())
        )
        terms = stage(lexicon_df.select("term"), "lexicon")
        if terms.rows > max_broadcast_terms:
            return cls(terms, None)
        ids = np.sort(terms.frame.toArrow()["term"].to_numpy())
        return cls(terms, spark.sparkContext.broadcast(ids))

    def add_fingerprint(
        self, df: DataFrame, text_column: str, output_column: str
    ) -> DataFrame:
        """Set ``output_column`` to the fingerprint of the full text in ``text_column``.

        Texts with the same lexicon terms get the same fingerprint. A text with none falls back to
        all of its terms, so that very short texts do not all collide; a null or empty text gets all
        zeros. A broadcast lexicon avoids a shuffle; a larger one is joined instead.
        """
        if self.broadcast is None:
            return self._add_by_join(df, text_column, output_column)
        lexicon = self.broadcast

        def compute_fingerprint(ids: np.ndarray) -> str:
            matched_ids = ids[
                lexicon.value.searchsorted(ids, "right")
                > lexicon.value.searchsorted(ids)
            ]
            return fingerprint_of(matched_ids if len(matched_ids) else ids)

        return df.withColumn(
            output_column,
            _make_terms_udf(df, compute_fingerprint, "string")(text_column),
        )

    def _add_by_join(
        self, df: DataFrame, text_column: str, output_column: str
    ) -> DataFrame:
        digest = F.unhex(F.md5(text_column)).alias("digest")
        terms_df = stage(
            df.select(digest, _explode_terms(df, text_column)), "terms"
        ).frame
        matched_df = lookup_join(terms_df, self.terms, ["term"], "left_semi")
        fingerprints_df = map_rows(
            matched_df.groupBy("digest").agg(F.sort_array(F.collect_set("term"))),
            lambda rows: (
                (key, fingerprint_of(np.array(ids, "<i8"))) for key, ids in rows
            ),
            "digest binary, fingerprint string",
        )
        keyed_df = df.select(digest, F.struct("*").alias("row"))
        joined_df = lookup_join(
            keyed_df, stage(fingerprints_df, "fingerprints"), ["digest"], "left"
        )
        unmatched_text = F.when(
            F.col("fingerprint").isNull(), F.col("row")[text_column]
        )
        fingerprint = F.nvl(
            "fingerprint", _make_terms_udf(df, fingerprint_of, "string")(unmatched_text)
        )
        return joined_df.select(
            F.col("row").withField(output_column, fingerprint).alias("row")
        ).select("row.*")


def _make_terms_udf(
    df: DataFrame, func: Callable, return_type: str
) -> Callable[[Column | str], Column]:
    return make_text_udf(
        df.sparkSession,
        lambda texts: [func(term_ids(text)) for text in texts],
        return_type,
    )


def _explode_terms(df: DataFrame, text_column: str) -> Column:
    return F.explode_outer(
        _make_terms_udf(df, np.asarray, "array<long>")(text_column)
    ).alias("term")

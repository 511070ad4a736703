"""Shared helpers for word tokenisation, document keys and document joins."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.key_filters import split_by_keys
from walletgrade.functions.workers import sanitize_utf8
from walletgrade.session import get_max_group_rows
from walletgrade.storage.scratch import StagedTable

_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
# Thai, Lao, kana and ideographs are written without spaces.
_UNSPACED_SCRIPT_CHAR = re.compile("([\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff])")
_SEPARATORS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def tokenize_words(text: str) -> list[bytes]:
    """Split text into UTF-8 encoded alphanumeric words, after NFKC normalisation and case folding.

    In scripts without spaces, every character counts as a word.
    """
    if text.isascii():
        normalized = text.lower()
    else:
        normalized = _NON_ASCII_SEPARATOR.sub(
            " ", unicodedata.normalize("NFKC", text).casefold()
        )
        normalized = " ".join(_UNSPACED_SCRIPT_CHAR.split(normalized))
    return normalized.encode().translate(_SEPARATORS_TO_SPACE).split()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )


def document_key() -> Column:
    """Return a key that sorts by ``doc_id``, nulls first, and distinguishes texts sharing an id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def key_by_document(docs: DataFrame) -> DataFrame:
    """Add the document key as ``doc`` and nest all columns in ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def prefiltered_join(keyed_docs: DataFrame, lookup: StagedTable, how: str) -> DataFrame:
    """Run a left, left_semi or left_anti join on ``doc``, shuffling only rows that may match.

    Uses a shuffle hash join that builds on ``lookup``, so Spark does not have to sort the texts.
    """
    candidates, unmatched = split_by_keys(
        keyed_docs, lookup.frame, ["doc"], lookup.rows
    )
    joined = candidates.join(lookup.frame.hint("shuffle_hash"), "doc", how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def join_by_document(keyed_docs: DataFrame, lookup: StagedTable, how: str) -> DataFrame:
    """Join like ``prefiltered_join``, but broadcast a small ``lookup`` to avoid shuffling text.

    Size is measured by row count, so ``lookup`` must have fixed-width rows.
    """
    if lookup.rows <= get_max_group_rows(keyed_docs.sparkSession):
        return keyed_docs.join(F.broadcast(lookup.frame), "doc", how)
    return prefiltered_join(keyed_docs, lookup, how)

"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k word edits is split into k + 1 pieces. By the pigeonhole principle, any match
contains at least one piece unchanged. Pieces are matched exactly, and the words around each hit
are verified with the bit-parallel edit distance algorithm of Myers (1999). Documents are scanned
map-side, so their text is never shuffled. Passages of each item are also searched, since a partial
quote still leaks benchmark content.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.workers import sanitize_utf8, make_text_udf
from walletgrade.llm.texts import (
    document_key,
    join_by_document,
    key_by_document,
    tokenize_words,
)
from walletgrade.storage.scratch import StagedTable, stage

# Minimum piece length in words, and the length of the prefix used as its lookup key.
PIECE_WORDS = 3
_MATCHES_SCHEMA = (
    "array<struct<item_id long, distance int, item_words int, end_word long>>"
)


class Item(NamedTuple):
    """A benchmark item or passage, with its maximum word edit distance (``budget``).

    ``origin`` links an item and its passages. Unlike ``item_id``, it is unique per item and
    never null.
    """

    item_id: int | None
    words: list[bytes]
    budget: int
    origin: int


def best_alignment(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the edit distance and end offset of the best substring match for ``pattern``."""
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    # Encode one column of the distance matrix as bit vectors of its +1 and -1 vertical deltas.
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _word_ngrams(words: list[bytes]) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(PIECE_WORDS)))


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class PieceIndex:
    """Inverted index of benchmark item pieces, keyed by their leading n-gram."""

    def __init__(self, items: Sequence[Item]) -> None:
        self.items = items
        self.pieces: dict[tuple, list[tuple[int, int, int]]] = {}
        for item_idx, (_, words, max_edits, _) in enumerate(items):
            for piece in range(max_edits + 1):
                start, end = (
                    len(words) * i // (max_edits + 1) for i in (piece, piece + 1)
                )
                prefix = tuple(words[start : start + PIECE_WORDS])
                self.pieces.setdefault(prefix, []).append((item_idx, start, end))

    def matches(self, text: str) -> list[tuple]:
        """Return (item_id, minimum distance, word count, end offset) for each item in ``text``.

        If the full item does not match, report the closest of its longest matching passages.
        """
        words = tokenize_words(text)
        if self.pieces.keys().isdisjoint(_word_ngrams(words)):
            return []
        candidates = defaultdict(list)
        for pos, prefix in enumerate(_word_ngrams(words)):
            for item_idx, start, end in self.pieces.get(prefix, ()):
                _, pattern, max_edits, _ = self.items[item_idx]
                if words[pos : pos + end - start] == pattern[start:end]:
                    lo = pos - start
                    candidates[item_idx].append(
                        (max(0, lo - max_edits), lo + len(pattern) + max_edits)
                    )
        results = defaultdict(list)
        for item_idx, intervals in sorted(candidates.items()):
            item_id, pattern, max_edits, origin = self.items[item_idx]
            if origin in results and results[origin][0][2] > len(pattern):
                continue
            for lo, hi in _merge_intervals(intervals):
                window = words[lo:hi]
                # Each missing pattern word costs an edit; this bound prunes most false positives.
                if len(set(pattern).difference(window)) > max_edits:
                    continue
                distance, end = best_alignment(pattern, window)
                if distance <= max_edits:
                    results[origin].append((item_id, distance, len(pattern), lo + end))
        return [
            min(hits, key=lambda hit: (-hit[2], hit[1], hit[3]))
            for hits in results.values()
        ]


def _split_passages(words: list[bytes], size: int, stride: int) -> list[list[bytes]]:
    """Return sliding windows covering ``words``, or an empty list if they fit in one window."""
    if len(words) <= size:
        return []
    last_start = len(words) - size
    return [
        words[start : start + size]
        for start in (*range(0, last_start, stride), last_start)
    ]


def _build_search_patterns(
    words: list[bytes], error_rate: float, passage_words: int, quote_words: int
) -> Iterator[tuple[list[bytes], int]]:
    """Yield (pattern, maximum edits) for the full item, then its long and short passages."""

    def get_max_edits(size: int) -> int:
        return min(int(error_rate * size), size // PIECE_WORDS - 1)

    yield words, get_max_edits(len(words))
    for passage in _split_passages(words, passage_words, passage_words // 2):
        yield passage, get_max_edits(passage_words)
    # This stride puts every quote inside one passage, whose extra words fit within the edit limit.
    quote_edits = get_max_edits(quote_words)
    for passage in _split_passages(words, quote_words + quote_edits, quote_edits + 1):
        yield passage, quote_edits


def _batch_items(
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    block_words: int,
    passage_words: int,
    quote_words: int,
) -> Iterator[list[Item]]:
    """Yield at least one block of items, flushing each once it reaches ``block_words`` words."""
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_utf8("text")
    ).distinct()
    block, word_count = [], 0
    for origin, (item_id, text) in enumerate(items_df.toLocalIterator()):
        words = tokenize_words(text)
        if len(words) < min_words:
            continue
        if word_count >= block_words:
            yield block
            block, word_count = [], 0
        for pattern, max_edits in _build_search_patterns(
            words, error_rate, passage_words, quote_words
        ):
            block.append(Item(item_id, pattern, max_edits, origin))
            word_count += len(pattern)
    yield block


def _scan(docs: DataFrame, items: list[Item]) -> StagedTable:
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(PieceIndex(items))
    match_udf = make_text_udf(
        spark, lambda texts: list(map(index.value.matches, texts)), _MATCHES_SCHEMA
    )
    # Use inline_outer: with inline, Spark evaluates the UDF again to filter out empty results.
    matches_df = docs.select(
        document_key().alias("doc"), F.inline_outer(match_udf("text"))
    )
    leaks = stage(matches_df.filter("distance IS NOT NULL"), "leaks")
    index.unpersist()
    return leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.3,
    min_words: int = 5,
    block_words: int = 500_000,
    passage_words: int = 50,
    quote_words: int = 13,
) -> StagedTable:
    """Return a row per document (``doc``) and matching ``benchmark`` item (``item_id``, ``text``).

    Matching ignores case, punctuation and whitespace. An item of m words allows up to
    ``error_rate`` * m word insertions, deletions or substitutions, but fewer than m // 3. Items
    shorter than ``min_words``, including null and empty ones, are skipped because they would match
    by chance. Null and empty documents never match. Items are deduplicated, and a null id is
    treated like any other id.

    Partial matches also count. Any ``quote_words`` consecutive words of an item are detected, by
    default using 16-word passages with up to 3 edits. Passages of ``passage_words`` words use the
    full error rate to detect longer, more heavily edited quotes. Items and passages are broadcast
    in blocks of ``block_words`` words, with one document scan per block.
    """
    if min(min_words, passage_words, quote_words) < PIECE_WORDS:
        raise ValueError(
            f"min_words, passage_words and quote_words must be at least {PIECE_WORDS}"
        )
    if error_rate < 0:
        raise ValueError("error_rate must not be negative")
    blocks = _batch_items(
        benchmark, error_rate, min_words, block_words, passage_words, quote_words
    )
    leaks = _scan(docs, next(blocks))
    for block in blocks:
        tables = leaks, _scan(docs, block)
        leaks = stage(tables[0].frame.union(tables[1].frame), "leaks")
        for table in tables:
            table.release()
    return leaks


def _aggregate_leaks(leaks: StagedTable) -> StagedTable:
    by_document = leaks.frame.distinct().groupBy("doc")
    closest_match = F.min(F.struct("distance", "item_id")).alias("closest")
    return stage(by_document.agg(F.count("*").alias("items"), closest_match), "leaked")


def contamination_report(docs: DataFrame, leaks: StagedTable) -> DataFrame:
    """Return the contamination flag, matched item count and closest match for each input row."""
    keys = docs.select(document_key().alias("doc"))
    return join_by_document(keys, _aggregate_leaks(leaks), "left").selectExpr(
        "doc.doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS leaked_items",
        "closest.item_id AS closest_item",
        "closest.distance AS edit_distance",
    )


def drop_contaminated(docs: DataFrame, leaks: StagedTable) -> DataFrame:
    """Drop rows that match a benchmark item and return the rest unchanged."""
    return join_by_document(
        key_by_document(docs), _aggregate_leaks(leaks), "left_anti"
    ).select("row.*")

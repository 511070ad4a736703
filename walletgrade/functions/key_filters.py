"""Bloom filter pruning to reduce the shuffle when joining a large table to a few million keys.

The join keys are hashed into a blocked Bloom filter (Putze, Sanders and Singler, 2007): a table of
64-bit words in which each key sets four bits of one word. The word count is capped, so the filter
can be broadcast even when the keys cannot. A row whose bits are not all set has no match. The
remaining rows still go through the exact join, so false positives never change the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in the broadcast filter. Each row holds two longs.
MAX_WORDS = 2**21
# At this load factor, the false positive rate is below 1%.
_KEYS_PER_WORD = 4
# Above this load factor, the false positive rate is too high to justify the filter's cost.
_MAX_KEYS_PER_WORD = 24
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24


def split_by_keys(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], lookup_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``lookup_df`` on ``join_keys`` and those that can't.

    Each row appears in exactly one output, and neither output is shuffled. ``lookup_count`` only
    sizes the filter; if it exceeds the filter's capacity, all rows are returned in the first output.
    """
    if lookup_count > _MAX_KEYS_PER_WORD * MAX_WORDS:
        return rows, rows.filter(F.lit(False))
    num_words = min(MAX_WORDS, max(1, math.ceil(lookup_count / _KEYS_PER_WORD)))
    # Cast first: equal values of different types, such as int and long, hash differently.
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema.toNullable()[key].dataType) for key in join_keys)
    )
    word_index = F.shiftrightunsigned(key_hash, _WORD_SHIFT) % num_words
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in _BIT_SHIFTS
    )
    bit_masks = (
        F.call_function("shiftleft", F.expr("1L"), pos.cast("int"))
        for pos in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    bloom_df = lookup_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(key_mask).alias("filter_bits")
    )
    might_match = (word_index == bloom_df.filter_word) & (
        bloom_df.filter_bits.bitwiseAND(key_mask) == key_mask
    )
    bloom_df = F.broadcast(bloom_df)
    return rows.join(bloom_df, might_match, "left_semi"), rows.join(
        bloom_df, might_match, "left_anti"
    )

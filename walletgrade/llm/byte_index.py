"""Link 64-bit fingerprints within a Hamming distance using an inverted index of their bytes.

Fingerprints within distance d match in at least 8 - d of their eight byte positions. The index
counts the posting lists, keyed by (position, byte), that each pair shares. Only candidate pairs
that reach this threshold are verified with the exact Hamming distance.

A single posting list would hold 1/256 of the corpus, so the index is sharded. A qualifying pair has
at least half of the required matches in either the upper or the lower four bytes. Each combination
of that many positions in one half, together with its byte values, forms a shard key, and the shard
indexes the remaining positions. For d = 3, each fingerprint belongs to 8 shards, and unrelated
fingerprints collide in a posting list with probability 2^-32.

Near-duplicates skew some shards, and a large enough corpus makes all of them oversized. Oversized
shards are split before generating pairs. The bits that vary within a shard are assigned round-robin
to d + 1 bands; a qualifying pair matches on at least one full band, so each band and its value form
a sub-shard key. Spark repeats this until each shard fits in a task, and the task keeps splitting
until the posting lists are short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.workers import map_batches
from walletgrade.operators.skew import lookup_join
from walletgrade.storage.scratch import stage

BYTES = 8
# Maximum shard size to index directly. Larger shards have at least one varying bit per band.
_TALLIED_ROWS = 2 ** (BYTES - 1)
# Approximate number of rows in a batch of shards that are indexed together.
_ROWS_AT_ONCE = 4096


def shard_masks(max_distance: int) -> list[int]:
    """Return the bitmasks that extract the shard keys, as signed integers."""
    if not 0 <= max_distance < BYTES - 1:
        raise ValueError(f"max_distance must be from 0 to {BYTES - 2}")
    num_key_bytes = -(-(BYTES - max_distance) // 2)
    return [
        int.from_bytes(
            bytes(255 * (pos in key_positions) for pos in range(BYTES)), signed=True
        )
        for half in (range(4), range(4, 8))
        for key_positions in combinations(half, num_key_bytes)
    ]


def _explode_shard_members(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.selectExpr("mask", "fingerprint & mask AS shard", "fingerprint")


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Assign fingerprints to shards, splitting any shard with more than ``shard_rows`` rows."""
    bits = "array_remove(transform(sequence(0, 63), at -> varying & shiftleft(1L, at)), 0L)"
    sub_masks = f"""transform(sequence(0, {max_distance}), share -> aggregate(
        filter({bits}, (bit, turn) -> turn % {max_distance + 1} = share),
        mask, (named, bit) -> named | bit)) AS finer"""
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    masks = F.array(*(F.lit(mask).cast("long") for mask in shard_masks(max_distance)))
    members = _explode_shard_members(fingerprints, masks)
    finalized = []
    while True:
        sizes = members.groupBy("mask", "shard").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = sizes.filter(F.col("size") > shard_rows).selectExpr(
            "mask", "shard", sub_masks
        )
        oversized = stage(oversized, "crowded-shards")
        if not oversized.rows:
            return reduce(DataFrame.unionByName, finalized, members)
        members = lookup_join(members, oversized, ["mask", "shard"], "left")
        finalized.append(members.filter("finer IS NULL").drop("finer"))
        members = stage(
            _explode_shard_members(members, F.col("finer")).distinct(), "finer-shards"
        ).frame


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (mask, shard, fingerprint) rows so that no shard spans multiple batches."""
    buffer = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [buffer, np.column_stack([c.to_numpy() for c in batch.columns])]
        )
        complete, buffer = np.split(rows, _starts(rows[:, 0], rows[:, 1])[-1:])
        if len(complete):
            yield complete
    if len(buffer):
        yield buffer


def _batch_shards(
    members: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (members, sizes) for consecutive shards in batches of about ``_ROWS_AT_ONCE`` rows."""
    offsets = np.append(starts, len(members))
    for first, last in pairwise([*_starts(starts // _ROWS_AT_ONCE), len(starts)]):
        yield members[offsets[first] : offsets[last]], np.diff(
            offsets[first : last + 1]
        )


def _split_shards(
    fingerprints: np.ndarray, members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sub-shards, keeping every qualifying pair together in at least one."""
    values = fingerprints[members]
    starts = np.cumsum(sizes) - sizes
    varying_bits = np.bitwise_or.reduceat(values, starts) ^ np.bitwise_and.reduceat(
        values, starts
    )
    bits = np.unpackbits(varying_bits.view(np.uint8)).reshape(-1, 64)
    band_ids = bits.cumsum(axis=1) % (max_distance + 1)
    shard_ids = np.repeat(np.arange(len(sizes)), sizes)
    for band in range(max_distance + 1):
        band_keys = (
            values & np.packbits(bits & (band_ids == band)).view(np.int64)[shard_ids]
        )
        order = np.lexsort((band_keys, shard_ids))
        yield from _batch_shards(members[order], _starts(shard_ids, band_keys[order]))


def _tallies(lists: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the member pairs that share a posting list and their co-occurrence counts."""
    order = np.argsort(lists, kind="stable")
    lists, members = lists[order], members[order]
    indices = np.arange(len(lists))
    fanout = np.searchsorted(lists, lists, "right") - indices - 1
    left = np.repeat(indices, fanout)
    right = np.arange(len(left)) + np.repeat(
        indices + 1 - (np.cumsum(fanout) - fanout), fanout
    )
    pairs, counts = np.unique(members[left] << 32 | members[right], return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _find_close_pairs(
    rows: np.ndarray, sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find row pairs in each shard with enough matching bytes and verify their Hamming distance."""
    masks = rows[:, 0].copy()
    fingerprints = rows[:, 2].copy()
    shard_ids = np.repeat(np.arange(len(sizes)), sizes)
    # Shard key bytes match implicitly and need no indexing. At least one required match is always
    # left to the index, so that every qualifying pair shares a posting list.
    is_key_byte = masks.view(np.uint8).reshape(-1, BYTES) == 255
    implicit_matches = is_key_byte & (is_key_byte.cumsum(axis=1) < BYTES - max_distance)
    members, positions = np.nonzero(~implicit_matches)
    values = fingerprints.view(np.uint8).reshape(-1, BYTES)[members, positions]
    left, right, counts = _tallies(
        (shard_ids[members] * BYTES + positions) * 256 + values, members
    )

    is_candidate = counts + implicit_matches.sum(axis=1)[left] >= BYTES - max_distance
    left = left[is_candidate]
    right = right[is_candidate]
    distances = np.bitwise_count(
        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
    )
    return left[distances <= max_distance], right[distances <= max_distance]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the new edges and map each node to the smallest in its component."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _link_shards(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Find connected components per shard and link each non-root fingerprint to its root."""
    fingerprints = rows[:, 2].copy()
    roots = np.arange(len(rows))
    pending = list(_batch_shards(np.arange(len(rows)), _starts(rows[:, 0], rows[:, 1])))
    while pending:
        members, sizes = pending.pop()
        components = roots[members]
        starts = np.cumsum(sizes) - sizes
        # Skip shards whose members already belong to a single component.
        active = np.minimum.reduceat(components, starts) < np.maximum.reduceat(
            components, starts
        )
        is_small = active & (sizes <= _TALLIED_ROWS)
        is_large = active & (sizes > _TALLIED_ROWS)
        if is_small.any():
            to_index = members[np.repeat(is_small, sizes)]
            left, right = _find_close_pairs(
                rows[to_index], sizes[is_small], max_distance
            )
            roots = _merge_components(roots, to_index[left], to_index[right])
        if is_large.any():
            to_split = members[np.repeat(is_large, sizes)]
            pending += _split_shards(
                fingerprints, to_split, sizes[is_large], max_distance
            )
    non_root = fingerprints[roots] != fingerprints
    return pa.record_batch(
        {"high": fingerprints[non_root], "low": fingerprints[roots][non_root]}
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = 100_000
) -> DataFrame:
    """Return edges (``high``, ``low``) connecting distinct near-duplicate fingerprints.

    The edges give the same connected components as all pairs within ``max_distance``. Shards are
    capped at ``shard_rows`` rows to fit in a task, but those of up to 128 rows are never split.
    Tasks emit a spanning forest rather than every pair, so a dense cluster produces fewer edges
    than it has rows in the index.
    """
    shards = _assign_shards(fingerprints, max_distance, max(shard_rows, _TALLIED_ROWS))
    # Deduplicate, because different splits can produce the same shard.
    members = shards.repartition("mask", "shard").distinct()
    return map_batches(
        members.sortWithinPartitions(*shards.columns),
        lambda batches: (
            _link_shards(rows, max_distance) for rows in _rebatch_by_shard(batches)
        ),
        "high long, low long",
    ).distinct()

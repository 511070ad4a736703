"""Tests for SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
)
from walletgrade.llm import byte_index
from walletgrade.llm.byte_index import link_fingerprints, shard_masks
from walletgrade.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from walletgrade.session import create_local_dataframe


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(members) for node, members in components.items()}


@given(st.text("aAbÉ \t\n\x0b\x1c\xa0", max_size=40))
def test_simhash_matches_reference(text):
    assert simhash(text) % 2**64 == reference_simhash(text)


def test_simhash_does_not_truncate_long_text():
    assert simhash(prose(0, 66_000)) % 2**64 == reference_simhash(prose(0, 66_000))


@pytest.mark.parametrize("max_distance", range(7))
def test_pairs_within_max_distance_share_a_shard(max_distance):
    for positions in combinations(range(8), max_distance):
        difference = sum(1 << 8 * position for position in positions)
        assert any(mask & difference == 0 for mask in shard_masks(max_distance))


@pytest.mark.parametrize(("max_distance", "block_rows"), [(3, 400), (3, 12), (5, 40)])
def test_connected_components_match_brute_force(spark, max_distance, block_rows):
    rng = random.Random(max_distance)
    fingerprints = set()
    for cluster_size in [700, *[4] * 100]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    df = create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(df, max_distance, block_rows).collect()
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def generate_similar_fingerprints(size, seed):
    """Generate distinct near-duplicate fingerprints where some bits flip often and most rarely."""
    rng = np.random.default_rng(seed)
    flip_rates = rng.permutation(0.5 * 0.93 ** np.arange(64))
    flip_masks = np.packbits(rng.random((size, 64)) < flip_rates).view(np.int64)
    return np.unique(flip_masks ^ rng.integers(-(2**63), 2**63))


@pytest.mark.parametrize(
    ("max_distance", "shard_rows"), [(3, 100_000), (3, 128), (2, 128)]
)
def test_splitting_skewed_shard_preserves_components(spark, max_distance, shard_rows):
    fingerprints = np.unique(
        generate_similar_fingerprints(6000, max_distance) & ~0xFFFFFF
    )
    similar_pairs = [
        (left, right)
        for left in fingerprints.tolist()
        for right in fingerprints[
            np.bitwise_count((fingerprints ^ left).view("u8")) <= max_distance
        ].tolist()
    ]
    df = create_local_dataframe(spark, zip(fingerprints.tolist()), "fingerprint long")
    edges = link_fingerprints(df, max_distance, shard_rows).collect()
    expected = reference_connected_components(fingerprints.tolist(), similar_pairs)
    assert len(set(expected.values())) > 10
    assert reference_connected_components(fingerprints.tolist(), edges) == expected


def test_skewed_shard_avoids_all_pairs_comparison(monkeypatch):
    fingerprints = np.unique(generate_similar_fingerprints(60_000, 0) & ~0xFFFFFF)
    pair_counts = []
    original_tallies = byte_index._tallies

    def tallies_spy(posting_lists, members):
        result = original_tallies(posting_lists, members)
        pair_counts.append(len(result[0]))
        return result

    monkeypatch.setattr(byte_index, "_tallies", tallies_spy)
    shard = np.column_stack(
        [
            np.full_like(fingerprints, 0xFFFFFF),
            np.zeros_like(fingerprints),
            fingerprints,
        ]
    )
    assert len(byte_index._link_shards(shard, 3)) > 0.9 * len(fingerprints)
    assert sum(pair_counts) < 0.05 * len(fingerprints) ** 2 / 2


def test_groups_near_and_exact_duplicates(splitting_spark):
    rows = [(n, f"{prose(n % 6, 250)} {prose(n, n % 9)}") for n in range(90)]
    rows += [(n, prose("hot", 30).upper().replace("É", "é")) for n in range(90, 140)]
    rows += [(140, None), (141, ""), (142, " \n")]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    similar_pairs = [
        ids
        for ids in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, ids)) <= 3
    ]
    component_ids = reference_connected_components(fingerprints, similar_pairs)

    actual = find_near_duplicate_groups(documents(splitting_spark, rows)).collect()

    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    assert sorted(
        (r.doc.doc_id, r.fingerprint % 2**64, r.leader.doc_id) for r in actual
    ) == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (None, prose("one", 40)),
        (9999, prose("twice", 40)),
    ]
    actual = drop_near_duplicates(documents(spark, rows)).collect()
    expected = {row for row in make_edge_case_rows() if row[0] not in (9002, 9003)}
    assert sort_rows(actual) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()

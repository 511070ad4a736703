"""Tests that sequence packing preserves token IDs exactly and keeps padding low."""

from __future__ import annotations

import random
import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)
from walletgrade.llm import tokens
from walletgrade.llm.differencing import partition_balanced, fit_windows
from walletgrade.llm.packing import (
    Piece,
    pack_documents,
    pack_stream,
    build_padded_sequences,
)

FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0 　aZé1'!語\U0001f381", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary()


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_differencing(sizes, num_windows):
    partials = [
        (index, [0] * (num_windows - 1) + [size]) for index, size in enumerate(sizes)
    ]
    while len(partials) > 1:
        partials.sort(key=lambda partial: (partial[1][0] - partial[1][-1], partial[0]))
        (index, first), (_, second), *partials = partials
        partials.append(
            (index, sorted(a + b for a, b in zip(first, second[::-1], strict=True)))
        )
    return [load for load in partials[0][1] if load]


@given(st.lists(st.integers(1, 100), min_size=1, max_size=30), st.integers(1, 12))
def test_sparse_differencing_matches_reference(sizes, num_windows):
    windows = partition_balanced(sizes, num_windows)
    assert sorted(load for load, _ in windows) == reference_differencing(
        sizes, num_windows
    )
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )


def test_window_count_increases_on_overflow():
    assert sorted(load for load, _ in fit_windows([8, 7, 6, 5, 4], 16)) == [14, 16]
    assert sorted(load for load, _ in fit_windows([8, 7, 6, 5, 4], 15)) == [8, 11, 11]


@settings(max_examples=500, deadline=None)
@given(parts=st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_fast_encoder_matches_reference_tokenizer(vocabulary, plain_ids, parts):
    assert tokens.encoder(vocabulary)("".join(parts)) == plain_ids("".join(parts))


@pytest.mark.parametrize("size", [None, 1, 400, 513, 600, 1023, 1024, 1025])
def test_padding_stays_low_across_document_lengths(size):
    rng = random.Random(0)
    sizes = [size or int(rng.lognormvariate(6.3, 1)) + 1 for _ in range(1100)]
    stream = (Piece(doc_id, 0, n, bytes(4 * n), n) for doc_id, n in enumerate(sizes))
    sequences = list(pack_stream(stream, 1024, 0.01, 400))
    assert len(sequences) <= 1.011 * sum(sizes) / 1024 + 6
    if size is None:
        assert all(
            p.is_whole for pieces in sequences for p in pieces if p.doc_tokens <= 1024
        )


def test_every_token_is_packed_exactly_once(spark, plain_ids):
    rows = [
        *make_edge_case_rows(),
        *((n, prose(n, 3 * n)) for n in range(150)),
        (150, " " * 30_000 + "x"),
    ]
    packed_df = pack_documents(documents(spark, rows), capacity=256)
    token_counts = Counter()
    sequences = defaultdict(list)
    for piece in packed_df.collect():
        ids = struct.unpack(f"<{piece.length}I", piece.ids)
        token_counts.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id].append((piece.offset, piece.length))

    tokenized_docs = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in rows]
    assert token_counts == Counter(
        (d, len(ids), *entry) for d, ids in tokenized_docs for entry in enumerate(ids)
    )
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[
            -1
        ] <= 256
    assert "Exchange" not in get_physical_plan(packed_df)


def test_packing_is_independent_of_input_order(spark):
    rows = [(n, prose(n, 5 * n)) for n in range(60)]
    results = [
        pack_documents(documents(spark, r).coalesce(1)).collect()
        for r in (rows, rows[::-1])
    ]
    assert sort_rows(results[0]) == sort_rows(results[1])
    assert pack_documents(documents(spark, [])).isEmpty()


def test_pieces_are_concatenated_and_padded(spark, plain_ids):
    pieces_df = pack_documents(
        documents(spark, [(1, "a b"), (2, None)]).coalesce(1), capacity=6
    )
    (sequence,) = build_padded_sequences(pieces_df, capacity=6, pad_id=7).collect()
    assert sequence.ids == tokens.serialize_token_ids([*plain_ids("a b"), 0, 0, 7, 7])
    assert sequence.piece_lengths == [3, 1]

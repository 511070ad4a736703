"""Tests for the byte network's gradients, input coverage and accuracy on held-out texts."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from walletgrade.llm.byte_network import (
    FILTER_WIDTH,
    ByteNetwork,
    chunk_text,
    compute_repetition_rates,
    train,
)
from walletgrade.llm.quality import fit_quality_network, make_quality_scorer
from walletgrade.session import create_local_dataframe


def generate_text(seed):
    """Generate a text. Every third is low quality: uppercase, symbol-heavy or one repeated word."""
    text = prose(seed, 30 + seed % 150)
    low_quality = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "$$$ "),
        f"{text[:5]} " * 90,
    ]
    return text if seed % 3 else low_quality[seed // 3 % 3]


def labels(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, quality int")
    )


def scores(spark, network, rows):
    return (
        documents(spark, rows)
        .select("doc_id", make_quality_scorer(spark, network)("text"))
        .collect()
    )


@pytest.fixture(scope="module")
def network(spark):
    docs_df = documents(
        spark, [*((n, generate_text(n)) for n in range(300)), *make_edge_case_rows()]
    )
    valid_labels = [(n, int(n % 3 > 0)) for n in range(300)]
    edge_case_labels = [
        (9001, 0),
        (9002, None),
        (9005, 1),
        (9005, 1),
        (9006, 0),
        (9006, 1),
        (None, 1),
        (-1, 0),
    ]
    return fit_quality_network(
        docs_df,
        labels(spark, valid_labels + edge_case_labels),
        max_documents=200,
        steps=120,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(w + rng.normal(0, 0.1, w.shape) for w in ByteNetwork.untrained())
    )
    texts = [chunk_text(generate_text(n)) for n in (3, 70, 140)]
    targets = np.array([0, 1, 1])

    def loss(model):
        return -np.log(np.abs(1 - targets - model.probabilities(texts))).mean()

    for name, gradient in network.gradient(texts, targets)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


@pytest.mark.parametrize("words", [0, 1, 47, 48, 49, 50, 1000])
def test_chunks_cover_every_byte_window(words):
    data = " ".join(f"{number:04}" for number in range(words)).encode()
    chunks = b"\xff".join(chunk.tobytes() for chunk in chunk_text(data.decode()))
    assert all(data[i : i + FILTER_WIDTH] in chunks for i in range(len(data)))


def test_classifies_held_out_texts(spark, network):
    scored_rows = scores(
        spark, network, [(n, generate_text(n)) for n in range(1000, 1300)]
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id % 3 > 0) for doc_id, score in scored_rows])
        >= 0.98
    )


def test_repetition_rates_match_naive_count():
    for text in ("", "again " * 9, "so so né né " + prose("echo", 90)):
        for chunk, rates in zip(
            chunk_text(text), compute_repetition_rates(chunk_text(text)), strict=True
        ):
            data = chunk.tobytes()
            repeats = [
                i > 3
                and byte != 255
                and data[i - 3 : i + 1] in data[max(0, i - 27) : i]
                for i, byte in enumerate(data)
            ]
            counts = [sum(repeats[max(0, i - 31) : i + 1]) for i in range(len(data))]
            assert list(rates * 32) == counts


def test_distinguishes_repeated_words_from_prose_with_same_vocabulary():
    def generate_chunks(seed):
        words = prose(seed, 40 + seed % 50).split()
        return chunk_text(" ".join(word for word in words for _ in range(2 - seed % 2)))

    network = train(
        [generate_chunks(n) for n in range(100)], np.arange(100) % 2, steps=100
    )
    held_out_seeds = np.arange(1000, 1200)
    predictions = (
        network.probabilities([generate_chunks(n) for n in held_out_seeds.tolist()])
        >= 0.3
    )
    assert np.mean(predictions == held_out_seeds % 2) >= 0.99


def test_low_quality_text_with_high_quality_prefix_scores_low(network):
    prefix = prose("start", 2000)
    texts = [chunk_text(prefix), chunk_text(prefix + generate_text(3) * 900)]
    prefix_score, full_score = network.probabilities(texts)
    assert prefix_score > 0.9 and full_score < 0.1


def test_scores_edge_case_rows(spark, network):
    scored_rows = scores(spark, network, make_edge_case_rows())
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert dict(scored_rows)[9001] == dict(scored_rows)[9002]
    assert len({score for doc_id, score in scored_rows if doc_id == 9005}) == 1
    assert scores(spark, network, []) == []


def test_scores_default_to_one_half_without_labels(spark):
    untrained = fit_quality_network(
        documents(spark, make_edge_case_rows(10)), labels(spark, [])
    )
    assert {
        score for _, score in scores(spark, untrained, make_edge_case_rows(10))
    } == {0.5}

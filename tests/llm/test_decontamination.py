"""Tests for benchmark decontamination against a dynamic programming edit distance reference."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from walletgrade.llm import decontamination
from walletgrade.llm.tables import SCHEMAS
from walletgrade.llm.texts import tokenize_words
from walletgrade.session import create_local_dataframe

ITEMS = [(item_id, prose(("item", item_id), 6 + 11 * item_id)) for item_id in range(8)]


def reference_alignment(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, text_symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = previous[row] + (pattern_symbol != text_symbol)
            column.append(min(substitution_cost, previous[row + 1] + 1, column[-1] + 1))
        best = min(best, (column[-1], end))
    return best


def passage_distance(item, text):
    for size, stride, max_edits in ((50, 25, 15), (16, 4, 3)):
        last_start = len(item) - size
        starts = [
            start
            for start in range(last_start + 1)
            if start % stride == 0 or start == last_start
        ]
        distances = [
            reference_alignment(item[start : start + size], text)[0] for start in starts
        ]
        if distances and min(distances) <= max_edits:
            return min(distances)
    return None


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["zzz"], [words[index], "zzz"]])
    return " ".join(words)


def benchmark(spark, rows=ITEMS):
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["benchmark"])
    )


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert decontamination.best_alignment(pattern, text) == reference_alignment(
        pattern, text
    )


@pytest.mark.parametrize("block_words", [500_000, 150])
def test_finds_exactly_the_matches_within_edit_threshold(spark, block_words):
    rng, rows = random.Random(1), []
    for i in range(90):
        text = rng.choice(ITEMS)[1]
        edited_text = apply_random_edits(
            text, rng.randrange(len(text.split()) * 2 // 3), rng
        )
        rows.append((i, f"{prose(i, i % 20)} {edited_text} {prose(-i, i % 7)}"))
    full_matches, partial_matches = set(), set()
    for item_id, item in ITEMS:
        words = item.split()
        for doc_id, text in rows:
            distance, _ = reference_alignment(words, text.split())
            if distance <= min(int(0.3 * len(words)), len(words) // 3 - 1):
                full_matches.add((doc_id, item_id, distance))
            elif (distance := passage_distance(words, text.split())) is not None:
                partial_matches.add((doc_id, item_id, distance))

    docs_df = documents(spark, rows)
    leaks = decontamination.find_leaks(
        docs_df, benchmark(spark), block_words=block_words
    )

    assert 20 < len(full_matches) < 80 and partial_matches
    actual = set(leaks.frame.select("doc.doc_id", "item_id", "distance").collect())
    assert actual == full_matches | partial_matches


def test_any_passage_of_long_item_is_reported_once(spark):
    words = prose("long item", 333).split()
    excerpts = {start: words[start : start + 50] for start in range(len(words) - 49)}
    extra_cases = {
        1000: words,
        1001: words[100:120],
        1002: words[::-1],
        1003: words[40:200],
    }
    rows = [
        (n, " ".join([prose(n, 30), *excerpt, "zzz"]))
        for n, excerpt in (excerpts | extra_cases).items()
    ]
    benchmark_df = benchmark(spark, [(7, " ".join(words))])

    leaks_df = decontamination.find_leaks(documents(spark, rows), benchmark_df).frame

    assert sorted(leaks_df.select("doc.doc_id", "item_id", "item_words").collect()) == [
        *((start, 7, 50) for start in excerpts),
        (1000, 7, 333),
        (1001, 7, 16),
        (1003, 7, 50),
    ]


@pytest.mark.parametrize("error_rate", [0.3, 0.1, 0])
def test_detects_13_gram_but_not_12_gram_overlap(spark, error_rate):
    items = {
        size: [f"w{size}x{n}" for n in range(size)]
        for size in (14, 17, 22, 59, 100, 101)
    }
    excerpts = [
        (size, words[start : start + length])
        for size, words in items.items()
        for length in (13, 41, 69, *[12] * (size > 17))
        for start in range(size - length + 1)
    ]
    rows = [
        (n, " ".join([prose(n, n % 5), *excerpt]))
        for n, (_, excerpt) in enumerate(excerpts)
    ]
    benchmark_df = benchmark(
        spark, [(size, " ".join(words)) for size, words in items.items()]
    )

    leaks_df = decontamination.find_leaks(
        documents(spark, rows), benchmark_df, error_rate
    ).frame

    expected = [
        (n, size) for n, (size, excerpt) in enumerate(excerpts) if len(excerpt) >= 13
    ]
    assert sorted(leaks_df.select("doc.doc_id", "item_id").collect()) == expected


def test_detects_heavily_edited_partial_match(spark):
    item = prose("half", 100)
    # Synthetic excerpt with every fifth word replaced.
    excerpt = " ".join(
        "zzz" if n % 5 == 2 else word for n, word in enumerate(item.split()[:50])
    )
    docs_df = documents(spark, [(1, excerpt)])
    leaks = decontamination.find_leaks(docs_df, benchmark(spark, [(7, item)]))
    assert leaks.frame.select("item_id", "distance", "item_words").collect() == [
        (7, 10, 50)
    ]


def test_tokenization_normalizes_case_punctuation_and_unicode():
    assert tokenize_words("«RÉSI», ｔｏ—Straße_1") == tokenize_words(
        "rési to strasse 1"
    )
    assert tokenize_words("東京へ、go") == [
        word.encode() for word in ("東", "京", "へ", "go")
    ]


def test_handles_edge_case_documents_and_items(splitting_spark):
    spark, leaked_text = splitting_spark, ITEMS[3][1]
    contaminated_rows = [
        (9006, leaked_text.upper()),
        (None, leaked_text),
        (1, f"{prose(1, 80_000)}.{leaked_text}"),
    ]
    contaminated_rows += [
        (doc_id, leaked_text.replace(" ", ",\n")) for doc_id in [2, *range(2, 30)]
    ]
    docs_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    benchmark_df = benchmark(
        spark, [*ITEMS, ITEMS[3], (20, None), (21, ""), (22, "ba"), (None, leaked_text)]
    )
    leaks = decontamination.find_leaks(docs_df, benchmark_df)

    report = decontamination.contamination_report(docs_df, leaks).collect()
    assert sort_rows(report) == sort_rows(
        [(doc_id, False, 0, None, None) for doc_id, _ in make_edge_case_rows()]
        + [(doc_id, True, 2, None, 0) for doc_id, _ in contaminated_rows]
    )
    clean_rows = decontamination.drop_contaminated(docs_df, leaks).collect()
    assert sort_rows(clean_rows) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()
    )


def test_empty_tables_produce_no_leaks(spark):
    assert decontamination.find_leaks(documents(spark, []), benchmark(spark)).rows == 0
    assert (
        decontamination.find_leaks(documents(spark, ITEMS), benchmark(spark, [])).rows
        == 0
    )

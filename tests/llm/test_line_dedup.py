"""Tests for winnowing-based line deduplication against a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)
from walletgrade.llm.line_dedup import delete_repeated_runs, find_repeated_runs, winnow


def dedup_lines_brute_force(rows, min_lines, min_chars):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        deleted = set()
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    deleted.update(nonblank_indices[start:end])
                seen.add(run)
        for prev_index, next_index in pairwise(nonblank_indices):
            deleted.update(
                range(prev_index, next_index)
                if {prev_index, next_index} <= deleted
                else ()
            )
        deduplicated[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
    return deduplicated


@pytest.mark.parametrize(
    ("session", "min_lines", "min_chars"),
    [("spark", 3, 100), ("splitting_spark", 5, 160), ("spark", 1, 100)],
)
def test_deduplication_matches_brute_force(request, session, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = [
        "",
        "Yes.",
        "Yes.\r",
        " No.",
        "Hm",
        *(prose(n, 5 * n) for n in range(1, 6)),
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(18)))) for n in range(120)]
    docs_df = documents(request.getfixturevalue(session), rng.sample(rows, len(rows)))
    result_df = delete_repeated_runs(docs_df, min_lines, min_chars).select(
        "row.doc_id", "text"
    )
    assert dict(result_df.collect()) == dedup_lines_brute_force(
        rows, min_lines, min_chars
    )


def test_match_extends_to_full_run(spark):
    shared_text = "\n".join(f"line {i}" for i in range(12))
    docs_df = documents(
        spark,
        [(1, f"a\n{shared_text}\nb"), (2, f"c\n\n{shared_text}\nd"), (3, "line 4")],
    )
    runs_df = find_repeated_runs(docs_df).select(
        "doc.doc_id", "first_line", "last_line", "first_seen_in"
    )
    assert runs_df.collect() == [(2, 2, 13, 1)]


def test_winnowing_is_sparse_and_covers_every_window(spark):
    docs_df = documents(spark, [(1, "\n".join(map(str, range(2000))))])
    fingerprints_df = winnow(docs_df, 9, 1000)
    positions = sorted(row.place for row in fingerprints_df.collect())
    assert 300 < len(positions) < 500
    assert (
        max(b - a for a, b in zip([-1, *positions], [*positions, 2000], strict=True))
        <= 9
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(fingerprints_df)
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(20_000)))
    duplicate_rows = [
        (9100, prose("twice", 40)),
        (9101, prose("nameless", 40)),
        (9103, long_text),
    ]
    unchanged_rows = [*make_edge_case_rows(), (9102, long_text)]
    docs_df = documents(
        spark, [*unchanged_rows, *duplicate_rows, (9104, "Again.\n" * 5000)]
    )
    actual = delete_repeated_runs(docs_df).collect()
    assert sort_rows((row.row.doc_id, row.text) for row in actual) == sort_rows(
        [
            *unchanged_rows,
            *((doc_id, "") for doc_id, _ in duplicate_rows),
            (9104, "Again.\n"),
        ]
    )
    assert {tuple(row.row)[2:] for row in actual} == {tuple(CONFLICTING_COLUMNS)}
    assert delete_repeated_runs(documents(spark, [])).isEmpty()

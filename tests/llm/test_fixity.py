"""Tests for WARC files and fixity audits. All pages and corruption are synthetic."""

from __future__ import annotations

import gzip
from itertools import accumulate
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import prose, add_conflicting_columns
from walletgrade.llm import fixity, warc
from walletgrade.llm.tables import SCHEMAS
from walletgrade.session import create_local_dataframe

DATE = "2024-01-01T00:00:00Z"


def record(record_id, text=None):
    return warc.build_resource_record(
        str(record_id), f"http://x/{record_id}", text or prose(record_id, 900), DATE
    )


RECORDS = [record(record_id) for record_id in range(150)]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))
ARCHIVE_CONTENT = b"".join(RECORDS)


def flipped(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset + 1 :]


def run_audit(spark, rows, replicas="abc"):
    trees_df = fixity.build_merkle_trees(
        add_conflicting_columns(
            create_local_dataframe(spark, rows, warc.ARCHIVES_SCHEMA)
        )
    )
    report_df = fixity.audit_replicas(trees_df, list(replicas))
    return sorted(report_df.select("archive", "replica", "status", "offset").collect())


@pytest.mark.parametrize("compressed", [False, True])
@settings(deadline=None)
@given(place=st.floats(0, 0.999), cut=st.integers(0, 300))
def test_records_cover_every_byte_of_corrupted_file(compressed, place, cut):
    parts = [record(record_id, "WARC/1.1\r\n\r\n inside") for record_id in range(5)]
    data = b"".join(gzip.compress(part) if compressed else part for part in parts)
    data = flipped(data, int(place * len(data)))[: len(data) - cut]
    records = list(warc.split_records(data, compressed))
    boundaries = accumulate((r.length for r in records), initial=0)
    assert list(boundaries) == [*(r.offset for r in records), len(data)]
    assert sum(r.sound for r in records) >= 2


@pytest.mark.parametrize("compressed", [False, True])
@settings(deadline=None)
@given(
    place=st.floats(0, 0.999), cut=st.integers(0, 300), block_bytes=st.integers(1, 900)
)
def test_block_reads_produce_same_merkle_tree(compressed, place, cut, block_bytes):
    parts = [record(record_id, "WARC/1.1\r\n\r\n inside") for record_id in range(5)]
    data = b"".join(gzip.compress(part) if compressed else part for part in parts)
    data = flipped(data, int(place * len(data)))[: len(data) - cut]
    file = warc.FileBytes(pa.BufferReader(data), block_bytes)
    assert list(fixity.build_merkle_tree(file, compressed)) == list(
        fixity.build_merkle_tree(data, compressed)
    )


def test_archive_exceeding_row_size_limit_has_single_root(spark, tmp_path):
    large_offset = 2**32 + 5
    with open(tmp_path / "sparse 100%.warc", "wb") as file:
        file.write(RECORDS[0])
        file.seek(large_offset)
        file.write(RECORDS[1])
    trees_df = fixity.build_merkle_trees_from_folders(
        spark, {"a": str(tmp_path), "b": f"{tmp_path}/lost"}
    )
    leaves_df = trees_df.filter("level = 0").select("node", "sound")
    assert sorted(leaves_df.collect()) == [
        (0, True),
        (OFFSETS[1], False),
        (large_offset, True),
    ]
    roots_df = trees_df.filter(f"level = {fixity.ROOT_LEVEL}").select("length")
    assert roots_df.collect() == [(large_offset + len(RECORDS[1]),)]


def test_audit_locates_each_fault_type(spark):
    altered_record = record(7, prose(7, 900).replace("a", "o"))
    replicas_by_archive = {
        "fine": (ARCHIVE_CONTENT, ARCHIVE_CONTENT, ARCHIVE_CONTENT),
        "flipped": (
            flipped(ARCHIVE_CONTENT, OFFSETS[90] + 900),
            ARCHIVE_CONTENT,
            flipped(ARCHIVE_CONTENT, OFFSETS[3]),
        ),
        "outvoted": (
            flipped(ARCHIVE_CONTENT, 900),
            flipped(ARCHIVE_CONTENT, 900),
            ARCHIVE_CONTENT,
        ),
        "rewritten": (
            ARCHIVE_CONTENT.replace(RECORDS[7], altered_record),
            ARCHIVE_CONTENT,
            ARCHIVE_CONTENT,
        ),
        "shifted": (
            ARCHIVE_CONTENT,
            ARCHIVE_CONTENT,
            ARCHIVE_CONTENT.replace(RECORDS[149], b"junk" + RECORDS[149]),
        ),
        "twice": (RECORDS[0] * 2, RECORDS[0], RECORDS[0] * 2),
        "short": (ARCHIVE_CONTENT, ARCHIVE_CONTENT[: OFFSETS[148]], ARCHIVE_CONTENT),
    }
    rows = [
        (r, name, data)
        for name, contents in replicas_by_archive.items()
        for r, data in zip("abc", contents)
    ]
    report = run_audit(spark, rows)
    assert [row for row in report if row.status != "intact"] == [
        ("flipped", "a", "damaged", OFFSETS[90]),
        ("flipped", "c", "damaged", OFFSETS[3]),
        ("outvoted", "a", "damaged", 0),
        ("outvoted", "b", "damaged", 0),
        ("rewritten", "a", "altered", OFFSETS[7]),
        ("shifted", "c", "damaged", OFFSETS[149]),
        ("shifted", "c", "moved", OFFSETS[149] + 4),
        ("short", "b", "missing", OFFSETS[148]),
        ("short", "b", "missing", OFFSETS[149]),
        ("twice", "b", "missing", OFFSETS[1]),
    ]
    assert sum(row.status == "intact" for row in report) == 13


def test_audit_traverses_only_mismatched_subtrees(spark):
    rows = [
        ("a", "x", ARCHIVE_CONTENT),
        ("b", "x", flipped(ARCHIVE_CONTENT, 900)),
        *((r, "y", ARCHIVE_CONTENT) for r in "ab"),
    ]
    with patch.object(fixity, "_findings", wraps=fixity._findings) as findings_spy:
        run_audit(spark, rows, "ab")
    first_range_count = sum(offset < fixity.RANGE_BYTES for offset in OFFSETS)
    assert (
        findings_spy.call_args.args[0].count() == 2 * first_range_count < len(RECORDS)
    )


def test_handles_edge_case_archives(spark):
    rows = [
        ("a", None, RECORDS[0]),
        ("a", None, RECORDS[0]),
        ("b", None, None),
        ("b", "x", b"?"),
    ]
    assert run_audit(
        spark, [*rows, (None, "y", ARCHIVE_CONTENT), ("a", "z", b"")], "ab"
    ) == [
        ("", "a", "intact", 0),
        ("", "b", "missing", 0),
        ("x", "b", "damaged", 0),
    ]
    assert run_audit(spark, []) == []


def test_pages_round_trip_through_warc_files(spark, tmp_path):
    rows = [(n, f"http://x/{n}", prose(n, 200)) for n in range(40)]
    rows += [
        (None, None, None),
        (1, "a\r\nb: c", ""),
        (2, "long", prose(2, 90_000)),
        rows[0],
    ]
    pages_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["pages"]).coalesce(2)
    )
    replica_dir = tmp_path / "first copy"
    num_archives = warc.write_archives(
        warc.build_archives(pages_df, DATE, 5000), str(replica_dir)
    )

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in replica_dir.iterdir()
    )
    records = [
        decompressed[r.offset : r.offset + r.length]
        for r in warc.split_records(decompressed, False)
    ]
    payloads = [
        raw_record.partition(b"\r\n\r\n")[2][:-4].decode() for raw_record in records
    ]
    assert sorted(payloads) == sorted(html or "" for _, _, html in rows)

    replicas_df = warc.read_replicas(
        spark, {"a": str(replica_dir), "lost": str(tmp_path / "lost")}
    )
    report_df = fixity.audit_replicas(
        fixity.build_merkle_trees(replicas_df), ["a", "lost"]
    )
    streamed_df = fixity.build_merkle_trees_from_folders(spark, {"a": str(replica_dir)})
    assert (
        streamed_df.exceptAll(fixity.build_merkle_trees(replicas_df)).isEmpty()
        and not streamed_df.isEmpty()
    )
    assert num_archives > 2
    assert dict(report_df.groupBy("status").count().collect()) == {
        "intact": num_archives,
        "missing": 44,
    }
    assert (
        warc.write_archives(
            warc.build_archives(pages_df.limit(0), DATE), str(replica_dir)
        )
        == 0
    )

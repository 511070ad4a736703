"""Tests for the load jobs, using files on disk. All records and corrupt files are synthetic."""

from __future__ import annotations

import json
import logging

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.made_up import at, entry, create_ledger_df
from walletgrade import EVENT_KEY, NoUsableInput, Table, load_transactions
from walletgrade.plans import loading
from walletgrade.queries import loading as queries
from walletgrade.queries import loading_sql

NEW_YEAR = 1_704_067_200
HOUR = 3600


def record(tx_hash, hours, wallet="0xBB", **overrides):
    defaults = {
        "hash": tx_hash,
        "timestamp": NEW_YEAR + hours * HOUR,
        "account": {"id": wallet},
    }
    return defaults | {"asset": "DAI", "amountUSD": "1"} | overrides


FIRST_EXPORT = {
    "deposits": [
        record("0x01", 0, "0xAA", asset={"symbol": "ETH"}, amountUSD="1000"),
        record("0x02", 1, amountUSD=50.5),
        record("0x03", 2, timestamp="soon"),
        record("0x04", 2, amountUSD="NaN"),
        record("0x05", 2, account="0xBB"),
        record("0x06", 2, asset={"id": "x"}),
    ],
    "repays": [
        record("0x07", 48, "0xAA", payer="0xAA"),
        record("0x08", 49, "0xAA", payer={"id": "0xAA"}),
    ],
    "liquidates": [
        record("0x09", 72, liquidator={"id": "0xCC"}, user={"id": "0xBB"}),
        record("0x0a", 73, user={"id": "0xDD"}),
    ],
    "withdraws": [
        {
            "hash": "0x0b",
            "timestamp": NEW_YEAR,
            "account": {"id": "0xAA"},
            "amountUSD": 5,
        }
    ],
    "borrows": [],
    "meta": {"chunk": 0},
}
SECOND_EXPORT = {
    "borrows": [
        record(
            None,
            0,
            "0xaa",
            transactionHash="0x0c",
            timestamp=(NEW_YEAR + 24 * HOUR) * 1000,
        ),
        record(
            "0x01",
            0,
            "0xaa",
            timestamp=None,
            blockTimestamp=(NEW_YEAR + 25 * HOUR) * 1000,
        ),
        record("0x0d", 24),
    ],
    "transfers": [
        {"hash": "0x0e", "timestamp": NEW_YEAR + 96 * HOUR, "wallet": "0xEE"}
        | {"asset": "ETH", "amountUSD": "5"}
    ],
}
EXPECTED_TRANSACTIONS = [
    ("0xbb", "0x0d", at("1970-01-20T17:22:33.6"), "borrow", 1.0, "DAI", "none"),
    ("0xaa", "0x01", at("2024-01-01T00:00"), "deposit", 1000.0, "ETH", "none"),
    ("0xbb", "0x02", at("2024-01-01T01:00"), "deposit", 50.5, "DAI", "none"),
    ("0xaa", "0x0c", at("2024-01-02T00:00"), "borrow", 1.0, "DAI", "none"),
    ("0xaa", "0x07", at("2024-01-03T00:00"), "repay", 1.0, "DAI", "self_pay"),
    ("0xaa", "0x08", at("2024-01-03T01:00"), "repay", 1.0, "DAI", "third_party_pay"),
    ("0xcc", "0x09", at("2024-01-04T00:00"), "liquidator_action", 1.0, "DAI", "none"),
    ("0xdd", "0x0a", at("2024-01-04T01:00"), "liquidated_event", 1.0, "DAI", "none"),
    ("0xee", "0x0e", at("2024-01-05T00:00"), "transfer", 5.0, "ETH", "none"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("drop") / "raw exports"
    (path / "old").mkdir(parents=True)
    (path / "a.json").write_text(json.dumps(FIRST_EXPORT, indent=2))
    (path / "b (1)+.json").write_text(json.dumps(SECOND_EXPORT))
    (path / "old" / "c.json").write_text(json.dumps({"deposits": [record("0xold", 0)]}))
    (path / "broken.json").write_text('{"deposits": [')
    (path / "latin.json").write_bytes(b'{"deposits": [{"asset": "\xe9"}]}')
    (path / "_hidden.json").write_text("{}")
    (path / "empty.json").touch()
    (path / "notes.txt").write_text("not an export")
    for sparse_file_name in ("old/backup.tar", "huge.json"):
        with (path / sparse_file_name).open("wb") as file:
            file.truncate(2**31)
    return str(path)


def test_load_publishes_sorted_transactions_and_reports_skipped_inputs(
    spark, folder, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "walletgrade"):
        loading.run_export_load(spark, folder, str(tmp_path))

    (table_dir,) = Table(spark, f"{tmp_path}/transactions").folders
    assert [
        tuple(row.values()) for row in pq.read_table(table_dir).to_pylist()
    ] == EXPECTED_TRANSACTIONS
    assert set(Table(spark, f"{tmp_path}/skipped_inputs").read().collect()) == {
        ("broken.json", None, "corrupt"),
        ("latin.json", None, "corrupt"),
        ("empty.json", None, "corrupt"),
        ("huge.json", None, "beyond_limits"),
        ("a.json", "withdraws", "no_assets"),
    }
    assert "broken.json (corrupt)" in caplog.text
    assert "dropped 2 duplicates" in caplog.text


def test_deduplication_by_event_key_keeps_liquidated_borrower(spark, folder):
    deduplicated_df = load_transactions(spark, folder, key=EVENT_KEY)
    deduplicated_df = deduplicated_df.select("wallet", "tx_hash", "action_type")
    extra_rows = set(deduplicated_df.collect()) - {
        (row[0], row[1], row[3]) for row in EXPECTED_TRANSACTIONS
    }
    assert extra_rows == {
        ("0xbb", "0x09", "liquidated_event"),
        ("0xaa", "0x01", "borrow"),
    }


def test_liquidated_wallet_field_is_configurable(spark, tmp_path):
    export = {"liquidates": [record("0x01", 0, liquidatee={"id": "0xDD"})]}
    (tmp_path / "a.json").write_text(json.dumps(export))
    assert load_transactions(spark, str(tmp_path)).isEmpty()
    for field, wallet in (("liquidatee", "0xdd"), ("account", "0xbb")):
        transactions_df = load_transactions(
            spark, str(tmp_path), liquidated_field=field
        )
        assert transactions_df.select("wallet", "action_type").collect() == [
            (wallet, "liquidated_event")
        ]


def test_load_reads_hidden_files_and_reports_every_skipped_file(
    spark, tmp_path, caplog
):
    bodies = {
        name: json.dumps({"deposits": [record(name, 0)]})
        for name in ("_b.json", ".c.json")
    }
    bodies |= {f"bad {i}.json": "{" for i in range(15)}
    files = [{"file_name": name, "body": body} for name, body in bodies.items()]
    input_dir = made_up.write_exports(tmp_path / "in", files)
    transactions_df = load_transactions(
        spark, input_dir, report_to=str(tmp_path / "out")
    )
    assert sorted(row.tx_hash for row in transactions_df.collect()) == [
        ".c.json",
        "_b.json",
    ]
    assert caplog.text.count("(corrupt)") == 15
    assert Table(spark, f"{tmp_path}/out/skipped_inputs").read().count() == 15


def test_intake_report_uses_relative_file_paths(spark, folder, tmp_path):
    assert set(loading.run_intake_report(spark, folder, str(tmp_path)).collect()) == {
        ("a.json", "accepted", 4, 11),
        ("b (1)+.json", "accepted", 2, 4),
        ("old/c.json", "ignored", 0, 0),
        ("old/backup.tar", "ignored", 0, 0),
        ("notes.txt", "ignored", 0, 0),
        ("_hidden.json", "accepted", 0, 0),
        ("empty.json", "corrupt", 0, 0),
        ("huge.json", "beyond_limits", 0, 0),
        ("broken.json", "corrupt", 0, 0),
        ("latin.json", "corrupt", 0, 0),
    }
    rejected_df = Table(spark, f"{tmp_path}/rejected_files").read()
    assert dict(rejected_df.collect()) == {
        **dict.fromkeys(["broken.json", "latin.json", "empty.json"], "corrupt"),
        "huge.json": "beyond_limits",
    }


def test_quarantine_stores_rejection_reason_and_raw_record(spark, folder, tmp_path):
    quarantine_df = loading.run_event_quarantine(spark, folder, str(tmp_path))
    rows_by_hash = {row.tx_hash: row for row in quarantine_df.collect()}
    assert {
        tx_hash: (row.reason, row.kept_file) for tx_hash, row in rows_by_hash.items()
    } == {
        "0x03": ("no_time", None),
        "0x04": ("no_amount", None),
        "0x05": ("no_wallet", None),
        "0x06": ("no_asset", None),
        "0x0a": ("no_wallet", None),
        "0x0b": ("no_asset", None),
        "0x09": ("duplicate", "a.json"),
        "0x01": ("duplicate", "a.json"),
    }
    assert json.loads(rows_by_hash["0x03"].record_json) == FIRST_EXPORT["deposits"][2]


def test_load_raises_when_no_bucket_is_usable(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"deposits": [{"hash": "0x01"}], "borrows": []}')
    with pytest.raises(NoUsableInput):
        load_transactions(spark, str(tmp_path))


def test_unknown_epoch_unit_is_rejected(spark, folder):
    with pytest.raises(ValueError, match="epoch unit"):
        load_transactions(spark, folder, epoch_unit="ns")


def test_ledger_load_quarantines_incomplete_rows(spark, tmp_path):
    rows = [entry(1, "0xA"), entry(2, None), entry(3, "0xa", amount_usd=float("inf"))]
    valid_df = loading.run_ledger_load(create_ledger_df(spark, rows), str(tmp_path))
    assert valid_df.select("entry_id", "wallet").collect() == [(1, "0xa")]
    quarantine_df = (
        Table(spark, f"{tmp_path}/incomplete_rows").read().select("entry_id", "reason")
    )
    assert dict(quarantine_df.collect()) == {2: "no_wallet", 3: "no_amount"}


@pytest.mark.parametrize(
    "name", ["file_intake_report", "party_events", "record_field_census"]
)
def test_fallback_parsing_of_duplicate_json_keys_returns_same_rows(
    spark, awkward_dir, tmp_path, name
):
    def add_duplicate_key(file):
        return file | {
            "body": (file["body"] or "").replace("{", '{"x": 1, "x": 2, ', 1)
        }

    unchanged = ("nothing.json", "text.json")
    files = made_up.generate_edge_case_files()
    files = [
        file if file["file_name"] in unchanged else add_duplicate_key(file)
        for file in files
    ]
    actual_df = getattr(queries, name)(
        spark, made_up.write_data_dir(tmp_path, {"chunk_files": files})
    )
    assert_same_rows(
        actual_df, run_sql(getattr(loading_sql, name.upper()), awkward_dir)
    )


def test_parsing_is_consistent_for_large_files_and_duplicate_keys(spark, tmp_path):
    def build_export(name, note_json="0", copies=1, padding=0):
        record_json = (
            json.dumps(record(name, 0))[:-1]
            + f', "note": {note_json}, "amountUSD": "2"}}'
        )
        buckets_json = (
            f'"deposits": [{{}}], "deposits": [{", ".join([record_json] * copies)}]'
        )
        return {
            "file_name": f"{name}.json",
            "body": f"{{{buckets_json}{' ' * padding}}}",
        }

    valid_files = [
        build_export("repeated"),
        build_export("padded", padding=5 * 2**20),
        build_export("long text", json.dumps("x" * 21_000_000)),
        build_export("long number", "7" * 5000),
        build_export("deep", "[" * 1100 + "]" * 1100),
        build_export("larger than a variant", json.dumps("x" * 2**20), copies=130),
    ]
    files = [*valid_files, build_export("too deep", "[" * 2500 + "]" * 2500)]
    input_dir = made_up.write_exports(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    transactions_df = loading.run_export_load(spark, input_dir, output_dir).select(
        "tx_hash", "amount_usd"
    )
    assert dict(transactions_df.collect()) == {
        file["file_name"][:-5]: 2.0 for file in valid_files
    }
    skipped_df = Table(spark, f"{output_dir}/skipped_inputs").read()
    assert skipped_df.collect() == [("too deep.json", None, "beyond_limits")]

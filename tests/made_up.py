"""Test data builders. All wallets, hashes and corrupt files here are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from walletgrade.sources.feeds import ACTION_TABLES

Record = dict[str, Any]

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_PARTY = pa.struct({"id": _TEXT})
_ASSET = pa.struct({"id": _TEXT, "symbol": _TEXT})
_ACTION = {
    "record_id": _LONG,
    "source_file": _TEXT,
    "amount_usd": _TEXT,
    "asset": _ASSET,
}
_HASH_AND_TIME = {"tx_hash": _TEXT, "epoch_time": _TEXT}
COLUMNS = {
    "tx_ledger": {
        "entry_id": _LONG,
        "wallet": _TEXT,
        "tx_hash": _TEXT,
        "ts": _INSTANT,
        "action_type": _TEXT,
        "amount_usd": _DOUBLE,
        "asset": _TEXT,
        "payer": _TEXT,
        "ingested_at": _INSTANT,
    },
    "chunk_files": {"file_name": _TEXT, "delivered_at": _INSTANT, "body": _TEXT},
    "deposits": _ACTION | _HASH_AND_TIME | {"account": _PARTY},
    "withdraws": _ACTION | _HASH_AND_TIME | {"account": _PARTY, "asset": _TEXT},
    "borrows": _ACTION
    | {"transaction_hash": _TEXT, "block_timestamp": _LONG, "account": _PARTY},
    "repays": _ACTION | _HASH_AND_TIME | {"account": _PARTY, "payer": _TEXT},
    "liquidates": _ACTION
    | _HASH_AND_TIME
    | {"liquidator": _PARTY, "liquidated_user": _PARTY},
    "weight_sets": {
        "scenario": _TEXT,
        "health": _DOUBLE,
        "trust": _DOUBLE,
        "risk": _DOUBLE,
    },
}
COLUMNS["campaign_ledger"] = COLUMNS["tx_ledger"]

BOT = "0xb07"
# Edge cases for trimming, CSV quoting, case folding and sorting by UTF-16 code units.
EDGE_CASE_WALLETS = [
    "",
    "0xab ",
    "0xAB",
    " 0xab",
    'a,"b"\nc',
    "ａ",
    "\U0001f381",
    "null",
    "0xÉ",
    "#\\",
]
WALLETS = [f"0x{number:03x}" for number in range(70)] + EDGE_CASE_WALLETS
ASSETS = ["AAA", "BBB", "CCC", "aaa", "AAA ", "", "É", "É", 'GIFT "X", \U0001f381']
ACTIONS = ["deposit", "withdraw", "borrow", "repay"] * 3 + [
    "liquidated_event",
    "Deposit",
    "swap",
]
INVALID_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "0x1p3",
    "1d",
    "1f",
    "1,250.00",
    "1e999",
    "5\n",
    "٣",
    "+",
]
EDGE_CASE_NUMBERS = [" 12.5 ", "+3", "-4.", ".5", "1.5E2", "0", "3e-12"]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def entry(
    entry_id: int, wallet: str | None, iso_time: str = "2024-01-01", **overrides: Any
) -> Record:
    """Build a ledger row with default values and a per-entry hash, then apply ``overrides``."""
    defaults = {
        "entry_id": entry_id,
        "wallet": wallet,
        "tx_hash": f"0xh{entry_id}",
        "ts": at(iso_time),
        "action_type": "deposit",
        "amount_usd": 100.0,
        "asset": "AAA",
        "payer": None,
        "ingested_at": at(iso_time),
    }
    return defaults | overrides


def to_arrow(table_name: str, rows: Iterable[Record]) -> pa.Table:
    """Convert rows to an Arrow table using the named input table's schema."""
    return pa.Table.from_pylist(list(rows), pa.schema(COLUMNS[table_name]))


def create_ledger_df(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from ledger rows."""
    return spark.createDataFrame(to_arrow("tx_ledger", rows))


def write_data_dir(data_dir: Path, tables: Mapping[str, Sequence[Record]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_exports(export_dir: Path, files: Iterable[Record]) -> str:
    """Write each ``chunk_files`` row as a file under ``export_dir``."""
    for file in files:
        path = export_dir / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["body"] or "", encoding="utf-8")
    return str(export_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    return at("2023-01-01") + timedelta(seconds=rng.randrange(730 * 86_400))


def _random_wallet(rng: random.Random) -> str:
    return BOT if rng.random() < 1 / 3 else rng.choice(WALLETS)


def generate_edge_case_ledger() -> list[Record]:
    """Generate a ledger with a bot, tied timestamps, a hot hash, late corrections and dirty data."""
    rng = random.Random(1)
    rows: list[Record] = []

    def add_row(**overrides: Any) -> None:
        event_time = _random_timestamp(rng)
        defaults = {
            "wallet": _random_wallet(rng),
            "ts": event_time,
            "action_type": rng.choice(ACTIONS),
            "amount_usd": round(rng.lognormvariate(5, 2), 6),
            "asset": rng.choice(ASSETS),
            "ingested_at": event_time
            + timedelta(hours=rng.choice([0, 1, 24, 25, 900])),
        }
        rows.append(entry(len(rows), None) | defaults | overrides)

    for _ in range(600):
        add_row()
    for _ in range(70):
        add_row(wallet=BOT, ts=at("2024-02-02T12:00"))
        add_row(
            tx_hash="0xcopied", ts=at("2023-05-05") + timedelta(days=rng.randrange(3))
        )
    for original in rng.sample(rows, 60):
        shifted_ts = original["ts"] + timedelta(hours=rng.choice([-5, 0, 5]))
        add_row(
            tx_hash=original["tx_hash"], ts=shifted_ts, ingested_at=at("2025-02-01")
        )
        rows.append(
            original | {"entry_id": len(rows), "ingested_at": _random_timestamp(rng)}
        )
    for column in ("wallet", "tx_hash", "ts", "amount_usd", "asset"):
        add_row(**{column: None})
    for amount in (math.nan, math.inf, -math.inf, 0.0, -25.5, 3e-12):
        add_row(amount_usd=amount)
    for tx_hash in ("", "", "0xCASE", "0xcase"):
        add_row(tx_hash=tx_hash)
    for iso_time in (
        "1969-12-31T23:59:59.5",
        "1970-01-01",
        "2024-01-01",
        "2024-07-01",
        "2024-12-28",
    ):
        add_row(ts=at(iso_time), ingested_at=at(iso_time), action_type="borrow")
        add_row(
            ts=at(iso_time), ingested_at=at(iso_time), action_type="liquidated_event"
        )
    for iso_time in ("0001-01-01", "1582-10-10", "9999-12-31T23:59:59.999999"):
        add_row(ts=at(iso_time), action_type="borrow")
    add_row(
        wallet="0xdisplaced",
        tx_hash="0xlost",
        ts=at("2023-03-02"),
        ingested_at=at("2023-03-02"),
    )
    add_row(tx_hash="0xlost", ts=at("2023-03-01"), ingested_at=at("2024-08-01"))
    add_row(wallet="0xdivisor", action_type="borrow", amount_usd=-1e-9)
    for _ in range(7):
        add_row(wallet="0xsteady", amount_usd=0.1)

    chain = ["0x001", *(f"0xlink{number}" for number in rng.sample(range(9), 9))]
    cycle = ["0xr1", "0xr2", "0xr3", "0xr1"]
    hub_edges = [(f"0xclient{number}", "0xHUB") for number in range(30)]
    invalid_edges = [("0xab", "0xAB"), ("0xab", "0xab"), ("0xab", ""), ("", "0xab")]
    for wallet, payer in [
        *pairwise(chain),
        *pairwise(cycle),
        *hub_edges,
        ("0xclient1", BOT),
        *invalid_edges,
    ]:
        add_row(wallet=wallet, payer=payer, action_type="repay")
    return rows + rng.sample(rows, 40)


def campaign_ledger() -> list[Record]:
    """Generate coordinated wallet activity with per-wallet delays and missing or extra events."""
    schedule = [
        at("1969-12-29T23:59:30") + timedelta(days=day, seconds=17 * day)
        for day in range(8)
    ]
    extra_times = [
        ts + timedelta(hours=hours) for ts in schedule for hours in (3, 6, 9)
    ]
    delays = {"0xf0": 0, "0xf1": 60, "0xf2": 120, "0xlate": 180.000001, "": 0, BOT: 0}
    times_by_wallet = {
        wallet: [ts + timedelta(seconds=delay) for ts in schedule]
        for wallet, delay in delays.items()
    }
    times_by_wallet |= {
        "0xfive": schedule[:5],
        "0xfour": schedule[:4],
        "0xburst": schedule * 25,
    }
    times_by_wallet |= {
        "0xhalf": schedule + extra_times[:8],
        "0xunder": schedule + extra_times[8:17],
    }
    events = [
        (wallet, ts)
        for wallet, timestamps in times_by_wallet.items()
        for ts in timestamps
    ]
    return [
        entry(entry_id, wallet, ts=ts, action_type="borrow")
        for entry_id, (wallet, ts) in enumerate(events)
    ]


def _generate_export(rng: random.Random) -> Record:
    def generate_party() -> Any:
        valid_party = {"id": _random_wallet(rng)}
        return rng.choice(
            [valid_party] * 20 + [None, {}, "0xbare", '{"id": "0xtext"}', [valid_party]]
        )

    def generate_record(bucket: str, units_per_second: int) -> Record:
        epoch = int(_random_timestamp(rng).timestamp()) * units_per_second
        amount = round(rng.lognormvariate(5, 2), 6)
        symbol = rng.choice(ASSETS)
        fields = {
            rng.choice(
                ["hash", "tx_hash", "transactionHash"]
            ): f"0x{rng.randrange(900):x}",
            rng.choice(["timestamp", "blockTimestamp"]): rng.choice(
                [epoch, str(epoch)]
            ),
            "amountUSD": rng.choice([amount, str(amount)]),
            "asset": rng.choice([symbol, {"id": "0x1", "symbol": symbol}]),
        }
        if bucket == "liquidates":
            return fields | {
                "liquidator": rng.choice([generate_party(), None]),
                "user": generate_party(),
            }
        return fields | {
            "account": generate_party(),
            "payer": rng.choice([BOT, {"id": BOT}, None]),
        }

    epoch_units = {bucket: rng.choice([1, 1000]) for bucket in ACTION_TABLES}
    buckets = rng.sample(sorted(epoch_units), len(epoch_units))
    return {
        bucket: [generate_record(bucket, epoch_units[bucket]) for _ in range(12)]
        for bucket in buckets
    }


def _generate_edge_case_export() -> Record:
    valid_record = {
        "timestamp": 1_700_000_000,
        "amountUSD": 7,
        "asset": "AAA",
        "account": {"id": "0xODD"},
    }
    flat_record = {
        name: value for name, value in valid_record.items() if name != "account"
    } | {"wallet": "0xFlat"}
    variations = [
        *(
            {"amountUSD": amount}
            for amount in [
                *INVALID_NUMBERS,
                *EDGE_CASE_NUMBERS,
                True,
                [1],
                {"a": 1},
                None,
            ]
        ),
        *(
            {"timestamp": epoch}
            for epoch in [9_223_372_036, 9_223_372_037, -1.5, 1.25, -1e300]
        ),
        *(
            {"asset": asset}
            for asset in [None, {}, {"symbol": None}, '{"symbol": "X"}', ""]
        ),
        {"timestamp": "soon", "blockTimestamp": 1_700_000_000},
        {"timestamp": None, "blockTimestamp": 1_700_000_001},
        {"tx_hash": None, "transactionHash": "0xthird"},
        {"tx_hash": "0xfirst", "Hash": "0xcapital", "extra": [True, 1.5]},
    ]
    return {
        "zebras": [valid_record | {"hash": "0xtie"}],
        "deposits": [
            *(
                valid_record | {"hash": f"0xodd{n}"} | overrides
                for n, overrides in enumerate(variations)
            ),
            *[valid_record | {"hash": "0xtie"}] * 30,
            *[None, 5, "text", [valid_record], '{"hash": "0xquoted"}'],
        ],
        "egress": [flat_record | {"hash": "0xflat"}],
        "mixed": [flat_record | {"hash": "0xoverruled"}, {"account": None}],
        "borrows": [valid_record | {"hash": "0xmisread"}, {"timestamp": 1e12 + 1}],
        "withdraws": [valid_record | {"hash": "0xedge"}, {"timestamp": 1e12}],
        "repays": [
            valid_record | {"hash": "0xnumeric", "account": {"id": "5"}, "payer": 5}
        ],
        "liquidates": [
            valid_record | {"hash": "0xrenamed", "liquidatee": {"id": "0x001"}},
            None,
        ],
        "markets": [{"name": "no assets"}],
        "": [valid_record | {"hash": "0xunnamed"}],
        "sss": [None],
        "empty": [],
        "lone": valid_record | {"hash": "0xlone"},
        "quoted": json.dumps([valid_record | {"hash": "0xinstring"}]),
        "cursor": None,
    }


def generate_edge_case_files() -> list[Record]:
    """Generate valid exports, an export of edge-case records, and various corrupt files."""
    rng = random.Random(2)
    valid_exports = [
        json.dumps(_generate_export(rng), indent=rng.choice([None, 2]))
        for _ in range(8)
    ]
    bodies = {
        f"part {number}.json": body for number, body in enumerate(valid_exports)
    } | {
        "part 0 (copy).json": valid_exports[0],
        "_underscore.json": json.dumps(_generate_export(random.Random(3))),
        ".dot.json": json.dumps(_generate_export(random.Random(4))),
        "odd.json": json.dumps(_generate_edge_case_export()),
        "padded.json": f"\n {valid_exports[1]} \n",
        "nothing.json": "{}",
        "old/part 1.json": valid_exports[1],
        "upper.JSON": valid_exports[2],
        "notes.txt": "not an export",
        "cut.json": valid_exports[3][:-40],
        "tail.json": valid_exports[4] + " and more",
        "twice.json": valid_exports[5] + valid_exports[5],
        "listed.json": valid_exports[6] + "," + valid_exports[6],
        "closed.json": valid_exports[7] + "]",
        "quotes.json": "{'deposits': [{'hash': '0x00'}]}",
        "comma.json": '{"deposits": [{"hash": "0x00"},]}',
        "nan.json": '{"deposits": [{"amountUSD": NaN}]}',
        "blank.json": " \n",
        "unreadable.json": None,
        "list.json": '[{"hash": "0x00"}]',
        "null.json": "null",
        "text.json": '"{}"',
    }
    return [
        {"file_name": name, "delivered_at": _random_timestamp(rng), "body": body}
        for name, body in bodies.items()
    ]


def generate_edge_case_actions(table_name: str) -> list[Record]:
    """Generate action rows with one large export, mixed epoch units, duplicate hashes and bad values."""
    rng = random.Random(table_name)
    rows = []
    for record_id in range(150):
        source = rng.choice(["big", "big", "big", "millis", "mixed"])
        in_millis = source == "millis" or (source == "mixed" and rng.random() < 0.5)
        epoch = int(_random_timestamp(rng).timestamp()) * (1000 if in_millis else 1)
        epoch = rng.choice(
            [epoch] * 20 + [1_700_000_000] * 3 + [None, -99_999_999_999_999]
        )
        amount = f"{rng.lognormvariate(5, 2):.6f}"
        wallet = _random_wallet(rng)
        symbol = rng.choice(ASSETS)
        tx_hash = f"{rng.randrange(600)}"
        party = rng.choice([{"id": wallet}] * 20 + [None, {"id": None}])
        fields = {
            "record_id": record_id,
            "source_file": source,
            "amount_usd": rng.choice(
                [amount] * 150 + INVALID_NUMBERS + EDGE_CASE_NUMBERS
            ),
            "asset": (
                symbol if table_name == "withdraws" else {"id": None, "symbol": symbol}
            ),
            "tx_hash": tx_hash,
            "transaction_hash": tx_hash,
            "epoch_time": "pending" if epoch is None else str(epoch),
            "block_timestamp": epoch,
            "account": party,
            "liquidated_user": party,
            "liquidator": rng.choice([{"id": _random_wallet(rng)}, None]),
            "payer": rng.choice([wallet, wallet.upper(), _random_wallet(rng), None]),
        }
        rows.append({column: fields[column] for column in COLUMNS[table_name]})
    return rows + rng.sample(rows, 10)


def weight_sets() -> list[Record]:
    """Return valid and invalid weight sets, including identical weights under two names."""
    rows = [
        ("base", 0.45, 0.35, 0.20),
        ("Base", 0.45, 0.35, 0.20),
        ('it\'s "odd"', 1.3, 0.1, -0.4),
        ("", 0.3333333, 0.3333333, 0.3333333),
        ("short", 0.33, 0.33, 0.33),
        ("missing", 0.7, 0.3, None),
        ("nan", math.nan, 0.5, 0.5),
        ("infinite", math.inf, -math.inf, 1.0),
    ]
    return [dict(zip(COLUMNS["weight_sets"], row, strict=True)) for row in rows]


def generate_edge_case_tables() -> dict[str, list[Record]]:
    """Generate edge-case rows for every input table."""
    action_tables = {name: generate_edge_case_actions(name) for name in ACTION_TABLES}
    other_tables = {
        "tx_ledger": generate_edge_case_ledger(),
        "campaign_ledger": campaign_ledger(),
        "chunk_files": generate_edge_case_files(),
        "weight_sets": weight_sets(),
    }
    return action_tables | other_tables

"""Run a job on a folder of JSON exports, or any ready-made query on a data folder."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from walletgrade import queries
from walletgrade.operators.cleaning import EVENT_KEY, HASH_KEY
from walletgrade.operators.documents import EPOCH_UNITS, LIQUIDATED_FIELD
from walletgrade.plans import incremental, loading, scoring, sync, validation
from walletgrade.scorecard import (
    BASE_WEIGHTS,
    LEADERBOARD_SIZE,
    Weights,
    validate_weights,
)
from walletgrade.session import build_session
from walletgrade.storage.tables import Table

logger = logging.getLogger(__name__)


def _parse_weights(text: str) -> Weights:
    try:
        pairs = (assignment.partition("=") for assignment in text.split(","))
        weights = {name.strip(): float(value) for name, _, value in pairs}
        validate_weights(weights)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc
    return weights


def _run_validation_checks(spark: SparkSession, **options: str) -> DataFrame:
    return validation.run_validation(spark, **options).checks


def _publish_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    return Table(spark, f"{output}/{name}").publish(
        queries.by_name()[name](spark, data_dir)
    )


# Each option's argparse ``dest`` matches the job parameter it sets.
_OPTIONS = {
    "--weights": {
        "type": _parse_weights,
        "default": BASE_WEIGHTS,
        "help": "component weights that add up to 1, as health=H,trust=T,risk=R",
    },
    "--top-k": {
        "type": int,
        "default": LEADERBOARD_SIZE,
        "help": "length of the leaderboard",
    },
    "--profile": {
        "action": "store_true",
        "help": "describe the features instead of scoring",
    },
    "--all-parties": {
        "dest": "key",
        "action": "store_const",
        "const": EVENT_KEY,
        "default": HASH_KEY,
        "help": "keep every wallet and action of a transaction, not just one row per hash",
    },
    "--liquidated-field": {
        "default": LIQUIDATED_FIELD,
        "help": "the member of a liquidation that names the liquidated wallet",
    },
}
_LOAD_OPTIONS = ["--all-parties", "--liquidated-field"]
_SCORE_OPTIONS = ["--weights", "--top-k", "--profile", *_LOAD_OPTIONS]
_COMMANDS = {
    "score": (scoring.run_scoring, "write the leaderboard", _SCORE_OPTIONS),
    "sensitivity": (validation.run_sensitivity, "try other weights on it", ["--top-k"]),
    "validate": (_run_validation_checks, "check the best and the worst wallets", []),
    "load": (loading.run_export_load, "publish the clean transactions", _LOAD_OPTIONS),
    "ingest": (incremental.run_file_ingest, "merge in the files that are new", []),
    "sync": (sync.run_folder_sync, "follow added, rewritten and withdrawn files", []),
    "intake": (loading.run_intake_report, "report on every delivered file", []),
    "quarantine": (
        loading.run_event_quarantine,
        "publish the events that a load drops",
        [],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="walletgrade", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (job, help_text, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="folder of JSON exports, or a packed .parquet table"
        )
        subparser.add_argument(
            "output", help="folder in which the job publishes its results"
        )
        if job is not loading.run_intake_report:
            subparser.add_argument("--epoch-unit", choices=EPOCH_UNITS, default="auto")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    builtin_queries = queries.by_name()
    subparser = subparsers.add_parser(
        "query",
        help="publish the result of a ready-made query",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in builtin_queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=_publish_query)
    subparser.add_argument(
        "name", choices=builtin_queries, metavar="name", help="one of those below"
    )
    subparser.add_argument("data_dir", help="folder of the Parquet input tables")
    subparser.add_argument(
        "output", help="folder in which the result is published under that name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, show the first rows of its result and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("walletgrade").setLevel(logging.INFO)
    try:
        job(build_session("walletgrade"), **options).show(truncate=False)
    except loading.NoUsableInput as exc:
        logger.error("Stopped: %s", exc)
        return 1
    return 0

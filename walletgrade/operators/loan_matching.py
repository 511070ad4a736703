"""Interval join between loans and subsequent liquidations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from walletgrade.functions.times import MICROS_PER_HOUR


def match_loans(
    loans: DataFrame, liquidations: DataFrame, horizon_micros: int, num_salts: int = 8
) -> DataFrame:
    """Join each loan to its wallet's liquidations from zero to ``horizon_micros`` later.

    Both inputs have ``record_id``, ``wallet`` and ``ts``, and may be streams. Time is bucketed into
    periods as long as the horizon, so a liquidation only joins loans in its own or the previous
    period. Hot wallets are not known in advance in a stream, so every wallet's loans are salted
    across ``num_salts`` keys, and the far rarer liquidations are replicated for each salt.
    """
    period = f"(unix_micros(ts) - pmod(unix_micros(ts), {horizon_micros}L)) DIV {horizon_micros}L"
    salt = f"pmod(hash(record_id), {num_salts}) AS salt"
    left = loans.selectExpr(
        "wallet", f"{period} AS period", salt, "record_id AS borrow_id", "ts AS lent"
    )
    right = liquidations.selectExpr(
        "wallet", f"explode(array({period}, {period} - 1)) AS period", "record_id", "ts"
    ).selectExpr("*", f"explode(sequence(0, {num_salts - 1})) AS salt")
    elapsed_micros = "(unix_micros(ts) - unix_micros(lent))"
    return (
        left.join(right, ["wallet", "period", "salt"])
        .filter(f"{elapsed_micros} BETWEEN 0 AND {horizon_micros}")
        .selectExpr(
            "borrow_id",
            "record_id AS liquidation_id",
            "wallet",
            f"{elapsed_micros} / {MICROS_PER_HOUR} AS hours_between",
        )
    )

"""Build the loan book by allocating repayments to loans in FIFO order.

For each wallet and asset, a loan's ``level`` is the cumulative amount borrowed up to and including
that loan. A repayment's ``level`` is the cumulative amount repaid, with each repayment capped at
the debt outstanding at the time. A loan is closed by the first repayment that reaches its level.
Both are running aggregates, so loans are never joined to repayments, and a hot wallet's history
can be processed in slices.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.times import MICROS_PER_DAY
from walletgrade.operators.skew import running, running_in_slices
from walletgrade.operators.timelines import Timelines
from walletgrade.storage.scratch import stage

_ACCOUNT_KEY = ("wallet", "asset")


def loan_book(transactions: DataFrame) -> DataFrame:
    """Return one row per loan with its outstanding balance, closing time and days open.

    Amounts are rounded to six decimals and summed exactly; non-positive amounts are skipped, and a
    total of 10^32 dollars raises an error. Open loans are aged as of the latest transaction.
    """
    affects_debt = "action_type IN ('borrow', 'repay') AND amount_usd > 0"
    flows = transactions.selectExpr(
        "tx_hash",
        *_ACCOUNT_KEY,
        "ts",
        "action_type = 'repay' AS repays",
        f"cast(if({affects_debt}, bround(amount_usd, 6), 0D) AS decimal(38, 6)) AS amount",
    )
    flows = stage(flows, "flows", {"latest": "coalesce(unix_micros(max(ts)), 0)"})
    timelines = Timelines.of(replace(flows, frame=flows.frame.filter("amount > 0")))
    loans = _allocate_repayments(timelines.ordinary, running)
    if timelines.hot is not None:
        sliced_scan = partial(running_in_slices, total_rows=timelines.hot_rows)
        loans = loans.unionByName(_allocate_repayments(timelines.hot, sliced_scan))
    end_micros = f"coalesce(unix_micros(closed_at), {flows.measures['latest']}L)"
    return loans.selectExpr(
        "tx_hash",
        *_ACCOUNT_KEY,
        "ts AS opened_at",
        "double(amount) AS principal_usd",
        "double(if(closed_at IS NULL, least(amount, level - paid), 0)) AS outstanding_usd",
        "closed_at",
        f"({end_micros} - unix_micros(ts)) DIV {MICROS_PER_DAY} AS days_open",
    )


def _allocate_repayments(flows: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
    time_order = ("ts", "repays", "tx_hash")
    total_aggs = {
        "borrowed": (F.sum, "if(repays, 0, amount)"),
        "repaid": (F.sum, "if(repays, amount, 0)"),
    }
    flows = scan(flows, _ACCOUNT_KEY, time_order, total_aggs)
    # Overpayments beyond the debt outstanding at the time are not credited to later loans.
    flows = scan(
        flows,
        _ACCOUNT_KEY,
        time_order,
        {"excess": (F.max, "greatest(repaid - borrowed, 0)")},
    )
    flows = flows.withColumn("level", F.expr("if(repays, repaid - excess, borrowed)"))
    level_order = ("level", "repays", "tx_hash")
    flows = scan(
        flows, _ACCOUNT_KEY, level_order, {"paid": (F.max, "if(repays, level, 0)")}
    )
    closed_at_agg = {"closed_at": (F.min, "if(repays, ts, NULL)")}
    return scan(
        flows, _ACCOUNT_KEY, list(map(F.desc, level_order)), closed_at_agg
    ).filter("NOT repays")

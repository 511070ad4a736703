"""Literal expressions for small fitted lookup tables, and binary search over sorted arrays."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as one literal, avoiding an expression node per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _binary_search_steps(length: int) -> list[int]:
    return [1 << bit for bit in reversed(range(max(length, 1).bit_length()))]


def with_count_at_most(
    df: DataFrame, output_col: str, sorted_array: str, value: str, max_length: int
) -> DataFrame:
    """Add a column counting the elements of an ascending array that are <= ``value``.

    The binary search is unrolled into generated code, which is fastest for one search per row.
    """
    df = df.withColumn(output_col, F.lit(0))
    for stride in _binary_search_steps(max_length):
        condition = f"get({sorted_array}, {output_col} + {stride - 1}) <= {value}"
        df = df.withColumn(
            output_col,
            F.expr(f"if({condition}, {output_col} + {stride}, {output_col})"),
        )
    return df


def interval_index_sql(lower_bounds: str, value: str, max_length: int) -> str:
    """Return SQL for the last index in ascending ``lower_bounds`` whose bound is <= ``value``.

    The first interval is unbounded below, so its lower bound is never read. The binary search runs
    as a loop: ten unrolled searches would generate a method too large for the JVM to compile,
    which would run slower.
    """
    strides = ", ".join(map(str, _binary_search_steps(max_length - 1)))
    step_sql = f"if(get({lower_bounds}, reached | stride) <= {value}, reached | stride, reached)"
    return f"aggregate(array({strides}), 0, (reached, stride) -> {step_sql})"

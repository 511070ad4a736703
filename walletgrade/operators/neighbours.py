"""Exact k-nearest-neighbour (kNN) join between two tables of low-dimensional points.

A k-d tree partitions the space into cells with roughly equal target counts. Each query first
searches its own cell, which bounds the distance to its k-th neighbour, and then only the other
cells whose target bounding box is within that search radius (the ``reach`` column). Within a cell,
a query is compared only with nearby targets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletgrade.functions.workers import map_batches
from walletgrade.operators.skew import skew_join, find_hot_keys, salt_hot_keys
from walletgrade.storage.scratch import StagedTable, stage

# Approximate number of targets sampled to build the k-d tree. Affects performance, not the result.
SAMPLE_POINTS = 200_000
_DISTANCE_BATCH_SIZE = 100_000
# Relative tolerance on squared-distance bounds, so rounding error never prunes a valid target.
_TOLERANCE = 1e-12


class _SplitNode(NamedTuple):
    axis: int
    at: float
    low: _SplitNode | int
    high: _SplitNode | int


class _BoundingBox(NamedTuple):
    lowest: np.ndarray
    highest: np.ndarray
    inside: tuple[_BoundingBox, _BoundingBox] | int


def _build_kd_tree(
    points: np.ndarray, min_leaf_size: int, cell_ids: Iterator[int]
) -> _SplitNode | int:
    """Build a k-d tree whose leaves are cell IDs.

    Each node splits at the median of the highest-variance axis that leaves at least
    ``min_leaf_size`` points on both sides.
    """
    for axis in (
        np.argsort(-points.var(axis=0)) if len(points) >= 2 * min_leaf_size else ()
    ):
        median = np.median(points[:, axis])
        for threshold in (median, np.nextafter(median, -np.inf)):
            is_low = points[:, axis] <= threshold
            if min_leaf_size <= is_low.sum() <= len(points) - min_leaf_size:
                children = (
                    _build_kd_tree(points[mask], min_leaf_size, cell_ids)
                    for mask in (is_low, ~is_low)
                )
                return _SplitNode(axis, threshold, *children)
    return next(cell_ids)


def _build_bounding_boxes(
    tree: _SplitNode, assigned_targets: DataFrame, num_dims: int
) -> _BoundingBox:
    """Build a hierarchy of bounding boxes over all targets that mirrors the k-d tree.

    The sample size limits the number of boxes collected to the driver.
    """
    corners = (
        F.array(*(agg_fn(assigned_targets.point[i]) for i in range(num_dims)))
        for agg_fn in (F.min, F.max)
    )
    cell_bounds = {
        cell: np.array(box)
        for cell, *box in assigned_targets.groupBy("cell").agg(*corners).collect()
    }

    def build_box(node: _SplitNode | int) -> _BoundingBox:
        if isinstance(node, int):
            return _BoundingBox(*cell_bounds[node], node)
        a, b = build_box(node.low), build_box(node.high)
        return _BoundingBox(
            np.minimum(a.lowest, b.lowest), np.maximum(a.highest, b.highest), (a, b)
        )

    return build_box(tree)


def _traverse_tree(
    node: _SplitNode | _BoundingBox | int,
    points: np.ndarray,
    radii: np.ndarray,
    row_idx: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell ID with the indices of the rows routed to it.

    A k-d tree routes a point to the cell that contains it. A bounding box hierarchy routes it to
    every cell within its search radius.
    """
    if isinstance(node, int):
        yield node, row_idx
    elif isinstance(node, _SplitNode):
        is_low = points[row_idx, node.axis] <= node.at
        for child, mask in ((node.low, is_low), (node.high, ~is_low)):
            if mask.any():
                yield from _traverse_tree(child, points, radii, row_idx[mask])
    else:
        gaps = (queries := points[row_idx]) - queries.clip(node.lowest, node.highest)
        if (
            in_radius := _squared_norms(gaps.T)
            <= radii[row_idx] ** 2 * (1 + _TOLERANCE)
        ).any():
            for child in (
                node.inside if isinstance(node.inside, tuple) else [node.inside]
            ):
                yield from _traverse_tree(child, points, radii, row_idx[in_radius])


def _to_point_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["point"]).to_numpy().reshape(len(table), -1)


def _squared_norms(columns: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", columns, columns)


def _assign_to_cells(df: DataFrame, tree: _SplitNode | _BoundingBox | int) -> DataFrame:
    """Emit each row once per ``cell`` it is routed to, based on its ``point`` and ``reach``."""
    broadcast_tree = df.sparkSession.sparkContext.broadcast(tree)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_point_matrix(batch)
            radii = batch["reach"].to_numpy()
            cell_ids, row_idx = zip(
                *_traverse_tree(
                    broadcast_tree.value, points, radii, np.arange(len(batch))
                )
            )
            cell_ids = np.repeat(cell_ids, list(map(len, row_idx)))
            yield batch.take(np.concatenate(row_idx)).append_column(
                "cell", pa.array(cell_ids)
            )

    return map_batches(
        df, route_batches, f"{df.schema.toNullable().toDDL()}, cell long"
    )


def _iter_candidate_blocks(
    queries: np.ndarray, radii: np.ndarray, targets: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of small blocks of nearby queries and of their candidate targets.

    Points are stored as columns. Blocks are bisected repeatedly. Each step prunes the targets whose
    distance to the block's bounding box exceeds either the block's largest search radius or the
    k-th smallest distance from a target to its farthest corner of the box.
    """
    stack = [(np.arange(queries.shape[1]), np.arange(targets.shape[1]))]
    while stack:
        query_idx, target_idx = stack.pop()
        block = queries.take(query_idx, axis=1)
        candidates = targets.take(target_idx, axis=1)
        below = block.min(axis=1)[:, None] - candidates
        above = candidates - block.max(axis=1)[:, None]
        bound = radii[query_idx].max() ** 2
        if len(target_idx) > k:
            bound = min(
                bound,
                np.partition(_squared_norms(np.minimum(below, above)), k - 1)[k - 1],
            )
        gaps = np.maximum(np.maximum(below, above, out=below), 0, out=below)
        target_idx = target_idx[_squared_norms(gaps) <= bound * (1 + _TOLERANCE)]
        if (
            len(query_idx) > 1
            and len(query_idx) * len(target_idx) > _DISTANCE_BATCH_SIZE
        ):
            query_idx = query_idx[np.argsort(block[block.var(axis=1).argmax()])]
            stack += [(half, target_idx) for half in np.array_split(query_idx, 2)]
        elif len(target_idx):
            yield query_idx, target_idx


def _compute_knn(
    queries: np.ndarray, radii: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest targets within its search radius.

    Return query indices, target indices and distances, breaking ties by lowest target index.
    A matrix product selects candidates, whose distances are recomputed to avoid its rounding error.
    """
    shifted_queries = queries - queries[:, :1]
    shifted_targets = targets - queries[:, :1]
    query_sq_norms = _squared_norms(shifted_queries)
    target_sq_norms = _squared_norms(shifted_targets)
    approx_scores = np.vstack(
        [-2 * shifted_queries, np.ones_like(query_sq_norms)]
    ).T @ np.vstack([shifted_targets, target_sq_norms])
    bound = radii**2 - query_sq_norms
    if len(target_sq_norms) > k:
        bound = np.minimum(bound, np.partition(approx_scores, k - 1)[:, k - 1])
    bound += _TOLERANCE * (query_sq_norms + target_sq_norms.max())
    query_idx, target_idx = np.divmod(
        np.flatnonzero(approx_scores <= bound[:, None]), len(target_sq_norms)
    )
    distances = np.sqrt(
        sum((x[query_idx] - y[target_idx]) ** 2 for x, y in zip(queries, targets))
    )
    top_k = np.lexsort((distances, query_idx))[
        np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k
    ]
    top_k = top_k[distances[top_k] <= radii[query_idx[top_k]]]
    return query_idx[top_k], target_idx[top_k], distances[top_k]


def _search_cells(queries: StagedTable, targets: DataFrame, k: int) -> DataFrame:
    """For each query and cell, list the cell's ``k`` ``nearest`` targets within ``reach``."""
    target_schema = targets.drop("point", "reach", "cell").schema.toNullable()

    def search_cell(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        target_table = target_table.sort_by("target")
        matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if len(query_table) and len(target_table):
            query_points = _to_point_matrix(query_table).T.copy()
            target_points = _to_point_matrix(target_table).T.copy()
            radii = query_table["reach"].to_numpy()
            for query_idx, target_idx in _iter_candidate_blocks(
                query_points, radii, target_points, k
            ):
                block = (
                    query_points.take(query_idx, axis=1),
                    radii[query_idx],
                    target_points.take(target_idx, axis=1),
                )
                block_query_idx, block_target_idx, block_distances = _compute_knn(
                    *block, k
                )
                matches.append(
                    (
                        query_idx[block_query_idx],
                        target_idx[block_target_idx],
                        block_distances,
                    )
                )
        query_idx, neighbour_idx, distances = map(np.concatenate, zip(*matches))
        offsets = np.flatnonzero(np.diff(query_idx, prepend=-1))
        target_columns = (
            target_table[name].take(neighbour_idx).combine_chunks()
            for name in target_schema.names
        )
        neighbours = pa.StructArray.from_arrays(
            [distances, *target_columns], ["distance", *target_schema.names]
        )
        neighbour_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(query_idx)), neighbours
        )
        return (
            query_table.select(["point", "cell"])
            .take(query_idx[offsets])
            .append_column("nearest", neighbour_lists)
        )

    sides, keys = (queries.frame, targets), ["cell"]
    if hot_keys := find_hot_keys(queries.frame, keys, queries.rows):
        sides, keys = salt_hot_keys(*sides, keys, hot_keys, "salt"), ["cell", "salt"]
    grouped_queries, grouped_targets = (side.groupBy(*keys) for side in sides)
    neighbour_type = f"struct<distance double, {target_schema.toDDL()}>"
    schema = f"point array<double>, cell long, nearest array<{neighbour_type}>"
    return grouped_queries.cogroup(grouped_targets).applyInArrow(search_cell, schema)


def nearest_targets(
    points: DataFrame,
    targets: DataFrame,
    k: int,
    cell_rows: int = 10_000,
    of_points: Sequence[str] = (),
    of_targets: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` nearest targets per distinct ``point``, with rank (``place``) and distance.

    Distance ties are broken by ascending ``target``. ``of_targets`` lists extra target columns to
    include. If ``of_points`` is set, results are returned for every row of ``points`` and include
    those columns. Both options save the caller a join on ``k`` rows per point.
    """
    # At most k targets at the same point can be selected; drop the rest to avoid skewed cells.
    row_number = F.row_number().over(Window.partitionBy("point").orderBy("target"))
    candidates = targets.withColumn("copy", row_number).filter(F.col("copy") <= k)
    candidates = stage(
        candidates.selectExpr("target", *of_targets, "point", "0D AS reach"), "targets"
    )
    in_sample = (
        F.pmod(F.xxhash64("target"), F.lit(max(candidates.rows, 1))) < SAMPLE_POINTS
    )
    sample = candidates.frame.filter(in_sample).select("point").toArrow()
    min_leaf_size = max(k, cell_rows * len(sample) // max(candidates.rows, 1))
    tree = (
        _build_kd_tree(_to_point_matrix(sample), min_leaf_size, count())
        if candidates.rows
        else 0
    )
    assigned_targets = stage(_assign_to_cells(candidates.frame, tree), "placed").frame

    queries = points.select("point").distinct().withColumn("reach", F.lit(float("inf")))
    neighbours = stage(
        _search_cells(
            stage(_assign_to_cells(queries, tree), "queries"), assigned_targets, k
        ),
        "near",
    ).frame
    if isinstance(tree, _SplitNode):
        boxes = _build_bounding_boxes(
            tree, assigned_targets, _to_point_matrix(sample).shape[1]
        )
        bounds = neighbours.selectExpr(
            "point", "array_max(nearest.distance) AS reach", "cell AS home"
        )
        cross_cell_queries = stage(
            _assign_to_cells(bounds, boxes).filter("cell != home"), "queries"
        )
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, k)
        neighbours = neighbours.union(
            _search_cells(cross_cell_queries, assigned_targets, k)
        )
        neighbours = neighbours.groupBy("point").agg(top_k.alias("nearest"))
    if of_points:
        queries = points.select(*of_points, "point")
        neighbours = skew_join(queries, neighbours, ["point"], "inner", queries.count())
    return neighbours.select(
        "*", F.posexplode("nearest").alias("before", "pair")
    ).selectExpr(*of_points, "point", "pair.*", "before + 1 AS place")

"""Audit replicas of WARC archives using Merkle trees.

The leaves of an archive's tree are its records. A level-1 node hashes, in order, the records that
start in one offset range, and a higher node hashes ``FAN_OUT`` adjacent ranges. Ranges are fixed,
so the trees of all replicas stay aligned even when records are missing. The audit compares roots
and then descends, level by level, only into nodes that differ between replicas.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletgrade.functions.workers import map_rows, sanitize_utf8
from walletgrade.llm.warc import (
    Content,
    FileBytes,
    compute_digest,
    read_replicas,
    split_records,
)
from walletgrade.operators.skew import lookup_join
from walletgrade.storage.files import resolve_arrow_filesystem
from walletgrade.storage.scratch import StagedTable, stage

# A root has up to ``FAN_OUT`` children for every 4 GiB of its archive.
RANGE_BYTES, FAN_OUT, ROOT_LEVEL = 1 << 17, 32, 4
NODES = (
    "replica string, archive string, node long, parent long, digest binary, "
    "length long, sound boolean, target_uri string, level int"
)


def build_merkle_tree(content: Content, compressed: bool) -> Iterator[tuple]:
    """Yield one archive's tree nodes, leaves first. A leaf's id is its offset; the root's is 0.

    Leaves are streamed one range at a time, so they are never all in memory.
    """
    nodes = (
        (
            offset,
            offset // RANGE_BYTES,
            compute_digest(content, offset, offset + length),
            length,
            *rest,
        )
        for offset, length, *rest in split_records(content, compressed)
    )
    for level in range(1, ROOT_LEVEL + 1):
        parents = []
        for node_id, group in groupby(nodes, lambda node: node[1]):
            children = list(group)
            yield from ((*child, level - 1) for child in children)
            child_ids, _, digests, lengths, valid_flags, _ = zip(*children, strict=True)
            header = struct.pack(f">B{len(child_ids)}q", level, *child_ids)
            digest = sha256(header + b"".join(digests)).digest()
            parent_id = node_id // FAN_OUT if level + 1 < ROOT_LEVEL else 0
            parents.append(
                (node_id, parent_id, digest, sum(lengths), all(valid_flags), None)
            )
        nodes = parents
    yield from ((*root, ROOT_LEVEL) for root in nodes)


def build_merkle_trees_from_folders(
    spark: SparkSession, folders: Mapping[str, str]
) -> DataFrame:
    """Build and stage a Merkle tree for every archive in each replica's folder.

    Archives can be any size: files are read block by block, so a task holds only one block and one
    record in memory. An empty file produces no tree, and a missing folder is treated as empty.
    """

    def build_trees(rows: Iterator[tuple]) -> Iterator[tuple]:
        for replica, archive, location in rows:
            filesystem, path = resolve_arrow_filesystem(location)
            with filesystem.open_input_file(path) as file:
                for node in build_merkle_tree(FileBytes(file), archive.endswith(".gz")):
                    yield replica, archive, *node

    files_df = read_replicas(spark, folders).select("replica", "archive", "location")
    return stage(
        map_rows(files_df, build_trees, NODES), "trees", partition_by=["level"]
    ).frame


def build_merkle_trees(archives: DataFrame) -> DataFrame:
    """Build Merkle trees from rows of ``replica``, ``archive`` and ``content``.

    Content is hashed once, and the trees are staged partitioned by level. Null names are treated as
    empty strings. Null or empty content produces no tree, the same as a missing file.
    """

    def build_trees(rows: Iterator[tuple]) -> Iterator[tuple]:
        for replica, archive, content in rows:
            for node in build_merkle_tree(content or b"", archive.endswith(".gz")):
                yield replica, archive, *node

    sanitized_df = archives.select(
        sanitize_utf8("replica"), sanitize_utf8("archive"), "content"
    )
    return stage(
        map_rows(sanitized_df, build_trees, NODES), "trees", partition_by=["level"]
    ).frame


def _find_mismatched_nodes(nodes: DataFrame, replicas: int) -> StagedTable:
    """Stage the nodes that differ, are missing from a replica or contain a corrupt record.

    The node id is aliased to ``parent`` to serve as the join key for the next level down.
    """
    in_all_replicas = f"size(collect_set(replica)) = {replicas}"
    is_consistent = f"min(digest) = max(digest) AND {in_all_replicas} AND every(sound)"
    compared_df = nodes.groupBy("archive", "node").agg(
        F.expr(is_consistent).alias("agreed")
    )
    return stage(
        compared_df.filter("NOT agreed").selectExpr("archive", "node AS parent"),
        "disputed",
    )


def _find_suspect_records(trees: DataFrame, replicas: int) -> DataFrame:
    nodes_df = trees.filter(F.col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        mismatched = _find_mismatched_nodes(nodes_df, replicas)
        if not mismatched.rows:
            return trees.limit(0)
        children_df = trees.filter(F.col("level") == level)
        nodes_df = lookup_join(
            children_df, mismatched, ["archive", "parent"], "left_semi"
        )
    return nodes_df


def _findings(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare each replica's records with the top-ranked versions and classify the differences."""
    replica_names = F.sort_array(F.collect_set("replica")).alias("holders")
    versions = records.groupBy(
        "archive", "node", "digest", "length", "sound", "target_uri"
    )
    rank_order = [F.desc("sound"), F.desc(F.size("holders")), "holders"]
    offset_window = Window.partitionBy("archive", "node").orderBy(*rank_order, "digest")
    full_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digest_window = Window.partitionBy("archive", "digest").orderBy(*rank_order)
    ranked_df = (
        versions.agg(replica_names)
        .withColumn(
            "in_place",
            F.arrays_overlap("holders", F.first("holders").over(digest_window)),
        )
        .withColumn("trusted", F.row_number().over(offset_window) == 1)
        .withColumn("present", F.flatten(F.collect_list("holders").over(full_window)))
        .withColumn(
            "target_uri",
            F.coalesce("target_uri", F.first("target_uri").over(full_window)),
        )
    )
    status_expr = """CASE WHEN NOT sound THEN 'damaged' WHEN NOT in_place THEN 'moved'
        WHEN NOT trusted THEN 'altered' ELSE 'missing' END"""
    missing_replicas = F.array_except(F.lit(list(replicas)), "present")
    affected_replicas = F.when(
        F.col("status") == "missing", missing_replicas
    ).otherwise(F.col("holders"))
    return ranked_df.withColumn("status", F.expr(status_expr)).select(
        "archive",
        F.explode(affected_replicas).alias("replica"),
        "status",
        F.col("node").alias("offset"),
        "length",
        "target_uri",
        "digest",
    )


def audit_replicas(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return one row per finding, plus one with the root ``digest`` for each ``intact`` copy.

    A finding gives the ``archive``, ``replica``, ``offset`` and ``length``, and a ``status``:

    - ``damaged``: the bytes are not a valid record or fail their own checksum.
    - ``altered``: the record is valid, but other replicas have a different one at this offset.
    - ``moved``: other replicas have this record at a different offset.
    - ``missing``: other replicas have a record at this offset, but none starts there in this one.

    Among valid versions the majority is trusted, with ties broken by the replica name that sorts
    first. Duplicate copies count once, and replicas not listed in ``replicas`` are ignored.
    """
    replicas = sorted(set(replicas))
    trees = trees.filter(F.col("replica").isin(replicas))
    findings_df = stage(
        _findings(_find_suspect_records(trees, len(replicas)), replicas), "findings"
    ).frame
    join_keys = ["archive", "replica"]
    intact_df = (
        trees.filter(F.col("level") == ROOT_LEVEL)
        .join(findings_df.select(*join_keys).distinct(), join_keys, "left_anti")
        .selectExpr(
            *join_keys,
            "'intact' AS status",
            "0L AS offset",
            "length",
            "target_uri",
            "digest",
        )
        .distinct()
    )
    return findings_df.unionByName(intact_df).withColumn(
        "digest", F.lower(F.hex("digest"))
    )

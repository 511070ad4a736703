"""Near-duplicate document detection using SimHash (Charikar, 2002).

Texts are read once. Later steps shuffle only fingerprints, with exact duplicates collapsed
before matching.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from walletgrade.functions.workers import make_text_udf
from walletgrade.llm.byte_index import link_fingerprints
from walletgrade.llm.texts import document_key, join_by_document, key_by_document
from walletgrade.operators.components import find_connected_components
from walletgrade.operators.skew import lookup_join
from walletgrade.storage.scratch import stage

SEED = 42
# The largest batch whose per-bit counts cannot overflow uint16.
_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: str, shingle_words: int = 3) -> int:
    """Return the signed 64-bit fingerprint of bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. A text shorter than ``shingle_words`` is one shingle, and one with no words hashes to 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        end = min(start + _SHINGLES_PER_BATCH, num_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + i : end + i] for i in range(width)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", end - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's key ``doc``, its ``fingerprint`` and the key of its group's ``leader``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, groups are the connected
    components, and the leader is the document with the smallest id. No edges are dropped, even in
    very large groups. Null and empty texts have fingerprint 0 and are matched like any other. Null
    ids rank last when choosing a leader, and ties on id are broken by the smaller text hash.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [simhash(text, shingle_words) for text in texts],
        "long",
    )
    hashed = docs.select(
        document_key().alias("doc"), simhash_udf("text").alias("fingerprint")
    )
    hashed = stage(hashed, "simhashes").frame
    edges = link_fingerprints(hashed.select("fingerprint").distinct(), max_distance)
    components = find_connected_components(stage(edges, "links"))
    clustered = lookup_join(
        hashed.withColumn("high", F.col("fingerprint")), components, ["high"], "left"
    )
    clustered = clustered.select(
        "doc", "fingerprint", F.coalesce("low", "fingerprint").alias("root")
    )

    min_doc_key = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc"))["doc"]
    groups = clustered.groupBy("root").agg(
        min_doc_key.alias("leader"), F.count("*").alias("size")
    )
    leaders = stage(groups.filter("size > 1").drop("size"), "leaders")
    return lookup_join(clustered, leaders, ["root"], "left").select(
        "doc", "fingerprint", F.coalesce("leader", "doc").alias("leader")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep each near-duplicate group's leader row unchanged, once even if it has exact copies."""
    rows_by_key = find_near_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "doc", "leader"
    )
    duplicates = rows_by_key.count().filter("doc != leader OR count > 1")
    duplicates = stage(
        duplicates, "surplus", {"repeated_leaders": "count_if(doc = leader)"}
    )
    keyed_docs = key_by_document(docs)
    deduplicated = join_by_document(keyed_docs, duplicates, "left_anti")
    if duplicates.measures["repeated_leaders"]:
        repeated_leaders = stage(
            duplicates.frame.filter("doc = leader"), "repeated-leaders"
        )
        deduplicated = deduplicated.union(
            join_by_document(keyed_docs, repeated_leaders, "left_semi").dropDuplicates(
                ["doc"]
            )
        )
    return deduplicated.select("row.*")

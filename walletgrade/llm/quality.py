"""Score document quality with a byte-level convolutional network that reads the full text.

Scores depend only on the text. Null text is scored as empty, identical texts get the same score,
and all rows are scored, including duplicates and rows with a null id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.functions.workers import make_text_udf
from walletgrade.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_text, train
from walletgrade.llm.texts import select_id_and_text


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    chunks_per_document: int = 4,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train the quality network on ``labels`` (``doc_id``, and ``quality`` as 0 or 1).

    Samples the ``max_documents`` labelled documents with the lowest id hashes, taking
    ``chunks_per_document`` chunks from across each text: at most 8 MB by default. Null, conflicting
    and unmatched labels are dropped. If no labels remain, all scores are 0.5.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    chunks_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [
            chunk_text(text, chunks_per_document).tobytes() for text in texts
        ],
        "binary",
    )
    sample = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", chunks_udf("text").alias("chunks"))
        .orderBy(sample_key, "doc_id", "chunks")
        .limit(max_documents)
        .collect()
    )
    texts = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    return train(texts, np.array([row.quality for row in sample], int), steps, seed)


def make_quality_scorer(
    spark: SparkSession, network: ByteNetwork
) -> Callable[[Column | str], Column]:
    """Return a UDF giving the probability that a text is high quality. It needs no shuffle."""
    return make_text_udf(
        spark,
        lambda texts: network.probabilities([chunk_text(text) for text in texts]),
        "double",
    )

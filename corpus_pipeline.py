"""Corpus pipeline that transforms raw documents into packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("line_dedup", stages.remove_repeated_lines),
    ("simhash_near_dedup", stages.keep_one_of_each_group),
    ("benchmark_decontamination", stages.remove_benchmark_leaks),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed pieces."""
    return stages.run_stages(spark, corpus_dir, STAGES)

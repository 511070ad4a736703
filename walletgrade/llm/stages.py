"""Pipeline stages from raw documents to training sequences, and a sequential runner.

A stage takes a session, the previous stage's output, and the corpus folder containing the labels
and the benchmark. Every stage except packing preserves its input columns. See each stage's
operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.llm.decontamination import drop_contaminated, find_leaks
from walletgrade.llm.line_dedup import delete_repeated_runs
from walletgrade.llm.packing import pack_documents
from walletgrade.llm.queries import BOILERPLATE_DOCS, MIN_QUALITY, learned_quality
from walletgrade.llm.simhash import drop_near_duplicates
from walletgrade.llm.tables import read_table
from walletgrade.storage.scratch import create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score below ``MIN_QUALITY``. With no labels, all documents are kept."""
    return docs.filter(
        learned_quality(docs, read_table(spark, data_dir, "labels")) >= MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line runs and boilerplate, update ``n_chars`` and drop documents left blank."""
    is_modified = F.col("removed_runs") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    deduplicated = delete_repeated_runs(docs, boilerplate_docs=BOILERPLATE_DOCS)
    filtered = deduplicated.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning the pieces with their token ids."""
    return pack_documents(docs)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run stages in order on a corpus's documents, materialising each output as Parquet.

    Outputs are written to the shared checkpoint folder and deleted once the next stage completes.
    Any scratch data a stage writes is also cleaned up.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_folder = None
    for name, stage_fn in stages:
        folder = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            result = stage_fn(spark, docs, data_dir)
            result.write.parquet(folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs

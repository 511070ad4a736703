"""Predefined corpus queries that each apply an operator to a whole table with standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.llm.decontamination import contamination_report, find_leaks
from walletgrade.llm.html_content import extract_main_text, fit_weights
from walletgrade.llm.line_dedup import delete_repeated_runs
from walletgrade.llm.packing import pack_documents
from walletgrade.llm.pii import find_personal_data
from walletgrade.llm.pii_labelers import BASE_KINDS
from walletgrade.llm.quality import fit_quality_network, make_quality_scorer
from walletgrade.llm.simhash import find_near_duplicate_groups
from walletgrade.llm.tables import read_table

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY = 0.3
# Minimum document frequency for boilerplate, so that a few copies of one document do not qualify.
BOILERPLATE_DOCS = 10


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learned_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Train on the labels outside the holdout set and return the quality score of ``text``."""
    network = fit_quality_network(docs, labels.filter(~held_out()))
    return make_quality_scorer(docs.sparkSession, network)("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    docs = read_table(spark, data_dir, "documents")
    score = learned_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the line runs and boilerplate seen earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = delete_repeated_runs(docs, boilerplate_docs=BOILERPLATE_DOCS)
    return deduplicated.select("row.doc_id", "text", "removed_runs", "removed_lines")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc.doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "leader.doc_id AS component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or edited."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_spans = find_personal_data(read_table(spark, data_dir, "documents"))
    return pii_spans.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )

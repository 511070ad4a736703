"""Tests for the built-in corpus queries on sample tables and the pipeline on synthetic cases."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import make_edge_case_rows, prose, add_conflicting_columns
from walletgrade.llm import queries, queries_sql, stages, tokens
from walletgrade.llm.simhash import simhash
from walletgrade.llm.tables import SCHEMAS, read_table
from walletgrade.session import create_local_dataframe


@pytest.fixture(scope="module")
def texts(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = create_local_dataframe(spark, tables.get(name, []), SCHEMAS[name])
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_quality_predictions_match_held_out_labels(spark, sample_dir, texts):
    scored = queries.quality_scores(spark, sample_dir).toPandas()
    labelled = scored.merge(pd.read_parquet(f"{sample_dir}/labels.parquet")).query(
        "held_out"
    )
    assert sorted(scored.doc_id) == sorted(texts)
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    assert (labelled.predicted == labelled.quality).mean() >= 0.95


def test_line_dedup_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.DEDUPLICATED_LINES).fetchall()
    assert sorted(queries.deduplicated_lines(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_line_dedup_removes_duplicate_boilerplate_and_keeps_incidental_repeats(
    spark, tmp_path
):
    # Synthetic cases: (line, document frequency, is boilerplate).
    lines = [("Follow us for more news", 10, True), ("Home", 12, True)]
    lines += [("It rained all day long.", 9, False), ("Yes.", 11, False)]
    occurrences = [
        (line, is_boilerplate and n > 0)
        for line, doc_count, is_boilerplate in lines
        for n in range(doc_count)
    ]
    texts = {n: f"start {n}\nend {n}" for n in range(1200)}
    expected = dict(texts)
    for n, (line, should_remove) in enumerate(occurrences):
        texts[n] = f"start {n}\n{line}\nend {n}"
        expected[n] = expected[n] if should_remove else texts[n]
    rows = [(n, text, None, "a", len(text)) for n, text in texts.items()]
    data_dir = write_corpus(spark, tmp_path, documents=rows)
    stage_output_df = stages.remove_repeated_lines(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    for actual_df in (queries.deduplicated_lines(spark, data_dir), stage_output_df):
        assert dict(actual_df.select("doc_id", "text").collect()) == expected


def test_near_duplicates_returns_hex_fingerprints(spark, sample_dir, texts):
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    for doc_id, fingerprint, component_id in queries.near_duplicates(
        spark, sample_dir
    ).collect():
        assert fingerprint == f"{simhash(texts[doc_id]) % 2**64:016x}"
        assert component_id <= min_id_by_text[texts[doc_id]]


def test_flags_documents_containing_benchmark_items(spark, sample_dir, texts):
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").text.str.upper()
    contaminated_ids = {
        n for n, text in texts.items() if any(item in text.upper() for item in items)
    }
    flagged = queries.benchmark_leaks(spark, sample_dir).where("contaminated").collect()
    assert contaminated_ids and {row.doc_id for row in flagged} == contaminated_ids


def test_packed_piece_checksums_match_token_ids(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_str(tokens.read_vocabulary())
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: [*encoding.ids, 0]
        for doc_id, encoding in zip(texts, encoded, strict=True)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            tokens.serialize_token_ids(piece_token_ids)
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens / (1024 * len({piece.sequence_id for piece in pieces})) > 0.985


def test_personal_data_digest_matches_base_spans(spark, sample_dir):
    rows = queries.personal_data(spark, sample_dir).collect()
    base_only_rows = [row for row in rows if row.spans.count(":") == 2 * sum(row[1:5])]
    assert any(row.spans for row in base_only_rows) and len(base_only_rows) < len(rows)
    assert all(
        r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        for r in base_only_rows
    )


def test_page_texts_extracts_article_content(spark, sample_dir):
    html_by_page = (
        pd.read_parquet(f"{sample_dir}/pages.parquet").set_index("page_id").html
    )
    for page_id, _, text, n_chars in queries.page_texts(spark, sample_dir).collect():
        article = re.search("<article>(.*)</article>", html_by_page[page_id], re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert (text, n_chars) == ("\n".join(filter(None, blocks)), len(text))


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    benchmark_item = prose("item", 30)
    passage = prose("passage", 60)
    high_quality = {n: f"{prose(n, 80)}\n{prose(-n - 1, 20)}" for n in range(60)}
    low_quality = {n: prose(n, 80).upper().replace(" ", "!! ") for n in range(60, 90)}
    stage_cases = {
        100: f"{passage}\n{prose(100, 50)}",
        101: f"{prose(101, 50)}\n{passage}",
        102: high_quality[1],
        103: high_quality[2].replace("\n", " "),
        104: f"{prose(104, 50)} {benchmark_item}",
    }
    rows = [
        *(high_quality | low_quality | stage_cases).items(),
        *make_edge_case_rows(5000),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(n, text, None, "a", len(text or "")) for n, text in rows],
        labels=[(n, int(n in high_quality), 0) for n in range(90)],
        benchmark=[(0, benchmark_item)],
    )
    docs_df, removed_ids = (
        add_conflicting_columns(read_table(spark, data_dir, "documents")),
        [],
    )
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        run_stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        output_df = spark.read.parquet(f"{data_dir}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        removed_df = docs_df.join(output_df, "doc_id", "left_anti").where(
            "doc_id < 9000"
        )
        docs_df, removed_ids = output_df, [
            *removed_ids,
            {row.doc_id for row in removed_df.collect()},
        ]
    assert removed_ids == [set(low_quality), {102}, {103}, {104}]
    deduplicated_row = docs_df.where("doc_id = 101").first()
    assert (deduplicated_row.text, deduplicated_row.n_chars) == (
        prose(101, 50),
        len(prose(101, 50)),
    )

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == {
        row.doc_id for row in docs_df.collect()
    }


def test_contaminated_document_shortened_by_line_dedup_is_not_packed(spark, tmp_path):
    benchmark_item = "\n".join(
        prose(("line", n), word_count) for n, word_count in enumerate((15, 14, 14, 5))
    )
    texts = {n: f"{prose(n, 80)} {benchmark_item} {prose(-n, 80)}" for n in (1, 2)} | {
        3: prose(3, 80)
    }
    rows = [(n, text, None, "a", len(text)) for n, text in texts.items()]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(0, benchmark_item)]
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {3}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()

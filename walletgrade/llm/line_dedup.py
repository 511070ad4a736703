"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run of lines *qualifies* if it has at least ``min_lines`` lines or ``min_chars`` characters. A
line's window is the shortest qualifying run that starts there, and the minimum line hash in each
window is a fingerprint. Every copy of a qualifying run contains the same complete window, so all
copies share a fingerprint at the same relative position, and no duplicate is missed.

Positions that share a fingerprint are extended in both directions and grouped by content instead
of being compared pairwise, so the cost stays linear in occurrences even for a line found in a third
of all documents. A single line too short to qualify can still be detected as *boilerplate* by its
document frequency. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletgrade.functions.key_filters import split_by_keys
from walletgrade.llm.texts import document_key, key_by_document, prefiltered_join
from walletgrade.operators.skew import skew_join
from walletgrade.storage.scratch import stage

# Shorter lines recur by chance, so they are boilerplate only if found in a minimum share of rows.
CHANCE_CHARS = 20
BOILERPLATE_PERCENT = 1


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's non-blank ``lines`` as structs of line number, hash and length."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    hashed = F.transform(
        trimmed,
        lambda line, number: F.struct(
            number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        ),
    )
    lines = F.filter(hashed, lambda line: line.chars > 0)
    # Explode a one-element array so Spark evaluates it once, however often it is referenced later.
    return docs.select(
        document_key().alias("doc"), F.explode_outer(F.array(lines)).alias("lines")
    )


def winnow(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each document's fingerprints with their position (``place``) and context (``around``).

    Positions are zero-based indices into the non-blank lines. Ties go to the rightmost minimum.
    """
    max_offset = min_lines - 1
    window_min_expr = f"""aggregate(
        sequence(start, least(start + {max_offset}, size(lines) - 1)),
        named_struct('place', start, 'lines', 0, 'chars', 0L),
        (seen, next) -> if(seen.chars >= {min_chars}, seen, named_struct(
            'place', if(lines[next].hash <= lines[seen.place].hash, next, seen.place),
            'lines', seen.lines + 1,
            'chars', seen.chars + lines[next].chars)),
        seen -> if(seen.lines = {min_lines} OR seen.chars >= {min_chars}, seen.place, NULL))"""
    positions_expr = (
        f"array_distinct(transform(lines, (line, start) -> {window_min_expr}))"
    )
    context_expr = f"slice(lines, greatest(place - {max_offset}, 0) + 1, least(place, {max_offset}) + {min_lines})"
    return _hash_lines(docs).selectExpr(
        "doc",
        f"""inline(transform(array_compact({positions_expr}), place -> named_struct(
            'fingerprint', lines[place].hash, 'place', place, 'around', {context_expr})))""",
    )


def _extend_positions(
    positions: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Extend each position in both directions to every qualifying run of up to ``min_lines``."""
    lookback_expr = f"least(place, {min_lines - 1})"
    max_size_expr = f"least({min_lines}, size(around) - {lookback_expr} + back)"
    char_count_expr = "aggregate(run, 0L, (total, line) -> total + line.chars)"
    return (
        positions.withColumn("back", F.expr(f"explode(sequence(0, {lookback_expr}))"))
        .withColumn("size", F.expr(f"explode(sequence(back + 1, {max_size_expr}))"))
        .withColumn("run", F.expr(f"slice(around, {lookback_expr} - back + 1, size)"))
        .filter(f"size = {min_lines} OR {char_count_expr} >= {min_chars}")
        .selectExpr(
            "xxhash64(run.hash) AS content",
            "doc",
            "place - back AS start",
            "place - back + size AS end",
            "run[0].number AS first_line",
            "run[size - 1].number AS last_line",
        )
    )


def _find_boilerplate(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Return a match with its ``origin`` for each copy of a short line found in many documents."""
    exploded_df = _hash_lines(docs).select(
        "doc", F.posexplode("lines").alias("start", "line")
    )
    short_lines_df = exploded_df.select("doc", "start", "line.*").filter(
        F.col("chars") < min_chars
    )
    lines = stage(short_lines_df.withColumnRenamed("hash", "content"), "short_lines")
    frequent_lines_df = (
        lines.frame.groupBy("content", "chars", "doc")
        .agg(F.min("start").alias("start"))
        .groupBy("content", "chars")
        .agg(
            F.min(F.struct("doc", "start")).alias("origin"), F.count("*").alias("docs")
        )
        .filter(F.col("docs") >= min_docs)
        .filter(
            f"chars >= {CHANCE_CHARS} OR 100 * docs >= {BOILERPLATE_PERCENT * docs.count()}"
        )
    )
    boilerplate = stage(frequent_lines_df.select("content", "origin"), "boilerplate")
    return skew_join(
        lines.frame, boilerplate.frame, ["content"], "inner", lines.rows
    ).selectExpr(
        "doc",
        "start",
        "start + 1 AS end",
        "number AS first_line",
        "number AS last_line",
        "origin",
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.min("origin.doc.doc_id").alias("first_seen_in"),
        )
        .drop("run")
    )


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 100,
    boilerplate_docs: int | None = None,
) -> DataFrame:
    """Return the ``first_line`` to ``last_line`` ranges of each ``doc`` that repeat earlier text.

    A line is included if and only if it is in a qualifying run that also starts earlier, in the
    same document or one with a smaller id. Lines are compared by a 64-bit hash after trimming
    spaces, tabs and carriage returns. Blank lines are ignored.

    With ``boilerplate_docs``, a single line also qualifies if it appears in at least that many
    documents. For a line under 20 characters, they must also make up at least 1% of all rows.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    positions = stage(winnow(docs, min_lines, min_chars), "fingerprints")
    counts_df = positions.frame.groupBy("fingerprint").count()
    duplicate_keys = stage(
        counts_df.filter("count > 1").select("fingerprint"), "shared"
    )
    candidates_df, _ = split_by_keys(
        positions.frame, duplicate_keys.frame, ["fingerprint"], duplicate_keys.rows
    )
    joined_df = skew_join(
        candidates_df, duplicate_keys.frame, ["fingerprint"], "semi", positions.rows
    )
    runs = stage(_extend_positions(joined_df, min_lines, min_chars), "extensions")
    positions.release()
    duplicate_keys.release()

    run_position = F.struct("doc", "start")
    copy_count = F.count("*").alias("copies")
    origins_df = runs.frame.groupBy("content").agg(
        F.min(run_position).alias("origin"), copy_count
    )
    duplicate_runs = stage(origins_df.filter("copies > 1").drop("copies"), "origins")
    matches_df = skew_join(
        runs.frame, duplicate_runs.frame, ["content"], "inner", runs.rows
    )
    if boilerplate_docs is not None:
        boilerplate_df = _find_boilerplate(docs, min_chars, boilerplate_docs)
        matches_df = matches_df.select(*boilerplate_df.columns).union(boilerplate_df)
    return _merge_matches(matches_df.filter(run_position > F.col("origin")))


def _remove_line_runs(text: Column, runs: Column) -> Column:
    """Remove sorted ``runs`` of lines from ``text``, in time linear in the text's length."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(runs, lambda run: run.last_line + 1), 0)
        ends = F.array_append(runs.first_line, F.size(lines))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 100,
    boilerplate_docs: int | None = None,
) -> DataFrame:
    """Return each input ``row`` with deduplicated ``text``, ``removed_runs`` and ``removed_lines``.

    The first occurrence of every line is kept; blank lines are removed only between two deleted
    lines. Null or empty text is unchanged, and fully duplicated text becomes empty. Rows with the
    same id and text are treated as one document and get the same result. Null ids sort first, and
    different texts with the same id are ordered by their hash.
    """
    deletions_df = (
        find_repeated_runs(docs, min_lines, min_chars, boilerplate_docs)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias(
                "runs"
            ),
            F.count("*").alias("removed_runs"),
            F.sum(F.col("last_line") - F.col("first_line") + 1).alias("removed_lines"),
        )
    )
    text, runs = F.col("row.text"), F.col("runs")
    return (
        prefiltered_join(
            key_by_document(docs), stage(deletions_df, "deletions"), "left"
        )
        .withColumn(
            "text", F.when(runs.isNull(), text).otherwise(_remove_line_runs(text, runs))
        )
        .select("row", "text", "removed_runs", "removed_lines")
        .fillna(0, ["removed_runs", "removed_lines"])
    )

"""Strict JSON parsing and SQL expression builders for inspecting variant values."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.workers import make_text_udf

MAX_DEPTH = 2000
_RELAXED_JSON_OPTIONS = (
    f"map('maxStringLen', '{2**31 - 1}', 'maxNestingDepth', '{MAX_DEPTH}')"
)
_FALLBACK_SCHEMA = (
    "struct<form string, lists array<struct<name string, elements string>>>"
)


def parse_lists_by_name(df: DataFrame, text: str, element_type: str) -> DataFrame:
    """Replace a JSON column with its parse status (``form``) and its array fields (``lists``).

    ``form`` is ``object``, ``not_object``, ``invalid``, or ``beyond_limits`` if an element nests
    deeper than ``MAX_DEPTH`` or exceeds the 128 MiB variant limit. Each list has a ``name``, a
    ``position`` and ``elements``, with nulls for values that do not match ``element_type``. For
    duplicate keys, the last value is kept at the position of the first occurrence.

    Spark parses nearly all input. Rows it rejects for duplicate keys, very long values or total
    size fall back to a Python parser, so parsing semantics do not depend on input size.
    """
    other_cols = [name for name in df.columns if name != text]
    # Spark's parser ignores trailing content after the first value. To detect it, parse the input
    # as [text, "sentinel"] and accept it only if the second element is the sentinel.
    sentinel = f"string(xxhash64({text}))"
    wrapped_json = f"""concat('[', {text}, ',"', {sentinel}, '"]')"""
    is_parsed = f"try_variant_get(whole, '$[1]', 'string') <=> {sentinel}"
    # Variants sort fields by name, so read the original key order from the raw JSON.
    key_positions = f"""map_from_entries(transform(
        array_distinct(json_object_keys({text})), (name, position) -> (name, position)))"""
    fields = f"try_variant_get(whole, '$[0]', 'map<string, array<{element_type}>>')"
    native_lists = f"""map_values(map_zip_with({key_positions}, {fields}, (name, position, elements) ->
        (name AS name, position AS position, elements AS elements)))"""
    fallback_lists = f"""transform(again.lists, (list, position) -> (
        list.name AS name, position AS position,
        try_cast(from_json(list.elements, 'array<variant>', {_RELAXED_JSON_OPTIONS})
            AS array<{element_type}>) AS elements))"""
    parse_status = """CASE
        WHEN parsed THEN if(lists IS NULL, 'not_object', 'object')
        WHEN exists(lists, list -> list.elements IS NULL) THEN 'beyond_limits'
        ELSE again.form END"""
    fallback_udf = make_text_udf(
        df.sparkSession,
        lambda texts: list(map(_parse_json_fallback, texts)),
        _FALLBACK_SCHEMA,
    )
    return (
        df.selectExpr("*", f"try_parse_json({wrapped_json}) AS whole")
        .selectExpr(
            *other_cols,
            f"{is_parsed} AS parsed",
            f"if({is_parsed}, {native_lists}, NULL) AS lists",
            f"if({is_parsed}, NULL, {text}) AS refused",
        )
        .withColumn("again", fallback_udf("refused"))
        .withColumn("lists", F.expr(f"coalesce(lists, {fallback_lists})"))
        .selectExpr(*other_cols, f"{parse_status} AS form", "lists")
    )


def _parse_json_fallback(text: str) -> tuple[str, list[tuple[str, str]] | None]:
    """Return the parse status and each array field, serialized as JSON without duplicate keys."""

    def parse_integer(digits: str) -> float:
        return int(digits) if len(digits) <= 38 else float(digits)

    try:
        # parse_constant=int deliberately raises on NaN and Infinity, which are not valid JSON.
        document = json.loads(text, parse_int=parse_integer, parse_constant=int)
        if not isinstance(document, dict):
            return "not_object", None
        return "object", [
            (name.encode(errors="replace").decode(), json.dumps(value))
            for name, value in document.items()
            if isinstance(value, list)
        ]
    except ValueError:
        return "invalid", None
    except RecursionError:
        return "beyond_limits", None


def json_type(variant: str) -> str:
    """Build SQL for a variant's JSON type: string, number, boolean, object, array or null."""
    return f"""CASE substring_index(schema_of_variant({variant}), '<', 1)
        WHEN 'STRING' THEN 'string'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VOID' THEN 'null'
        ELSE 'number'
    END"""


def string_or_null(variant: str) -> str:
    """Build SQL for a JSON string's value, else null. A plain cast would stringify other types."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def member_or_self(variant: str, field: str) -> str:
    """Build SQL that casts an object's ``field``, or a non-object value itself, to a string."""
    as_struct = f"try_cast({variant} AS struct<{field}: string>)"
    return f"if({as_struct} IS NOT NULL, {as_struct}.{field}, try_cast({variant} AS string))"

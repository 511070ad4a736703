"""Convert chat event logs to training text with a loss mask over assistant messages.

Logs follow ``EVENTS_SCHEMA``. A message is keyed by ``conv_id``, ``turn`` and ``message_id``, and
its events are applied in ``seq`` order:

``message``, ``edit``, ``regenerate``
    overwrite the text
``delta``
    appends streamed text
``delete``
    marks the message as deleted until its text is overwritten

Conversations are split into *parts* of ``turns_per_part`` turns to mitigate skew, so a very long
conversation is spread across many tasks. Resolving and rendering messages share a single shuffle
and use only built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURNS_PER_PART = 1024

# Chat template for one turn: TURN_START, role, newline, text, TURN_END.
TURN_START, TURN_END = "<turn>", "</turn>\n"
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")


def _escape_text(text: Column, escapes: tuple) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text)


def unescape_text(text: Column, escapes: tuple = _TEXT_ESCAPES) -> Column:
    """Reverse the escaping applied during rendering."""
    return _escape_text(
        text, tuple((escaped, raw) for raw, escaped in reversed(escapes))
    )


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation part index for ``turn``. Null turns form the last part."""
    return F.coalesce(F.expr(f"turn div {turns_per_part}"), F.lit(2**63 - 1))


def resolve_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, excluding deleted messages.

    Events are deduplicated. Ties on ``seq`` are broken by applying deltas last, then by kind, role
    and text; a null ``seq`` sorts first. Unknown and null kinds are ignored. The latest non-null
    role is used; missing roles and null text default to an empty string. Nulls in the message key
    columns are grouped like any other value.
    """
    message_keys = ["conv_id", "part", "turn", "message_id"]
    is_delta = F.col("kind") == "delta"
    newest_first = Window.partitionBy(*message_keys).orderBy(
        *map(F.desc, ("seq", is_delta, "kind", "role", "text"))
    )
    newer_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    ranked_events = (
        events.select(
            *(F.col(c.split()[0]).cast(c.split()[1]) for c in EVENTS_SCHEMA.split(", "))
        )
        .filter(is_delta | F.col("kind").isin(*_RESET_EVENT_KINDS))
        .withColumn("part", turn_part_index(turns_per_part))
        .repartition("conv_id", "part")
        .distinct()
        .withColumn("age", F.row_number().over(newest_first))
        .withColumn("stands", F.count_if(~is_delta).over(newer_events_window) == 0)
    )
    # Superseded events are not collected, so memory per message is bounded by its final text.
    fragments = F.collect_list(F.when(F.col("stands"), F.struct("age", "text")))
    return (
        ranked_events.groupBy(*message_keys)
        .agg(
            F.min_by("role", F.when(F.col("role").isNotNull(), F.col("age"))).alias(
                "role"
            ),
            F.array_join(F.sort_array(fragments, asc=False)["text"], "").alias("text"),
            F.bool_or(F.col("stands") & (F.col("kind") == "delete")).alias("withdrawn"),
        )
        .filter("NOT withdrawn")
        .select(*message_keys, F.coalesce("role", F.lit("")).alias("role"), "text")
    )


def render_messages(messages: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Render one row per conversation part, with its ``formatted`` text and ``loss_spans``.

    Each span gives the ``start`` and ``length``, in code points, of a ``target_role`` message body.
    ``<`` is escaped to prevent delimiter injection, and ``parse_turns`` reverses this losslessly.
    Messages are ordered by turn, with ties broken by role and text.
    """
    role = _escape_text(F.col("role"), _ROLE_ESCAPES)
    text = _escape_text(F.col("text"), _TEXT_ESCAPES)
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("body").cast("long").alias("length")
    span = F.struct((F.col("end") - len(TURN_END) - length).alias("start"), length)
    turns = F.collect_list(F.struct("end", "rendered"))
    spans = F.collect_list(F.when(F.col("role") == target_role, span))
    rendered = F.concat(F.lit(TURN_START), role, F.lit("\n"), "body", F.lit(TURN_END))
    return (
        messages.withColumn("body", text)
        .withColumn("rendered", rendered)
        .withColumn("end", F.sum(F.length("rendered")).over(cumulative_window))
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(F.sort_array(turns)["rendered"], "").alias("formatted"),
            F.sort_array(spans).alias("loss_spans"),
        )
    )


def format_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Resolve and render an event log. Empty input yields no rows; extra columns are ignored."""
    return render_messages(resolve_messages(events, turns_per_part))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            unescape_text(role_and_text[0], _ROLE_ESCAPES).alias("role"),
            unescape_text(role_and_text[1]).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = F.transform(
        loss_spans, lambda s: F.substr(formatted, s["start"] + 1, s["length"])
    )
    return unescape_text(F.array_join(texts, ""))

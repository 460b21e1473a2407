r"""Reconstruct conversations from event logs and render them as training text.

An event log has the columns ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``. Events
within a turn are applied in ``seq`` order:

    message      starts a message with the given role and text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the text and restarts the message, usually with empty text
    delete       deletes the message, unless an edit or regenerate event follows

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent control token injection,
``<|`` in roles and texts is escaped as ``<\|``, ``<\|`` as ``<\\|``, and so on. All other text is
unchanged. Only built-in SQL functions are used, and the log is shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Placeholder for newlines in a role, since a turn's first newline separates the role from the text.
_ROLE_NEWLINE_TOKEN = "<|newline|>"

_EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")


def format_conversations(
    events: DataFrame, turns_per_part: int = 256, learn_to_stop: bool = False
) -> DataFrame:
    """Return ``n_turns``, rendered ``text`` and ``loss_spans`` per ``conv_id`` and ``part``.

    Each part covers ``turns_per_part`` turn numbers, so no task has to hold a very long
    conversation in full. Most conversations have one part, and concatenating the parts in order
    gives the full text. A loss span is the ``start`` (0-based, in code points) and ``length`` of an
    assistant message within its part. If ``learn_to_stop`` is set, it includes the end marker.

    See ``replay_events`` for edge cases. Conversations with no remaining messages are omitted.
    """
    rendered = replay_events(events, turns_per_part).select(
        "conv_id",
        "part",
        F.struct(
            "turn",
            "message",
            F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")).alias(
                "head"
            ),
            escape(F.col("text")).alias("body"),
            (F.col("role") == "assistant").alias("bears_loss"),
        ).alias("turn"),
    )
    sorted_turns = F.sort_array(F.collect_list("turn"))
    parts = rendered.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    suffix = f"{TURN_END}\n"

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span_length = length + len(TURN_END) if learn_to_stop else length
        spans = acc["spans"]
        span = F.struct(start.alias("start"), span_length.alias("length"))
        spans = F.when(turn["bears_loss"], F.array_append(spans, span)).otherwise(spans)
        return F.struct(
            (start + length + len(suffix)).alias("end"), spans.alias("spans")
        )

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<end int, spans array<struct<start int, length int>>>"
    )
    texts = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(suffix))
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.concat_ws("", texts).alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``turn``, ``message``, ``role`` and ``text``.
    Each ``message`` event in a turn starts a new message, numbered in the ``message`` column. Any
    events before the first one form a separate message. Duplicate events with the same non-null
    ``seq`` are deduplicated; other ties are broken by kind (in the order listed in the module
    docstring), then by role and text.

    A null role or text is treated as empty, and a null kind as ``message``. Unknown kinds are
    ignored. A null ``turn`` or ``seq`` sorts last, and events with a null ``conv_id`` form a single
    conversation. Extra columns are ignored, and an empty log returns no rows.
    """
    part_expr = f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part}"
    kind = F.coalesce(F.col("kind").cast("string"), F.lit("message"))
    normalized = (
        events.select(
            "conv_id",
            F.col("turn").cast("long").alias("turn"),
            F.col("seq").cast("long").alias("seq"),
            F.array_position(F.lit(list(_EVENT_KINDS)), kind).alias("kind"),
            *(
                F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                for c in ("role", "text")
            ),
        )
        .filter("kind > 0")
        .withColumn("part", F.expr(part_expr))
        .repartition("conv_id", "part")
    )

    def is_kind(name: str) -> Column:
        return F.col("kind") == _EVENT_KINDS.index(name) + 1

    turn_window = Window.partitionBy("conv_id", "part", "turn").orderBy(
        F.asc_nulls_last("seq"), "kind", "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    event = F.struct("seq", "kind", "role", "text")
    is_duplicate = F.col("seq").isNotNull() & event.eqNullSafe(
        F.lag(event).over(turn_window)
    )
    numbered = (
        normalized.withColumn("resent", is_duplicate)
        .filter("NOT resent")
        .withColumns(
            {
                "place": F.row_number().over(turn_window),
                "message": F.count_if(is_kind("message")).over(running_window),
                "draft": F.count_if(~is_kind("delta")).over(running_window),
            }
        )
    )

    # Each non-delta event starts a new draft of its message. Only the latest draft is kept.
    chunks = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    role_entry = F.when(F.col("role") != "", F.struct("place", "role"))
    drafts = numbered.groupBy("conv_id", "part", "turn", "message", "draft").agg(
        F.min(role_entry).alias("named"),
        F.when(~F.bool_or(is_kind("delete")), F.concat_ws("", chunks)).alias("text"),
    )
    messages = drafts.groupBy("conv_id", "part", "turn", "message").agg(
        F.coalesce(F.min("named")["role"], F.lit("")).alias("role"),
        F.max_by("text", "draft").alias("text"),
    )
    return messages.filter("text IS NOT NULL")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each (``conv_id``, ``turn``, ``role``, ``text``) row to a ``message`` event."""
    return turns.selectExpr(
        "conv_id", "turn", "NULL AS seq", "'message' AS kind", "role", "text"
    )


def escape(text: Column) -> Column:
    """Escape text so that it can be safely placed between control tokens."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of (``role``, ``text``) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.substring_index(turn, TURN_END, 1), "\n", 2)
        role = F.replace(role_and_text[0], F.lit(_ROLE_NEWLINE_TOKEN), F.lit("\n"))
        return F.struct(
            unescape(role).alias("role"), unescape(role_and_text[1]).alias("text")
        )

    turns = F.filter(F.split(text, rf"\Q{TURN_START}\E"), lambda _, index: index > 0)
    return F.transform(turns, parse_turn)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse rendered parts and compute checksums to validate each conversation against its source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 digests
    cannot be combined across parts, so unlike formatting, this collects a whole conversation into
    one row.
    """
    text, newline = F.col("text"), F.lit("\n")
    lines = F.transform(
        parse_turns(text),
        lambda turn: F.concat(turn["role"], newline, turn["text"], newline),
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: unescape(text.substr(span["start"] + 1, span["length"])),
    )
    part = F.struct(
        F.isnull("part"), "part", lines.alias("lines"), loss_texts.alias("losses")
    )
    conversations = formatted.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "CAST(size(flatten(parts.lines)) AS bigint) AS n_turns",
        "sha2(concat_ws('', flatten(parts.lines)), 256) AS turns_sha256",
        "CAST(length(concat_ws('', flatten(parts.losses))) AS bigint) AS loss_chars",
        "sha2(concat_ws('', flatten(parts.losses)), 256) AS loss_sha256",
        "formatted_chars",
    )


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(_ROLE_NEWLINE_TOKEN))

"""Rebuild chats from an event log and render them as training text.

An event is one row: ``conv_id``, ``seq`` (order within the conversation),
``message`` (position of the message it belongs to), ``kind``, ``role`` and
``text``.  Kinds: ``delta`` appends its text, ``edit`` replaces what the message
held so far, ``regenerate`` discards it; any other kind (such as ``start``)
carries only the role.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on: no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id``, ``message``, ``role``, ``text``.

    Events are grouped by conversation and message, so a long conversation
    spreads over many tasks.  An event delivered twice counts once.  Events of
    one ``seq`` apply in the order of kind, role and text.  Null texts are
    empty; the role is the latest one given, or empty.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    logs = (events.groupBy("conv_id", "message")
            .agg(F.sort_array(F.collect_set(event)).alias("log"))
            .withColumn("at", F.transform("log", lambda e, i: F.when(e.kind.isin("edit", "regenerate"), i)))
            .withColumn("last_reset", F.coalesce(F.array_max("at"), F.lit(0))))
    texts = F.transform("log", lambda e, i: F.when((i >= F.col("last_reset")) & e.kind.isin("delta", "edit"), e.text))
    roles = F.filter(F.transform("log", lambda e: e.role), lambda r: r.isNotNull())
    return logs.select("conv_id", "message",
                       F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                       F.array_join(texts, "").alias("text"))


def render_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and the ``loss_spans`` to train on.

    A turn is ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
    Control strings inside roles and texts are escaped.  ``loss_spans`` lists
    ``start`` (from 0) and ``length`` in characters of every assistant text.
    """
    role = F.replace(escape("role"), F.lit("\n"), F.lit(LINE_BREAK))
    turns = (messages.select("conv_id", "message", (F.col("role") == "assistant").alias("learn"),
                             role.alias("name"), escape("text").alias("body"))
             .withColumn("turn", F.concat(F.lit(TURN_START), "name", F.lit("\n"), "body", F.lit(TURN_END))))
    # Offsets come from a running sum over the conversation, which also groups it for the collection below.
    earlier = Window.partitionBy("conv_id").orderBy("message", "turn").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + len(TURN_START) + F.length("name") + 1
    turns = turns.select("conv_id", "message", "turn", F.when(
        F.col("learn"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))).alias("span"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "turn", "span"))).alias("turns"))
    return chats.select("conv_id", F.array_join("turns.turn", "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def parse_chats(chats: DataFrame) -> DataFrame:
    """Read rendered chats back: adds ``turns`` (role and text of each) and ``learned`` (the texts under the loss)."""
    parts = F.split("formatted", r"<\|im_end\|>\n")
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        name = F.substring_index(F.substr(part, F.lit(len(TURN_START) + 1)), "\n", 1)
        return F.struct(unescape(F.replace(name, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substr(part, F.length(name) + len(TURN_START) + 2)).alias("text"))

    return chats.withColumns({
        "turns": F.transform(parts, turn),
        "learned": F.transform("loss_spans", lambda s: unescape(
            F.substr("formatted", (s.start + 1).cast("int"), s.length.cast("int")))),
    })


def format_chats(events: DataFrame) -> DataFrame:
    """Training text of every conversation in an event log: ``conv_id``, ``formatted``, ``loss_spans``."""
    return render_chats(fold_events(events))


def chat_digests(events: DataFrame) -> DataFrame:
    """Format an event log and describe what the formatted text holds, read back from it."""
    chats = parse_chats(format_chats(events))
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = F.array_join("learned", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

"""Chat transcripts for training, rebuilt from event logs.

A log holds the events of streamed conversations: pieces of text as they
arrived, edits, and regenerations.  Events are folded into the final text of
each message, messages are put in order, and each conversation is rendered
with a template that marks the turns.

The template writes a turn as ``<turn role>text</turn>``.  Where a text holds
such a mark itself, a backslash is put into it, one more if there are some
already, so that the text can be restored exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TURN = re.compile(r"<turn ([^>]*)>(.*?)</turn>", re.S)
_ESCAPED = re.compile(r"<\\(\\*/?turn)")


def escaped(text: Column) -> Column:
    """The text with a backslash inside everything that looks like a turn mark."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: str) -> str:
    """The inverse of :func:`escaped`."""
    return _ESCAPED.sub(r"<\1", text)


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit(">"), F.lit("%3E"))


def parse(rendered: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a rendered conversation."""
    return [(role.replace("%3E", ">").replace("%25", "%"), unescaped(text)) for role, text in _TURN.findall(rendered)]


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into messages: ``conversation``, ``message``, ``role`` and the final ``text``.

    ``events`` has these columns and ``seq``, which orders the events of a
    conversation, and ``kind``: ``delta`` adds its text to the message,
    ``edit`` replaces the message by its text, ``regenerate`` empties it
    before new deltas follow.  Null texts are empty.  An event delivered
    again, equal in every column, counts once.  A message takes the role of
    its last event that has one, or an empty one.

    The log is shuffled once, by conversation, which also serves :func:`rendered`.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    whole = events.repartition("conversation")
    folded = whole.groupBy("conversation", "message").agg(F.sort_array(F.collect_set(event)).alias("events"))
    fresh = F.coalesce(F.array_max(F.transform("events", lambda e, i: F.when(e.kind.isin("edit", "regenerate"), i))), F.lit(0))
    folded = folded.withColumn("fresh", fresh)
    live = F.filter("events", lambda e, i: (i >= F.col("fresh")) & (e.kind != "regenerate"))
    roles = F.filter("events", lambda e: e.role.isNotNull())
    return folded.select(
        "conversation", "message", F.coalesce(F.get(roles, F.size(roles) - 1).role, F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e.text), "").alias("text"))


def rendered(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans``, the texts to learn from.

    Messages are ordered by ``message``.  A span is the ``start`` (from 0) and
    ``length`` in characters of the escaped text of one message of the role
    ``learn``.
    """
    turns = messages.select(
        "conversation", "message", "role",
        F.concat(F.lit("<turn "), _escaped_role(F.col("role")), F.lit(">")).alias("mark"), escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("mark", "body", F.lit("</turn>")))
    order = Window.partitionBy("conversation").orderBy("message")
    ends = F.sum(F.length("turn").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = turns.withColumn("start", ends - F.length("turn") + F.length("mark"))
    turn = F.struct("start", "turn", F.length("body").cast("long").alias("length"), (F.col("role") == learn).alias("learn"))
    whole = placed.groupBy("conversation").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conversation", F.array_join(F.transform("turns", lambda t: t.turn), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.learn), lambda t: F.struct(t.start, t.length)).alias("loss_spans"))

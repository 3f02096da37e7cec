"""Chat formatting with loss flags from a declarative template."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are learned, and which role may follow which.

    ``follows`` is the transition table of the turn-order machine: its states are
    ``start`` and the roles; ``ends`` are the roles that may come last. No
    control string may hold a backslash or begin with what another one ends with.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        """A backslash after each backslash and after the first character of each control string."""
        marks = {self.turn_start, self.role_end, self.turn_end}
        pattern = "|".join([r"\\", *(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in sorted(marks))])
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, valid, segments, formatted)`` for every conversation.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``,
    ``text``. ``segments`` lists the pieces of the formatted text in order, each with a flag
    that says whether it counts for the loss; ``formatted`` is all of them joined.
    ``valid`` tells whether the machine accepts the order of the roles; other
    conversations are formatted too. Turns with equal numbers are ordered by role and
    text, repeated rows stay, null roles and texts count as empty, and rows
    without ``conv_id`` form one conversation.
    """
    text = lambda c: template.escape(F.coalesce(c, F.lit("")))
    turn = F.struct("turn", text("role").alias("role"), text("text").alias("text"), F.coalesce(F.col("role").isin(*template.learned), F.lit(False)).alias("learn"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.when(F.array_contains(allowed, F.concat(s, F.lit("\n"), t["role"])), t["role"]))
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(template.turn_start), t["role"], F.lit(template.role_end)), F.lit(False)),
        piece(t["text"], t["learn"]), piece(F.lit(template.turn_end), F.lit(False)))))
    rows = turns.select("conv_id", F.coalesce(state.isin(*template.ends), F.lit(False)).alias("valid"), segments.alias("segments"))
    return rows.select("*", F.array_join("segments.text", "").alias("formatted"))


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``formatted`` with ``turns``, an array of role and text that is read back from the formatted text."""
    pieces = F.filter(F.split("formatted", re.escape(template.turn_start), -1), lambda x, i: i > 0)
    own = lambda x: F.left(x, F.length(x) - len(template.turn_end))
    role = lambda x: F.substring_index(x, template.role_end, 1)
    after = lambda x: F.substring(own(x), F.length(role(x)) + len(template.role_end) + 1, F.length(x))
    return formatted.withColumn("turns", F.transform(pieces, lambda x: F.struct(
        template.unescape(role(x)).alias("role"), template.unescape(after(x)).alias("text"))))


def chat_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from them.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, valid)``: the turns digest covers role, line feed, text
    and line feed of each turn, the loss digest all text under the loss mask.
    """
    read = read_chats(format_chats(conversations, template), template)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"), learned.alias("learned"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid").select(
        "conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "valid")

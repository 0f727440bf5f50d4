r"""Chat formatting: rebuild conversations from event logs, then render them for training with a loss mask.

A log holds streamed deltas, edits and regenerations of messages.  The latest edit or regeneration of a message voids
what was written before it, in that message and in all later ones; what is left, in sequence, is the conversation.
Everything is a DataFrame expression over one shuffle by conversation.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control strings within a role or text get a
backslash after their first character (``<\/s>``), and those that look escaped already get one more, so the original
comes back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat models treat as control tokens; each begins with ``<`` or ``[`` and holds neither again.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "<unk>",
           "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_TAILS = "|".join(re.escape(c.lstrip("<[")) for c in CONTROL)


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of logs (conv_id, seq, message, kind, role, text).

    ``kind`` is ``delta`` (adds text), ``edit`` (replaces a message) or ``regenerate`` (starts a message anew); the
    other kinds count as deltas.  ``message`` numbers the messages of a conversation.  Null texts are empty; a message's
    role is that of its first surviving event with one.  Of events with equal ``seq``, the one with the lower message,
    then the smaller text, comes first; repeated events each count.  Other columns are not read.
    """
    later = Window.partitionBy("conv_id").orderBy(
        F.desc("seq"), F.desc("message"), F.desc("text")).rowsBetween(Window.unboundedPreceding, -1)
    voided = F.min(F.when(F.col("kind").isin("edit", "regenerate"), F.col("message"))).over(later)
    parts = F.array_sort(F.collect_list(F.struct("seq", "text")))
    return (
        events.select("conv_id", "seq", "message", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("voided", voided)
        .where("voided is null or message < voided")
        .groupBy("conv_id", "message")
        .agg(F.min_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "text"))).alias("role"),
             F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))
    )


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text, and the ``segments`` (text, loss) it consists of, in order.

    ``loss`` is true for the texts of role ``learn_from`` alone.  A null role or text is empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    turn = F.array(
        segment(F.concat(F.lit(START), escape(role), F.lit(SEPARATOR)), F.lit(False)),
        segment(escape(text), role == learn_from),
        segment(F.lit(END), F.lit(False)),
    )
    turns = F.array_sort(F.collect_list(F.struct("message", turn.alias("segments"))))
    return (
        messages.groupBy("conv_id")
        .agg(F.flatten(F.transform(turns, lambda t: t["segments"])).alias("segments"))
        .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) parsed from its text, and ``loss_text``: all text under the mask."""

    def turn(part: Column) -> Column:
        role_and_text = F.split(part, re.escape(SEPARATOR))
        return F.struct(unescape(role_and_text[0]).alias("role"),
                        unescape(F.replace(role_and_text[1], F.lit(END), F.lit(""))).alias("text"))

    parts = F.split("formatted", re.escape(START))
    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.withColumns({
        "turns": F.transform(F.filter(parts, lambda p: p != ""), turn),
        "loss_text": F.array_join(masked, ""),
    })


def turn_events(turns: DataFrame) -> DataFrame:
    """An event log of finished conversations (conv_id, turn, role, text): every row is a message of one delta.

    Rows are ordered by turn, then role and text; null turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("message"), F.lit("delta").alias("kind"), "role",
                        "text").withColumn("seq", F.col("message"))


def format_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given by turn, read the result back, and return sizes and SHA-256 digests of what it says."""
    back = read_back(render(fold_events(turn_events(turns))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

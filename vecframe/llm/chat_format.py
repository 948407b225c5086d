"""Conversations as training text with turn markers and a loss mask, in Spark expressions only.

A message opens with ``<|im_start|>role`` and a line break and closes with
``<|im_end|>`` and another. Neighbouring turns of one role share a message and
are parted by ``<|turn|>``. Control strings inside texts and roles are escaped,
so every turn can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, NEXT = "<|im_start|>", "<|im_end|>\n", "<|turn|>"
#: Role whose texts a model learns to write.
LEARNED = "assistant"
#: Replacements applied in this order, and undone in reverse; the third only in roles.
_ESCAPES = (("\\", "\\0"), ("<|", "<\\1"), ("\n", "\\2"))


def _escape(text: Column, n: int = 2) -> Column:
    for plain, escaped in _ESCAPES[:n]:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, n: int = 2) -> Column:
    for plain, escaped in reversed(_ESCAPES[:n]):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _merge(messages: Column, turn: Column) -> Column:
    """The messages with one more turn, in the last message if that has the same role."""
    last = F.element_at(messages, -1)
    joined = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    own = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    same = (F.size(messages) > 0) & (F.try_element_at(messages, F.lit(-1))["role"] == turn["role"])
    return F.when(same, F.concat(F.slice(messages, 1, F.size(messages) - 1), F.array(joined))).otherwise(
        F.concat(messages, F.array(own)))


def _pieces(message: Column) -> Column:
    """A message's text in pieces, each with whether a model learns it."""
    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    off = F.lit(False)
    texts = F.flatten(F.transform(message["texts"], lambda t: F.array(
        piece(F.lit(NEXT), off), piece(_escape(t), message["role"] == LEARNED))))
    return F.concat(F.array(piece(F.concat(F.lit(OPEN), _escape(message["role"], 3), F.lit("\n")), off)),
                    F.slice(texts, 2, F.size(texts)), F.array(piece(F.lit(CLOSE), off)))


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """(conv_id, formatted, pieces) for each conversation.

    ``pieces`` are the parts of ``formatted`` in order with the flag ``learned``,
    which is the loss mask. Turns are ordered by number (null first), then role,
    then text; repeated rows are turns of their own; null roles and texts are
    empty; rows without a conversation form one together. No rows give no rows.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("said"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    none = F.expr("cast(array() as array<struct<role: string, texts: array<string>>>)")
    pieces = F.flatten(F.transform(F.aggregate("said", none, _merge), _pieces))
    return (talks.select("conv_id", pieces.alias("pieces"))
            .select("conv_id", F.array_join(F.col("pieces.text"), "").alias("formatted"), "pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    def turns_of(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message) - F.length(role) - 1 - len(CLOSE))
        return F.transform(F.split(body, r"<\|turn\|>", -1), lambda t: F.struct(
            _unescape(role, 3).alias("role"), _unescape(t).alias("text")))

    messages = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(messages, 2, F.size(messages)), turns_of))


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: _unescape(p["text"])), "")


def conversation_digest(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: turn count, lengths and SHA-256 digests."""
    read = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                              learned_text(F.col("pieces")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))

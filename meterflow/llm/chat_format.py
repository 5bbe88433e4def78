r"""Chats as one training text each, with the places that count for the loss.

A message holds typed parts: text, or an attachment such as an image, audio or a
document. Each part is visited in order: text is written as it is, an attachment
as a placeholder, with its reference and the tokens it will take kept beside the
text. Everything is done with Spark's own column functions.

A turn is written as `<|im_start|>role<|im_sep|>parts<|im_end|>`. Where a role or
text itself holds a control string, a backslash follows that string's first
character (`<\|`); one that stands there already is kept and gets a further one,
so every text can be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Beginnings of this template's control strings, and those that tokenizers of other templates know.
RESERVED = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
# Tokens per unit of an attachment's size: image patches, seconds of audio, pages.
UNIT_TOKENS = {"image": 1, "audio": 25, "document": 1024}
PARTS = "array<struct<kind: string, text: string, ref: string, size: long>>"


def _inside_reserved(what: str) -> str:
    """Matches `what` between the first character of a reserved string and its rest."""
    return "|".join(rf"(?<={re.escape(s[0])}){what}(?=\\*{re.escape(s[1:])})" for s in RESERVED)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _inside_reserved(""), r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _inside_reserved(r"\\"), "")


def text_messages(conversations: DataFrame) -> DataFrame:
    """Messages of one text part each, from a table with conv_id, turn, role and text."""
    part = F.struct(F.lit("text").alias("kind"), "text", F.lit(None).alias("ref"), F.lit(None).alias("size"))
    return conversations.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def _visited(part: Column) -> Column:
    """What a part adds to the text, and the tokens that its attachment takes."""
    kind = F.coalesce(part["kind"], F.lit("text"))
    per_unit = F.coalesce(*[F.when(kind == name, F.lit(tokens)) for name, tokens in UNIT_TOKENS.items()], F.lit(1))
    placeholder = F.when(kind.isin(*UNIT_TOKENS), F.concat(F.lit("<|"), kind, F.lit("|>"))).otherwise("<|attachment|>")
    return F.struct(
        F.when(kind == "text", escaped(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder).alias("written"),
        kind.alias("kind"), part["ref"].alias("ref"), (F.coalesce(part["size"], F.lit(1)) * per_unit).alias("tokens"),
    )


def format_chats(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of (conv_id, turn, role, parts).

    Columns: conv_id, chat (the whole text), loss (start and length, in code
    points, of each text that `learned_role` wrote), attachments (kind, ref and
    tokens of each placeholder, in order), attachment_tokens.

    Turns are ordered by their number (null first), those with equal numbers by
    role and parts; repeated rows are turns of their own. Null roles, parts and
    texts count as empty, an attachment without size as one unit, parts without
    kind as text. Rows without conv_id are one conversation. Other columns are
    not read; an empty table gives no rows. A conversation is one row and so has
    to stay below 2 GB.
    """
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("parts", F.array().cast(PARTS)).alias("parts"),
    ).repartition("conv_id")  # the parts travel once, what is written of them never
    turns = turns.withColumn("visited", F.transform("parts", _visited))
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR))
    turns = turns.select(
        "conv_id", "turn", "role", "parts", "visited", F.length(head).alias("head"),
        F.concat(head, F.array_join("visited.written", ""), F.lit(END)).alias("written"),
    )
    earlier = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "parts")
    start = F.sum(F.length("written")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    turns = turns.withColumn("start", F.coalesce(start, F.lit(0)))

    def span(part: Column, place: Column) -> Column:
        before = F.aggregate(F.slice("visited", 1, place), F.lit(0), lambda sum, p: sum + F.length(p["written"]))
        return F.struct(
            (F.col("start") + F.col("head") + before).alias("start"), F.length(part["written"]).alias("length"),
            (part["kind"] == "text").alias("text"),
        )

    spans = F.filter(F.transform("visited", span), lambda s: s["text"])
    loss = F.when(F.col("role") == learned_role, F.transform(spans, lambda s: s.dropFields("text")))
    attached = F.transform(F.filter("visited", lambda p: p["kind"] != "text"), lambda p: p.dropFields("written"))
    turn = F.struct("start", "written", F.coalesce(loss, F.array()).alias("loss"), attached.alias("attachments"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.select(
        "conv_id", F.array_join("turns.written", "").alias("chat"), F.flatten("turns.loss").alias("loss"),
        F.flatten("turns.attachments").alias("attachments"),
    )
    tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda sum, a: sum + a["tokens"])
    return chats.withColumn("attachment_tokens", tokens)


def read_turns(chat: Column) -> Column:
    """The (role, text) of every turn of a formatted chat; placeholders stay in the texts."""
    turn = f"(?s){re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}"
    roles, texts = (F.regexp_extract_all(chat, F.lit(turn), F.lit(group)) for group in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescaped(r).alias("role"), unescaped(t).alias("text")))


def read_loss(chat: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescaped(F.substring(chat, s["start"].cast("int") + 1, s["length"])))

"""Chat conversations as single training texts with a loss mask, in Spark expressions only.

A conversation becomes blocks of ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Adjacent turns of one role share a block, parted by ``<|im_sep|>``. A control
string begins with ``<|``; inside roles and texts ``<|`` becomes ``<!|`` and ``<!|`` becomes ``<!!|``
and so on, which reading back undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted and loss_spans.

    ``loss_spans`` lists start (from 0) and length, in characters of ``formatted``, of each text of
    ``trained_role``. Turns go by number, then role and text, those without a number
    first; repeated rows are turns of their own. Null roles and texts count as empty, and a line
    break in a role becomes a space. Rows without a conv_id form one conversation.
    """
    turn = F.struct("turn", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
                    escaped(F.coalesce("text", F.lit(""))).alias("text"))

    def opened(t: Column, i: Column) -> Column:
        before = F.get("_turns", i - 1)["role"]
        start = F.concat(F.lit(START), escaped(t["role"]), F.lit("\n"))
        return F.struct(F.when(i == 0, start).when(before == t["role"], F.lit(SEPARATOR))
                        .otherwise(F.concat(F.lit(END), start)).alias("control"),
                        t["text"].alias("text"), (t["role"] == trained_role).alias("trained"))

    def extended(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["control"])
        span = F.array(F.struct(start.alias("start"), F.length(p["text"]).alias("length")))
        return F.struct((start + F.length(p["text"])).alias("at"),
                        F.when(p["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
            .withColumn("_parts", F.transform("_turns", opened))
            .select("conv_id",
                    F.concat(F.array_join(F.transform("_parts", lambda p: F.concat(p["control"], p["text"])), ""),
                             F.lit(END)).alias("formatted"),
                    F.aggregate("_parts", nothing, extended, lambda s: s["spans"]).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    def turns(block: Column) -> Column:
        role = unescaped(F.substring_index(F.substring(block, len(START) + 1, 1 << 30), "\n", 1))
        body = F.substring(block, F.instr(block, "\n") + 1, F.lit(1 << 30))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(chats: DataFrame) -> DataFrame:
    """Counts and checksums of what can be read back from formatted conversations."""
    told = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.withColumn("_turns", read_turns(F.col("formatted")))
            .withColumn("_loss", trained_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
                    F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))

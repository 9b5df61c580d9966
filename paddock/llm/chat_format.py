"""Writes conversations as training text that can be read back exactly.

A formatted conversation follows a small grammar:

    conversation = turn*
    turn = "<|start_header_id|>" role "<|end_header_id|>" text "<|eot_id|>"

Roles and texts hold no control string. Each turn is rendered as it is and
parsed again; where that doesn't give back the same role and text, its control
strings are escaped by a backslash after their first character (one more
backslash where there are some already), which parsing takes away. A
conversation that still reads differently stops the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

ROLE, TEXT, END = "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>"

#: Control strings that no text may hold: this grammar's and those of other
#: common chat templates, which a tokenizer may take for control tokens.
CONTROLS = [ROLE, TEXT, END, "<|begin_of_text|>", "<|end_of_text|>", "<|endoftext|>",
            "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]"]

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)


def escape(text: Column) -> Column:
    """One more backslash in every control string, escaped or not."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """One backslash less."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_TAILS})", "$1$2")


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation: an array of ``role``, ``text`` and
    ``skip``, the characters before the text. A turn that breaks the grammar
    is null."""
    pieces = F.split(formatted, re.escape(END))

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(ROLE) + 1), F.length(piece))
        role = F.substring_index(body, TEXT, 1)
        skip = F.length(role) + len(ROLE) + len(TEXT)
        text = F.substring(piece, skip + 1, F.length(piece))
        forbidden = rf"[<\[](?:{_TAILS})"
        return F.when(piece.startswith(ROLE) & body.contains(TEXT) & ~role.rlike(forbidden)
                      & ~text.rlike(forbidden),
                      F.named_struct(F.lit("role"), unescape(role), F.lit("text"), unescape(text),
                                     F.lit("skip"), skip))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def render(role: Column, text: Column) -> Column:
    """One turn, escaped if it doesn't read back as it was."""
    def written(r: Column, t: Column) -> Column:
        return F.concat(F.lit(ROLE), r, F.lit(TEXT), t, F.lit(END))

    plain = written(role, text)
    back = parse(plain)
    same = ((F.size(back) == 1) & (F.get(back, F.lit(0))["role"] == role)
            & (F.get(back, F.lit(0))["text"] == text))
    return F.when(F.coalesce(same, F.lit(False)), plain).otherwise(written(escape(role), escape(text)))


def format_conversations(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and ``loss_mask``,
    which gives for each turn the characters to skip and then to train on.

    Rows are put in order of ``turn``; ties by role and text. A null role or
    text counts as empty, and rows without ``conv_id`` make one conversation.
    Only the texts of one conversation meet in a task.
    """
    whole = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("source"))
        .withColumn("formatted", F.array_join(
            F.transform("source", lambda t: render(t["role"], t["text"])), ""))
        .withColumn("turns", parse(F.col("formatted"))))
    exact = F.coalesce((F.col("turns.role") == F.col("source.role"))
                       & (F.col("turns.text") == F.col("source.text")), F.lit(False))
    pieces = F.split("formatted", re.escape(END))
    mask = F.zip_with("turns", F.slice(pieces, F.lit(1), F.size("turns")), lambda t, p: F.named_struct(
        F.lit("skip"), t["skip"],
        F.lit("train"), F.when(t["role"] == trained, F.length(p) - t["skip"]).otherwise(0)))
    return whole.select("conv_id", F.when(exact, F.col("formatted")).otherwise(F.raise_error(
        F.concat(F.lit("conversation reads back differently: "), F.col("conv_id").cast("string"))))
        .alias("formatted"), mask.alias("loss_mask"))


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """What the mask covers, unescaped, in order."""
    return F.array_join(F.zip_with(
        F.slice(F.split(formatted, re.escape(END)), F.lit(1), F.size(loss_mask)), loss_mask,
        lambda piece, m: unescape(F.substring(piece, m["skip"] + 1, m["train"]))), "")


def digest(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the text:
    for comparing a written corpus with its source."""
    read = formatted.select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_mask")).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

"""Formatting conversations with typed content parts as training text.

Every turn holds a list of parts: text, image, audio or document.  They are
flattened in order: texts are escaped, attachments become placeholders, and
each attachment's reference is kept with the number of tokens its placeholder
will expand to.  Control strings inside texts (those of this template and of
other common ones) are broken up by a backslash, which can be undone exactly.

Only DataFrame functions are used.  A conversation is one row of the result,
so its turns are gathered; that row is as large as the conversation itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END, NEXT_TEXT = "<|start|>", "<|message|>", "<|end|>", "<|text|>"

#: Strings with a meaning to chat templates; "<|" opens every marker of this one.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                   "<start_of_turn>", "<end_of_turn>")

#: Tokens for one image tile, one second of audio and one document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 1024}

_INSIDE = "([<\\[])(?=" + "|".join(rf"(?<=\{c[0]})\Q{c[1:]}\E" for c in CONTROL_STRINGS) + ")"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _INSIDE, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_content(text: Column) -> Column:
    """Plain text as a list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("units")))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _visit(part: Column, at: Column) -> Column:
    divider = F.when(at > 0, NEXT_TEXT).otherwise("")
    return F.when(_is_text(part), F.concat(divider, escaped(part["text"]))).otherwise(
        F.concat(F.lit("<|"), part["type"], F.lit("|>")))


def _attachment(part: Column) -> Column:
    each = F.lit(1)
    for kind, tokens in UNIT_TOKENS.items():
        each = F.when(part["type"] == kind, tokens).otherwise(each)
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"),
                    (F.coalesce(part["units"], F.lit(1)) * each).alias("tokens"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id: formatted, trained (one flag per turn), attachments.

    ``turns`` has conv_id, turn, role and content (array of type, text, ref,
    units).  Turns are ordered by turn, then role and text; nulls come first,
    and repeated rows stay.  Null texts and roles count as empty.  A flag that
    is true puts the turn's text, without markers, under the loss mask.
    """
    body = F.array_join(F.transform(F.coalesce("content", text_content(F.lit(""))), _visit), "")
    role = escaped(F.col("role"))
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), body.alias("body"),
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"),
        F.transform(F.filter(F.coalesce("content", F.array().cast(
            "array<struct<type:string,text:string,ref:string,units:bigint>>")),
            lambda p: ~_is_text(p)), _attachment).alias("attachments")).alias("row"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return gathered.select(
        "conv_id",
        F.array_join(F.transform("rows", lambda r: F.concat(
            F.lit(START), r["role"], F.lit(MESSAGE), r["body"], F.lit(END))), "").alias("formatted"),
        F.col("rows.trained").alias("trained"),
        F.flatten("rows.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped.

    Placeholders of attachments stay in the text; dividers between texts go.
    """
    pieces = F.split(formatted, r"\Q" + END + r"\E")

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"\Q" + MESSAGE + r"\E")
        return F.struct(unescaped(F.substring(parts[0], len(START) + 1, 2**31 - 1)).alias("role"),
                        unescaped(F.replace(parts[1], F.lit(NEXT_TEXT), F.lit(""))).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what the formatted conversations say, read back from them."""
    read = formatted.select("conv_id", "trained", F.length("formatted").cast("long").alias(
        "formatted_chars"), read_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.zip_with("turns", "trained", lambda t, on: F.when(on, t["text"]).otherwise(
        "")), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), "formatted_chars",
                       loss.alias("loss")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")

"""Chat formatting: typed content parts flattened into one training string.

Each turn holds parts of type text, image, audio or document. Text parts are
escaped so that no control string can be forged; the others become ordered
placeholders, with their references and token counts recorded beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

# Token costs of an attachment: an image costs one token per patch, audio a
# rate per second, a document a fixed number per page.
PATCH_PIXELS, AUDIO_TOKENS_PER_SECOND, TOKENS_PER_PAGE = 14, 25, 600

# Strings that some chat template treats as control tokens. A backslash after
# their first character breaks them; backslashes of the text are doubled.
# The start of one at a text's end is broken too, as the next part may complete it.
CONTROL = (
    r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>"
    r"|(?:/?(?:s|I(?:N(?:ST?)?)?)?|</?(?:S(?:YS?>?)?)?)\z)"
)


def escape(text: Column) -> Column:
    """A form without control strings; :func:`unescape` restores the text."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def text_part(text: Column) -> Column:
    """A single text part; a NULL text is an empty one."""
    empty = F.from_json(F.lit("{}"), PART_TYPE)
    return F.array(empty.withField("type", F.lit("text")).withField("text", F.coalesce(text, F.lit(""))))


def _visit(part: Column) -> Column:
    """The string that stands for a part; parts of unknown type count as text."""
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind, placeholder in PLACEHOLDERS.items():
        shown = F.when(part["type"] == kind, F.lit(placeholder)).otherwise(shown)
    return shown


def _tokens(part: Column) -> Column:
    """Tokens that a placeholder expands to; unknown sizes count as zero."""
    patches = lambda side: F.ceil(F.coalesce(part[side], F.lit(0)) / PATCH_PIXELS)
    return (
        F.when(part["type"] == "image", patches("width") * patches("height"))
        .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND))
        .otherwise(F.coalesce(part["pages"], F.lit(0)) * TOKENS_PER_PAGE)
        .cast("long")
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role, parts.

    Columns: conv_id; formatted; loss_spans, the start (from 0) and length in
    code points of each assistant turn's content; attachments, the type, uri
    and expanded token count of each placeholder in order.

    Turns come in order of ``turn`` (NULL first), ties by role and content, so
    repeated rows give repeated turns. A NULL role is an empty one, NULL parts
    an empty content, and rows with a NULL conv_id form one conversation.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    attached = F.transform(
        F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS)),
        lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"), _tokens(p).alias("tokens")),
    )
    shown = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        attached.alias("attached"),
    )
    header = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", F.to_json("attached"))
    whole = F.length(header) + F.length("content") + len(END)
    placed = shown.select(
        "*",
        F.row_number().over(in_order).alias("position"),
        header.alias("header"),
        (F.sum(whole).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("content") - len(END)).alias("start"),
    )
    turn = F.struct("position", F.concat("header", "content", F.lit(END)).alias("shown"), "attached",
                    F.when(F.col("role") == "assistant", F.struct("start", F.length("content").cast("long").alias("length"))).alias("loss"))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select(
        "conv_id",
        F.array_join("turns.shown", "").alias("formatted"),
        F.array_compact("turns.loss").alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of role, text (unescaped)."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    part = lambda t, n: unescape(F.get(F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|message\|>", 2), F.lit(n)))
    return F.transform(turns, lambda t: F.struct(part(t, 0).alias("role"), part(t, 1).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, joined without separators."""
    masked = lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    return F.array_join(F.transform(loss_spans, masked), "")


def summarize_chats(conversations: DataFrame) -> DataFrame:
    """Formats plain text turns (conv_id, turn, role, text) and reads them back.

    Columns: conv_id, n_turns, turns_sha256 (over role, newline, text, newline
    per turn), loss_chars, loss_sha256 (text under the loss mask),
    formatted_chars. The digests let a training job verify its input.
    """
    chats = format_chats(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = chats.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )

"""Chat formatting: conversations with typed content parts as one training text each.

A turn reads ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline. Text
parts are escaped so that they can't hold such control strings; every other part becomes a
placeholder such as ``<|image|>``, in order, with its attachment listed beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegap.llm.text import let

START, END = "<|im_start|>", "<|im_end|>\n"
MEDIA = ("image", "audio", "document")


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_part(text: Column) -> Column:
    """A text as the only part of a turn."""
    part = F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("n_tokens")
    )
    return F.array(part)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, parts)``.

    ``parts`` is an array of ``(kind, text, ref, n_tokens)``. A part of kind image, audio or
    document becomes a placeholder that stands for ``n_tokens`` tokens of the attachment ``ref``;
    any other part gives its text. The result has ``formatted``, the text; ``loss``, the start and
    length in characters of every assistant content; ``attachments``, each with its kind, ref,
    token count and turn, in the order of the placeholders; and ``expanded_tokens``, their sum.

    Turns follow ``turn``, nulls first, then role and content, so ties and repeated rows have a
    fixed order and all stay. Null roles, texts and part lists count as empty, null token counts
    as 0; a null conv_id is a conversation of its own. Other columns are not read.
    """
    def kind(p: Column) -> Column:
        return F.coalesce(p["kind"], F.lit("text"))

    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    shown = F.transform(
        parts,
        lambda p: F.when(kind(p).isin(*MEDIA), F.concat(F.lit("<|"), kind(p), F.lit("|>"))).otherwise(
            escape(F.coalesce(p["text"], F.lit("")))
        ),
    )
    files = F.transform(
        F.filter(parts, lambda p: kind(p).isin(*MEDIA)),
        lambda p: F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"), F.coalesce(p["n_tokens"], F.lit(0)).alias("n_tokens"), F.col("turn").alias("turn")
        ),
    )
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join(shown, "").alias("content"), files.alias("files")
    )
    piece = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"), F.col("content"), F.lit(END))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", F.col("files").cast("string"))
    placed = rows.withColumn("piece", piece).select(
        "conv_id", "role", "content", "piece", "files",
        F.row_number().over(in_order).alias("at"),
        F.sum(F.length("piece").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
    )
    length = F.length("content").cast("long")
    mask = F.struct((F.col("end") - len(END) - length).alias("start"), length.alias("length"))
    grouped = placed.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("at", "piece", "files", F.when(F.col("role") == "assistant", mask).alias("loss")))
        ).alias("t")
    )
    attachments = F.flatten("t.files")
    return grouped.select(
        "conv_id",
        F.array_join("t.piece", "").alias("formatted"),
        F.array_compact("t.loss").alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, f: n + f["n_tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``(role, text)``, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(p: Column) -> Column:
        role = F.substring_index(p, "\n", 1)
        start = F.length(role) + 2
        content = F.substring(p, start, F.length(p) - len(END) - start + 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(content).alias("text"))

    return F.transform(pieces, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between.

    In UTF-32 every character has four bytes, so a span is cut out without reading what is before it.
    """
    def cut(octets: Column) -> Column:
        spans = F.transform(
            loss, lambda s: F.decode(F.substring(octets, (4 * s["start"] + 1).cast("int"), (4 * s["length"]).cast("int")), "UTF-32")
        )
        return F.array_join(F.transform(spans, unescape), "")

    return let(F.encode(formatted, "UTF-32"), cut)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What :func:`format_conversations` wrote, read back: counts and SHA-256 of turns and loss text."""
    turns = F.transform(
        read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    read = formatted.select(
        "conv_id", turns.alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )

"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, images, audio clips and documents. Each kind has
its own rule (``VISITORS``) that turns a part into the piece that stands in the formatted
text, either the escaped text or a placeholder, and says what it attaches and how many
tokens the placeholder will expand to. Turns become ``<|im_start|>role``, a line break, the
content and ``<|im_end|>``. Control strings that occur inside texts are escaped in a way
that can be undone, so formatted conversations can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"

PART = "struct<kind:string,text:string,ref:string,units:double>"


def escape(text: Column) -> Column:
    """``<|`` becomes ``<~|``, ``<~|`` becomes ``<~~|`` and so on, so that no text holds
    ``<|``, which begins every control string."""
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def _text(part: Column) -> tuple[Column, Column]:
    return escape(F.coalesce(part["text"], F.lit(""))), F.lit(0)


def _media(kind: str, tokens_per_unit: float):
    """A placeholder that expands to at least one token."""

    def visit(part: Column) -> tuple[Column, Column]:
        tokens = F.greatest(F.ceil(F.coalesce(part["units"], F.lit(0.0)) * tokens_per_unit), F.lit(1))
        return F.lit(f"<|{kind}|>"), tokens

    return visit


#: How each kind of part is written. Units: image tiles, seconds of audio, document pages.
VISITORS = {"image": _media("image", 256), "audio": _media("audio", 25), "document": _media("document", 500)}


def flatten_parts(parts: Column) -> Column:
    """Array of (piece, kind, ref, tokens) in the order of the parts. Parts of an unknown or
    null kind count as text; a null part is an empty text."""

    def visit(part: Column) -> Column:
        piece, tokens = _text(part)
        kind = F.lit(None).cast("string")
        for name, visitor in VISITORS.items():
            is_kind = F.coalesce(part["kind"] == name, F.lit(False))
            its_piece, its_tokens = visitor(part)
            piece = F.when(is_kind, its_piece).otherwise(piece)
            tokens = F.when(is_kind, its_tokens).otherwise(tokens)
            kind = F.when(is_kind, F.lit(name)).otherwise(kind)
        ref = F.when(kind.isNotNull(), part["ref"])
        return F.struct(piece.alias("piece"), kind.alias("kind"), ref.alias("ref"), tokens.cast("long").alias("tokens"))

    return F.coalesce(F.transform(parts, visit), F.array().cast("array<struct<piece:string,kind:string,ref:string,tokens:bigint>>"))


def text_parts(text: Column) -> Column:
    """Plain text as a list of one part."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("double").alias("units"),
        )
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, ``segments`` (text, loss), ``attachments`` (kind, ref, tokens) in the
    order of their placeholders, and ``expanded_tokens``, their sum. The formatted text is
    the segments' texts joined; loss falls on the contents of ``trained_role`` alone.

    Turns go by number, null first, then by role and content, so repeated rows all stay, in
    a fixed order. Null roles are empty; rows without conv_id form one conversation.
    """
    pieces = flatten_parts(F.col("parts"))
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", LINE)
    turn = F.struct(
        F.col("turn").alias("turn"),
        role.alias("role"),
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("content"),
        F.transform(
            F.filter(pieces, lambda p: p["kind"].isNotNull()),
            lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")),
        ).alias("attachments"),
    )

    def segments(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(t["content"].alias("text"), (t["role"] == trained_role).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    grouped = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("turns")
    )
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders stay in the text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turn(block: Column) -> Column:
        line_end = F.instr(block, "\n")
        role = F.regexp_replace(F.substr(block, F.lit(len(START) + 1), line_end - len(START) - 1), r"<\|line\|>", "\n")
        return F.struct(unescape(role).alias("role"), unescape(F.substr(block, line_end + 1)).alias("text"))

    return F.transform(blocks, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain-text ``turns`` (conv_id, turn, role, text) and digests what reads back.

    Per conversation: n_turns; turns_sha256 over role, line break, text, line break of each
    turn; loss_chars and loss_sha256 of the text under the loss mask, unescaped; and
    formatted_chars. Comparing them with digests of the input proves the format lossless.
    """
    done = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = done.select("conv_id", "segments", formatted_text(F.col("segments")).alias("formatted")).select(
        "conv_id",
        F.char_length("formatted").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("learned"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )

"""Conversations as one text each, with a mask for the training loss.

A turn is written as ``<turn>role<text>text</turn>``.  Content that holds
something like a mark is escaped: a mark inside content gets a backslash before
its ``>`` (and one more if it had some), so escaping can always be undone, and
every mark in the output is one of the format's own.  A deterministic parser
reads every turn back, and what it recovers must be exactly what went in.

Results for unusual rows: a null role or text is empty; turns come in the
order of their numbers, nulls first, equal numbers by role and text; repeated
turns stay; a null conversation id is a conversation of its own; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A mark with any number of backslashes before its end.
LIKE_MARK = r"<(/?turn|text)(\\*)>"


def escape(content: Column) -> Column:
    return F.regexp_replace(content, LIKE_MARK, r"<$1$2\\>")


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"<(/?turn|text)(\\*)\\>", "<$1$2>")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<turn>"), role, F.lit("<text>"), text, F.lit("</turn>"))


def _turns(formatted: Column) -> Column:
    """The turns' inner parts, still escaped: everything between the marks."""
    parts = F.split(formatted, "</turn>")
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def _role(part: Column) -> Column:
    return unescape(F.regexp_replace(F.substring_index(part, "<text>", 1), "^<turn>", ""))


def _text(part: Column) -> Column:
    """All after the first ``<text>``."""
    return F.get(F.split(part, "<text>", 2), F.lit(1))


def _recovered(role: Column, text: Column, rendered: Column) -> Column:
    """Whether parsing a rendered turn gives its role and text and no more."""
    parts = _turns(rendered)
    part = F.get(parts, F.lit(0))
    return (F.size(parts) == 1) & (_role(part) == role) & (unescape(_text(part)) == text)


def format_conversations(rows: DataFrame, learn: str = "assistant", conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, the text ``formatted``, and ``turns``,
    which says for each turn where it starts and which part of it, from
    ``loss_start`` up to ``loss_end``, the loss counts: the text if the role is
    ``learn``, else nothing.  Places are characters from 0."""
    df = rows.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                     F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    conflicts = {c: F.col(c).rlike(LIKE_MARK) for c in ("role", "text")}
    df = df.withColumns({f"safe_{c}": F.when(found, escape(F.col(c))).otherwise(F.col(c)) for c, found in conflicts.items()})
    rendered = _render(F.col("safe_role"), F.col("safe_text"))
    same = _recovered(F.col("role"), F.col("text"), rendered)
    df = df.withColumn("rendered", F.when(same, rendered).otherwise(F.raise_error(F.lit("a turn could not be read back"))))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    df = df.withColumns({"place": F.row_number().over(order), "end": F.sum(F.char_length("rendered")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    loss_end = F.col("end") - len("</turn>")
    counted = F.when(F.col("role") == learn, F.char_length("safe_text")).otherwise(0)
    item = F.struct("place", "rendered", F.struct(
        (F.col("end") - F.char_length("rendered")).alias("start"),
        (loss_end - counted).alias("loss_start"), loss_end.alias("loss_end")).alias("turn"))
    grouped = df.select("conv", item.alias("item")).groupBy("conv").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return grouped.select(F.col("conv").alias(conversation), F.array_join("items.rendered", "").alias("formatted"),
                          F.col("items.turn").alias("turns"))


def read_conversations(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The formatted texts parsed back: ``turns`` with role and text, and
    ``loss``, the texts under the loss mask in order."""
    parts = formatted.withColumn("parts", _turns(F.col("formatted")))
    read = F.transform("parts", lambda p: F.struct(_role(p).alias("role"), unescape(_text(p)).alias("text")))
    masked = F.zip_with("parts", "turns", lambda p, t: unescape(
        F.substring(p, (t["loss_start"] - t["start"] + 1).cast("int"), (t["loss_end"] - t["loss_start"]).cast("int"))))
    return parts.select(conversation, "formatted", masked.alias("loss"), read.alias("turns"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Checksums of what the formatted conversations hold, read back from them."""
    read = read_conversations(format_conversations(rows))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))

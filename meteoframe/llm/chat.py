"""Chat conversations as training text, with the spans that a loss may be taken on.

The turns of a conversation are sorted, adjacent turns of one role share a message, and all of it is put
together by Spark expressions. Control strings in roles and texts are escaped, so the turns can be read back
from the output exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BODY, NEXT, END = "<|im_start|>", "\n", "<|im_next|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Breaks up every ``<|`` with a backslash, after doubling the backslashes that are there."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def escape_role(role: Column) -> Column:
    """As ``escape``; line breaks are written as ``<\\n``, which no escaped text contains."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def unescape_role(role: Column) -> Column:
    """The role that ``escape_role`` was given."""
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of every conversation.

    A message is ``<|im_start|>role``, a line break, the texts of its turns with ``<|im_next|>`` between them, and
    ``<|im_end|>``. ``loss_spans`` has ``start`` (from 0) and ``length`` in characters of each text by ``loss_role``.
    Turns are sorted by ``turn``, then role, then text; repeated rows stay. Null roles and texts count as empty,
    a null ``turn`` comes first, and rows with a null ``conv_id`` make up one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", "role", escape(F.col("text")).alias("text"), F.row_number().over(in_order).alias("at"), F.lag("role").over(in_order).alias("before")
    )
    # What precedes each text: the start, a separator within a message, or the change to another role.
    message = F.concat(F.lit(START), escape_role(F.col("role")), F.lit(BODY))
    opening = F.when(F.col("before").isNull(), message).when(F.col("before") == F.col("role"), F.lit(NEXT)).otherwise(F.concat(F.lit(END), message))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    opened = placed.withColumn("opening", opening).withColumn("length", F.char_length("text"))
    part = F.struct(
        "at", "opening", "text", (F.col("role") == loss_role).alias("loss"), "length",
        (F.sum(F.char_length("opening") + F.col("length")).over(so_far) - F.col("length")).cast("int").alias("start"),
    )
    parts = opened.select("conv_id", part.alias("part")).groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    formatted = F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["opening"], p["text"])), ""), F.lit(END))
    spans = F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))
    return parts.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns, as an array of structs ``role`` and ``text``, that a formatted conversation was made of."""
    # After the split, the first piece is what precedes the first message: nothing.
    messages = F.filter(F.split(formatted, "<\\|im_start\\|>"), lambda m: m != "")
    body = lambda m: F.substring_index(F.substr(m, F.locate(BODY, m) + 1), END, 1)
    turns = lambda m: F.transform(
        F.split(body(m), "<\\|im_next\\|>"),
        lambda text: F.struct(
            unescape_role(F.substring_index(m, BODY, 1)).alias("role"), unescape(text).alias("text")
        ),
    )
    return F.flatten(F.transform(messages, turns))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    # With four bytes for each character, a span is cut out without counting characters from the start. The mark that is
    # put before it tells the byte order, so that the same character at the start of a text stays.
    mark = F.unhex(F.lit("0000FEFF"))
    cut = lambda wide, s: F.decode(F.concat(mark, F.substr(wide, s["start"] * 4 + 1, s["length"] * 4)), "UTF-32")
    joined = lambda wide: F.array_join(F.transform(spans, lambda s: unescape(cut(wide, s))), "")
    # As an array's element, the conversation is encoded once and not for every span.
    return F.get(F.transform(F.array(F.encode(formatted, "UTF-32")), joined), F.lit(0))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Formats all conversations and sums up what can be read back from the result.

    ``turns_sha256`` covers role, line break, text, line break of every turn, ``loss_sha256`` the masked text.
    """
    back = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("masked"),
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

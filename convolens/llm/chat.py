"""Chat formatting of messages made of typed parts.

A message holds parts: texts, images, audio clips and documents.  Each kind has
its own rule, which turns a part into its place in the text: escaped text, or a
placeholder.  Placeholders stand in the order of the attachments, which are
recorded with their reference and with the number of tokens they expand to.

A turn is written as ``<|turn|>role<|body|>part<|part|>part<|end|>``.  Strings
that a tokenizer could take for control marks get a backslash behind their first
character, one more if there are some already, so that texts come back exactly.

Nulls and odd rows: null roles and texts are empty; a message without parts has
an empty body.  Unknown kinds count as documents.  Turns are ordered by turn,
null first, then by role and body; repeated rows are turns of their own.  Rows
with a null conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, PART, END = "<|turn|>", "<|body|>", "<|part|>", "<|end|>"
CONTROL = r"(\||/?s>|/?INST\])"
#: Tokens per unit of a part's amount: image tiles, seconds of audio, pages.
EXPANSION = {"image": 256, "audio": 25, "document": 600}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A message body of one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("double").alias("amount")))


def visit(part: Column, expansion: dict[str, int]) -> Column:
    """What stands for one part: its text in the turn, and its attachment (null for text)."""
    kind = F.when(part["kind"].isin("text", *expansion), part["kind"]).otherwise("document")
    tokens = F.lit(0)
    for name, per_unit in expansion.items():
        tokens = F.when(kind == name, F.ceil(F.coalesce(part["amount"], F.lit(1.0)) * per_unit)).otherwise(tokens)
    attachment = F.struct(kind.alias("kind"), part["uri"].alias("uri"), tokens.cast("long").alias("tokens"))
    return F.struct(
        F.when(kind == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>"))).alias("shown"),
        F.when(kind != "text", attachment).alias("attachment"),
    )


def format_conversations(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
    learn_from: str = "assistant",
    expansion: dict[str, int] | None = None,
) -> DataFrame:
    """One row per conversation: conv_id, formatted, attachments, attachment_tokens and loss_spans.

    `parts` is an array of (kind, text, uri, amount).  A loss span is the place
    (from 0) and length, in code points, of a body of role `learn_from`.
    """
    seen = F.transform(F.coalesce(F.col(parts), F.array()), lambda p: visit(p, expansion or EXPANSION))
    rows = messages.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), seen.alias("seen"))
    body = F.array_join(F.transform("seen", lambda s: s["shown"]), PART)
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    rows = rows.select(
        "conv_id", "turn", "role", head.alias("head"), body.alias("body"), F.filter(F.transform("seen", lambda s: s["attachment"]), lambda a: a.isNotNull()).alias("attached")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    before = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("start", before + F.length("head"))
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "body", "start", "head", "attached")))
    found = rows.groupBy("conv_id").agg(turns.alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    spans = F.transform(
        F.filter("turns", lambda t: t["role"] == learn_from), lambda t: F.struct(t["start"].alias("start"), F.length(t["body"]).cast("long").alias("length"))
    )
    found = found.select("conv_id", formatted.alias("formatted"), attachments.alias("attachments"), spans.alias("loss_spans"))
    total = F.aggregate("attachments", F.lit(0).cast("long"), lambda sum_, a: sum_ + a["tokens"])
    return found.select("conv_id", "formatted", "attachments", total.alias("attachment_tokens"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from formatted conversations of text."""
    written = F.split(formatted, r"<\|end\|>", -1)
    cut = F.transform(F.slice(written, 1, F.size(written) - 1), lambda t: F.split(F.substring(t, len(TURN) + 1, 2**31 - 1), r"<\|body\|>", 2))
    return F.transform(cut, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))


def text_round_trip(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations of plain text (conv_id, turn, role, text) give back.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break per
    turn), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars.
    """
    done = format_conversations(conversations.withColumn("parts", text_part(F.col("text"))))
    read = done.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    under = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = read.withColumn("lines", lines).withColumn("loss", F.array_join(under, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

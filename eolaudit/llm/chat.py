"""Conversations as training examples with one trainable reply each.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only its text is trained on. Turns stand between control strings,
and texts that contain such strings are escaped so that reading back restores
them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, HEAD, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Every `<`, any backslashes, `|` gets one backslash more, so that no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end), numbered from 1 in each conversation.

    Only the code points from loss_start up to loss_end are trained on. If a
    conversation does not end with the assistant, a last example without a
    trainable part holds it whole, so that no turn is lost. Turns are ordered by
    `turn`, null first, then by role and text; repeated rows are turns of their
    own. Null roles and texts count as empty. A row without a conversation is one
    by itself. An example holds its whole context, so a conversation has to fit
    into one row.
    """
    alone = F.when(F.col(conv_id).isNull(), F.monotonically_increasing_id())
    content, speaker = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    rows = turns.select(F.col(conv_id).alias("conv_id"), alone.alias("alone"),
                        F.struct(F.col(turn).alias("turn"), speaker.alias("role"), escape(content).alias("text")).alias("t"))
    whole = rows.groupBy("conv_id", "alone").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    head = F.transform("turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(HEAD)))
    parts = whole.select("conv_id", "turns", head.alias("heads"))
    parts = parts.withColumn("formatted", F.transform(F.arrays_zip("heads", "turns"), lambda p: F.concat(
        p["heads"], p["turns"]["text"], F.lit(END))))
    trained = F.transform("turns", lambda t: t["role"] == ASSISTANT)
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get(trained, i - 1) | (i == F.size("turns")))
    examples = parts.select("*", F.posexplode(ends).alias("example", "last"))
    context = F.array_join(F.slice("formatted", F.lit(1), F.col("last")), "")
    reply = F.get("turns", F.col("last") - 1)
    end = F.length("example_text") - len(END)
    return (examples.select("conv_id", (F.col("example") + 1).alias("example"), context.alias("example_text"), reply.alias("reply"))
            .select("conv_id", "example", F.col("example_text").alias("text"),
                    F.when(F.col("reply.role") == ASSISTANT, end - F.length("reply.text")).otherwise(end).alias("loss_start"),
                    end.alias("loss_end")))


def read_turns(text: str = "text") -> Column:
    """The turns of an example as structs of role and text, as they were before formatting."""
    pieces = F.filter(F.split(text, F.regexp_replace(F.lit(START), r"([|])", r"\\$1")), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, HEAD, 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, HEAD) + len(HEAD), F.length(p) - F.instr(p, HEAD) + 1 - len(HEAD) - len(END))).alias("text")))


def read_reply(text: str = "text") -> Column:
    """The trainable part of an example."""
    return unescape(F.substring(text, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))

"""Training examples from conversations: one for each assistant turn.

A turn is written as `<|turn|>role<|text|>text<|end|>`. In roles and texts a backslash is
doubled and `<|` becomes `<\\|`, so they never hold a marker, and removing one level of
backslashes gives them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def assistant_examples(conversations: DataFrame) -> DataFrame:
    """Explode conversations into examples with all turns before a reply as context.

    `conversations` has a row for each turn: conv_id, turn, role, text. Turns go by
    `turn`, ties by role and text, nulls first; repeated rows are turns of their own.
    Null roles and texts are empty. Other columns are ignored.

    Returns conv_id, example (from 1), text, loss_from and loss_to: characters of `text`
    to train on, from 0 and without loss_to. They cover the last reply and nothing else.
    Turns after the last reply come in one more example that has nothing to train on.
    """
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = F.transform(
        "turns",
        lambda t: F.struct(
            F.coalesce(t.role == "assistant", F.lit(False)).alias("reply"),
            F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT)).alias("head"),
            escape(t.text).alias("body"),
        ),
    )
    turns = turns.select("conv_id", written.alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i).reply | (i == F.size("turns")))
    examples = turns.select("conv_id", "turns", F.posexplode(ends).alias("n", "end"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    last = F.element_at("turns", F.col("end"))
    examples = examples.select("conv_id", (F.col("n") + 1).alias("example"), context.alias("context"), last.alias("last"))
    start = F.length("context") + F.length("last.head")
    return examples.select(
        "conv_id",
        "example",
        F.concat("context", "last.head", "last.body", F.lit(END)).alias("text"),
        start.alias("loss_from"),
        (start + F.when(F.col("last.reply"), F.length("last.body")).otherwise(0)).alias("loss_to"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What formatted examples say: per conversation its turns and the text trained on, with digests."""
    trained = unescape(F.substring("text", F.col("loss_from") + 1, F.col("loss_to") - F.col("loss_from")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", trained.alias("trained")))), lambda x: x.trained), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    written = F.split(F.expr(f"left(text, length(text) - {len(END)})"), r"<\|end\|>", -1)
    turns = F.transform(written, lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|text\|>", 2))
    said = F.array_join(F.transform(turns, lambda t: F.concat(unescape(t[0]), F.lit("\n"), unescape(t[1]), F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size(written).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what can be read back from the examples."""
    return read_back(assistant_examples(conversations))

"""Training examples from conversations: one for every assistant turn.

An example holds all turns up to its reply, and only the reply is trainable: loss_start and
loss_chars say where it lies in the text. Turns after the last reply go into a closing
example without a trainable part, so no turn is lost. A turn reads
``<turn>role<says>text</turn>``. Inside roles and texts a backslash becomes ``\\s`` and
``<`` becomes ``\\l``, so no text can hold a marker, and reading back restores it exactly.

Examples repeat their context, so the output grows with the square of a conversation's turns.

Only DataFrame functions are used. Odd input: null texts and roles are empty; turns are
ordered by turn, role and text; repeated rows are turns of their own; rows without a
conv_id form one conversation; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_chars) from rows (conv_id, turn, role, text).

    loss_start counts characters from 1; it is null in an example without a reply to learn.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    shown = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escaped(t.role), F.lit(SAYS), escaped(t.text), F.lit(CLOSE)).alias("shown"),
        (t.role == "assistant").alias("reply"), F.length(escaped(t.text)).alias("chars")))
    # The last turn always ends an example; the others do if they are replies.
    ends = F.filter(F.sequence(F.lit(1), F.size("shown")),
                    lambda i: (i == F.size("shown")) | F.element_at("shown", i).reply)
    examples = grouped.select("conv_id", shown.alias("shown")).select("conv_id", "shown", F.explode(ends).alias("example"))
    last = F.element_at("shown", F.col("example"))
    text = F.array_join(F.transform(F.slice("shown", 1, F.col("example")), lambda t: t.shown), "")
    return (examples.select("conv_id", "example", text.alias("text"), last.reply.alias("reply"), last.chars.alias("chars"))
                    .select("conv_id", "example", "text",
                            F.when(F.col("reply"), F.length("text") - len(CLOSE) - F.col("chars") + 1).alias("loss_start"),
                            F.when(F.col("reply"), F.col("chars")).otherwise(0).alias("loss_chars")))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted example."""
    parts = F.split(text, CLOSE)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, len(OPEN) + 1, 2147483647), SAYS, 1)).alias("role"),
        unescaped(F.substring_index(part, SAYS, -1)).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: all turns, and all text that is trained on."""
    reply = unescaped(F.substring("text", F.col("loss_start"), F.col("loss_chars")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"), F.sum(F.length("text").cast("long")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", F.coalesce(reply, F.lit("")).alias("reply")))),
                                 lambda e: e.reply), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (read.withColumn("turns", read_turns(F.col("longest")))
                .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        "formatted_chars"))

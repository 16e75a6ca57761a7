"""Training dialogues from conversations of any number of speakers.

A conversation is rendered once for each of its speakers: that one is the
assistant, whose turns are trained on, and the others are users under their
names.  System turns stay instructions and speak for nobody.  All of it is
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import before

PART = 256  # turns in one training dialogue; a longer conversation becomes several
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rendered(message: Column) -> tuple[Column, Column]:
    """The turn's opening and its content.  Turn marks inside content and names
    are broken by a space, and names lie on one line, so that no text can end
    or forge a turn."""
    speaker = F.replace(F.translate(message["name"], "\r\n", "  "), F.lit("<|"), F.lit("< |"))
    name = F.when(message["role"] == "user", F.concat(F.lit(" name="), speaker)).otherwise("")
    head = F.concat(F.lit(OPEN), message["role"], name, F.lit("\n"))
    return head, F.replace(message["content"], F.lit("<|"), F.lit("< |"))


def perspectives(turns: DataFrame, part_turns: int = PART) -> DataFrame:
    """One row for each speaker and part of a conversation: conv_id, part,
    speaker, messages, text, and the spans of text to train on.

    Turns are ordered by number; equal numbers by speaker and text.  A null
    speaker is called ``unknown`` and a null text is empty.  Turns without a
    conversation form one under the null id.  A part with system turns alone
    has no speaker and gives no row."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
                        F.coalesce("text", F.lit("")).alias("content"), F.lit(1).alias("_one"))
    rows = before(rows, ["conv_id"], [F.col("turn"), F.col("speaker"), F.col("content")], "_one", "place")
    parts = (rows.groupBy("conv_id", F.floor(F.col("place") / part_turns).cast("int").alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "content"))).alias("turns")))
    # later parts begin with the conversation's system turns so far
    told = (rows.where((F.col("speaker") == "system")).groupBy(F.col("conv_id").alias("_conv"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "content"))).alias("told")))
    later = parts.where("part > 0").join(told, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    begun = F.filter("told", lambda t: t["place"] < F.col("part") * part_turns)
    later = later.withColumn("turns", F.concat(F.coalesce(begun, F.array().cast(later.schema["told"].dataType)), "turns"))
    parts = parts.where("part = 0").unionByName(later.select(*parts.columns))
    speakers = F.array_remove(F.array_distinct(F.col("turns.speaker")), "system")
    parts = parts.withColumn("speaker", F.explode(speakers))

    def message(t: Column) -> Column:
        own = t["speaker"] == F.col("speaker")
        role = F.when(own, "assistant").when(t["speaker"] == "system", "system").otherwise("user")
        return F.struct(role.alias("role"), t["speaker"].alias("name"), t["content"].alias("content"), own.alias("train"))

    parts = parts.withColumn("messages", F.transform("turns", message))

    def texts(m: Column) -> Column:
        head, content = rendered(m)
        return F.struct(head.alias("head"), F.concat(content, F.lit(CLOSE)).alias("body"), m["train"].alias("train"))

    parts = parts.withColumn("_texts", F.transform("messages", texts))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def place(s: Column, t: Column) -> Column:
        begin = s["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"), F.when(t["train"], F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    return parts.select(
        "conv_id", "part", "speaker", "messages",
        F.array_join(F.transform("_texts", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("_texts", start, place)["spans"].alias("train_spans"))

"""Multi-party chats as training dialogues, told from every participant's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.sequence import assign_sequence_ids

TURNS_PER_PART = 256
#: Tags around the speaker's name and the message.
OPEN, CLOSE = "<|turn|>", "<|end|>"
NARRATOR = "system"


def escape_tags(text: Column) -> Column:
    """``<|`` becomes ``<\\|``, and each ``<\\|`` gets one more backslash, so that no message can hold a tag."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_tags(text: Column) -> Column:
    """The message as it was before ``escape_tags``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Each conversation once for every participant, who speaks as the assistant there.

    Takes conv_id, turn, role and text; returns conv_id, perspective, part, n_turns, dialogue and loss_spans. In
    the dialogue each turn reads ``<|turn|>speaker newline text<|end|> newline``: the perspective's turns have the
    speaker ``assistant``, the others ``user:name``, and turns of the role system stay ``system`` and have no
    perspective of their own. loss_spans are the half-open character ranges (start, end) of the assistant's text
    with its end tag: the training loss counts there only. Tags within names and messages are escaped, see
    ``escape_tags``, and line breaks within names become spaces.

    Long conversations come in parts of ``turns_per_part`` turns, counted from 0, so no row grows without bound.
    Later parts begin with the conversation's first system turn again, which n_turns does not count.
    Turns without a number follow last. Turns with equal numbers stand in order of role and text. A
    null text is empty, a null role is the participant ``unknown``, a row without conv_id belongs to the
    conversation null, and repeated rows are said once. A conversation of system turns only gives no rows.
    """
    named = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = named.distinct().withColumn("unnumbered", F.col("turn").isNull())
    said = assign_sequence_ids(said, ["conv_id", "unnumbered", "turn", "role", "text"])
    starts = said.groupBy(F.col("conv_id").alias("_of")).agg(F.min("seq").alias("start"))
    said = said.join(starts, F.col("conv_id").eqNullSafe(F.col("_of"))).withColumn(
        "part", F.floor((F.col("seq") - F.col("start")) / turns_per_part))
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("seq", "role", "text"))).alias("turns"))
    opening = said.where(F.col("role") == NARRATOR).groupBy(F.col("conv_id").alias("_conv")).agg(
        F.min_by(F.struct("seq", "role", "text"), "seq").alias("opening"))
    parts = parts.withColumn("n_turns", F.size("turns").cast("long")).join(opening, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    parts = parts.withColumn("turns", F.when(F.col("opening.seq") < F.col("turns")[0]["seq"], F.concat(F.array("opening"), "turns"))
                             .otherwise(F.col("turns")))
    people = (named.where(F.col("role") != NARRATOR).select(F.col("conv_id").alias("_conv"), F.col("role").alias("perspective"))
              .distinct())
    told = parts.join(people, F.col("conv_id").eqNullSafe(F.col("_conv")))

    mine = lambda t: t["role"] == F.col("perspective")
    speaker = lambda t: (F.when(mine(t), "assistant").when(t["role"] == NARRATOR, NARRATOR)
                         .otherwise(F.concat(F.lit("user:"), escape_tags(F.translate(t["role"], "\r\n", "  ")))))
    head = lambda t: F.concat(F.lit(OPEN), speaker(t), F.lit("\n"))
    pieces = F.transform("turns", lambda t: F.struct(
        mine(t).alias("mine"), head(t).alias("head"), F.concat(escape_tags(t["text"]), F.lit(CLOSE)).alias("body")))
    told = told.withColumn("pieces", pieces)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state, p):
        begin = state["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(p["mine"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return told.select(
        "conv_id", "perspective", "part", "n_turns",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n"), F.lit("\n"))
        .alias("dialogue"),
        F.aggregate("pieces", start, step, lambda s: s["spans"]).alias("loss_spans"))

"""Render dialogues once from the perspective of every participant, in DataFrame operations only.

In a participant's rendering their own turns are the assistant's, everyone else is a named user, and
spans mark the characters a model should learn: the participant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelens.runtime import stage

SYSTEM = "system"


def _headed(role: Column, name: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.when(name.isNotNull(), F.concat(F.lit(":"), name)).otherwise(""), F.lit("|>\n"))


def _in_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part``, which counts ``part_turns`` rows of a conversation each, in the order of turns.

    ``turns`` is stored and has a unique ``row``.  A row's place is the number of rows in earlier ranges of turns, in
    earlier turns of its range, and before it in its turn.  A crowded turn is split by a hash of the row, so
    no window holds a whole conversation.
    """
    span = F.floor(F.col("turn") / part_turns)
    crowd = turns.groupBy("conversation", "turn").agg(F.ceil(F.count(F.lit(1)) / part_turns).alias("pieces")).where("pieces > 1")
    crowd = stage(crowd.select(F.col("conversation").alias("_of"), F.col("turn").alias("_at"), "pieces"), "crowded-turns")
    rows = (turns.join(crowd, F.col("conversation").eqNullSafe(F.col("_of")) & (F.col("turn") == F.col("_at")), "left")
            .withColumns({"span": span, "piece": F.coalesce(F.pmod(F.xxhash64("row"), "pieces"), F.lit(0))}).drop("_of", "_at", "pieces"))
    sizes = rows.groupBy("conversation", "span", "turn", "piece").agg(F.count(F.lit(1)).alias("size"))
    spans = sizes.groupBy("conversation", "span").agg(F.sum("size").alias("size"))

    def earlier(*within: str, by: list[str]) -> Column:
        return F.coalesce(F.sum("size").over(Window.partitionBy(*within).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    spans = spans.select(F.col("conversation").alias("_c"), F.col("span").alias("_s"), earlier("conversation", by=["span"]).alias("before_span"))
    sizes = sizes.withColumn("before_piece", earlier("conversation", "span", by=["turn", "piece"]))
    starts = (sizes.join(spans, F.col("conversation").eqNullSafe(F.col("_c")) & (F.col("span") == F.col("_s")))
              .select(F.col("conversation").alias("_of"), F.col("turn").alias("_at"), F.col("piece").alias("_piece"),
                      (F.col("before_span") + F.col("before_piece")).alias("start")))
    own = F.row_number().over(Window.partitionBy("conversation", "turn", "piece").orderBy("speaker", "content", "row")) - 1
    return (rows.withColumn("own", own)
            .join(starts, F.col("conversation").eqNullSafe(F.col("_of")) & (F.col("turn") == F.col("_at")) & (F.col("piece") == F.col("_piece")))
            .select("conversation", "turn", "piece", "speaker", "content", F.floor((F.col("start") + F.col("own")) / part_turns).alias("part")))


def perspectives(turns: DataFrame, conversation: str, turn: str, role: str, text: str,
                 part_turns: int = 256) -> DataFrame:
    """One row per conversation, participant and part.

    Columns: ``conversation``, ``participant``, ``part``, ``messages`` (role, name, content, learn),
    ``rendered`` and ``spans`` (start and end, counted from 0, of the learned characters in it).
    A part holds the next ``part_turns`` rows, so a dialogue of any length is rendered in pieces that follow
    each other.  Rows that repeat a turn are kept, in text order unless they alone fill more than a part.

    System turns stay system turns and have no perspective of their own.  Turns with a null role are
    an unnamed user's; null texts are empty; a null turn counts as 0.  Conversations without a named
    participant give nothing.
    """
    named = turns.select(F.monotonically_increasing_id().alias("row"), F.col(conversation).alias("conversation"), F.coalesce(F.col(turn), F.lit(0)).cast("long").alias("turn"),
                         F.col(role).alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    named = stage(named, "turns")
    people = (named.where(F.col("speaker").isNotNull() & (F.col("speaker") != SYSTEM))
              .select(F.col("conversation").alias("of"), F.col("speaker").alias("participant")).distinct())
    parts = (_in_parts(named, part_turns).groupBy("conversation", "part")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "piece", "speaker", "content"))).alias("turns")))
    seen = parts.join(people, F.col("conversation").eqNullSafe(F.col("of"))).drop("of")

    def message(said: Column) -> Column:
        own = F.coalesce(said["speaker"] == F.col("participant"), F.lit(False))
        system = F.coalesce(said["speaker"] == SYSTEM, F.lit(False))
        return F.struct(F.when(own, "assistant").when(system, SYSTEM).otherwise("user").alias("role"),
                        F.when(~own & ~system, said["speaker"]).alias("name"), said["content"].alias("content"),
                        own.alias("learn"))

    told = seen.select("conversation", "participant", "part", F.transform("turns", message).alias("messages"))
    pieces = told.withColumn("pieces", F.transform("messages", lambda m: F.struct(
        _headed(m["role"], m["name"]).alias("head"), m["content"].alias("content"), m["learn"].alias("learn"))))

    def advance(at: Column, piece: Column) -> Column:
        start = at["length"] + F.length(piece["head"])
        end = start + F.length(piece["content"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("length"),
                        F.when(piece["learn"], F.concat(at["spans"], span)).otherwise(at["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return pieces.select(
        "conversation", "participant", "part", "messages",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["content"], F.lit("\n"))), "").alias("rendered"),
        F.aggregate("pieces", none, advance)["spans"].alias("spans"))

"""Mix the sources of a corpus to target shares by systematic sampling.

Every document of a source is expected ``rate`` times in the mix.  Documents get a position in
their source; running through the positions, ``rate`` adds up from one random offset, and a document
is taken once for each whole number passed.  Positions follow document size, so large and small
documents are taken in proportion and the words taken end within about one document of the target.

Positions come from counts of small cells (source, size class, slot), so no task ever holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelens.runtime import stage

# Slots that share out the documents of one source and size class.
SLOTS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most_copies: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    ``share`` times the whole corpus is dealt out by weight; the weights repeat over the sources in
    code point order, null last.  No target exceeds ``most_copies`` times its source; what is over
    goes to the other sources by weight.  With caps sorted by ``cap / weight``, a source is capped
    exactly if its cap is within its part of what the sources before it have left.
    """
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    place = (F.col("rank") - 1) % len(weights)
    weighed = ranked.select("source", "source_size", "rank", (F.col("source_size") * most_copies).alias("cap"),
                            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1).alias("weight"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_cap), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0.0))
    capped = weighed.withColumn("capped", F.col("cap") * weight_left <= F.col("weight") * left)
    free = F.when(~F.col("capped"), F.col("weight"))
    level = ((share * F.sum("source_size").over(everything)
              - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything))
             / F.sum(free).over(everything))
    return capped.select("source", "source_size",
                         F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * level).alias("target"))


def plan_mix(rows: DataFrame, source: str, size: Column, key: str, seed: int = 0, **targets) -> DataFrame:
    """How often the mix takes each row.

    Returns one row per input row: ``row`` (all its columns), ``size``, ``source_size``, ``target``
    and ``copies``.  ``key`` names the column that orders rows of one size; the result is the same
    on every run if it has no repeats (rows that repeat are equal, so only their order can differ).
    Null sources form one source.  An empty table gives an empty result.
    """
    log_class = F.floor(F.log2(F.col("size")) * 32)
    keyed = rows.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"),
                        F.xxhash64(F.col(key), F.lit(seed)).alias("order"))
    keyed = keyed.select("*", F.when(F.col("size") < 128, F.col("size")).otherwise(log_class).alias("class"),
                         F.pmod("order", F.lit(SLOTS)).alias("slot"))
    cells = stage(keyed.groupBy("source", "class", "slot").agg(F.count("*").alias("n"), F.sum("size").alias("words")),
                  "mix-cells")
    totals = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)

    def before(*keys: str, order: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    classes = (cells.groupBy("source", "class").agg(F.sum("n").alias("n"))
               .select(F.col("source").alias("c_source"), F.col("class").alias("c_class"),
                       before("source", order="class").alias("class_start")))
    starts = (cells.withColumn("slot_start", before("source", "class", order="slot"))
              .join(classes, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("class") == F.col("c_class")))
              .join(totals.withColumnRenamed("source", "t_source"), F.col("source").eqNullSafe(F.col("t_source")))
              .select(F.col("source").alias("s_source"), F.col("class").alias("s_class"), F.col("slot").alias("s_slot"),
                      (F.col("class_start") + F.col("slot_start")).alias("start"), "source_size", "target"))
    in_cell = Window.partitionBy("source", "class", "slot").orderBy("size", "order")
    placed = keyed.withColumn("place", F.row_number().over(in_cell) - 1).join(
        starts, F.col("source").eqNullSafe(F.col("s_source")) & (F.col("class") == F.col("s_class"))
        & (F.col("slot") == F.col("s_slot")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    position = F.col("start") + F.col("place")
    copies = F.floor((position + 1) * rate + offset) - F.floor(position * rate + offset)
    return placed.select("row", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mix(rows: DataFrame, source: str, size: Column, key: str, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: each row as often as :func:`plan_mix` takes it, with its own columns only."""
    planned = plan_mix(rows, source, size, key, seed, **targets)
    return (planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))

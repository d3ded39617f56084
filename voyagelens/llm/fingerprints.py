"""SimHash fingerprints of texts and the search for near ones, in DataFrame operations only.

Each run of five words votes with the 64 bits of its hash, as often as it occurs; a bit of the
fingerprint is 1 where most votes are.  Texts that share most of their word runs differ in few bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelens.llm import links
from voyagelens.runtime import stage

SHINGLE = 5
BITS = 64


def fingerprints(rows: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """One row for each distinct ``keys``: the keys and ``fingerprint`` (a long).

    Null texts count as empty, and equal texts get equal fingerprints.  Rows that share their keys
    vote together.  Votes for two bits share one long sum, so a text needs 32 sums, which every
    task adds up before the shuffle.
    """
    pair = F.lit((1 << 32) | 1)
    hashed = (rows.select(*keys, F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+").alias("_words"))
              .select(*keys, F.explode(F.transform(
                  F.sequence(F.lit(1), F.greatest(F.size("_words") - SHINGLE + 1, F.lit(1))),
                  lambda at: F.xxhash64(F.slice("_words", at, SHINGLE)))).alias("_hash")))
    votes = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_all"), *[
        F.sum(F.shiftright("_hash", i).bitwiseAND(pair)).alias(f"_sum{i}") for i in range(BITS // 2)])

    def bit(i: int) -> Column:
        total = F.col(f"_sum{i % 32}")
        ones = F.shiftrightunsigned(total, 32) if i >= 32 else total.bitwiseAND(F.lit((1 << 32) - 1))
        return F.when(2 * ones > F.col("_all"), F.lit((1 << i) - ((1 << 64) if i == 63 else 0))).otherwise(F.lit(0))

    return votes.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS))).cast("long")
                        .alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / float(BITS)


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def near_classes(prints: DataFrame, fingerprint: str = "fingerprint", radius: int = 3, tile_rows: int = 128) -> DataFrame:
    """For each distinct fingerprint, the others that differ from it in at most ``radius`` bits.

    The bits are cut into ``radius + 2`` blocks.  Near fingerprints agree in two blocks at least, so
    for each choice of two blocks a table led by their bits brings them together; a pair counts in
    the first such table only.  Places that hold many fingerprints are compared tile by tile.

    Returns ``fingerprint``, ``near`` (rows with another fingerprint that is near) and ``class_id``, the
    smallest fingerprint that a chain of near ones reaches.  Null fingerprints are near to nothing and left out.
    """
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    leading = [(i, j) for i in range(blocks) for j in range(i + 1, blocks)]
    distinct = stage(prints.where(F.col(fingerprint).isNotNull()).groupBy(F.col(fingerprint).alias("id"))
                     .agg(F.count(F.lit(1)).alias("copies")), "distinct-fingerprints")
    tables = distinct.select("id", "copies", F.explode(F.array(*[
        F.struct(F.lit(n).alias("table"), F.col("id").bitwiseAND(F.lit(signed[i] | signed[j])).alias("bits"))
        for n, (i, j) in enumerate(leading)])).alias("lead")).select("id", "copies", "lead.*")
    # stored first, so that the join can split a crowded place
    crowds = stage(tables.groupBy("table", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "crowded-places")
    cells = links.in_tiles(tables.join(crowds, ["table", "bits"]), F.xxhash64("table", "bits"), F.col("size"), tile_rows)
    met = cells.groupBy("cell", "table").agg(F.collect_list(F.struct("id", "copies", "side")).alias("rows"))

    def counts(a: Column, b: Column) -> Column:
        differ = a["id"].bitwiseXOR(b["id"])
        agree = [differ.bitwiseAND(F.lit(m)) == 0 for m in signed]
        first_table = F.coalesce(*[F.when(agree[i] & agree[j], F.lit(n)) for n, (i, j) in enumerate(leading)])
        return ((F.bit_count(differ) <= radius) & (differ != 0) & ((a["side"] == 0) | (a["side"] != b["side"]))
                & (first_table == F.col("table")))

    def joined(known: Column, own: Column) -> Column:
        """``known`` after all fingerprints near ``own`` got the smallest root among them."""
        near = F.filter(known, lambda x: F.bit_count(x["id"].bitwiseXOR(own["id"])) <= radius)
        roots = F.array_distinct(F.transform(near, lambda x: x["root"]))
        # an array of one element computes the roots once for all
        return F.transform(F.array(roots), lambda found: F.transform(known, lambda x: F.struct(
            x["id"].alias("id"), F.when(F.array_contains(found, x["root"]), F.array_min(found)).otherwise(x["root"]).alias("root"))))[0]

    near = F.transform("rows", lambda a: F.struct(a["id"].alias("id"), F.aggregate(
        "rows", F.lit(0).cast("long"), lambda n, b: n + F.when(counts(a, b), b["copies"]).otherwise(F.lit(0).cast("long"))).alias("near")))
    roots = F.aggregate("rows", F.transform("rows", lambda x: F.struct(x["id"].alias("id"), x["id"].alias("root"))), joined)
    found = stage(met.select(F.explode(F.arrays_zip(near.alias("near"), roots.alias("roots"))).alias("row"))
                  .select("row.near.id", "row.near.near", "row.roots.root").where("near > 0 or id != root"), "near-fingerprints")
    classes = links.components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "fingerprint-classes")
    return (distinct.select("id").join(found.groupBy("id").agg(F.sum("near").alias("near")), "id", "left").join(classes, "id", "left")
            .select(F.col("id").alias("fingerprint"), F.coalesce("near", F.lit(0)).cast("long").alias("near"),
                    F.coalesce("component", "id").alias("class_id")))


def next_keys(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``next_key``, the next smaller key; the smallest is followed by the largest.

    Keys are unique whole numbers; null keys are left out.  Spark cuts the keys into ranges of about equal
    row counts, and only a summary with one row for each range is ordered as a whole.
    """
    ranged = stage(rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key")).repartitionByRange("key")
                   .select("key", F.spark_partition_id().alias("range")), "ranges-of-keys")
    tops = ranged.groupBy("range").agg(F.max("key").alias("top"))
    follow = tops.select(F.col("range").alias("of"), F.coalesce(
        F.lead("top").over(Window.orderBy(F.desc("range"))), F.max("top").over(Window.partitionBy())).alias("below"))
    inside = F.lead("key").over(Window.partitionBy("range").orderBy(F.desc("key")))
    return (ranged.withColumn("next", inside).join(follow, F.col("range") == F.col("of"))
            .select("key", F.coalesce("next", "below").alias("next_key")))

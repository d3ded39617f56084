"""Pilot and control groups for the perk programme, and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balanced_groups(users: DataFrame, within: str, key: str, seed: int, range_bits: int = 16) -> DataFrame:
    """Add ``pilot_group``: a random half of the users of each ``within`` are 'pilot', the others 'control'.

    Users are ranked by a seeded hash of their unique ``key`` and take turns, so sizes differ by at most one
    and neither row order nor anything about a user matters.  Ranks come from counts per range of hashes
    and an order within each range, so no task sorts a whole segment.  A hash decides who begins.
    """
    place = F.xxhash64(F.lit(seed), F.col(key))
    rows = users.withColumns({"_place": place, "_range": F.shiftrightunsigned(place, 64 - range_bits)})
    sizes = rows.groupBy(within, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.partitionBy(within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select(F.col(within).alias("_within"), F.col("_range").alias("_of"), before.alias("_before"))
    rank = F.row_number().over(Window.partitionBy(within, "_range").orderBy("_place", key)) + F.col("_before")
    first = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col(within), F.lit(""))), F.lit(2))
    return (rows.join(starts, F.col(within).eqNullSafe(F.col("_within")) & (F.col("_range") == F.col("_of")))
            .withColumn("pilot_group", F.when((rank + first) % 2 == 0, "pilot").otherwise("control"))
            .drop("_place", "_range", "_within", "_of", "_before"))


def trial_report(groups: DataFrame, returning: DataFrame) -> DataFrame:
    """Per segment, how many users of each group booked again, and the uplift of pilot over control.

    ``groups`` has ``user_id``, ``final_group`` and ``pilot_group``; ``returning`` has the distinct ``user_id`` of those
    who booked.  The interval is the usual 95 % one for the difference of two shares; without users in a group
    the uplift is NULL.
    """
    back = F.col("back").isNotNull()
    pilot, control = F.col("pilot_group") == "pilot", F.col("pilot_group") == "control"
    counts = (groups.join(returning.select("user_id", F.lit(True).alias("back")), "user_id", "left").groupBy("final_group")
              .agg(F.count(F.lit(1)).alias("users"), F.count_if(back).alias("returning_users"), F.count_if(pilot).alias("pilot_users"),
                   F.count_if(control).alias("control_users"), F.count_if(pilot & back).alias("pilot_returning_users"),
                   F.count_if(control & back).alias("control_returning_users")))

    def share(group: str):
        return F.try_divide(F.col(f"{group}_returning_users").cast("double"), F.col(f"{group}_users"))

    def variance(group: str):
        return F.try_divide(share(group) * (1 - share(group)), F.col(f"{group}_users"))

    uplift, error = share("pilot") - share("control"), 1.96 * F.sqrt(variance("pilot") + variance("control"))
    return counts.select("*", uplift.alias("uplift"), (uplift - error).alias("uplift_low"), (uplift + error).alias("uplift_high"))

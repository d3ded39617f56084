"""Segment scores, segment assignment, labels and perks.

A segment model is an ordered list of segments.  Each segment's score is a weighted sum of
terms (an indicator or a numeric column), optionally multiplied by a gate and raised to a
power.  The order matters: it is the tie-break order when two scores are equal.  The default
model holds the eight segments of the original scoring, term by term; all arithmetic is in
doubles, terms are added left to right, and nothing is rounded before the maximum is taken, so
ties and near-ties resolve exactly as they did originally.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.functions.numbers import nan_to_null
from voyagelens.runtime import one_row

ColumnFn = Callable[[Settings], Column]


@dataclass(frozen=True)
class Term:
    weight: float
    value: ColumnFn          # returns a double column (indicators are 1.0 / 0.0)


@dataclass(frozen=True)
class Segment:
    name: str
    terms: tuple[Term, ...]
    gate: ColumnFn | None = None
    exponent: float | None = None

    @property
    def column(self) -> str:
        return f"score_{self.name}"


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def _ind(cond: Column) -> Column:
    """1.0 when the condition holds, 0.0 when it fails or is NULL."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def _seats() -> Column:
    return _d("avg_sum_seats_not_canceled")


def _rooms() -> Column:
    return _d("avg_sum_rooms_not_canceled")


def _business_nights(s: Settings) -> Column:
    # Originally the total kept nights is tested for 1..4; corrected uses the mean nights.
    if s.corrected:
        return _ind(_d("avg_sum_nights_not_canceled").between(1.0, 4.0))
    return _ind(F.col("sum_nights_not_canceled").isin(1, 2, 3, 4))


def _weekday_share(s: Settings) -> Column:
    # Originally the ratio is truncated to an integer, so only a ratio of 1.00 counts.
    r = _d("ratio_during_week_trip_to_all")
    return r if s.corrected else F.floor(r).cast("double")


DEFAULT_SEGMENTS: tuple[Segment, ...] = (
    Segment("young_budget_travellers", (
        Term(1 / 3, lambda s: _ind(F.col("age") < 20)),
        Term(1 / 3, lambda s: _ind(_seats() <= 2)),
    )),
    Segment("window_shopper", (
        Term(1.0, lambda s: _ind((F.col("trips_booked_all") == 0)
                                 | (F.col("trips_booked_all") == F.col("trips_booked_canceled")))),
    )),
    Segment("family_on_vacation", (
        Term(0.40, lambda s: _ind(F.col("has_children_clean") == 1)),
        Term(0.30, lambda s: _ind(_seats() >= 4)),
        Term(0.30, lambda s: _ind(_rooms() >= 2)),
    )),
    Segment("premium_booker", (
        Term(0.5, lambda s: _d("ratio_premium_hotels_flights_booked_to_all")),
        Term(0.5, lambda s: F.col("ratio_trips_booked_without_discount_to_total")),
    )),
    Segment("vip", (
        Term(0.2, lambda s: F.col("cancellation_rate_inv")),
        Term(0.8, lambda s: F.col("minmax_log_sum_total_trip_price_after_discount_after_cancel")),
    ), exponent=1.2),
    Segment("business_booker", (
        Term(0.4, lambda s: _ind(_seats() == 1)),
        Term(0.4, lambda s: _ind(_rooms() == 1)),
        Term(0.1, _business_nights),
        Term(0.1, _weekday_share),
    ), gate=lambda s: _ind(F.col("age").between(20, 60))),
    Segment("weekend_tripper", (
        Term(0.2, lambda s: _ind(_seats() <= 2)),
        Term(0.2, lambda s: _ind(_rooms() == 1)),
        Term(0.6, lambda s: _d("ratio_weekend_trip_to_all")),
    )),
    Segment("groups", (
        Term(0.4, lambda s: _ind(_seats() > 5)),
        Term(0.4, lambda s: _ind(_rooms() >= 2)),
        Term(0.2, lambda s: _ind(_d("avg_sum_nights_not_canceled") > 5)),
    )),
)

SCORE_COLUMNS = [seg.column for seg in DEFAULT_SEGMENTS]
HELPER_COLUMNS = ["ratio_trips_booked_without_discount_to_total", "log_sum_total_trip_price_after_discount_after_cancel",
                  "minmax_log_sum_total_trip_price_after_discount_after_cancel", "cancellation_rate_inv"]


def segment_score(seg: Segment, settings: Settings) -> Column:
    total = None
    for term in seg.terms:
        part = term.value(settings).cast("double") * F.lit(float(term.weight))
        total = part if total is None else total + part
    if seg.gate is not None:
        total = total * seg.gate(settings)
    if seg.exponent is not None:
        total = F.pow(total, F.lit(float(seg.exponent)))
    return nan_to_null(total)


def complement_ratios(users: DataFrame) -> DataFrame:
    """1 minus the already rounded discount share and cancellation rate (doubles)."""
    return users.withColumns({
        "ratio_trips_booked_without_discount_to_total":
            F.lit(1.0) - _d("ratio_trips_booked_with_discount_to_total"),
        "cancellation_rate_inv": F.lit(1.0) - _d("cancellation_rate"),
    })


def log_spend(users: DataFrame) -> DataFrame:
    """Natural log of spend; NULL for NULL or non-positive spend (log 0 has no finite value)."""
    spend = _d("sum_total_trip_price_after_discount_after_cancel")
    return users.withColumn("log_sum_total_trip_price_after_discount_after_cancel",
                            F.when(spend > 0, F.log(spend)))


def minmax_scale(users: DataFrame, col: str, out: str) -> DataFrame:
    """(x - min) / (max - min) over all rows; NULL stays NULL, a constant column gives 0.

    The minimum and maximum are one global aggregate, inlined as literals.
    """
    bounds = one_row(users.agg(F.min(col).alias("lo"), F.max(col).alias("hi")))
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return users.withColumn(out, F.lit(None).cast("double"))
    # x * scale + offset with scale = 1 / (max - min) and offset = -min * scale: the usual
    # min-max scaler arithmetic, so results agree with it to the last bit.
    span = hi - lo
    scale = 1.0 / span if span != 0 else 1.0
    offset = 0.0 - lo * scale
    x = F.col(col).cast("double")
    return users.withColumn(out, x * F.lit(scale) + F.lit(offset))


def score_users(users: DataFrame, settings: Settings,
                segments: tuple[Segment, ...] = DEFAULT_SEGMENTS) -> DataFrame:
    """Add the helper columns and one ``score_<segment>`` column per segment."""
    df = (complement_ratios(users)
          .transform(log_spend)
          .transform(lambda d: minmax_scale(d, "log_sum_total_trip_price_after_discount_after_cancel",
                                            "minmax_log_sum_total_trip_price_after_discount_after_cancel")))
    return df.withColumns({seg.column: segment_score(seg, settings) for seg in segments})


def assign_segments(scored: DataFrame, segments: tuple[Segment, ...] = DEFAULT_SEGMENTS) -> DataFrame:
    """``final_group``: the segment with the highest score; NULL scores are skipped and the first
    segment in model order wins a tie."""
    scores = F.array(*[F.col(seg.column) for seg in segments])
    names = F.array(*[F.lit(seg.name) for seg in segments])
    position = F.array_position(scores, F.array_max(scores))
    return scored.withColumn("final_group", F.when(position > 0, F.element_at(names, position.cast("int"))))


def segment_labels(assigned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``label`` from the perk catalogue, falling back to the segment key."""
    labels = catalog.select(F.col("segment").alias("final_group"), "label")
    return (assigned.join(labels, "final_group", "left")
            .withColumn("label", F.coalesce(F.col("label"), F.col("final_group"))))


def segment_perks(assigned: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id``, ``final_group`` and the segment's ``perk`` (NULL for an unknown segment)."""
    perks = catalog.select(F.col("segment").alias("final_group"), "perk")
    return assigned.select("user_id", "final_group").join(perks, "final_group", "left").select(
        "user_id", "final_group", "perk")

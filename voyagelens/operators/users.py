"""User-level rollup of the session mart: attributes, counts, sums, price tiers and ratios.

The numeric measures are one ``groupBy("user_id")`` over the session mart with map-side
partial aggregation (a hot user costs one partial row per task).  Demographics are joined
afterwards from the users table, one row per user, instead of being carried through the
aggregation as ``max`` over strings, which would force a sort-based aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.functions.dates import completed_years, elapsed_days_rounded, symbolic_interval_days
from voyagelens.functions.flags import flag01
from voyagelens.functions.numbers import MONEY, rounded_integer_ratio, rounded_ratio
from voyagelens.operators.sessions import TRIP_MARK

ATTRIBUTE_COLUMNS = ["user_id", "age", "gender", "is_married", "has_children_clean", "home_country", "home_city",
                     "home_airport", "sign_up_date", "signed_up_days", "last_booking_date"]
SESSION_METRIC_COLUMNS = ["sessions_cnt", "sessions_browsing_cnt", "sessions_canceling_cnt", "sessions_booking_cnt",
                          "page_clicks_total", "page_clicks_clicks_browsing", "page_clicks_canceling",
                          "page_clicks_booking", "sessions_with_discount_offer_cnt", "session_duration_sec",
                          "sum_days_between_booking_and_departure"]
BOOKING_METRIC_COLUMNS = ["trips_booked_all", "trips_booked_canceled", "trips_booked_not_canceled",
                          "flights_booked_not_canceled", "return_flights_booked_not_canceled",
                          "hotels_booked_not_canceled", "trips_booked_with_discount_not_canceled",
                          "trips_booked_without_discount_not_canceled", "cnt_last_minute_bookings_not_canceled",
                          "cnt_weekend_trips_not_canceled", "cnt_is_during_week_trip",
                          "sum_travel_duration_days_not_canceled", "days_between_booking_and_departure_not_canceled"]
HOTEL_METRIC_COLUMNS = ["sum_nights_not_canceled", "sum_rooms_not_canceled",
                        "sum_total_hotel_price_before_discount_before_canceled",
                        "sum_total_hotel_price_after_discount_before_canceled",
                        "sum_total_hotel_price_after_discount_after_canceled"]
HOTEL_TIER_COLUMNS = ["cnt_hotel_booking_cheap", "cnt_hotel_booking_premium"]
FLIGHT_METRIC_COLUMNS = ["sum_seats_not_canceled", "sum_checked_bags_not_canceled",
                         "sum_flight_distance_km_not_canceled",
                         "sum_total_flight_price_before_discount_before_canceled",
                         "sum_total_flight_price_after_discount_before_canceled",
                         "sum_total_flight_price_after_discount_after_canceled"]
FLIGHT_TIER_COLUMNS = ["cnt_flight_booking_cheap", "cnt_flight_booking_premium"]
SPEND_COLUMNS = ["sum_total_trip_price_before_discount_before_cancel",
                 "sum_total_trip_price_after_discount_before_cancel",
                 "sum_total_trip_price_after_discount_after_cancel"]
AGE_BAND_COLUMNS = ["is_age_below20", "is_age_between_20_and_60", "is_age_above60"]
RATIO_COLUMNS = ["cancellation_rate", "sessions_per_booking", "avg_sum_seats_not_canceled",
                 "avg_sum_nights_not_canceled", "avg_sum_rooms_not_canceled", "avg_flight_distance",
                 "avg_sum_days_between_booking_and_departure", "ratio_trips_booked_with_discount_to_total",
                 "avg_total_hotel_price_after_discount_after_canceled",
                 "avg_sum_total_flight_price_per_seat_after_discount_after_canceled",
                 "avg_sum_checked_bags_not_canceled", "ratio_hotel_to_flight_trips",
                 "ratio_during_week_trip_to_all", "ratio_weekend_trip_to_all",
                 "ratio_cheap_hotels_flights_booked_to_all", "ratio_premium_hotels_flights_booked_to_all"]

ROLLUP_COLUMNS = (ATTRIBUTE_COLUMNS + SESSION_METRIC_COLUMNS + BOOKING_METRIC_COLUMNS + HOTEL_METRIC_COLUMNS
                  + HOTEL_TIER_COLUMNS + FLIGHT_METRIC_COLUMNS + FLIGHT_TIER_COLUMNS + SPEND_COLUMNS)
USER_MART_COLUMNS = ROLLUP_COLUMNS + AGE_BAND_COLUMNS + RATIO_COLUMNS


# What the rollup reads of a session, besides its id.
MEASURED_COLUMNS = [
    "user_id", "trip_id", "trip_is_canceled", "session_start", "page_clicks", "flight_discount_clean",
    "hotel_discount_clean", "flight_booked_clean", "hotel_booked_clean", "cancellation_clean", "seats",
    "return_flight_booked_clean", "checked_bags", "nights_clean", "rooms", "days_between_booking_and_departure",
    "is_last_minute_booking", "session_duration_sec", "session_category", "travel_duration_days", "flight_distance_km",
    "total_hotel_price_before_discount_before_canceled", "total_hotel_price_after_discount_before_canceled",
    "total_hotel_price_after_discount_after_canceled", "hotel_price_per_room_after_discount_after_canceled",
    "total_flight_price_before_discount_before_canceled", "total_flight_price_after_discount_before_canceled",
    "total_flight_price_after_discount_after_canceled", "flight_price_per_seat_per_km_after_discount_after_canceled",
    "is_weekend_trip", "is_during_week_trip"]


def measured_sessions(features: DataFrame) -> DataFrame:
    """The part of session features with marked trips that :func:`user_measures` reads, with a user's sessions together.

    Sessions and trips are only counted, so short marks replace their long ids.  With neighbouring sessions each
    task of the rollup passes on about one row per user instead of one per session; a hot user's
    sessions are split over several tasks.
    """
    def mark(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.lit("-")).alias(name)

    others = [c for c in MEASURED_COLUMNS if c != "trip_id"]
    return features.select(mark("session_id"), mark("trip_id"), *others, TRIP_MARK).hint("rebalance", "user_id")


def live(col: str) -> Column:
    """Sum of ``col`` over rows of trips never cancelled, other rows adding 0.

    NULL when every such value is NULL and no row is cancelled, 0 once a cancelled row exists;
    this is deliberately not a filtered sum.
    """
    return F.sum(F.when(F.col("trip_is_canceled") == 0, F.col(col)).otherwise(F.lit(0)))


def _count_when(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _sum_when(cond: Column, col: str) -> Column:
    return F.sum(F.when(cond, F.col(col)).otherwise(F.lit(0)))


def session_metric_aggs() -> list[Column]:
    cat = F.col("session_category")
    offered = (F.col("flight_discount_clean") == 1) | (F.col("hotel_discount_clean") == 1)
    return [
        F.count("session_id").alias("sessions_cnt"),
        _count_when(cat == "browsing").alias("sessions_browsing_cnt"),
        _count_when(cat == "canceling").alias("sessions_canceling_cnt"),
        _count_when(cat == "booking").alias("sessions_booking_cnt"),
        F.sum("page_clicks").cast("long").alias("page_clicks_total"),
        _sum_when(cat == "browsing", "page_clicks").cast("long").alias("page_clicks_clicks_browsing"),
        _sum_when(cat == "canceling", "page_clicks").cast("long").alias("page_clicks_canceling"),
        _sum_when(cat == "booking", "page_clicks").cast("long").alias("page_clicks_booking"),
        _count_when(offered).alias("sessions_with_discount_offer_cnt"),
        F.sum("session_duration_sec").alias("session_duration_sec"),
        F.sum("days_between_booking_and_departure").cast("long").alias("sum_days_between_booking_and_departure"),
    ]


def trip_count_aggs(marked: bool = False) -> list[Column]:
    """``marked`` sessions carry ``TRIP_MARK``, whose sum needs no shuffle of trip ids."""
    trip = F.col("trip_id").isNotNull()
    return [
        (F.sum(TRIP_MARK) if marked else F.count_distinct("trip_id")).alias("trips_booked_all"),
        _count_when(trip & (F.col("cancellation_clean") == 1)).alias("trips_booked_canceled"),
        _count_when(trip & (F.col("trip_is_canceled") == 0)).alias("trips_booked_not_canceled"),
    ]


def booking_metric_aggs(marked: bool = False) -> list[Column]:
    kept_trip = F.col("trip_id").isNotNull() & (F.col("trip_is_canceled") == 0)
    any_discount = (F.col("flight_discount_clean") == 1) | (F.col("hotel_discount_clean") == 1)
    no_discount = (F.col("flight_discount_clean") == 0) & (F.col("hotel_discount_clean") == 0)
    return trip_count_aggs(marked) + [
        live("flight_booked_clean").cast("long").alias("flights_booked_not_canceled"),
        F.sum(F.when(F.col("trip_is_canceled") == 0, F.coalesce("return_flight_booked_clean", F.lit(0)))
              .otherwise(F.lit(0))).cast("long").alias("return_flights_booked_not_canceled"),
        live("hotel_booked_clean").cast("long").alias("hotels_booked_not_canceled"),
        _count_when(any_discount & kept_trip).alias("trips_booked_with_discount_not_canceled"),
        _count_when(no_discount & kept_trip).alias("trips_booked_without_discount_not_canceled"),
        live("is_last_minute_booking").cast("long").alias("cnt_last_minute_bookings_not_canceled"),
        live("is_weekend_trip").cast("long").alias("cnt_weekend_trips_not_canceled"),
        live("is_during_week_trip").cast("long").alias("cnt_is_during_week_trip"),
        live("travel_duration_days").cast("long").alias("sum_travel_duration_days_not_canceled"),
        live("days_between_booking_and_departure").cast("long")
        .alias("days_between_booking_and_departure_not_canceled"),
    ]


def hotel_metric_aggs() -> list[Column]:
    return [
        live("nights_clean").cast("long").alias("sum_nights_not_canceled"),
        live("rooms").cast("long").alias("sum_rooms_not_canceled"),
        F.sum("total_hotel_price_before_discount_before_canceled").cast(MONEY)
        .alias("sum_total_hotel_price_before_discount_before_canceled"),
        F.sum("total_hotel_price_after_discount_before_canceled").cast(MONEY)
        .alias("sum_total_hotel_price_after_discount_before_canceled"),
        F.sum("total_hotel_price_after_discount_after_canceled").cast(MONEY)
        .alias("sum_total_hotel_price_after_discount_after_canceled"),
    ]


def flight_metric_aggs() -> list[Column]:
    return [
        live("seats").cast("long").alias("sum_seats_not_canceled"),
        live("checked_bags").cast("long").alias("sum_checked_bags_not_canceled"),
        live("flight_distance_km").cast("double").alias("sum_flight_distance_km_not_canceled"),
        F.sum("total_flight_price_before_discount_before_canceled").cast(MONEY)
        .alias("sum_total_flight_price_before_discount_before_canceled"),
        F.sum("total_flight_price_after_discount_before_canceled").cast(MONEY)
        .alias("sum_total_flight_price_after_discount_before_canceled"),
        F.sum("total_flight_price_after_discount_after_canceled").cast(MONEY)
        .alias("sum_total_flight_price_after_discount_after_canceled"),
    ]


def price_tier_aggs(thresholds: dict) -> list[Column]:
    """Bookings strictly below the cheap or above the premium threshold (thresholds as literals)."""
    room = F.col("hotel_price_per_room_after_discount_after_canceled").cast("double")
    seat_km = F.col("flight_price_per_seat_per_km_after_discount_after_canceled").cast("double")

    def lit(name):
        return F.lit(thresholds.get(name)).cast("double")

    return [
        _count_when(room < lit("p20_hotel_price_per_room_after_discount_after_canceled")).alias("cnt_hotel_booking_cheap"),
        _count_when(room > lit("p80_hotel_price_per_room_after_discount_after_canceled")).alias("cnt_hotel_booking_premium"),
        _count_when(seat_km < lit("p20_flight_price_per_seat_per_km_after_discount_after_canceled"))
        .alias("cnt_flight_booking_cheap"),
        _count_when(seat_km > lit("p80_flight_price_per_seat_per_km_after_discount_after_canceled"))
        .alias("cnt_flight_booking_premium"),
    ]


def spend_columns(settings: Settings) -> dict:
    """Hotel + flight totals.  Originally NULL when either side is NULL, so a user who only ever
    buys one product has no spend; ``corrected`` counts a missing side as 0."""
    pairs = {
        "sum_total_trip_price_before_discount_before_cancel":
            ("sum_total_hotel_price_before_discount_before_canceled",
             "sum_total_flight_price_before_discount_before_canceled"),
        "sum_total_trip_price_after_discount_before_cancel":
            ("sum_total_hotel_price_after_discount_before_canceled",
             "sum_total_flight_price_after_discount_before_canceled"),
        "sum_total_trip_price_after_discount_after_cancel":
            ("sum_total_hotel_price_after_discount_after_canceled",
             "sum_total_flight_price_after_discount_after_canceled"),
    }
    out = {}
    for name, (h, f) in pairs.items():
        if settings.corrected:
            expr = F.when(F.col(h).isNull() & F.col(f).isNull(), F.lit(None)).otherwise(
                F.coalesce(F.col(h), F.lit(0)) + F.coalesce(F.col(f), F.lit(0)))
        else:
            expr = F.col(h) + F.col(f)
        out[name] = expr.cast(MONEY)
    return out


def last_booking_agg(settings: Settings) -> Column:
    """Latest start of a session without a cancelled trip; ``corrected`` takes kept booking sessions only."""
    kept_start = F.when(F.col("trip_is_canceled") == 0, F.col("session_start"))
    if settings.corrected:
        kept_start = F.when((F.col("trip_is_canceled") == 0) & F.col("trip_id").isNotNull()
                            & (F.col("cancellation_clean") == 0), F.col("session_start"))
    return F.max(kept_start).alias("last_booking_date")


def user_measures(mart: DataFrame, thresholds: dict, settings: Settings) -> DataFrame:
    """One aggregation of the session mart per user: all counts, sums and price tiers, and the last booking time."""
    rolled = mart.groupBy("user_id").agg(
        last_booking_agg(settings),
        *session_metric_aggs(), *booking_metric_aggs(TRIP_MARK in mart.columns), *hotel_metric_aggs(), *flight_metric_aggs(),
        *price_tier_aggs(thresholds))
    return rolled.withColumns(spend_columns(settings))


def user_attributes(users: DataFrame, settings: Settings, last_session_date) -> DataFrame:
    """Per user: age, demographics, home place, sign-up date and tenure in days.

    Tenure is measured up to ``last_session_date`` (the latest session end of the cohort) as a
    symbolic calendar interval (see :func:`symbolic_interval_days`); ``corrected`` uses elapsed
    days.
    """
    ref = F.lit(last_session_date).cast("timestamp_ntz")
    tenure = (elapsed_days_rounded(ref, "sign_up_date") if settings.corrected
              else symbolic_interval_days(ref, "sign_up_date"))
    return users.select(
        "user_id",
        completed_years("birthdate", settings.as_of).alias("age"),
        "gender",
        flag01("married").alias("is_married"),
        flag01("has_children").alias("has_children_clean"),
        "home_country", "home_city", "home_airport", "sign_up_date",
        tenure.alias("signed_up_days"))


def age_bands(df: DataFrame) -> DataFrame:
    """0/1 flags below 20, 20 to 60 inclusive, above 60; a NULL age gives three zeros."""
    age = F.col("age")
    return df.withColumns({
        "is_age_below20": F.when(age < 20, 1).otherwise(0),
        "is_age_between_20_and_60": F.when(age.between(20, 60), 1).otherwise(0),
        "is_age_above60": F.when(age > 60, 1).otherwise(0),
    })


def user_ratios(df: DataFrame, settings: Settings) -> DataFrame:
    """Sixteen ratios rounded half away from zero to 2 places; 0 for a zero or NULL divisor.

    ``sessions_per_booking`` alone stays NULL without trips.  Where the original definitions
    are inconsistent they are kept by default: mean lead time divides a sum that includes
    cancelled bookings by kept trips, mean hotel price divides total spend by nights and then by
    rooms, and mean bags is an integer division.  ``corrected`` fixes all three.
    """
    c = F.col
    trips = "trips_booked_not_canceled"
    flights = "flights_booked_not_canceled"
    hotels = "hotels_booked_not_canceled"
    lead_sum = ("days_between_booking_and_departure_not_canceled" if settings.corrected
                else "sum_days_between_booking_and_departure")
    spend = ("sum_total_hotel_price_after_discount_after_canceled" if settings.corrected
             else "sum_total_trip_price_after_discount_after_cancel")
    nights = c("sum_nights_not_canceled")
    rooms = c("sum_rooms_not_canceled")
    hotel_price = rounded_ratio(spend, nights.cast("decimal(19,0)") * rooms)
    bags = (rounded_ratio("sum_checked_bags_not_canceled", flights) if settings.corrected
            else rounded_integer_ratio("sum_checked_bags_not_canceled", flights))
    both = c(hotels) + c(flights)
    return df.withColumns({
        "cancellation_rate": rounded_ratio("trips_booked_canceled", "trips_booked_all"),
        "sessions_per_booking": rounded_ratio("sessions_cnt", "trips_booked_all", default=None),
        "avg_sum_seats_not_canceled": rounded_ratio("sum_seats_not_canceled", flights),
        "avg_sum_nights_not_canceled": rounded_ratio("sum_nights_not_canceled", hotels),
        "avg_sum_rooms_not_canceled": rounded_ratio("sum_rooms_not_canceled", hotels),
        "avg_flight_distance": rounded_ratio("sum_flight_distance_km_not_canceled", flights),
        "avg_sum_days_between_booking_and_departure": rounded_ratio(lead_sum, trips),
        "ratio_trips_booked_with_discount_to_total": rounded_ratio("trips_booked_with_discount_not_canceled", trips),
        "avg_total_hotel_price_after_discount_after_canceled": hotel_price,
        "avg_sum_total_flight_price_per_seat_after_discount_after_canceled":
            rounded_ratio("sum_total_flight_price_after_discount_after_canceled", "sum_seats_not_canceled"),
        "avg_sum_checked_bags_not_canceled": bags,
        "ratio_hotel_to_flight_trips": rounded_ratio(hotels, flights),
        "ratio_during_week_trip_to_all": rounded_ratio("cnt_is_during_week_trip", trips),
        "ratio_weekend_trip_to_all": rounded_ratio("cnt_weekend_trips_not_canceled", trips),
        "ratio_cheap_hotels_flights_booked_to_all":
            rounded_ratio(c("cnt_hotel_booking_cheap") + c("cnt_flight_booking_cheap"), both),
        "ratio_premium_hotels_flights_booked_to_all":
            rounded_ratio(c("cnt_hotel_booking_premium") + c("cnt_flight_booking_premium"), both),
    })


def user_mart(mart: DataFrame, users: DataFrame, settings: Settings, thresholds: dict,
              last_session_date) -> DataFrame:
    """The 72-column user mart: rollup, attributes, age bands and ratios, one row per cohort user."""
    measures = user_measures(mart, thresholds, settings)
    attrs = user_attributes(users, settings, last_session_date)
    joined = measures.join(attrs, "user_id", "left")
    return joined.transform(age_bands).transform(lambda d: user_ratios(d, settings)).select(*USER_MART_COLUMNS)

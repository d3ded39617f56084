"""Session enrichment and session-level features.

A session is enriched with its user's profile and its trip's flight and hotel, flags are
recoded to 1/0/NULL, invalid hotel nights are repaired, and twenty features are derived:
timing, category, distance, prices before and after discount and cancellation, and trip-type
flags.  Definitions follow the original model exactly; the few places where that model is
evidently wrong are switchable with ``Settings.corrected`` and documented on each feature.

Physical plan: the user join is keyed on ``user_id`` (adaptive execution splits the hot
user's partition or broadcasts a small users table); only rows that carry a trip are shuffled
on ``trip_id`` for the product joins and the per-trip cancellation window, so browsing rows,
which all share the NULL key, never meet in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyagelens.config import Settings
from voyagelens.functions.dates import (completed_years, seconds_between, weekday,
                                        weekday_only_trip, whole_days)
from voyagelens.functions.flags import flag01, indicator, is_false, is_true
from voyagelens.functions.geo import EARTH_RADIUS_KM, haversine_central_angle
from voyagelens.functions.numbers import MONEY
from voyagelens.operators.quantiles import lower_median
from voyagelens.runtime import one_row

SESSION_FLAGS = ["flight_discount", "hotel_discount", "flight_booked", "hotel_booked", "cancellation"]

USER_PROFILE_COLUMNS = ["age", "gender", "married_clean", "has_children_clean", "home_country", "home_city",
                        "home_airport", "home_airport_lat", "home_airport_lon", "sign_up_date"]

FLIGHT_COLUMNS = ["origin_airport", "destination", "destination_airport", "seats", "return_flight_booked_clean",
                  "departure_time", "return_time", "checked_bags", "trip_airline", "destination_airport_lat",
                  "destination_airport_lon", "flight_price_before_discount_before_cancel"]

HOTEL_COLUMNS = ["hotel_name", "nights", "rooms", "check_in_time", "check_out_time",
                 "hotel_price_per_room_night_usd"]

# Column order of the enriched session table (43 columns).
ENRICHED_COLUMNS = (
    ["session_id", "user_id", "trip_id", "trip_is_canceled", "session_start", "session_end", "page_clicks",
     "flight_discount_clean", "flight_discount_amount", "hotel_discount_clean", "hotel_discount_amount",
     "flight_booked_clean", "hotel_booked_clean", "cancellation_clean"]
    + USER_PROFILE_COLUMNS
    + FLIGHT_COLUMNS
    + ["hotel_name", "nights", "nights_clean", "rooms", "check_in_time", "check_out_time",
       "hotel_price_per_room_night_usd"]
)

# The twenty derived session features, in order.
FEATURE_COLUMNS = [
    "days_between_booking_and_departure", "is_last_minute_booking", "session_duration_sec", "session_category",
    "trip_is_cancelled", "travel_duration_days", "flight_distance_km",
    "total_hotel_price_before_discount_before_canceled", "total_hotel_price_after_discount_before_canceled",
    "total_hotel_price_after_discount_after_canceled", "hotel_price_per_room_after_discount_after_canceled",
    "total_flight_price_before_discount_before_canceled", "total_flight_price_after_discount_before_canceled",
    "total_flight_price_after_discount_after_canceled", "flight_price_per_seat_after_discount_after_canceled",
    "flight_price_per_seat_per_km_after_discount_after_canceled", "is_weekend_trip", "last_session_date",
    "is_booking_with_discount_offered_not_canceled", "is_during_week_trip",
]

# 1 on one session of each user's trip and 0 on the others, so that a sum counts trips; only on request.
TRIP_MARK = "is_first_of_trip"

THRESHOLD_COLUMNS = [
    "p20_flight_price_per_seat_per_km_after_discount_after_canceled",
    "p80_flight_price_per_seat_per_km_after_discount_after_canceled",
    "p20_hotel_price_per_room_after_discount_after_canceled",
    "p80_hotel_price_per_room_after_discount_after_canceled",
]

_FLIGHT_TYPES = {
    "origin_airport": T.StringType(), "destination": T.StringType(), "destination_airport": T.StringType(),
    "seats": T.IntegerType(), "return_flight_booked_clean": T.IntegerType(),
    "departure_time": T.TimestampNTZType(), "return_time": T.TimestampNTZType(),
    "checked_bags": T.IntegerType(), "trip_airline": T.StringType(),
    "destination_airport_lat": T.DoubleType(), "destination_airport_lon": T.DoubleType(),
    "flight_price_before_discount_before_cancel": T.DecimalType(12, 2),
}
_HOTEL_TYPES = {
    "hotel_name": T.StringType(), "nights": T.IntegerType(), "rooms": T.IntegerType(),
    "check_in_time": T.TimestampNTZType(), "check_out_time": T.TimestampNTZType(),
    "hotel_price_per_room_night_usd": T.DecimalType(12, 2),
}


# ---------------------------------------------------------------------------------------------
# Inputs


def encode_session_flags(sessions: DataFrame) -> DataFrame:
    """Add ``<flag>_clean`` (1, 0 or NULL) for the five session flags."""
    return sessions.withColumns({f"{c}_clean": flag01(c) for c in SESSION_FLAGS})


def user_profile(users: DataFrame, settings: Settings) -> DataFrame:
    """Per user: age on ``settings.as_of``, recoded family flags and home place."""
    return users.select(
        "user_id",
        completed_years("birthdate", settings.as_of).alias("age"),
        "gender",
        flag01("married").alias("married_clean"),
        flag01("has_children").alias("has_children_clean"),
        "home_country", "home_city", "home_airport", "home_airport_lat", "home_airport_lon", "sign_up_date")


def flight_side(flights: DataFrame) -> DataFrame:
    return flights.select(
        "trip_id", "origin_airport", "destination", "destination_airport", "seats",
        flag01("return_flight_booked").alias("return_flight_booked_clean"),
        "departure_time", "return_time", "checked_bags", "trip_airline",
        "destination_airport_lat", "destination_airport_lon",
        F.col("base_fare_usd").alias("flight_price_before_discount_before_cancel"))


def hotel_side(hotels: DataFrame) -> DataFrame:
    return hotels.select(
        "trip_id", "hotel_name", "nights", "rooms", "check_in_time", "check_out_time",
        F.col("hotel_per_room_usd").alias("hotel_price_per_room_night_usd"))


# ---------------------------------------------------------------------------------------------
# Statistics


def median_nights_no_return(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row: lower median of positive hotel nights on booking sessions without a return flight.

    Rows: de-duplicated sessions with a trip, cancellation false and hotel_booked true, joined to
    their hotel row (nights > 0) and to their flight row if any, where the return time is NULL.
    Covers all users, not only the cohort.
    """
    booked = (sessions.where(F.col("trip_id").isNotNull() & is_false("cancellation") & is_true("hotel_booked"))
              .select("trip_id"))
    rows = (booked
            .join(hotels.where(F.col("nights") > 0).select("trip_id", "nights"), "trip_id")
            .join(flights.select("trip_id", "return_time"), "trip_id", "left")
            .where(F.col("return_time").isNull()))
    return lower_median(rows, "nights").withColumnRenamed("median", "median_nights_no_return_flight")


def browsing_cancel_flag(sessions: DataFrame, settings: Settings) -> int:
    """Cancellation status shared by all rows without a trip.

    Originally the per-trip window also formed one group of all rows whose trip is NULL, so a
    single browsing row carrying a cancel flag marked every browsing row as cancelled.  That is
    reproduced here from a one-row aggregate instead of a window over the NULL key; with
    ``corrected`` browsing rows are simply not cancelled.
    """
    if settings.corrected:
        return 0
    row = one_row(sessions.where(F.col("trip_id").isNull())
                  .agg(F.max(is_true("cancellation").cast("int")).alias("flag")))
    return int(row["flag"] or 0)


# ---------------------------------------------------------------------------------------------
# Enrichment


def _trip_mark(e: DataFrame) -> list[str]:
    return [TRIP_MARK] if TRIP_MARK in e.columns else []


def _nights_clean(median_nights: int | None) -> F.Column:
    booked = F.col("trip_id").isNotNull() & (F.col("cancellation_clean") == 0)
    repaired = (F.when(F.col("return_flight_booked_clean") == 1,
                       whole_days("departure_time", "return_time"))
                .when(~(F.col("return_flight_booked_clean") == 1).eqNullSafe(True),
                      F.lit(median_nights).cast("int")))
    return F.when((F.col("nights") <= 0) & booked, repaired).otherwise(F.col("nights")).cast("int")


def enrich_sessions(sessions: DataFrame, flights: DataFrame, hotels: DataFrame, settings: Settings, *,
                    users: DataFrame | None = None, members: DataFrame | None = None,
                    median_nights: int | None = None, browsing_canceled: int = 0, mark_trips: bool = False) -> DataFrame:
    """The 43-column enriched session table.

    ``sessions`` must be de-duplicated.  ``users`` may be omitted when no output needs the
    profile (its columns are then NULL).  ``members`` holds finished profiles, one row per user, and
    keeps only the sessions of these users; store it before, so that the join can split a hot user's
    sessions.  ``median_nights`` repairs invalid nights of trips
    without a return flight; ``browsing_canceled`` is the status given to rows without a trip
    (see :func:`browsing_cancel_flag`).  ``mark_trips`` adds ``TRIP_MARK``, found where the sessions of
    a trip are together anyway.
    """
    s = encode_session_flags(sessions)
    if members is not None:
        s = s.join(members.select("user_id", *USER_PROFILE_COLUMNS), "user_id")
    elif users is not None:
        s = s.join(user_profile(users, settings), "user_id", "left")
    else:
        s = s.withColumns({
            "age": F.lit(None).cast("int"), "gender": F.lit(None).cast("string"),
            "married_clean": F.lit(None).cast("int"), "has_children_clean": F.lit(None).cast("int"),
            "home_country": F.lit(None).cast("string"), "home_city": F.lit(None).cast("string"),
            "home_airport": F.lit(None).cast("string"), "home_airport_lat": F.lit(None).cast("double"),
            "home_airport_lon": F.lit(None).cast("double"), "sign_up_date": F.lit(None).cast("date")})

    trip_rows = (s.where(F.col("trip_id").isNotNull())
                 .join(flight_side(flights), "trip_id", "left")
                 .join(hotel_side(hotels), "trip_id", "left"))
    if mark_trips:
        place = F.row_number().over(Window.partitionBy("trip_id", "user_id").orderBy("session_id"))
        trip_rows = trip_rows.withColumn(TRIP_MARK, (place == 1).cast("int"))
    trip_rows = trip_rows.withColumn("trip_is_canceled",
                                     F.max(F.when(is_true("cancellation"), 1).otherwise(0))
                                     .over(Window.partitionBy("trip_id")))
    product_nulls = {c: F.lit(None).cast(t) for c, t in {**_FLIGHT_TYPES, **_HOTEL_TYPES}.items()}
    browse_rows = (s.where(F.col("trip_id").isNull())
                   .withColumns(product_nulls)
                   .withColumn("trip_is_canceled", F.lit(int(browsing_canceled))))
    if mark_trips:
        browse_rows = browse_rows.withColumn(TRIP_MARK, F.lit(0))
    enriched = trip_rows.unionByName(browse_rows)
    enriched = enriched.withColumn("nights_clean", _nights_clean(median_nights))
    return enriched.select(*ENRICHED_COLUMNS, *_trip_mark(enriched))


# ---------------------------------------------------------------------------------------------
# Features


def _booked() -> F.Column:
    return (F.col("cancellation_clean") == 0) & F.col("trip_id").isNotNull()


def _kept() -> F.Column:
    return (F.col("trip_is_canceled") == 0) & F.col("trip_id").isNotNull()


def _share_kept(amount: str) -> F.Column:
    return F.lit(1) - F.coalesce(F.col(amount), F.lit(0).cast("decimal(3,2)"))


def booking_lead_time(e: DataFrame, settings: Settings) -> DataFrame:
    """Days from the end of a booking session to departure, and the last-minute flag.

    ``days_between_booking_and_departure`` is NULL except on booking rows.
    ``is_last_minute_booking`` is 1 when that lead time is at most ``last_minute_days``
    (negative lead times included) and NULL otherwise, never 0.
    """
    lead = whole_days("session_end", "departure_time")
    return e.withColumns({
        "days_between_booking_and_departure": F.when(_booked(), lead),
        "is_last_minute_booking": F.when(_booked() & (lead <= settings.last_minute_days), F.lit(1)),
    })


def session_duration(e: DataFrame) -> DataFrame:
    return e.withColumn("session_duration_sec", seconds_between("session_start", "session_end"))


def session_category_expr() -> F.Column:
    trip = F.col("trip_id").isNotNull()
    c = F.col("cancellation_clean")
    return (F.when((c == 0) & trip, "booking")
            .when((c == 1) & trip, "canceling")
            .when((c == 0) & ~trip, "browsing")
            .otherwise("no category"))


def classify_sessions(e: DataFrame) -> DataFrame:
    """booking / canceling / browsing / no category (cancel flag without trip, or NULL flag)."""
    return e.withColumn("session_category", session_category_expr())


def travel_duration(e: DataFrame) -> DataFrame:
    return e.withColumn("travel_duration_days", whole_days("departure_time", "return_time"))


def flight_distance(e: DataFrame) -> DataFrame:
    """Haversine km from the user's home airport to the trip's destination airport."""
    angle = haversine_central_angle("home_airport_lat", "home_airport_lon",
                                    "destination_airport_lat", "destination_airport_lon")
    return e.withColumn("flight_distance_km", F.lit(EARTH_RADIUS_KM) * angle)


def hotel_prices(e: DataFrame) -> DataFrame:
    """Gross, net and retained hotel prices and the discounted room rate (decimal(38,4)).

    gross = rate x rooms x nights_clean and net = gross x (1 - discount) on booking rows;
    retained (same formula as net) and the room rate x (1 - discount) on rows of trips never
    cancelled.  A NULL discount amount counts as 0 whatever the discount flag says.
    """
    rate = F.col("hotel_price_per_room_night_usd")
    has_rate = rate.isNotNull()
    discounted_rate = rate * _share_kept("hotel_discount_amount")
    net = discounted_rate * F.col("rooms") * F.col("nights_clean")
    return e.withColumns({
        "total_hotel_price_before_discount_before_canceled":
            F.when(_booked() & has_rate, rate * F.col("rooms") * F.col("nights_clean")).cast(MONEY),
        "total_hotel_price_after_discount_before_canceled": F.when(_booked() & has_rate, net).cast(MONEY),
        "total_hotel_price_after_discount_after_canceled": F.when(_kept() & has_rate, net).cast(MONEY),
        "hotel_price_per_room_after_discount_after_canceled":
            F.when(_kept() & has_rate, discounted_rate).cast(MONEY),
    })


def flight_prices(e: DataFrame) -> DataFrame:
    """Gross, net and retained fare (the fare covers every seat), decimal(38,4)."""
    fare = F.col("flight_price_before_discount_before_cancel")
    has_fare = fare.isNotNull()
    net = fare * _share_kept("flight_discount_amount")
    return e.withColumns({
        "total_flight_price_before_discount_before_canceled": F.when(_booked() & has_fare, fare).cast(MONEY),
        "total_flight_price_after_discount_before_canceled": F.when(_booked() & has_fare, net).cast(MONEY),
        "total_flight_price_after_discount_after_canceled": F.when(_kept() & has_fare, net).cast(MONEY),
    })


def flight_unit_prices(e: DataFrame, settings: Settings) -> DataFrame:
    """Discounted fare per seat, and the fare "per seat-km" as originally defined.

    The original expression lacks parentheses: fare / 6371 * 2 * asin(...) / seats * (1 - d),
    which is the per-seat price times km / 6371^2 and so grows with distance.  That is kept by
    default; ``corrected`` divides the per-seat price by km.  Zero seats give NULL instead of a
    division error.  Both are doubles.
    """
    fare = F.col("flight_price_before_discount_before_cancel")
    guard = _kept() & fare.isNotNull()
    seats = F.when(F.col("seats") != 0, F.col("seats"))
    share = _share_kept("flight_discount_amount")
    per_seat = F.try_divide(fare.cast("decimal(38,10)"), seats) * share
    angle = haversine_central_angle("home_airport_lat", "home_airport_lon",
                                    "destination_airport_lat", "destination_airport_lon")
    if settings.corrected:
        km = F.lit(EARTH_RADIUS_KM) * angle
        per_km = F.try_divide(per_seat.cast("double"), F.when(km != 0, km))
    else:
        per_km = (fare.cast("double") / F.lit(EARTH_RADIUS_KM) * angle
                  / seats.cast("double") * share.cast("double"))
    return e.withColumns({
        "flight_price_per_seat_after_discount_after_canceled": F.when(guard, per_seat).cast("double"),
        "flight_price_per_seat_per_km_after_discount_after_canceled": F.when(guard, per_km).cast("double"),
    })


def weekend_trip_flag(e: DataFrame, settings: Settings) -> DataFrame:
    """1 for booking rows whose flight leaves on a Saturday and returns 1 or 2 whole days later.

    The original test meant Friday or Saturday but, with day numbers 6 and 7 on a 0-6 scale,
    only matched Saturday; ``corrected`` adds Friday.
    """
    days = F.lit([5] if not settings.corrected else [4, 5])
    cond = (_booked() & whole_days("departure_time", "return_time").isin(1, 2)
            & F.array_contains(days, weekday("departure_time")))
    return e.withColumn("is_weekend_trip", indicator(cond))


def weekday_trip_flag(e: DataFrame) -> DataFrame:
    """1 when departure and return are Monday-Friday with no weekend day between (no booking guard)."""
    return e.withColumn("is_during_week_trip", indicator(weekday_only_trip("departure_time", "return_time")))


def discounted_booking_flag(e: DataFrame) -> DataFrame:
    """1 on booking rows of trips never cancelled that were offered any discount."""
    offered = (F.col("hotel_discount_clean") == 1) | (F.col("flight_discount_clean") == 1)
    return e.withColumn("is_booking_with_discount_offered_not_canceled",
                        indicator(_kept() & (F.col("cancellation_clean") == 0) & offered))


def trip_cancelled_second_spelling(e: DataFrame) -> DataFrame:
    """``trip_is_cancelled``: like ``trip_is_canceled`` but always 0 for rows without a trip."""
    return e.withColumn("trip_is_cancelled",
                        F.when(F.col("trip_id").isNotNull(), F.col("trip_is_canceled")).otherwise(F.lit(0)))


def session_features(e: DataFrame, settings: Settings, last_session_date=None) -> DataFrame:
    """All twenty features on an enriched session table (63 columns)."""
    f = (e.transform(lambda d: booking_lead_time(d, settings))
         .transform(session_duration)
         .transform(classify_sessions)
         .transform(trip_cancelled_second_spelling)
         .transform(travel_duration)
         .transform(flight_distance)
         .transform(hotel_prices)
         .transform(flight_prices)
         .transform(lambda d: flight_unit_prices(d, settings))
         .transform(lambda d: weekend_trip_flag(d, settings))
         .withColumn("last_session_date", F.lit(last_session_date).cast("timestamp_ntz"))
         .transform(discounted_booking_flag)
         .transform(weekday_trip_flag))
    return f.select(*ENRICHED_COLUMNS, *FEATURE_COLUMNS, *_trip_mark(e))


def discount_amounts(mart: DataFrame, settings: Settings) -> DataFrame:
    """Money given away per session: hotel gross - net, and fare - retained fare.

    The retained fare is NULL for cancelled trips, and so is the flight amount; the ``corrected``
    setting subtracts the net from the gross fare like the hotel side.
    """
    flight = (F.col("total_flight_price_before_discount_before_canceled")
              - F.col("total_flight_price_after_discount_before_canceled") if settings.corrected
              else F.col("flight_price_before_discount_before_cancel")
              - F.col("total_flight_price_after_discount_after_canceled"))
    return mart.withColumns({
        "total_hotel_discount_before_canceled":
            (F.col("total_hotel_price_before_discount_before_canceled")
             - F.col("total_hotel_price_after_discount_before_canceled")).cast(MONEY),
        "total_flight_discount_before_canceled":
            flight.cast(MONEY),
    })

"""Declared schemas of the raw inputs.

Inputs are read with these schemas instead of inference so that a file with a
drifted type fails at load rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)
_SHARE = T.DecimalType(3, 2)

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("married", T.BooleanType()),
    T.StructField("has_children", T.BooleanType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("home_airport", T.StringType()),
    T.StructField("home_airport_lat", T.DoubleType()),
    T.StructField("home_airport_lon", T.DoubleType()),
    T.StructField("sign_up_date", T.DateType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("session_start", _TS),
    T.StructField("session_end", _TS),
    T.StructField("page_clicks", T.IntegerType()),
    T.StructField("flight_discount", T.BooleanType()),
    T.StructField("flight_discount_amount", _SHARE),
    T.StructField("hotel_discount", T.BooleanType()),
    T.StructField("hotel_discount_amount", _SHARE),
    T.StructField("flight_booked", T.BooleanType()),
    T.StructField("hotel_booked", T.BooleanType()),
    T.StructField("cancellation", T.BooleanType()),
])

FLIGHTS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("origin_airport", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("return_flight_booked", T.BooleanType()),
    T.StructField("departure_time", _TS),
    T.StructField("return_time", _TS),
    T.StructField("checked_bags", T.IntegerType()),
    T.StructField("trip_airline", T.StringType()),
    T.StructField("destination_airport_lat", T.DoubleType()),
    T.StructField("destination_airport_lon", T.DoubleType()),
    T.StructField("base_fare_usd", _MONEY),
])

HOTELS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("nights", T.IntegerType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("check_in_time", _TS),
    T.StructField("check_out_time", _TS),
    T.StructField("hotel_per_room_usd", _MONEY),
])

PERK_CATALOG = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("perk", T.StringType()),
])

RAW_TABLES = {
    "users": USERS,
    "sessions": SESSIONS,
    "flights": FLIGHTS,
    "hotels": HOTELS,
}

ALL_TABLES = {**RAW_TABLES, "perk_catalog": PERK_CATALOG}

# Column that identifies a row of each raw table.
TABLE_KEYS = {
    "users": "user_id",
    "sessions": "session_id",
    "flights": "trip_id",
    "hotels": "trip_id",
    "perk_catalog": "segment",
}

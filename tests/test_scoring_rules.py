"""Every weight, threshold and gate of the segment scores, with values worked out by hand.

The users are made up for the tests: one plain user whom no rule favours, changed in a value or two.
"""

import pytest

from voyagelens.config import Settings
from voyagelens.operators import scoring as S

PLAIN = {
    "age": 30, "has_children_clean": 0, "trips_booked_all": 4, "trips_booked_canceled": 1, "sum_nights_not_canceled": 9,
    "avg_sum_seats_not_canceled": 3.0, "avg_sum_rooms_not_canceled": 1.5, "avg_sum_nights_not_canceled": 5.0,
    "ratio_during_week_trip_to_all": 0.5, "ratio_weekend_trip_to_all": 0.0, "ratio_premium_hotels_flights_booked_to_all": 0.0,
    "ratio_trips_booked_without_discount_to_total": 0.0, "cancellation_rate_inv": 0.0,
    "minmax_log_sum_total_trip_price_after_discount_after_cancel": 0.0,
}
SEATS, ROOMS, NIGHTS = "avg_sum_seats_not_canceled", "avg_sum_rooms_not_canceled", "avg_sum_nights_not_canceled"
TOTAL_NIGHTS, WEEKDAYS, WEEKENDS = "sum_nights_not_canceled", "ratio_during_week_trip_to_all", "ratio_weekend_trip_to_all"
PREMIUM, FULL_PRICE = "ratio_premium_hotels_flights_booked_to_all", "ratio_trips_booked_without_discount_to_total"
KEPT, SPEND = "cancellation_rate_inv", "minmax_log_sum_total_trip_price_after_discount_after_cancel"

CASES = [
    *[(segment.name, {}, 0) for segment in S.DEFAULT_SEGMENTS],
    ("young_budget_travellers", {"age": 19}, 1 / 3), ("young_budget_travellers", {"age": 20}, 0),
    ("young_budget_travellers", {"age": None}, 0), ("young_budget_travellers", {SEATS: 2.0}, 1 / 3),
    ("young_budget_travellers", {SEATS: 2.01}, 0), ("young_budget_travellers", {"age": 19, SEATS: 2.0}, 2 / 3),
    ("window_shopper", {"trips_booked_all": 0}, 1), ("window_shopper", {"trips_booked_canceled": 4}, 1),
    ("window_shopper", {"trips_booked_canceled": 3}, 0),
    ("family_on_vacation", {"has_children_clean": 1}, 0.4), ("family_on_vacation", {"has_children_clean": None}, 0),
    ("family_on_vacation", {SEATS: 4.0}, 0.3), ("family_on_vacation", {SEATS: 3.99}, 0),
    ("family_on_vacation", {ROOMS: 2.0}, 0.3), ("family_on_vacation", {ROOMS: 1.99}, 0),
    ("premium_booker", {PREMIUM: 0.4}, 0.2), ("premium_booker", {FULL_PRICE: 0.6}, 0.3),
    ("vip", {KEPT: 1.0}, 0.2 ** 1.2), ("vip", {SPEND: 0.5}, 0.4 ** 1.2), ("vip", {KEPT: 1.0, SPEND: 1.0}, 1),
    ("vip", {KEPT: 1.0, SPEND: None}, None),
    ("business_booker", {SEATS: 1.0}, 0.4), ("business_booker", {SEATS: 1.01}, 0), ("business_booker", {ROOMS: 1.0}, 0.4),
    ("business_booker", {ROOMS: 1.01}, 0), ("business_booker", {TOTAL_NIGHTS: 0}, 0), ("business_booker", {TOTAL_NIGHTS: 1}, 0.1),
    ("business_booker", {TOTAL_NIGHTS: 4}, 0.1), ("business_booker", {TOTAL_NIGHTS: 5}, 0), ("business_booker", {WEEKDAYS: 1.0}, 0.1),
    ("business_booker", {WEEKDAYS: 0.99}, 0), ("business_booker", {SEATS: 1.0, "age": 19}, 0),
    ("business_booker", {SEATS: 1.0, "age": 20}, 0.4), ("business_booker", {SEATS: 1.0, "age": 60}, 0.4),
    ("business_booker", {SEATS: 1.0, "age": 61}, 0), ("business_booker", {SEATS: 1.0, "age": None}, 0),
    ("weekend_tripper", {SEATS: 2.0}, 0.2), ("weekend_tripper", {SEATS: 2.01}, 0), ("weekend_tripper", {ROOMS: 1.0}, 0.2),
    ("weekend_tripper", {ROOMS: 1.01}, 0), ("weekend_tripper", {WEEKENDS: 0.5}, 0.3),
    ("groups", {SEATS: 5.01}, 0.4), ("groups", {SEATS: 5.0}, 0), ("groups", {ROOMS: 2.0}, 0.4), ("groups", {ROOMS: 1.99}, 0),
    ("groups", {NIGHTS: 5.01}, 0.2), ("groups", {NIGHTS: 5.0}, 0),
]
CORRECTED = [
    ("business_booker", {}, 0.05), ("business_booker", {WEEKDAYS: 0.0, NIGHTS: 1.0}, 0.1), ("business_booker", {WEEKDAYS: 0.0, NIGHTS: 0.99}, 0),
    ("business_booker", {WEEKDAYS: 0.0, NIGHTS: 4.0}, 0.1), ("business_booker", {WEEKDAYS: 0.0, NIGHTS: 4.01}, 0),
]


@pytest.mark.parametrize("settings, cases", [(Settings(), CASES), (Settings(corrected=True), CORRECTED)], ids=["default", "corrected"])
def test_scores_on_both_sides_of_every_threshold(spark, settings, cases):
    kinds = {int: "long", float: "double"}
    schema = ", ".join(["at int", *[f"{name} {kinds[type(value)]}" for name, value in PLAIN.items()]])
    users = spark.createDataFrame([(at, *(PLAIN | change).values()) for at, (_, change, _) in enumerate(cases)], schema)
    scored = users.select("at", *[S.segment_score(s, settings).alias(s.name) for s in S.DEFAULT_SEGMENTS]).collect()
    for row in scored:
        name, change, expected = cases[row["at"]]
        assert row[name] == (None if expected is None else pytest.approx(expected, abs=1e-12)), (name, change)


def test_perks_follow_the_segment(spark):
    catalog = spark.createDataFrame([("vip", "VIP", "free night"), ("groups", "Groups", "group rate")], "segment string, label string, perk string")
    users = spark.createDataFrame([(1, "groups"), (2, "vip"), (3, "unlisted"), (4, None)], "user_id long, final_group string")
    found = {row["user_id"]: row["perk"] for row in S.segment_perks(users, catalog).collect()}
    assert found == {1: "group rate", 2: "free night", 3: None, 4: None}

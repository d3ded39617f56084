"""End-to-end plans: cohort session mart, user mart, scores and segments.

Shuffle budget of the full segmentation (sessions are the only fact-sized input):

1. de-duplication, keyed on ``session_id``;
2. cohort membership and activity, a partially aggregated row per user, joined to the profiles and
   stored;
3. one join of the sessions with that table on ``user_id``, which both selects and describes them
   (adaptive execution broadcasts a small table or splits the hot user's partition);
4. product joins and the per-trip cancellation window on ``trip_id``, for rows with a trip only;
5. the features that the user mart needs, dealt by user, so that
6. the user rollup, partially aggregated before its shuffle, moves about one row per user.

The session mart is staged once as Parquet in the shared work folder, because the price
thresholds and the rollup both read it; everything downstream of the rollup is per user.
Global statistics (median nights, last session end, thresholds, spend bounds) are single-row
aggregates inlined as literals, so they broadcast for free and let Catalyst fold them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.operators import cohort as C
from voyagelens.operators import scoring as S
from voyagelens.operators import sessions as SX
from voyagelens.operators import users as U
from voyagelens.operators.quantiles import exact_percentiles
from voyagelens.runtime import one_row, stage
from voyagelens.sources.tables import TravelTables


@dataclass
class SessionMart:
    """The cohort session table with all features, and the statistics it was built with."""
    frame: DataFrame
    median_nights: int | None
    browsing_canceled: int
    last_session_date: object
    thresholds: dict = field(default_factory=dict)

    @property
    def with_thresholds(self) -> DataFrame:
        """The 67-column session mart: features plus the four price thresholds."""
        return self.frame.withColumns({k: F.lit(v).cast("double") for k, v in self.thresholds.items()})


def clean_sessions(tables: TravelTables, staged: bool = True) -> DataFrame:
    """De-duplicated sessions, staged once when several jobs of a run read them.

    One shuffle and one write replace a de-duplication shuffle in every job that reads the
    sessions (median nights, cohort statistics, enrichment).
    """
    if tables.deduplicated:
        return tables.sessions
    s = C.deduplicate_sessions(tables.sessions)
    return stage(s, "sessions-clean", "zstd") if staged else s


def with_clean_sessions(tables: TravelTables) -> TravelTables:
    """The tables with stored, de-duplicated sessions, for jobs that build several marts from them."""
    return replace(tables, sessions=clean_sessions(tables), deduplicated=True)


def median_nights(tables: TravelTables, sessions: DataFrame | None = None) -> int | None:
    s = sessions if sessions is not None else C.deduplicate_sessions(tables.sessions)
    return one_row(SX.median_nights_no_return(s, tables.flights, tables.hotels))["median_nights_no_return_flight"]


def cohort_session_rows(tables: TravelTables, settings: Settings) -> DataFrame:
    """De-duplicated sessions of cohort users."""
    s = C.deduplicate_sessions(tables.sessions)
    members = C.active_cohort(C.deduplicate_sessions(tables.sessions, ["session_id", "user_id", "session_start"]), settings)
    return C.cohort_sessions(s, stage(members.select("user_id"), "cohort"), settings)


def cohort_members(tables: TravelTables, settings: Settings, sessions: DataFrame) -> DataFrame:
    """One stored row per cohort user with profile and activity, which both selects and describes their sessions."""
    profile = SX.user_profile(tables.users, settings)
    return stage(C.cohort_activity(sessions, settings).join(profile, "user_id", "left"), "cohort-members")


def price_thresholds(features: DataFrame, settings: Settings) -> dict:
    """Cheap and premium cut points of the seat-km price and the room price (exact, interpolated)."""
    probs = [settings.cheap_quantile, settings.premium_quantile]
    measures = ["flight_price_per_seat_per_km_after_discount_after_canceled",
                "hotel_price_per_room_after_discount_after_canceled"]
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("m")
    ).select("m.measure", "m.value")
    rows = {r["measure"]: r for r in exact_percentiles(long, "value", probs, keys=["measure"])}
    out = {}
    for m in measures:
        r = rows.get(m, {})
        # Column names keep the p20 / p80 prefixes whatever cut points the settings choose.
        out[f"p20_{m}"] = r.get("p0")
        out[f"p80_{m}"] = r.get("p1")
    return {k: out[k] for k in SX.THRESHOLD_COLUMNS}


def cohort_features(tables: TravelTables, settings: Settings, *, staged: bool = True, with_flights: bool = True,
                    with_hotels: bool = True, mark_trips: bool = False) -> SessionMart:
    """Cohort sessions enriched with profile, products, repairs and the twenty features; no price thresholds.

    Leave out the products that an output does not need: their columns are then NULL and their tables unread.
    """
    sessions = clean_sessions(tables, staged)
    members = cohort_members(tables, settings, sessions)
    rows = C.sessions_since(sessions, settings) if settings.corrected else sessions
    med = median_nights(tables, sessions) if with_hotels else None
    stats = one_row(members.agg(F.max("last_session_end").alias("last_session_date"),
                                F.max("browsing_canceled").alias("browsing_canceled")))
    browsing = 0 if settings.corrected else int(stats["browsing_canceled"] or 0)
    enriched = SX.enrich_sessions(rows, *_products(tables, with_flights, with_hotels), settings, members=members,
                                  median_nights=med, browsing_canceled=browsing, mark_trips=mark_trips)
    features = SX.session_features(enriched, settings, stats["last_session_date"])
    return SessionMart(features, med, browsing, stats["last_session_date"])


def _products(tables: TravelTables, with_flights: bool, with_hotels: bool) -> tuple[DataFrame, DataFrame]:
    """Flights and hotels; a table left out is empty, so that Spark drops its join from the plan."""
    return (tables.flights if with_flights else tables.flights.limit(0),
            tables.hotels if with_hotels else tables.hotels.limit(0))


def build_session_mart(tables: TravelTables, settings: Settings, *, staged: bool = True,
                       for_users: bool = False) -> SessionMart:
    """All cohort features with the price thresholds found in them.

    ``for_users`` keeps only what the user mart needs, in the order in which it rolls up cheaply.
    """
    mart = cohort_features(tables, settings, staged=staged, mark_trips=for_users)
    if for_users:
        mart.frame = U.measured_sessions(mart.frame)
    if staged:
        mart.frame = stage(mart.frame, "session-features", "zstd")
    mart.thresholds = price_thresholds(mart.frame, settings)
    return mart


def build_user_mart(tables: TravelTables, settings: Settings, mart: SessionMart | None = None) -> DataFrame:
    """The 72-column user mart of the cohort."""
    m = mart or build_session_mart(tables, settings, for_users=True)
    return U.user_mart(m.frame, tables.users, settings, m.thresholds, m.last_session_date)


def build_scored_users(tables: TravelTables, settings: Settings, *, staged: bool = True,
                       segments=S.DEFAULT_SEGMENTS, mart: SessionMart | None = None) -> DataFrame:
    """User mart + helper columns + eight scores + ``final_group``.

    The user mart is staged before scoring because scoring runs a global min/max job and the
    reports read the result several times; it is one row per cohort user.  ``mart`` reuses an
    already built session mart.
    """
    users = build_user_mart(tables, settings, mart)
    if staged:
        users = stage(users, "user-mart")
    scored = S.score_users(users, settings, segments)
    ordered = (U.USER_MART_COLUMNS
               + ["score_young_budget_travellers", "score_window_shopper", "score_family_on_vacation",
                  "ratio_trips_booked_without_discount_to_total", "score_premium_booker",
                  "log_sum_total_trip_price_after_discount_after_cancel",
                  "minmax_log_sum_total_trip_price_after_discount_after_cancel", "cancellation_rate_inv"]
               + [seg.column for seg in segments if seg.column not in (
                   "score_young_budget_travellers", "score_window_shopper", "score_family_on_vacation",
                   "score_premium_booker")])
    return S.assign_segments(scored.select(*ordered), segments)


def all_session_features(tables: TravelTables, settings: Settings, *, with_users: bool = False,
                         with_flights: bool = True, with_hotels: bool = True,
                         repair_nights: bool = True) -> DataFrame:
    """Features for every de-duplicated session of every user (no cohort filter).

    Only the joins an output needs are planned: the user profile for distances, the product
    rows for what describes them, and the median-nights job only when nights are repaired.
    """
    repair = repair_nights and with_hotels
    sessions = clean_sessions(tables, staged=repair)
    med = median_nights(tables, sessions) if repair else None
    enriched = SX.enrich_sessions(sessions, *_products(tables, with_flights, with_hotels), settings,
                                  users=tables.users if with_users else None, median_nights=med)
    return SX.session_features(enriched, settings, None)

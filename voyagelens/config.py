"""Job settings.

All thresholds that shape a result are explicit here rather than buried in the
code, so a run is reproducible (the age reference date in particular must not
drift with the wall clock).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Settings:
    # Sessions starting on or after this instant decide cohort membership.
    cutoff: dt.datetime = dt.datetime(2023, 1, 5)
    # A user joins the cohort with strictly more than this many sessions since the cutoff.
    min_sessions_exclusive: int = 7
    # Reference date for ages.
    as_of: dt.date = dt.date(2025, 7, 9)
    # A booking is last-minute when departure is at most this many whole days away.
    last_minute_days: int = 14
    # Cut points for cheap and premium prices.
    cheap_quantile: float = 0.2
    premium_quantile: float = 0.8
    # Ranks a returned threshold may be off by, as a share of the values, for approximate thresholds.
    approx_rank_error: float = 0.01
    # Absolute correlation above which a score pair counts as strong.
    strong_correlation: float = 0.3
    # False reproduces the original definitions exactly, quirks included; True applies the fixes
    # documented next to each quirk (filter sessions by the cutoff too, 0 for browsing rows'
    # cancel status, per-km price as a true division, Friday weekend departures, and so on).
    corrected: bool = False
    # Tables smaller than this many rows may be broadcast when a join needs them.
    extra: dict = field(default_factory=dict)

    def with_(self, **kwargs) -> "Settings":
        return replace(self, **kwargs)


DEFAULT = Settings()

"""voyagelens: travel-booking analytics and customer segmentation on Spark.

From raw ``sessions``, ``users``, ``flights`` and ``hotels`` tables the library
selects the active cohort, repairs bad values, prices every session net of
discounts and cancellations, rolls sessions up to one row per user, scores every
user against eight weighted segments, assigns the best segment and its perk, and
produces monthly trends, segment profiles, correlations, distributions and
data-quality counts.  Every step is a function from DataFrames to a DataFrame so
Catalyst sees one declarative plan.
"""

from voyagelens.config import Settings

__all__ = ["Settings"]

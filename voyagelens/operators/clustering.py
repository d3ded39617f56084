"""Behavioural clustering of cohort users with distributed k-means (Spark MLlib).

An alternative to the rule-based segments: users are clustered on standardised behaviour
features, so segments can be compared with data-driven groups.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTER_FEATURES = [
    "age", "trips_booked_not_canceled", "cancellation_rate", "avg_sum_seats_not_canceled",
    "avg_sum_rooms_not_canceled", "avg_sum_nights_not_canceled", "avg_flight_distance",
    "ratio_trips_booked_with_discount_to_total", "ratio_during_week_trip_to_all", "ratio_weekend_trip_to_all",
    "ratio_cheap_hotels_flights_booked_to_all", "ratio_premium_hotels_flights_booked_to_all",
    "log_sum_total_trip_price_after_discount_after_cancel",
]


def kmeans_clusters(users: DataFrame, k: int = 8, seed: int = 42, features=CLUSTER_FEATURES) -> DataFrame:
    """``(user_id, cluster, final_group)``: k-means on standardised features.

    Missing values are imputed before scaling: a missing feature becomes 0, and for age and
    spend, which are missing for a reason, an extra 0/1 indicator records the gap.
    """
    prepared = users
    inputs = []
    for c in features:
        prepared = prepared.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        inputs.append(f"_f_{c}")
        if c in ("age", "log_sum_total_trip_price_after_discount_after_cancel"):
            prepared = prepared.withColumn(f"_m_{c}", F.col(c).isNull().cast("double"))
            inputs.append(f"_m_{c}")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(prepared)
    cols = ["user_id", "cluster"] + (["final_group"] if "final_group" in users.columns else [])
    return model.transform(prepared).select(*cols)

"""DataFrame-to-DataFrame operators: cohort, trips, session features, user rollup,
scoring, reports, distributions, statistics and data quality."""

"""tripfold: trip-feed analytics on Spark.

Reads raw origin-destination trip lines, validates and types them, rounds trip
times to days, merges same-day trips whose ends are close together, loads the
result into a run-stamped snowflake warehouse on Parquet, and answers questions
about regions, providers and runs with DataFrames.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

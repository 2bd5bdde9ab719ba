"""Spark-native analytics for app-marketplace listing exports.

The library reads raw listing exports (CSV lines, Parquet tables or a change
feed), profiles and cleans them with built-in Spark expressions, and answers
the standard listing reports as lazy DataFrames.  Nothing here collects rows
to the driver: every job is a Spark plan that partitions and shuffles its work.
"""

__version__ = "0.1.0"

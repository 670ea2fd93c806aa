"""obslake: a Spark-native lakehouse for hourly weather observations.

Raw JSON documents landed in a bucket are unpacked into typed hourly rows,
checked against quality rules, deduplicated to the newest row per station
hour and published as a date-partitioned Parquet fact with a location
dimension and a quality report.  Reports, coverage checks, skew profiles,
compaction, ingestion and streaming jobs are built on the same DataFrames.
"""

__version__ = "0.1.0"

"""fxpulse: forex and crypto market data on Spark.

Turns landed rate snapshots into a daily rate table with cross rates and
day-over-day changes, validates live price ticks and enriches them with a
trailing mean, and answers the dashboard, monitoring and repair queries over
the same tables. Every operator takes and returns DataFrames; jobs read and
write partitioned Parquet.
"""

__version__ = "0.1.0"

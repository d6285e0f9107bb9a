"""tillwise: retail demand and stock-planning analytics on Spark.

The package turns landed JSON feeds of store sales, economic indicators and
climate data into stored tables, models, marts, feature views, data-quality
reports and dashboard tables.  Every job is a function from DataFrames (or a
data folder) to a DataFrame, built from Spark's own operators so that Catalyst
plans it and the work spreads over the cluster.

Sub-packages:

- ``sources``   reading raw tables and parsing the JSON payloads
- ``functions`` column expressions (labels, flags, safe arithmetic)
- ``operators`` reusable DataFrame operators (windows, latest-per-key,
                upserts, type-2 history, quantiles, data-quality checks)
- ``plans``     the jobs: loads, models, marts, checks, reports, forecasts
- ``streaming`` incremental loads and rollups with Structured Streaming
"""

__version__ = "0.1.0"

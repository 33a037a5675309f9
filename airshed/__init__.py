"""airshed: air-quality snapshot analytics as composable PySpark DataFrame jobs.

The package turns fetched feed snapshots (JSON documents or flat export rows)
into a cleaned long table, a wide station-hour table, a star schema and city
roll-ups, and serves the dashboard's drill-down queries from those tables.

Layout:

- ``airshed.functions``: native Column expressions (parsing, keys, scoring).
- ``airshed.sources``: landing writer, file scans, raw loading, flat exports.
- ``airshed.operators``: deduplication, flattening, pivot, star schema,
  roll-ups, serving queries and data-quality reports.
- ``airshed.plans``: whole builds and incremental refreshes of stored layers.
- ``airshed.streaming``: Structured Streaming ingestion and roll-up upkeep.
- ``airshed.jobs``: one callable per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

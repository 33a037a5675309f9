"""Named jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the input tables as Parquet
(``snapshot_files``, ``feed_records``, ``dashboard_requests``). Jobs that land
files or store tables do so in a fresh folder under ``spark.checkpoint.dir``.

- ``airshed.jobs.flat``: jobs over the flat export (cleaning, star schema,
  roll-ups, serving, quality reports).
- ``airshed.jobs.snapshots``: jobs over fetched JSON snapshots (landing,
  scans, raw loading, deduplication, full and incremental builds).
- ``airshed.jobs.streams``: Structured Streaming ingestion and roll-up upkeep.
"""

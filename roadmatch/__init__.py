"""roadmatch: match GPS fixes to road lines at scale with Spark DataFrames.

Sub-packages:

* ``functions`` -- column expressions: units, geometry text parsing, point to
  segment distance, mesh grid arithmetic.
* ``sources``   -- readers and ingest jobs for road lines, fixes, road edits,
  benchmark result logs and shapefile folders.
* ``operators`` -- reusable DataFrame operators: tiled distance join, adaptive
  tilings, mesh build and lookup, dense dictionaries, seeded sampling, timing
  statistics, next-row as-of join.
* ``plans``     -- the named jobs a data team runs, each taking
  ``(spark, data_dir, **parameters)`` and returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingest, merge, lookup
  and statistics jobs, restartable from a checkpoint.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

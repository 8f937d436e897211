"""starloom: star-schema warehouse jobs on Spark.

The package turns raw staging extracts into typed dimensions and facts, joins
them while tolerating dirty or missing keys, and computes KPI summaries, OLAP
cubes, rollups, rankings and growth figures.  Every job is a composition of
DataFrame operators, so Catalyst plans it and the same code runs on a laptop
or on a cluster.

Layout:

* ``starloom.functions``  column expressions (lenient and strict parsing, flags)
* ``starloom.sources``    readers, writers and stored tables (Parquet, CSV)
* ``starloom.operators``  reusable DataFrame operators (conform, star joins,
  cubes, rankings, data quality, merges)
* ``starloom.plans``      the analytic and warehouse jobs built from them
* ``starloom.streaming``  incremental loads with Structured Streaming
"""

__version__ = "0.1.0"

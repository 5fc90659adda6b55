"""starweave: turn wide, denormalized extracts into star and snowflake schemas on Spark.

The library is a set of plain functions from DataFrame to DataFrame:

* ``sources``   read flat extracts (Parquet tables, raw CSV deliveries) and write CSV tables.
* ``functions`` column expressions: lenient text-to-timestamp/money/number readers, row comparison.
* ``operators`` relational building blocks: whole-row deduplication, dense surrogate keys,
  activity status, dimensions, facts, audits, top-k, previous-in-order, connected components.
* ``plans``     the jobs: the visit star model, analytics over current visits, data-quality
  reports, CSV delivery handling and publication.
* ``streaming`` Structured Streaming jobs that keep current tables up to date as rows arrive.
"""

__version__ = "0.1.0"

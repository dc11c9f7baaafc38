"""tessera: fragmented tables and spatial joins on Spark DataFrames.

The package splits tables into horizontal, vertical and spatial fragments,
audits and rebuilds them, joins points to boxes and to nearby points with a
grid equi-join, searches business records by city, category and great-circle
distance, and runs the ingest and export jobs around those operators.

Layout:

* ``functions``  -- Column builders (geometry, record lines, rating parsing).
* ``sources``    -- readers and writers (Parquet, CSV, JSON, text, snapshots).
* ``operators``  -- DataFrame-to-DataFrame operators (joins, fragments, search).
* ``plans``      -- end-to-end jobs over a folder of tables.
* ``streaming``  -- Structured Streaming versions of the ingest and count jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""End-to-end jobs over a folder of Parquet tables.

Each public function takes ``(spark, folder)`` where ``folder`` holds the
input tables as ``<name>.parquet``, runs one job and returns its result as a
DataFrame.  Jobs that store tables or files write them below a fresh run
folder under the session's shared working root (``spark.checkpoint.dir``).
"""

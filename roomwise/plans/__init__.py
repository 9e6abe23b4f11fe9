"""Complete jobs: each reads the tables of a folder and returns its result.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``.  Jobs
that publish tables write them under a fresh folder below the session's
checkpoint root and return what they wrote, read back.  Modules that can
state their result in plain SQL keep that SQL beside the job as a constant
(DuckDB dialect, tables registered as views under their own names); the
tests run both and compare.
"""

"""Read the named Parquet tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files).  Reading through
``spark.read.parquet`` keeps projection and filter pushdown: a job that uses
two columns only decodes those two column chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))

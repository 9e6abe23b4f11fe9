"""Reader for landed wide batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwise.schemas import WIDE_FILE_SCHEMA


def read_wide_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of wide batch files under ``path``, read with the declared schema.

    ``source_file`` is the file's name and ``file_row`` the row's position in
    the file, both taken from Parquet file metadata.
    """
    landed = spark.read.schema(WIDE_FILE_SCHEMA).parquet(path)
    return landed.select(F.col("_metadata.file_name").alias("source_file"),
                         F.col("_metadata.row_index").alias("file_row"),
                         *[F.col(f.name) for f in WIDE_FILE_SCHEMA.fields])



def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path, in any store that Spark reads, is a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder, hidden ones left out."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path) if f.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def read_lines(spark: SparkSession, paths: list[str], store: str) -> DataFrame:
    """Lines of text files, blank ones included: ``source_file``, ``line_no`` (from 1) and ``line``.

    A large file is read by many tasks.  Each finds the place of a line within its own
    block; the lines of the blocks before are added from their counts, so no file is
    sorted or gathered in one task.  The rows are stored in the new folder ``store``.
    """
    # The name stands as in a URL, where a plus sign is itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    read = spark.read.option("lineSep", "\n").text(paths).select(
        name.alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    read.write.parquet(store)
    placed = spark.read.schema(read.schema).parquet(store)
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("source_file", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
              .select("source_file", "block", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before")))
    return placed.join(blocks, ["source_file", "block"]).select(
        "source_file", (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")

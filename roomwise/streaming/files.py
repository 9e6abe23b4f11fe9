"""Ingest landed wide batch files exactly once into the raw zone, archiving them as processed.

The landing folder is a streaming file source read with the declared schema.
Spark's source log remembers every file it has handed out and, with
``cleanSource=archive``, moves handled files to the archive folder.  A
ledger of ingested file names adds the guarantee that a file landed again
(same name, new path) is not ingested twice; a replayed micro-batch replaces
its own raw-zone partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomwise.operators.wide import FILE_ROW_KEY
from roomwise.schemas import WIDE_FILE_SCHEMA, WIDE_SCHEMA
from roomwise.streaming.ingest import BATCH_ID, read_sink

LEDGER_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), BATCH_ID])


def wide_file_stream(spark: SparkSession, landing_dir: str, archive_dir: str | None = None,
                     max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Rows of newly landed wide files with their file name and position in the file.

    Every micro-batch takes some seconds, however little it holds.  Where many small
    files land, bound the batches by their size and not by their number of files.
    """
    reader = spark.readStream.schema(WIDE_FILE_SCHEMA)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    landed = reader.parquet(landing_dir)
    return landed.select(F.col("_metadata.file_name").alias("source_file"),
                         F.col("_metadata.row_index").alias("file_row"),
                         *[F.col(f.name) for f in WIDE_FILE_SCHEMA.fields])


def _partition_write(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def ingest_files_batch(batch: DataFrame, batch_id: int, raw_zone: str, ledger: str) -> None:
    """Copy the rows of files not ingested before into the raw zone, then record the files."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(FILE_ROW_KEY)
    done = read_sink(spark, ledger, LEDGER_SCHEMA).filter(F.col("batch_id") != F.lit(batch_id)).select("source_file")
    rows = rows.join(done, "source_file", "left_anti").persist()
    try:
        _partition_write(rows.select(*[f.name for f in WIDE_SCHEMA.fields]), raw_zone, batch_id)
        _partition_write(rows.select("source_file").distinct(), ledger, batch_id)
    finally:
        rows.unpersist()


def start_wide_ingest(stream: DataFrame, raw_zone: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    ledger = f"{checkpoint}/file_ledger"
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: ingest_files_batch(df, batch_id, raw_zone, ledger)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def archive_ingested(spark: SparkSession, landing_dir: str, archive_dir: str, checkpoint: str) -> int:
    """Move files that are in the ledger but still in the landing folder to the archive; returns how many.

    The file source archives a batch's files when the next batch begins, so those
    of a run's last batch stay behind.  Only names pass through the driver.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    landing, archive = hadoop.Path(landing_dir), hadoop.Path(archive_dir)
    fs = landing.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    landed = [f.getPath().getName() for f in fs.listStatus(landing) if f.isFile()]
    done = read_sink(spark, f"{checkpoint}/file_ledger", LEDGER_SCHEMA).join(
        spark.createDataFrame([(n,) for n in landed], "source_file string"), "source_file", "left_semi")
    names = [r.source_file for r in done.select("source_file").distinct().collect()]
    # The same place below the archive as the file source uses.
    target = hadoop.Path(archive, landing.toUri().getPath().lstrip("/"))
    fs.mkdirs(target)
    for name in names:
        place = hadoop.Path(target, name)
        if fs.exists(place):
            place = hadoop.Path(target, f"{name}.{uuid.uuid4().hex[:8]}")
        if not fs.rename(hadoop.Path(landing, name), place):
            raise OSError(f"could not archive {name}")
    return len(names)


def read_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    return spark.read.parquet(raw_zone).select(*[f.name for f in WIDE_SCHEMA.fields])

"""Load JSONL vector files from a landing folder, each file once.

The vector table is a log of loads: a load adds the vectors of the new files and
rewrites nothing.  A second table lists the loaded files.  It is written last, so a
load that broke off is done again under the same number and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwise.operators.vectors import line_rejects, parse_vector_lines, valid_records
from roomwise.schemas import VECTOR_SCHEMA
from roomwise.session import fresh_folder
from roomwise.sources.files import file_names, read_lines
from roomwise.sources.logged import COMPACT_EVERY, LoggedTable

LINE_FIELDS = [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
LOADED_SCHEMA = T.StructType([*VECTOR_SCHEMA.fields, T.StructField("load", T.LongType()), *LINE_FIELDS])
REJECTS_SCHEMA = T.StructType([*LINE_FIELDS, T.StructField("reason", T.StringType())])
FILES_SCHEMA = T.StructType([LINE_FIELDS[0], *(T.StructField(c, T.LongType())
                                               for c in ("lines", "rejected", "new_ids", "replaced_ids"))])


def _tables(spark: SparkSession, root: str) -> tuple[LoggedTable, LoggedTable, LoggedTable]:
    schemas = {"vectors": LOADED_SCHEMA, "rejects": REJECTS_SCHEMA, "files": FILES_SCHEMA}
    return tuple(LoggedTable(spark, f"{root}/{name}", schema) for name, schema in schemas.items())


def _last_loaded(rows: DataFrame) -> DataFrame:
    """The row of each id that was loaded last: by load, then file name, then line."""
    rest = [c for c in LOADED_SCHEMA.names if c != "id"]
    return (rows.groupBy("id").agg(F.max_by(F.struct(*rest), F.struct("load", "source_file", "line_no")).alias("row"))
            .select("id", *(f"row.{c}" for c in rest)))


def read_loaded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The vector table: ``id``, ``values`` and ``metadata``, one row per id."""
    return _last_loaded(_tables(spark, root)[0].read()).select(VECTOR_SCHEMA.names)


def read_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """File, line number and reason of every line that no load could use."""
    return _tables(spark, root)[1].read().drop("batch_id")


def _id_counts(valid: DataFrame, known: DataFrame) -> DataFrame:
    """Per file: ids that no earlier file has, among ``known`` or in this load, and the other ones."""
    ids = valid.select("source_file", "id").distinct()
    first = ids.groupBy("id").agg(F.min("source_file").alias("first")).join(known.select("id"), "id", "left_anti")
    new = F.coalesce(F.col("first") == F.col("source_file"), F.lit(False))
    return ids.join(first, "id", "left").groupBy("source_file").agg(
        F.count_if(new).alias("new_ids"), F.count_if(~new).alias("replaced_ids"))


def load_vector_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the files of ``folder`` that no earlier call loaded into the tables below ``root``.

    Returns one row per file of this load: its ``lines``, blank ones included, those
    ``rejected``, and the ``new_ids`` and ``replaced_ids`` of its valid lines.  Files count in
    the order of their names.  Raises ``ValueError`` and writes nothing to the tables when
    there are new files but none has a valid line.
    """
    vectors, rejects, files = _tables(spark, root)
    loaded = {r.source_file for r in files.read().select("source_file").collect()}
    new = [name for name in file_names(spark, folder) if name not in loaded]
    if not new:
        return files.read().drop("batch_id").limit(0)
    load = files.next_batch()
    scratch = fresh_folder(spark, "vector-lines")
    lines = read_lines(spark, [f"{folder}/{name}" for name in new], f"{scratch}/read")
    parse_vector_lines(lines).write.parquet(f"{scratch}/parsed")
    parsed = spark.read.parquet(f"{scratch}/parsed")
    valid = valid_records(parsed)
    if valid.isEmpty():
        raise ValueError("no valid vector record in the new files; nothing was loaded")
    counts = (parsed.groupBy("source_file").agg(F.count("*").alias("lines"), F.count("reason").alias("rejected"))
              .join(_id_counts(valid, vectors.read().where(F.col("load") < load).select("id").distinct()),
                    "source_file", "left"))
    # A file without a line has no row of its own.
    names = spark.createDataFrame([(n,) for n in new], "source_file string")
    report = names.join(counts, "source_file", "left").na.fill(0)
    vectors.log(_last_loaded(valid.withColumn("load", F.lit(load).cast("long"))), load)
    rejects.log(line_rejects(parsed), load)
    # The counts must not see the vectors just logged: they were planned on the table before.
    files.log(report, load)
    if load % COMPACT_EVERY == COMPACT_EVERY - 1:
        vectors.compact(_last_loaded)
    return spark.read.schema(FILES_SCHEMA).parquet(f"{files.root}/{files.manifest()[1]['batches'][str(load)]}")

"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.session import fresh_folder

# Texts handled at once inside a task; bounds the working arrays, not the texts.
SLICE_BYTES = 4_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it back.

    Later steps then start from files that outlive a lost executor, and never
    repeat the work behind them.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not in ``rejected``.

    The rejected keys are saved first, so the planner knows their size: it
    broadcasts a short list and shuffles a long one.
    """
    return docs.join(saved(rejected.select(key).distinct(), "rejected"), key, "left_anti").select(docs.columns)


def text_slices(batches: Iterable[pa.RecordBatch], text: int = 1,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``limit`` bytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start, before = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null is an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: dict[int, int],
                   learnable: Column) -> DataFrame:
    """A bounded training sample: ``doc_id``, ``text`` and ``mark`` of up to ``most[v]`` texts labelled ``v``.

    ``learnable`` is a condition on ``doc_id``.  The rows with the smallest id
    hashes are taken, so the sample is random with respect to content and the
    same in every run.
    """
    marks = labels.where(learnable).select("doc_id", F.col(label).cast("int").alias("mark"))
    parts = [marks.where(F.col("mark") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
             for value, limit in most.items()]
    # At most sum(most.values()) rows of two numbers, whatever the size of the tables.
    return documents.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, parts)), "doc_id")

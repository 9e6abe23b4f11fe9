"""Turn raw documents into a training mix, one saved stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before
it kept.  All but the last return the columns of ``documents``.  Documents with a null
or empty text pass the filters like clean ones, but count as copies of each other.
Repeated rows of one document stay or go together, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import saved, without
from roomwise.llm.decontamination import find_leaks
from roomwise.llm.language_id import identify_languages
from roomwise.llm.mixing import mix
from roomwise.llm.queries import TOXIC, document_evidence, fold
from roomwise.llm.simhash_dedup import near_duplicates
from roomwise.llm.toxicity import toxicity_scores
from roomwise.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text speaks against every language that is known."""
    found = identify_languages(document_evidence(docs))
    return without(docs, found.where(~F.col("accepted")).withColumnRenamed("id", "doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with words that are toxic beyond doubt."""
    scores = toxicity_scores(docs, read_table(spark, tables_dir, "labels"), fold(3) != 1)
    return without(docs, scores.where(F.col("score") >= TOXIC))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    found = near_duplicates(docs)
    return without(docs, found.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat or paraphrase a benchmark item."""
    return without(docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add how many copies of each document the mix takes; documents without a copy go."""
    plan = mix(docs).where("copies > 0").select("doc_id", "copies", "taken")
    return docs.join(plan, "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs

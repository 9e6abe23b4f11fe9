"""Complete corpus jobs ``job(spark, tables_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.decontamination import find_leaks
from roomwise.llm.hard_negatives import hard_negatives
from roomwise.llm.html_text import extract_main_text
from roomwise.llm.language_id import identify_languages, page_evidence
from roomwise.llm.license_scan import license_scan
from roomwise.llm.mixing import mix
from roomwise.llm.quality_model import quality_scores
from roomwise.llm.quality_rules import apply_quality_rules
from roomwise.llm.simhash_dedup import near_duplicates
from roomwise.llm.toxicity import toxicity_scores
from roomwise.llm.vector_search import exact_top_k
from roomwise.llm.whitening import whiten
from roomwise.sources.tables import read_table

TOXIC = 0.7
GOOD = 0.3


def fold(n: int) -> Column:
    """A document's fold out of ``n``, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that training documents repeat or paraphrase."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document, with one list of labels and a score."""
    found = license_scan(read_table(spark, tables_dir, "documents"))
    join = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", join(F.col("base_labels")).alias("base_labels"),
        join(F.concat("base_labels", "matches.label")).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0)))
        .alias("score"), "matches")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all others."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                             fold(3) != 1)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document from its text, its stated language and its source."""
    documents = read_table(spark, tables_dir, "documents")
    return identify_languages(document_evidence(documents)).withColumnRenamed("id", "doc_id")


def document_evidence(documents: DataFrame) -> DataFrame:
    """Text and language evidence of documents; a source stands for a host."""
    missing = F.lit(None).cast("string")
    return documents.select(F.col("doc_id").alias("id"), "text", F.lower("lang").alias("declared"),
                            missing.alias("suffix"), F.col("source").alias("host"), missing.alias("domain"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its text, markup, address ending and host."""
    return identify_languages(page_evidence(read_table(spark, tables_dir, "pages"))).withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from learning."""
    scores = quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                            fold(5) != 0)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies and words that a mix by source weights takes of every document."""
    return mix(read_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the four main axes of all vectors; a deviation too large for a long is null."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh stands under the next label, as a mislabelled row."""
    vectors = read_table(spark, tables_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it; a fifth of the labels is held out."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                               fold(5) != 0)

"""A stored text index of readings, searched without embedding readings again.

A text becomes a sparse unit vector with one dimension per term.  Terms are
lower-cased words and the leading digits of numbers: 33.79 gives 33, 33.7 and
33.79, so close numbers share terms.  Numbers weigh little beside words:
a question's type and place decide first, its numbers decide among those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwise.functions.columns import fixed6, is_unknown_place
from roomwise.operators.joins import bounded_broadcast
from roomwise.operators.partitioning import spread_by_key
from roomwise.operators.sentences import vector_id

# The encoder's settings; they are stored with an index and read back for its questions.
SETTINGS = {"number_weight": 0.05, "decimals": 4}
MAX_BROADCAST_TERMS = 1_000_000
# Questions answered in one pass over the index, and entries scored at once; both bound a task's memory.
QUESTIONS = 512
ENTRIES = 1_024

WORD = re.compile(r"\w*[^\W\d_]\w*")
NUMBER = re.compile(r"(?<![\w.])-?[0-9]+(?:\.[0-9]+)?(?!\w)")
ENCODED = "group long, terms array<string>, words int, scale double"


def place_text(readings: DataFrame) -> DataFrame:
    """``id``, ``sensor_type``, ``city`` and a short ``text`` of type, place, coordinates and value."""
    city = F.when(~is_unknown_place("city"), F.col("city"))
    text = F.concat_ws(" ", "sensor_type", city, fixed6("latitude"), fixed6("longitude"), fixed6("value"))
    return readings.select(vector_id().alias("id"), "sensor_type", "city", text.alias("text"))


def text_terms(text: str | None, decimals: int) -> tuple[list[str], list[str]]:
    """The different words of a text, and the leading digits of its numbers."""
    lowered = (text or "").lower()
    numbers = NUMBER.findall(lowered)
    heads = [n[:n.index(".") + 1 + d] if d else n.split(".")[0]
             for n in numbers for d in range(min(decimals, len(n) - n.index(".") - 1) + 1 if "." in n else 1)]
    return sorted(set(WORD.findall(lowered))), list(dict.fromkeys(heads))


def encoded(rows: DataFrame, number_weight: float, decimals: int) -> DataFrame:
    """Rows with their last column, a text, replaced by its terms: the first ``words`` are words, the others numbers.

    A word weighs ``scale`` and a number ``number_weight`` times that, which makes the text
    a vector of length 1.  Texts with the same words have the same ``group``.
    """
    kept = rows.schema[:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_terms(t, decimals) for t in batch.column(len(kept)).to_pylist()]
            lengths = [(len(w) + len(n) * number_weight ** 2) ** 0.5 for w, n in found]
            columns = [pa.array([" ".join(w) for w, _ in found], pa.string()), pa.array([w + n for w, n in found], pa.list_(pa.string())),
                       pa.array([len(w) for w, _ in found], pa.int32()), pa.array([1 / x if x else 0.0 for x in lengths])]
            yield pa.record_batch([*batch.columns[:-1], *columns], [*kept.names, "_words", "terms", "words", "scale"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "_words string", ENCODED.split(", ", 1)[1]])
    return rows.mapInArrow(encode, schema).withColumn("group", F.xxhash64("_words")).drop("_words")


def write_index(described: DataFrame, path: str, settings: dict | None = None) -> None:
    """Store the index of ``id``, ``text``, ``sensor_type`` and ``city`` at ``path``.

    Readings that share an id give one entry, that of the greatest row.  A small table
    describes the entries that have the same words: these words, how many entries there
    are, and the range of their weights.
    """
    settings = settings or SETTINGS
    spark = described.sparkSession
    entries = spread_by_key(described, "id").groupBy("id").agg(F.max(F.struct("text", "sensor_type", "city")).alias("e"))
    encoded(entries.select("id", "e.sensor_type", "e.city", "e.text"), **settings).sortWithinPartitions("group").write.parquet(
        f"{path}/entries")
    (spark.read.parquet(f"{path}/entries").groupBy("group")
     .agg(F.first(F.slice("terms", F.lit(1), F.col("words"))).alias("terms"), F.count("*").alias("entries"),
          F.min("scale").alias("least"), F.max("scale").alias("most")).write.parquet(f"{path}/groups"))
    spark.createDataFrame([settings]).coalesce(1).write.parquet(f"{path}/encoder")


def groups_in_reach(asked: DataFrame, groups: DataFrame, number_weight: float, k: int) -> DataFrame:
    """``request_id`` and ``group`` of every group that can hold one of the question's ``k`` best entries.

    The words that a question shares with a group bound the scores of its entries from
    below, and together with the question's numbers from above.  Groups count from the
    highest lower bound down until they hold ``k`` entries; a group whose upper bound
    stays below the last of these can't matter.
    """
    # The empty word belongs to every group, so that groups without a common word keep their bound, too.
    count = F.size("terms") - F.col("words")
    words = asked.select("request_id", "scale", (count * number_weight ** 2).alias("numbers"),
                         F.explode(F.concat(F.array(F.lit("")), F.slice("terms", F.lit(1), F.col("words")))).alias("word"))
    each = groups.select("group", "entries", "least", "most", F.explode(F.concat(F.array(F.lit("")), "terms")).alias("word"))
    common = words.join(bounded_broadcast(each, MAX_BROADCAST_TERMS), "word").groupBy(
        "request_id", "group", "entries", "least", "most", "scale", "numbers").agg(F.count_if(F.col("word") != "").alias("n"))
    low, high = F.col("n") * F.col("scale") * F.col("least"), (F.col("n") + F.col("numbers")) * F.col("scale") * F.col("most")
    order = Window.partitionBy("request_id").orderBy(F.desc("low"), "group").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("entries").over(order), F.lit(0))
    enough = F.min(F.when(F.col("before") < k, F.col("low"))).over(Window.partitionBy("request_id"))
    return (common.select("request_id", "group", "entries", low.alias("low"), high.alias("high"))
            .withColumn("before", before).withColumn("enough", enough)
            .where(F.col("high") >= F.col("enough") - 1e-9).select("request_id", "group"))


def _scored(entries: DataFrame, asked: list, number_weight: float, k: int) -> DataFrame:
    """Each task's ``k`` best entries for every question."""
    terms = sorted({t for q in asked for t in q.terms})
    place = {t: i for i, t in enumerate(terms)}
    weights = np.zeros((len(terms), len(asked)))
    for i, q in enumerate(asked):
        for j, t in enumerate(q.terms):
            weights[place[t], i] = q.scale * (1 if j < q.words else number_weight)
    requests = np.array([q.request_id for q in asked], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [pa.table({"request_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})] * len(requests)
        least = np.full(len(requests), -1.0)
        known = pa.array(terms, pa.string())
        for whole in batches:
            for at in range(0, whole.num_rows, ENTRIES):
                batch = whole.slice(at, ENTRIES)
                column, words, scale = (batch.column(c) for c in ("terms", "words", "scale"))
                lengths = pc.list_value_length(column).to_numpy()
                row = np.repeat(np.arange(len(lengths)), lengths)
                rank = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                term = pc.fill_null(pc.index_in(column.flatten(), known), -1).to_numpy()
                hit = np.flatnonzero(term >= 0)
                row, weight = row[hit], np.where(rank[hit] < words.to_numpy()[row[hit]], 1, number_weight)
                found = np.zeros((batch.num_rows, len(requests)))
                if len(hit):
                    first = np.flatnonzero(np.diff(row, prepend=-1))
                    found[row[first]] = np.add.reduceat(
                        (weight * scale.to_numpy()[row])[:, None] * weights[term[hit]], first, axis=0)
                # Rounded, so that equal scores stay equal whatever the order of their sums.
                found = found.round(12)
                for q in np.flatnonzero(found.max(axis=0, initial=-1) >= least):
                    own = np.flatnonzero(found[:, q] >= max(least[q], np.partition(found[:, q], -min(k, len(found)))[-min(k, len(found))]))
                    new = pa.table({"request_id": np.full(len(own), requests[q]), "score": found[own, q]})
                    for name in ("id", "sensor_type", "city"):
                        new = new.append_column(name, batch.column(name).take(pa.array(own)))
                    new = pa.concat_tables([best[q], new]) if len(best[q]) else new
                    best[q] = new.sort_by([("score", "descending"), ("id", "ascending")]).slice(0, k)
                    least[q] = best[q]["score"][-1].as_py() if len(best[q]) == k else -1
        for table in best:
            if len(table):
                yield from table.combine_chunks().to_batches()

    return entries.mapInArrow(score, "request_id long, score double, id string, sensor_type string, city string")


def search_index(questions: DataFrame, path: str, k: int = 5) -> DataFrame:
    """The ``k`` entries most similar to each question (``request_id``, ``query_text``), by cosine.

    Returns ``request_id``, ``rank``, ``id``, ``score``, ``sensor_type`` and ``city``; ties go to the
    smaller id.  Entries that share no term with a question score 0 and are only used when
    fewer than ``k`` others exist.  Only groups of entries that can hold a result are scored.
    """
    spark = questions.sparkSession
    settings = spark.read.parquet(f"{path}/encoder").first().asDict()
    entries, groups = (spark.read.parquet(f"{path}/{name}") for name in ("entries", "groups"))
    asked = encoded(questions.select(F.col("request_id").cast("long"), "query_text"), **settings).checkpoint()
    parts = max(1, -(-asked.count() // QUESTIONS))
    found = []
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("request_id"), F.lit(parts)) == part)
        near = groups_in_reach(own, groups, settings["number_weight"], k).select("group").distinct()
        found.append(_scored(entries.join(near, "group", "left_semi"), own.collect(), settings["number_weight"], k))
    best = Window.partitionBy("request_id").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("request_id", "rank", "id", "score", "sensor_type", "city"))

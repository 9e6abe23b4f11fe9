"""Mix sources to target weights by pivotal dependent rounding, in DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwise.llm.common import saved

# Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents or residuals that one task pairs in a row.
FAN_IN = 128
WORD = r"[^\x20\x09-\x0D]+"

UNIT = "struct<size:bigint,doc_id:bigint,whole:int,p:double>"
# One step of the pairing: the fractional parts of two units are added.  One unit
# gets the whole part of the sum (0 or 1 copy) and is done; the other keeps the
# rest.  Which one is drawn so that each unit's expected copies stay the same.
PAIR = f"""aggregate(units,
  named_struct('rest', cast(null as {UNIT}), 'done', cast(array() as array<{UNIT}>)),
  (acc, u) -> if(acc.rest is null, named_struct('rest', u, 'done', acc.done),
    element_at(transform(array(named_struct(
        's', acc.rest.p + u.p,
        'draw', shiftrightunsigned(xxhash64(acc.rest.doc_id, u.doc_id, acc.rest.size, u.size), 11) / 9007199254740992D)),
      t -> element_at(transform(array(if(t.s < 1, t.draw * t.s >= u.p, t.draw * (2 - t.s) >= 1 - u.p)),
        first_stays -> named_struct(
          'rest', named_struct(
            'size', if(first_stays, acc.rest.size, u.size),
            'doc_id', if(first_stays, acc.rest.doc_id, u.doc_id),
            'whole', if(first_stays, acc.rest.whole, u.whole),
            'p', if(t.s < 1, t.s, t.s - 1)),
          'done', concat(acc.done, array(named_struct(
            'size', if(first_stays, u.size, acc.rest.size),
            'doc_id', if(first_stays, u.doc_id, acc.rest.doc_id),
            'whole', if(first_stays, u.whole, acc.rest.whole) + if(t.s < 1, 0, 1),
            'p', 0D))))), 1)), 1)))"""


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the total size out over the sources by weight.

    Takes ``source`` and ``source_size``, one row per source.  Adds ``target``: a
    source gets at most ``most`` times its size, and what it can't take goes to the
    others by weight until nobody is above.
    """
    ranked = sizes.orderBy(F.asc_nulls_last("source")).withColumn("at", F.monotonically_increasing_id())
    ranked = saved(ranked.select("*", F.shiftright("at", 33).alias("part"),
                                 F.col("at").bitwiseAND((1 << 33) - 1).alias("nth")), "sources")
    # One row per partition of the sort.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0))
                                                    .alias("offset"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("rank", F.lit(len(weights))) + 1).cast("int"))
    weighed = saved(ranked.join(offsets, "part").withColumn("rank", F.col("nth") + F.col("offset")).select(
        "source", "source_size", (F.col("source_size") * most).alias("cap"), weight.alias("weight")), "weighed")

    total, all_weights = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (total or 0) / (all_weights or 1), 0
    while True:
        above = F.col("cap") <= F.col("weight") * F.lit(level)
        count, taken, free = weighed.agg(F.count_if(above), F.sum(F.when(above, F.col("cap"))),
                                         F.sum(F.when(~above, F.col("weight")))).first()
        if count == full or not free:
            break
        full, level = count, (total - taken) / free
    return weighed.select("source", "source_size",
                          F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Takes ``doc_id``, ``text`` and ``source``; returns one row per document with
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source), ``copies``
    and ``taken`` (words, ``copies * size``).

    Every document of a source has the same expected copies, target / source size.
    Its whole part is certain.  The fractional parts are paired: mass moves at
    random from one document to another until one of them is 0 or 1, and what is
    left of each group meets the rest of other groups in a reduction tree.  Pairs
    have similar sizes, so each source's words come close to its target.

    Draws depend on ids and sizes alone, so a rerun gives the same mix.  A document
    without words (null and blank texts too) gets 0 copies; a null source is a
    source of its own; repeated rows count each; an empty table gives no rows.
    """
    sized = saved(documents.select(F.col("doc_id").cast("long"), "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most),
                    "targets")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    planned = planned.select("doc_id", "source", "size", "source_size", "target",
                             F.when(F.col("size") > 0, copies).otherwise(0.0).alias("copies"))
    planned = planned.select("*", F.floor("copies").cast("int").alias("whole"),
                             (F.col("copies") - F.floor("copies")).alias("p"))

    n = sized.count()
    buckets = max(1, -(-n // FAN_IN))
    # Sizes of one class differ by a fifth at most.
    open_ = planned.where("p > 0").select(
        "source", F.struct("source_size", "target").alias("plan"), F.floor(4 * F.log2("size")).alias("class"),
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"), F.struct("size", "doc_id", "whole", "p").alias("u"))
    settled = [planned.where("p = 0").select("source_size", "target", "size", "doc_id", "whole")]
    while True:
        last = buckets == 0
        paired = open_.groupBy("source", "plan", "class", "bucket").agg(F.sort_array(F.collect_list("u")).alias("units"))
        paired = saved(paired.select("source", "plan", "class", "bucket", F.expr(PAIR).alias("r")), "paired")
        settled.append(paired.select("plan.*", F.inline("r.done")).drop("p"))
        open_ = paired.select("source", "plan", "class", "bucket", F.col("r.rest").alias("u"))
        if last:
            break
        # Up to FAN_IN buckets meet; at the root the size classes of a source meet too.
        buckets = 0 if buckets == 1 else -(-buckets // FAN_IN)
        open_ = open_.withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        if buckets == 0:
            open_ = open_.withColumn("class", F.lit(0).cast("long"))
    # One document of each source is left with a fraction: a draw decides.
    draw = F.shiftrightunsigned(F.xxhash64("u.doc_id", "u.size"), 11) / F.lit(float(1 << 53))
    settled.append(open_.select("plan.*", "u.size", "u.doc_id",
                                (F.col("u.whole") + (draw < F.col("u.p")).cast("int")).alias("whole")))
    return reduce(DataFrame.unionByName, settled).select(
        "doc_id", "size", "source_size", "target", F.col("whole").alias("copies"),
        (F.col("whole") * F.col("size")).alias("taken"))

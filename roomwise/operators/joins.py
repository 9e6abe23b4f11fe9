"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.session import checkpoint_root

# Hashes of repeated rows that are broadcast at most; each takes a few dozen bytes.
MAX_BROADCAST_HASHES = 4_000_000


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the frame
    is returned unmarked and Catalyst/AQE choose a shuffled join, so a
    dimension that outgrows its expected size degrades to a slower plan
    instead of exhausting executor memory.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def repeated_hashes(rows: DataFrame, *columns: str) -> DataFrame:
    """``_hash``: the hashes of ``columns`` that several rows have.

    A row with any other hash has no equal.  Grouping hashes takes much less memory and
    disk than grouping whole rows.  The hashes are stored, so they are computed once.
    """
    checkpoint_root(rows.sparkSession)
    return (rows.select(F.xxhash64(*columns).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("_hash").checkpoint())


def greatest_rows(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Each ``key`` with its greatest ``value``; only rows whose key is repeated are gathered by key."""
    repeated = repeated_hashes(rows, key)
    greatest = F.max(value).alias(value)
    if not is_bounded(repeated, MAX_BROADCAST_HASHES):
        return rows.groupBy(key).agg(greatest)
    hashed = rows.select(key, value, F.xxhash64(key).alias("_hash"))
    alone, several = (hashed.join(F.broadcast(repeated), "_hash", how).select(key, value) for how in ("left_anti", "left_semi"))
    return alone.unionByName(several.groupBy(key).agg(greatest))

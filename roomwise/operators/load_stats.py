"""Per-type statistics of single loads, and their merge into those of all loads so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_STATS_SCHEMA = T.StructType([
    T.StructField("load_day", T.DateType()), T.StructField("sensor_type", T.StringType()),
    T.StructField("n_values", T.LongType()),
    *(T.StructField(c, T.DoubleType()) for c in ("mean", "squares", "smallest", "largest"))])


def load_stats(staged: DataFrame) -> DataFrame:
    """Count, mean, squared deviations and range of the values per ``load_day`` and exact type."""
    return staged.groupBy("load_day", "sensor_type").agg(
        F.count("value").alias("n_values"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"), F.min("value").alias("smallest"),
        F.max("value").alias("largest"))


def stats_so_far(loads: DataFrame) -> DataFrame:
    """For every load day the statistics of each type over all loads up to it.

    Loads merge without their readings.  Deviations between the means of loads are
    taken from the type's first mean, so that large values lose no digits.
    A type appears from its first load on, also on days that bring none of it.
    """
    days = F.array(*(F.lit(d) for (d,) in sorted(loads.select("load_day").distinct().collect()))).cast("array<date>")
    order = Window.partitionBy("sensor_type").orderBy("load_day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    shift = F.coalesce(F.first("mean", ignorenulls=True).over(so_far.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0.0))
    away = F.coalesce(F.col("mean") - F.col("shift"), F.lit(0.0))
    sums = loads.withColumn("shift", shift).select(
        "load_day", "sensor_type", "shift", F.lead("load_day").over(order).alias("next"),
        F.sum("n_values").over(so_far).alias("n"), F.sum(F.col("n_values") * away).over(so_far).alias("s1"),
        F.sum(F.col("n_values") * away * away + F.coalesce("squares", F.lit(0.0))).over(so_far).alias("s2"),
        F.min("smallest").over(so_far).alias("low"), F.max("largest").over(so_far).alias("high"))
    equal, n = F.col("low") == F.col("high"), F.col("n")
    covers = F.filter(days, lambda d: (d >= F.col("load_day")) & (F.col("next").isNull() | (d < F.col("next"))))
    mean = F.try_divide("s1", n)
    variance = F.try_divide(F.greatest(F.col("s2") - F.col("s1") * mean, F.lit(0.0)), n - 1)
    return sums.select(
        F.explode(covers).alias("load_day"), "sensor_type", n.alias("n_values"),
        F.when(equal, F.col("low")).otherwise(F.col("shift") + mean).alias("avg_value"),
        F.when(n > 1, F.when(equal, 0.0).otherwise(F.sqrt(variance))).alias("stddev_value"))

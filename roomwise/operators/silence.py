"""Which sensors are about to fall silent: a hazard model over sensor days."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwise.operators.health import daily_health

# Days whose readings describe a sensor, and days ahead for the longer forecast.
MEMORY = 7
AHEAD = 7
FEATURES = ["today", "lately", "active_days", "missing", "late", "age"]


def sensor_days(readings: DataFrame) -> DataFrame:
    """Each day on which a sensor reported, with what it looked like and whether the next day was silent.

    ``went_silent`` is NULL on the last day of the data: a sensor that still runs then is
    censored, not healthy.  Counts are taken as logarithms.
    """
    days = daily_health(readings).withColumn("_day", F.unix_date("day"))
    sensor = Window.partitionBy("sensor_id").orderBy("_day")
    recent = sensor.rangeBetween(1 - MEMORY, 0)
    age = F.col("_day") - F.min("_day").over(sensor)
    span = F.least(age + 1, F.lit(MEMORY))
    end = days.agg(F.max("_day")).scalar()
    share = lambda c: F.sum(c).over(recent) / F.sum("readings").over(recent)
    return days.select(
        "sensor_id", "day", F.log1p("readings").alias("today"),
        F.log1p(F.sum("readings").over(recent) / span).alias("lately"),
        (F.count("*").over(recent) / span).alias("active_days"), share("null_values").alias("missing"),
        share("late_rows").alias("late"), F.log1p(age).alias("age"),
        F.when(F.col("_day") < end, (F.coalesce(F.lead("_day").over(sensor), end + 1) > F.col("_day") + 1)
               .cast("double")).alias("went_silent"))


def fit_hazard(days: DataFrame) -> PipelineModel | None:
    """Logistic hazard of a silent next day; None unless the days hold both outcomes."""
    known = days.where(F.col("went_silent").isNotNull())
    if known.select("went_silent").distinct().count() < 2:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(labelCol="went_silent", regParam=1e-3, maxIter=50)]).fit(known)


def with_hazard(days: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Sensor days with ``hazard``, the probability that the next day is silent; NULL without a model."""
    if model is None:
        return days.withColumn("hazard", F.lit(None).cast("double"))
    return (model.transform(days).withColumn("hazard", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def silence_forecast(readings: DataFrame) -> DataFrame:
    """One row per sensor: its last day, how many days it has been silent since, and its risk.

    ``risk_next_day`` is the probability that the day after its last one is silent, and
    ``risk_week`` that one of the next seven is, if the sensor goes on as it does.
    """
    days = sensor_days(readings).checkpoint()
    last = Window.partitionBy("sensor_id").orderBy(F.desc("day"))
    now = days.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")
    return with_hazard(now, fit_hazard(days)).select(
        "sensor_id", F.col("day").alias("last_day"),
        F.date_diff(days.agg(F.max("day")).scalar(), F.col("day")).alias("silent_days"),
        F.col("hazard").alias("risk_next_day"), (1 - F.pow(1 - F.col("hazard"), F.lit(AHEAD))).alias("risk_week"))

"""The daily model run: staging, alerts, the anomaly view and the summary, in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roomwise.plans.alerts import refresh_alerts
from roomwise.plans.marts import publish_anomaly_view, refresh_summary
from roomwise.plans.staging import load_staging
from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.tables import read_table
from roomwise.sources.warehouse import Warehouse

REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("rows", T.LongType()),
])


def refresh_models(spark: SparkSession, warehouse: Warehouse, readings: DataFrame,
                   mapping: DataFrame) -> DataFrame:
    """Run the four models into ``warehouse`` and report the rows of each object.

    Staging appends incrementally; alerts and the summary are overwritten, so
    a second run on unchanged input leaves every count unchanged; the anomaly
    view is recomputed from staging whenever it is read.
    """
    load_staging(warehouse, readings, mapping)
    staging = warehouse.table("staging", "stg_sensor_readings")
    refresh_alerts(warehouse, readings)
    view = publish_anomaly_view(warehouse)
    refresh_summary(warehouse, staging)
    objects = [
        ("staging", "stg_sensor_readings", "table", staging),
        ("alerts", "alerts", "table", warehouse.table("alerts", "alerts")),
        ("marts", "anomaly_detection", "view", view),
        ("marts", "last_reported", "table", warehouse.table("marts", "last_reported")),
    ]
    return spark.createDataFrame([(layer, name, kind, df.count()) for layer, name, kind, df in objects],
                                 REPORT_SCHEMA)


def daily_model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily model run into a new warehouse folder; rows per published object."""
    ensure_utc(spark)
    return refresh_models(spark, Warehouse(spark, fresh_folder(spark, "warehouse")),
                          read_table(spark, tables_dir, "sensor_readings"),
                          read_table(spark, tables_dir, "postal_points"))

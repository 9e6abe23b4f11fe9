"""Alert jobs: the alerts table, each rule on its own, and daily counts per rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.functions.columns import utc_day
from roomwise.operators.alerts import alert_episodes as episodes
from roomwise.operators.alerts import daily_rule_counts, default_rules, raise_alerts, rule_name, rules_named
from roomwise.operators.places import fill_city_state
from roomwise.plans.sql_fragments import ALERT_RULES_SQL, ANY_ALERT_SQL, CITY_ENRICHED_CTE
from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.tables import read_table
from roomwise.sources.warehouse import Warehouse

ALERTS_SQL = f"SELECT * FROM sensor_readings WHERE {ANY_ALERT_SQL}"
LEAK_ALERTS_SQL = ("SELECT * FROM sensor_readings WHERE "
                   f"({ALERT_RULES_SQL['leak_zero']}) OR ({ALERT_RULES_SQL['leak_severe']})")
LEAK_ZERO_ALERTS_SQL = f"SELECT * FROM sensor_readings WHERE {ALERT_RULES_SQL['leak_zero']}"
LEAK_SEVERE_ALERTS_SQL = f"SELECT * FROM sensor_readings WHERE {ALERT_RULES_SQL['leak_severe']}"
LIGHT_ALERTS_SQL = f"SELECT * FROM sensor_readings WHERE {ALERT_RULES_SQL['light']}"
TEMPERATURE_ALERTS_SQL = f"SELECT * FROM sensor_readings WHERE {ALERT_RULES_SQL['temperature']}"
AIR_QUALITY_ALERTS_SQL = f"SELECT * FROM sensor_readings WHERE {ALERT_RULES_SQL['air_quality']}"
CO2_ALERTS_SQL = f"SELECT * FROM sensor_readings WHERE {ALERT_RULES_SQL['co2']}"
HUMIDITY_ALERTS_SQL = f"SELECT * FROM sensor_readings WHERE {ALERT_RULES_SQL['humidity']}"

ALERT_RULE_DAILY_COUNTS_SQL = "SELECT rule, day, count(*) AS alerts, count(DISTINCT sensor_id) AS sensors FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{name}' AS rule, CAST(\"timestamp\" AS DATE) AS day, sensor_id FROM sensor_readings WHERE {cond}"
        for name, cond in ALERT_RULES_SQL.items()) + ") GROUP BY rule, day"


def refresh_alerts(warehouse: Warehouse, readings: DataFrame, layer: str = "alerts",
                   name: str = "alerts") -> DataFrame:
    """Rebuild the alerts table: a new version replaces the previous one in the catalog."""
    return warehouse.replace(layer, name, raise_alerts(readings))


def alerts_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the alerts table: raw readings that break one of the seven rules."""
    ensure_utc(spark)
    return refresh_alerts(Warehouse(spark, fresh_folder(spark, "warehouse")),
                          read_table(spark, tables_dir, "sensor_readings"))


def _rule_job(*names: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return raise_alerts(read_table(spark, tables_dir, "sensor_readings"), rules_named(*names))
    return job


leak_alerts = _rule_job("leak_zero", "leak_severe")
leak_alerts.__doc__ = "Water-leak sensors reporting severity exactly zero or above 0.2."
leak_zero_alerts = _rule_job("leak_zero")
leak_zero_alerts.__doc__ = "Water-leak sensors reporting severity exactly zero."
leak_severe_alerts = _rule_job("leak_severe")
leak_severe_alerts.__doc__ = "Water-leak sensors reporting severity above 0.2."
light_alerts = _rule_job("light")
light_alerts.__doc__ = "Light sensors reading above 500."
temperature_alerts = _rule_job("temperature")
temperature_alerts.__doc__ = "Temperature sensors above 80 F after rounding to whole degrees."
air_quality_alerts = _rule_job("air_quality")
air_quality_alerts.__doc__ = "Air-quality sensors reading above 100."
co2_alerts = _rule_job("co2")
co2_alerts.__doc__ = "CO2 sensors reading above 850."
humidity_alerts = _rule_job("humidity")
humidity_alerts.__doc__ = "Humidity sensors reading above 50."


def alert_rule_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and distinct alerting sensors per rule and UTC day, for dashboards."""
    ensure_utc(spark)
    return daily_rule_counts(read_table(spark, tables_dir, "sensor_readings"))


ALERTS_BY_PLACE_DAILY_SQL = "WITH " + CITY_ENRICHED_CTE.strip() + """
SELECT rule, day, city, state, count(*) AS alerts, count(DISTINCT sensor_id) AS sensors FROM (""" + \
    " UNION ALL ".join(
        f"SELECT '{name}' AS rule, CAST(\"timestamp\" AS DATE) AS day, city, state, sensor_id "
        f"FROM city_enriched WHERE {cond}" for name, cond in ALERT_RULES_SQL.items()) + \
    ") GROUP BY rule, day, city, state"


def alerts_by_place(readings: DataFrame, boxes: DataFrame) -> DataFrame:
    """Alerts and alerting sensors per rule, UTC day and place, unknown places filled from coordinates."""
    rules = default_rules()
    alerting = raise_alerts(readings, rules)
    return (fill_city_state(alerting, boxes)
            .select(rule_name(rules).alias("rule"), utc_day("timestamp").alias("day"), "city", "state", "sensor_id")
            .groupBy("rule", "day", "city", "state")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("sensor_id").alias("sensors")))


def alerts_by_place_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily alerts per rule and metro area, for the regional monitoring dashboard."""
    ensure_utc(spark)
    return alerts_by_place(read_table(spark, tables_dir, "sensor_readings"), read_table(spark, tables_dir, "metro_areas"))


ALERT_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL),
moments AS (""" + " UNION ALL ".join(
    f"SELECT sensor_id, '{name}' AS rule, \"timestamp\", count(*) FILTER ({cond}) AS readings, "
    f"max({tested}) FILTER ({cond}) AS peak FROM r WHERE {cond.split(' AND ')[0]} AND {tested} IS NOT NULL "
    "GROUP BY sensor_id, \"timestamp\""
    for name, cond in ALERT_RULES_SQL.items()
    for tested in ["severity" if name.startswith("leak") else "value"]) + """),
marked AS (
  SELECT *, count(*) FILTER (readings = 0) OVER (PARTITION BY sensor_id, rule ORDER BY "timestamp") AS run,
         min("timestamp") FILTER (readings = 0) OVER (PARTITION BY sensor_id, rule ORDER BY "timestamp"
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS resolved_at
  FROM moments)
SELECT sensor_id, rule, min("timestamp") AS started_at, max("timestamp") AS last_alert_at,
       min(resolved_at) AS resolved_at, CAST(sum(readings) AS BIGINT) AS readings, max(peak) AS peak
FROM marked WHERE readings > 0 GROUP BY sensor_id, rule, run"""


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each alert began and ended per sensor, how many readings it took and how bad it got."""
    ensure_utc(spark)
    return episodes(read_table(spark, tables_dir, "sensor_readings"))

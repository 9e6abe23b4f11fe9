"""Data-test jobs on staging and alerts."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwise.operators.alerts import raise_alerts
from roomwise.operators.quality import (ACCEPTED_SENSOR_TYPES, ALERT_REQUIRED_COLUMNS, CANONICAL_SENSOR_TYPES,
                                        not_null_report, null_in, tag_violations, temperature_out_of_range,
                                        temperature_violation, type_outside_set, type_set_violation,
                                        type_variants)
from roomwise.plans.alerts import ALERTS_SQL
from roomwise.plans.sql_fragments import ALERT_RULES_SQL, STAGING_CTE
from roomwise.plans.staging import staged
from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.tables import read_table

_TYPES_SQL = ", ".join(f"'{t}'" for t in ACCEPTED_SENSOR_TYPES)

TEMPERATURE_RANGE_VIOLATIONS_SQL = f"""WITH {STAGING_CTE}
SELECT * FROM staging WHERE sensor_type = 'temperature' AND (value < 20 OR value > 100)"""
SENSOR_ID_NULL_VIOLATIONS_SQL = f"WITH {STAGING_CTE} SELECT * FROM staging WHERE sensor_id IS NULL"
SENSOR_TYPE_SET_VIOLATIONS_SQL = f"""WITH {STAGING_CTE}
SELECT * FROM staging WHERE sensor_type IS NOT NULL AND sensor_type NOT IN ({_TYPES_SQL})"""
ALERTS_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({ALERTS_SQL})"
    for c in ALERT_REQUIRED_COLUMNS)

_CHECK_RESULTS = [
    ("temperature_range", TEMPERATURE_RANGE_VIOLATIONS_SQL),
    ("sensor_id_not_null", SENSOR_ID_NULL_VIOLATIONS_SQL),
    ("sensor_type_in_set", SENSOR_TYPE_SET_VIOLATIONS_SQL),
]
QUALITY_CHECKS_SQL = " UNION ALL ".join(
    [f"SELECT '{n}' AS test_name, 'staging' AS model, count(*) AS failures, count(*) = 0 AS passed FROM ({q})"
     for n, q in _CHECK_RESULTS]
    + [f"SELECT 'alerts_{c}_not_null' AS test_name, 'alerts' AS model, count(*) FILTER (WHERE {c} IS NULL) AS failures, "
       f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({ALERTS_SQL})" for c in ALERT_REQUIRED_COLUMNS])

_CANONICAL_SQL = ", ".join(f"'{t}'" for t in CANONICAL_SENSOR_TYPES)
_ANY_ALERT_ON_CANONICAL = " OR ".join(f"({c})" for c in ALERT_RULES_SQL.values()).replace(
    "sensor_type =", "canonical_type =")

SENSOR_TYPE_VARIANTS_SQL = f"""
WITH v AS (
  SELECT sensor_type, value, severity,
         CASE WHEN regexp_replace(lower(trim(sensor_type)), '[\\s\\-]+', '_', 'g') IN ({_CANONICAL_SQL})
              THEN regexp_replace(lower(trim(sensor_type)), '[\\s\\-]+', '_', 'g') END AS canonical_type
  FROM sensor_readings
  WHERE sensor_type IS NOT NULL AND sensor_type NOT IN ({_CANONICAL_SQL}))
SELECT sensor_type, canonical_type, count(*) AS readings,
       count(*) FILTER (WHERE coalesce({_ANY_ALERT_ON_CANONICAL}, false)) AS missed_alerts
FROM v GROUP BY sensor_type, canonical_type"""

REPORT_SCHEMA = T.StructType([
    T.StructField("test_name", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("passed", T.BooleanType()),
])


def check_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged temperature readings outside 20 to 100."""
    return temperature_out_of_range(staged(spark, tables_dir))


def check_sensor_id_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows without a sensor id."""
    return null_in(staged(spark, tables_dir), "sensor_id")


def check_sensor_type_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose type lies outside the accepted seven."""
    return type_outside_set(staged(spark, tables_dir))


def check_alerts_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of sensor_type, value and severity among the alerts."""
    ensure_utc(spark)
    return not_null_report(raise_alerts(read_table(spark, tables_dir, "sensor_readings")))


def run_quality_checks(spark: SparkSession, staged_rows: DataFrame, alerts: DataFrame,
                       out_dir: str) -> DataFrame:
    """Run all six tests, keep each test's violating rows under ``out_dir``, report failures.

    Each table is scanned once: every violating row is tagged with the tests
    it fails and written partitioned by test name, so
    ``out_dir/<model>/test_name=<test>`` holds that test's violations.  Every
    test runs even when another fails.
    """
    suites = {
        "staging": (staged_rows, [("temperature_range", temperature_violation()),
                                  ("sensor_id_not_null", F.col("sensor_id").isNull()),
                                  ("sensor_type_in_set", type_set_violation())]),
        "alerts": (alerts, [(f"alerts_{c}_not_null", F.col(c).isNull()) for c in ALERT_REQUIRED_COLUMNS]),
    }
    failures = {}
    for model, (rows, tests) in suites.items():
        path = f"{out_dir}/{model}"
        violations = tag_violations(rows, tests)
        violations.write.partitionBy("test_name").parquet(path)
        # Clean tables leave no file to take a schema from.
        counts = spark.read.schema(violations.schema).parquet(path).groupBy("test_name").count().collect()
        failures.update({r.test_name: r["count"] for r in counts})
    report = [(name, model, failures.get(name, 0), failures.get(name, 0) == 0)
              for model, (_, tests) in suites.items() for name, _ in tests]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the six declared data tests and report the failures of each."""
    ensure_utc(spark)
    readings = read_table(spark, tables_dir, "sensor_readings")
    return run_quality_checks(spark, staged(spark, tables_dir), raise_alerts(readings),
                              fresh_folder(spark, "quality"))


def sensor_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelled sensor types in the raw readings and the alerts their rows miss."""
    ensure_utc(spark)
    return type_variants(read_table(spark, tables_dir, "sensor_readings"))

"""The six declared data tests.  A test returns its violating rows and passes when there are none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sensor types the staging test accepts, exactly as declared (case and spaces matter).
ACCEPTED_SENSOR_TYPES = [
    "temperature", "humidity", "co2_sensor", "excessive_airconditioning",
    "lock_status", "water_leak", "door_movement",
]

ALERT_REQUIRED_COLUMNS = ["sensor_type", "value", "severity"]


def temperature_violation(low: float = 20, high: float = 100):
    """Temperature below ``low`` or above ``high``; a NULL value passes."""
    v = F.col("value")
    return (F.col("sensor_type") == F.lit("temperature")) & ((v < F.lit(low)) | (v > F.lit(high)))


def type_set_violation(accepted: list[str] | None = None):
    """A non-null type that is not one of ``accepted``."""
    return F.col("sensor_type").isNotNull() & ~F.col("sensor_type").isin(*(accepted or ACCEPTED_SENSOR_TYPES))


def temperature_out_of_range(staged: DataFrame, low: float = 20, high: float = 100) -> DataFrame:
    """Temperature rows below ``low`` or above ``high``; a NULL value passes."""
    return staged.filter(temperature_violation(low, high))


def null_in(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def type_outside_set(staged: DataFrame, accepted: list[str] | None = None) -> DataFrame:
    """Rows whose non-null type is not one of ``accepted``."""
    return staged.filter(type_set_violation(accepted))


def tag_violations(df: DataFrame, tests: list[tuple[str, object]]) -> DataFrame:
    """One row per (row, failed test): ``df``'s columns and ``test_name``; passing rows drop out.

    All tests of one table run in a single scan.
    """
    failed = F.filter(F.array(*[F.when(F.coalesce(check, F.lit(False)), F.lit(name)) for name, check in tests]),
                      lambda t: t.isNotNull())
    return df.withColumn("test_name", F.explode(failed))


def not_null_report(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: NULL count and whether the column passed, in a single scan."""
    columns = columns or ALERT_REQUIRED_COLUMNS
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns])).alias("t"))
    return stacked.select("t.column_name", "t.violations",
                          (F.col("t.violations") == F.lit(0)).alias("passed"))


# The eleven sensor types a reading can carry, spelled as the alert rules expect them.
CANONICAL_SENSOR_TYPES = [
    "motion", "temperature", "air_quality", "doorbell", "water_leak", "humidity", "light",
    "excessive_airconditioning", "door_movement", "lock_status", "co2_sensor",
]


def canonical_type(sensor_type: str = "sensor_type"):
    """Lower case, trimmed, runs of spaces or hyphens as one underscore; NULL unless a known type."""
    name = F.regexp_replace(F.lower(F.trim(F.col(sensor_type))), r"[\s\-]+", "_")
    return F.when(name.isin(*CANONICAL_SENSOR_TYPES), name)


def unified_type(sensor_type: str = "sensor_type"):
    """The known type that a spelling stands for, or the spelling itself where there is none."""
    trimmed = F.regexp_replace(sensor_type, r"^\s+|\s+$", "")
    name = F.translate(F.lower(trimmed), " -", "__")
    return F.when(name.isin(*CANONICAL_SENSOR_TYPES), name).otherwise(F.col(sensor_type))


def type_variants(readings: DataFrame, rules=None) -> DataFrame:
    """Misspelled sensor types: rows per spelling and the alerts those rows miss.

    A variant is a non-null type that is not one of the canonical names.
    ``missed_alerts`` counts its rows that would break the alert rule of
    their canonical type, had the type been spelled exactly.
    """
    from roomwise.operators.alerts import alert_predicate, default_rules

    rules = rules or default_rules()
    variants = readings.filter(F.col("sensor_type").isNotNull()
                               & ~F.col("sensor_type").isin(*CANONICAL_SENSOR_TYPES))
    spelled = variants.select(F.col("sensor_type").alias("variant"), canonical_type().alias("sensor_type"),
                              "value", "severity")
    return (spelled.groupBy(F.col("variant").alias("sensor_type"), F.col("sensor_type").alias("canonical_type"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.coalesce(alert_predicate(rules), F.lit(False))).alias("missed_alerts")))

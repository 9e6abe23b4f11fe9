"""Threshold alerts over raw readings.

Seven rules, each tied to one exact ``sensor_type`` (case and spaces matter).
A NULL operand never alerts.  The rules are disjoint, so the union of their
results equals one filter by the disjunction: the table is scanned once and
repeated input rows give repeated alerts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwise.functions.columns import to_fahrenheit_whole, utc_day


@dataclass(frozen=True)
class AlertRule:
    name: str
    sensor_type: str
    condition: Column
    tested: str = "value"

    def predicate(self) -> Column:
        return (F.col("sensor_type") == F.lit(self.sensor_type)) & self.condition


def default_rules(light: float = 500, fahrenheit: float = 80, air_quality: float = 100,
                  co2: float = 850, humidity: float = 50,
                  severe_leak: float = 0.2) -> list[AlertRule]:
    """The seven alert rules with their standard thresholds."""
    value = F.col("value")
    severity = F.col("severity")
    return [
        AlertRule("leak_zero", "water_leak", severity == F.lit(0), "severity"),
        AlertRule("leak_severe", "water_leak", severity > F.lit(severe_leak), "severity"),
        AlertRule("light", "light", value > F.lit(light)),
        AlertRule("temperature", "temperature", to_fahrenheit_whole(value) > F.lit(fahrenheit)),
        AlertRule("air_quality", "air_quality", value > F.lit(air_quality)),
        AlertRule("co2", "co2_sensor", value > F.lit(co2)),
        AlertRule("humidity", "humidity", value > F.lit(humidity)),
    ]


def rules_named(*names: str) -> list[AlertRule]:
    wanted = set(names)
    return [r for r in default_rules() if r.name in wanted]


def alert_predicate(rules: list[AlertRule]) -> Column:
    """True when any rule holds; NULL when an operand is NULL, which a filter drops.

    The leading ``sensor_type IN (...)`` conjunct is implied by the rules and
    is stated so the Parquet scan can evaluate it (pushed filter).
    """
    types = sorted({r.sensor_type for r in rules})
    return F.col("sensor_type").isin(*types) & reduce(lambda a, b: a | b, [r.predicate() for r in rules])


def raise_alerts(readings: DataFrame, rules: list[AlertRule] | None = None) -> DataFrame:
    """The readings that break a rule, every column unchanged."""
    return readings.filter(alert_predicate(rules or default_rules()))


def rule_name(rules: list[AlertRule]) -> Column:
    """The name of the rule a row breaks (rules are disjoint), else NULL."""
    expr = None
    for r in rules:
        expr = F.when(r.predicate(), F.lit(r.name)) if expr is None else expr.when(r.predicate(), F.lit(r.name))
    return expr


def daily_rule_counts(readings: DataFrame, rules: list[AlertRule] | None = None) -> DataFrame:
    """Alerts and distinct alerting sensors per rule and UTC day."""
    rules = rules or default_rules()
    return (raise_alerts(readings.select("sensor_id", "sensor_type", "value", "severity", "timestamp"), rules)
            .select(rule_name(rules).alias("rule"), utc_day("timestamp").alias("day"), "sensor_id")
            .groupBy("rule", "day")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("sensor_id").alias("sensors")))


def _alerting_runs(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Unbroken runs of alerting moments within ``keys``, each with the first quiet moment after it.

    ``run`` counts the quiet moments before the run, so 0 means that it may have begun earlier.
    """
    quiet = F.col("readings") == 0
    forwards = Window.partitionBy(*keys).orderBy("started_at").rowsBetween(Window.unboundedPreceding, 0)
    backwards = Window.partitionBy(*keys).orderBy(F.desc("started_at")).rowsBetween(Window.unboundedPreceding, 0)
    return (moments.withColumn("run", F.sum(quiet.cast("long")).over(forwards))
            .withColumn("resolved_at", F.min(F.when(quiet, F.col("started_at"))).over(backwards))
            .filter(~quiet).groupBy(*keys, "run")
            .agg(F.min("started_at").alias("started_at"), F.max("last_alert_at").alias("last_alert_at"),
                 F.min("resolved_at").alias("resolved_at"), F.sum("readings").alias("readings"),
                 F.max("peak").alias("peak")))


def alert_episodes(readings: DataFrame, rules: list[AlertRule] | None = None) -> DataFrame:
    """Episodes per sensor and rule: unbroken runs of moments at which a reading breaks the rule.

    Readings that are equal in all columns count once, and readings at one
    timestamp form one moment.  Returns ``started_at``, ``last_alert_at``,
    ``resolved_at`` (the first quiet moment afterwards, NULL while there is none),
    ``readings`` (those that break the rule) and ``peak``.

    Runs are found per day first.  Only those that touch a day's start or end meet
    across days, so a chattering sensor's history is never sorted in one task.
    """
    rules = rules or default_rules()
    tests = F.array(*[F.when((F.col("sensor_type") == F.lit(r.sensor_type)) & F.col(r.tested).isNotNull(),
                             F.struct(F.lit(r.name).alias("rule"), F.col(r.tested).alias("tested"),
                                      r.condition.alias("breaks"))) for r in rules])
    tested = (readings.filter(F.col("sensor_id").isNotNull()
                              & F.col("sensor_type").isin(*sorted({r.sensor_type for r in rules})))
              .distinct().select("sensor_id", "timestamp", F.explode(F.filter(tests, lambda t: t.isNotNull())).alias("t")))
    moments = (tested.groupBy("sensor_id", "t.rule", utc_day("timestamp").alias("day"),
                              F.col("timestamp").alias("started_at"))
               .agg(F.count_if("t.breaks").alias("readings"), F.max(F.when(F.col("t.breaks"), F.col("t.tested"))).alias("peak"))
               .withColumn("last_alert_at", F.col("started_at")))
    daily = _alerting_runs(moments, ["sensor_id", "rule", "day"])
    inside = (F.col("run") > 0) & F.col("resolved_at").isNotNull()
    columns = ["sensor_id", "rule", "started_at", "last_alert_at", "readings", "peak"]
    first_quiet = (moments.filter(F.col("readings") == 0).groupBy("sensor_id", "rule", "day")
                   .agg(F.min("started_at").alias("started_at"))
                   .select("sensor_id", "rule", "started_at", F.col("started_at").alias("last_alert_at"),
                           F.lit(0).cast("long").alias("readings"), F.lit(None).cast("double").alias("peak")))
    across = _alerting_runs(daily.filter(~inside).select(*columns).union(first_quiet), ["sensor_id", "rule"])
    result = ["sensor_id", "rule", "started_at", "last_alert_at", "resolved_at", "readings", "peak"]
    return daily.filter(inside).select(*result).union(across.select(*result))

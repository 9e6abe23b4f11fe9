"""Column expressions that decode one JSON sensor message.

Parsing uses Spark's VARIANT type: ``try_parse_json`` is strict (duplicate
keys and NaN are malformed), and key presence is told apart from an explicit
``null``: an absent path gives SQL NULL, a JSON null gives a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomwise.functions.columns import epoch_ntz

# Defaults for keys absent from a message; an explicit null stays NULL.
ABSENT_DEFAULTS = {
    "city": "Unknown",
    "state": "Unknown",
    "device_model": "Unknown",
    "manufacturer": "Unknown",
    "weather_conditions": "Unknown",
    "firmware_version": "v1.0",
}

STRING_FIELDS = ["sensor_id", "sensor_type", "city", "state", "device_model", "manufacturer",
                 "firmware_version", "weather_conditions"]
NUMBER_FIELDS = ["latitude", "longitude", "energy_usage", "duration", "severity"]

NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parsed(text: Column) -> Column:
    """The text as one JSON value; NULL when it is malformed or anything follows the value.

    The parser stops after the first value.  So the text is parsed as the first
    element of an array whose second one is the text's own digest: more values, or
    a bracket that closes the array early, put something else in its place.
    """
    digest = F.md5(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    alone = F.transform(F.array(both), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == digest, F.try_variant_get(v, "$[0]", "variant")))
    return F.element_at(alone, 1)


def field(v: Column, name: str) -> Column:
    """The value under ``name`` as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def has_key(v: Column, name: str) -> Column:
    return field(v, name).isNotNull()


def kind(v: Column) -> Column:
    """Variant type name, such as OBJECT<...>, STRING, BIGINT, DECIMAL(17,7) or VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_number(v: Column) -> Column:
    """True for a JSON number; false for other types and for a missing value."""
    return F.coalesce(kind(v).rlike(NUMERIC_VARIANT), F.lit(False))


def string_field(v: Column, name: str) -> Column:
    value = F.try_variant_get(v, f"$.{name}", "string")
    default = ABSENT_DEFAULTS.get(name)
    if default is None:
        return value
    return F.when(has_key(v, name), value).otherwise(F.lit(default))


def number_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "double")


def reading_value(v: Column) -> Column:
    """Numbers as doubles, true/false as 1.0/0.0, numeric strings as their number, other strings NULL."""
    raw = field(v, "value")
    as_text = F.try_variant_get(raw, "$", "string")
    return (F.when(kind(raw) == F.lit("STRING"),
                   F.when(as_text.rlike(NUMBER_TEXT), as_text.try_cast("double")))
            .otherwise(F.try_variant_get(raw, "$", "double")))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (a double) to a UTC TIMESTAMP_NTZ: the exact value rounded to the microsecond, ties to even.

    ``seconds * 1e6`` would round twice.  The fraction of a present-day epoch has few
    enough bits to be scaled without loss, so only ``rint`` rounds.
    """
    whole = F.floor(seconds)
    micros = whole * F.lit(1_000_000) + F.rint((seconds - whole) * F.lit(1_000_000.0)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def message_timestamp(v: Column) -> Column:
    ts = field(v, "timestamp")
    return F.when(is_number(ts), epoch_seconds_to_timestamp(F.try_variant_get(ts, "$", "double")))


def reject_reason(text: Column, v: Column) -> Column:
    """The first reason a message is refused, or NULL when it is accepted."""
    return (F.when(v.isNull(), F.lit("malformed"))
            .when(~is_object(v), F.lit("not_object"))
            .when(~has_key(v, "sensor_id"), F.lit("missing_sensor_id"))
            .when(~has_key(v, "sensor_type"), F.lit("missing_sensor_type"))
            .when(~is_number(field(v, "timestamp")), F.lit("missing_timestamp")))


def decoded_fields(v: Column) -> list[Column]:
    """The fifteen reading fields, in table order."""
    return [
        string_field(v, "sensor_id").alias("sensor_id"),
        string_field(v, "sensor_type").alias("sensor_type"),
        reading_value(v).alias("value"),
        message_timestamp(v).alias("timestamp"),
        number_field(v, "latitude").alias("latitude"),
        number_field(v, "longitude").alias("longitude"),
        string_field(v, "city").alias("city"),
        string_field(v, "state").alias("state"),
        string_field(v, "device_model").alias("device_model"),
        string_field(v, "manufacturer").alias("manufacturer"),
        string_field(v, "firmware_version").alias("firmware_version"),
        number_field(v, "energy_usage").alias("energy_usage"),
        string_field(v, "weather_conditions").alias("weather_conditions"),
        number_field(v, "duration").alias("duration"),
        number_field(v, "severity").alias("severity"),
    ]

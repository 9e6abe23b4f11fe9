"""SQL pieces shared by the expected-result queries (DuckDB dialect)."""

RAW_COLUMNS_SQL = ("sensor_id, sensor_type, value, \"timestamp\", latitude, longitude, city, state, "
                   "device_model, manufacturer, firmware_version, energy_usage, weather_conditions, "
                   "duration, severity, postal_code, loaded_at")

STAGING_COLUMNS_SQL = RAW_COLUMNS_SQL.removesuffix(", loaded_at")


def cell_sql(column: str) -> str:
    """Grid cell of a six-decimal coordinate: round(x, 2) * 100 with halves away from zero."""
    m = f"CAST(round({column} * 1e6) AS BIGINT)"
    return f"(sign({m}) * ((abs({m}) + 5000) // 10000))"


def staging_cte(name: str = "staging", reading_filter: str = "TRUE") -> str:
    """Staging as a CTE: each uncoded reading (passing ``reading_filter``) times each mapping row in its cell."""
    return f"""
{name} AS (
  SELECT r.sensor_id, r.sensor_type, r.value, r."timestamp", r.latitude, r.longitude, r.city, r.state,
         r.device_model, r.manufacturer, r.firmware_version, r.energy_usage, r.weather_conditions,
         r.duration, r.severity, m.postal_code
  FROM (SELECT *, {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon
        FROM sensor_readings
        WHERE ({reading_filter}) AND postal_code IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) r
  JOIN (SELECT postal_code, {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon
        FROM postal_points WHERE postal_code IS NOT NULL) m
    ON r.cell_lat = m.cell_lat AND r.cell_lon = m.cell_lon
)"""


STAGING_CTE = staging_cte()

ALERT_RULES_SQL = {
    "leak_zero": "sensor_type = 'water_leak' AND severity = 0",
    "leak_severe": "sensor_type = 'water_leak' AND severity > 0.2",
    "light": "sensor_type = 'light' AND value > 500",
    "temperature": "sensor_type = 'temperature' AND round(value * 9 / 5) + 32 > 80",
    "air_quality": "sensor_type = 'air_quality' AND value > 100",
    "co2": "sensor_type = 'co2_sensor' AND value > 850",
    "humidity": "sensor_type = 'humidity' AND value > 50",
}

ANY_ALERT_SQL = " OR ".join(f"({c})" for c in ALERT_RULES_SQL.values())


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = 6371.0088) -> str:
    """Great-circle distance in kilometres on a sphere of ``radius_km``."""
    return (f"(2 * {radius_km} * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))")


def unknown_city_sql(column: str) -> str:
    return f"({column} IS NULL OR lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) = 'unknown')"


# Readings with unknown city and state filled from the first metro box (by area_id) containing the point.
def city_enriched_cte(readings: str = "sensor_readings") -> str:
    return f"""
numbered AS (SELECT row_number() OVER () AS rid, * FROM {readings}),
boxed AS (
  SELECT n.rid, arg_min(m.city, m.area_id) AS box_city, arg_min(m.state, m.area_id) AS box_state
  FROM numbered n JOIN metro_areas m
    ON {unknown_city_sql('n.city')} AND n.latitude BETWEEN m.lat_min AND m.lat_max
   AND n.longitude BETWEEN m.lon_min AND m.lon_max
  GROUP BY n.rid),
city_enriched AS (
  SELECT n.sensor_id, n.sensor_type, n.value, n."timestamp", n.latitude, n.longitude,
         CASE WHEN b.rid IS NOT NULL THEN b.box_city ELSE n.city END AS city,
         CASE WHEN b.rid IS NOT NULL THEN b.box_state ELSE n.state END AS state,
         n.device_model, n.manufacturer, n.firmware_version, n.energy_usage, n.weather_conditions,
         n.duration, n.severity, n.postal_code, n.loaded_at
  FROM numbered n LEFT JOIN boxed b ON n.rid = b.rid)"""


CITY_ENRICHED_CTE = city_enriched_cte()

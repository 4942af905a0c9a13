"""Shared DuckDB SQL fragments for the reference queries.

The SQL favours clarity over performance so that it is an independent check of the Spark plans.
"""

IS_VALID = """coalesce(
    consumption_kw >= 0 AND consumption_kw < 500 AND NOT isnan(consumption_kw), false)"""

HAS_KEY = "site_id IS NOT NULL AND reading_ts IS NOT NULL"

DATE_PARTS = "year(reading_ts)::INT AS year, month(reading_ts)::INT AS month, day(reading_ts)::INT AS day"

PADDED_ID = """CASE WHEN regexp_full_match(site_id, 'SITE_[0-9]{1,8}')
    THEN 'SITE_' || lpad(substr(site_id, 6), 8, '0') ELSE site_id END"""


def hourly_load_sql(readings_table: str) -> str:
    """Return SQL that aggregates the clean readings in ``readings_table`` by site and hour."""
    return f"""
    SELECT site_id, date_trunc('hour', reading_ts) AS reading_hour,
        avg(consumption_kw) AS avg_consumption_kw, max(consumption_kw) AS peak_consumption_kw,
        count(*) AS nb_readings
    FROM {readings_table} GROUP BY ALL"""


def lag_features_sql(hourly_table: str) -> str:
    """Return SQL that adds row-based lags and a trailing average to ``hourly_table``."""
    return f"""
    SELECT *, lag(avg_consumption_kw, 1) OVER series AS lag_1h,
        lag(avg_consumption_kw, 24) OVER series AS lag_24h,
        avg(avg_consumption_kw) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
            AS rolling_avg_24h
    FROM {hourly_table} WINDOW series AS (PARTITION BY site_id ORDER BY reading_hour NULLS FIRST)"""


# CTEs to prepend to a query. Silver and gold keep null keys; clean and site_hours drop them.
WITH_LAYERS = f"""
WITH deliveries AS (
    SELECT * FROM meter_readings
    UNION ALL SELECT site_id, reading_ts, consumption_kw FROM reading_updates),
padded_feed AS (SELECT * REPLACE ({PADDED_ID} AS site_id) FROM meter_feed),
silver AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings WHERE {IS_VALID} GROUP BY ALL),
rejected AS (SELECT DISTINCT * FROM meter_readings WHERE NOT {IS_VALID}),
gold AS (
    SELECT site_id, site_type, nullif(region, '') AS region, reading_hour,
        avg_consumption_kw, peak_consumption_kw, nb_readings,
        hour(reading_hour)::INT AS hour_of_day, (dayofweek(reading_hour) + 1)::INT AS day_of_week
    FROM ({hourly_load_sql("silver")}) LEFT JOIN site_reference USING (site_id)),
features AS ({lag_features_sql("gold")}),
clean AS (SELECT * FROM silver WHERE {HAS_KEY}),
site_hours AS (
    SELECT hours.*, reading_hour::DATE AS reading_date, site_type, region
    FROM ({hourly_load_sql("clean")}) AS hours LEFT JOIN site_reference USING (site_id))"""

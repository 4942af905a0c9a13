"""DuckDB reference SQL for the lake operations queries."""

from meterlake.queries.common_sql import (
    IS_VALID,
    WITH_LAYERS,
    lag_features_sql,
    hourly_load_sql,
)

_WITH_BOTH_LAYOUTS = f"""{WITH_LAYERS},
both_layouts AS (
    SELECT * FROM meter_readings
    UNION ALL SELECT site_id, reading_ts, consumption_kw FROM indexed_readings)"""

FEATURES_AFTER_DELIVERIES = f"""{_WITH_BOTH_LAYOUTS},
merged AS (
    SELECT * FROM (
        SELECT *, false AS is_update FROM both_layouts
        UNION ALL BY NAME SELECT *, true AS is_update FROM reading_updates)
    WHERE {IS_VALID}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY site_id, reading_ts
        ORDER BY is_update DESC, ingested_at DESC NULLS LAST, consumption_kw)),
merged_hours AS (
    SELECT site_id, site_type, nullif(region, '') AS region, hours.* EXCLUDE (site_id),
        hour(reading_hour)::INT AS hour_of_day, (dayofweek(reading_hour) + 1)::INT AS day_of_week
    FROM ({hourly_load_sql("merged")}) AS hours LEFT JOIN site_reference USING (site_id))
{lag_features_sql("merged_hours")}"""

DAYS_AFTER_EACH_RUN = f"""{_WITH_BOTH_LAYOUTS},
pooled AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM both_layouts WHERE {IS_VALID} GROUP BY ALL),
shown AS (
    SELECT 1 AS run_no, 'silver_readings' AS table_name, * FROM silver
    UNION ALL SELECT unnest([2, 3]), 'silver_readings', * FROM pooled
    UNION ALL SELECT unnest([1, 2]), 'gold_hourly', site_id, reading_hour, avg_consumption_kw
        FROM gold
    UNION ALL SELECT 3, 'gold_hourly', site_id, reading_hour, avg_consumption_kw
        FROM ({hourly_load_sql("pooled")}))
SELECT run_no, table_name, reading_ts::DATE AS reading_date,
    if(run_no = 2, 'failed', 'succeeded') AS status, count(*) AS nb_rows,
    count(DISTINCT site_id) AS nb_sites, sum(consumption_kw) AS total_kw
FROM shown GROUP BY ALL"""

CONVERTED_TABLES = f"""{WITH_LAYERS},
stored AS (
    SELECT 'bronze_readings' AS table_name, * FROM meter_readings
    UNION ALL SELECT 'bronze_sites', site_id, install_date, base_load_kw FROM site_reference
    UNION ALL SELECT 'silver_readings', * FROM silver
    UNION ALL SELECT 'silver_rejected', * FROM rejected
    UNION ALL
    SELECT unnest(['gold_hourly', 'gold_features']), site_id, reading_hour, avg_consumption_kw
    FROM gold)
SELECT table_name, 'orc' AS storage_format, count(*) AS nb_rows,
    count(DISTINCT site_id) AS nb_sites, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
    count(*) FILTER (reading_ts IS NULL) AS nb_untimed, count(*) FILTER (NOT {IS_VALID}) AS nb_invalid,
    sum(consumption_kw) FILTER ({IS_VALID}) AS total_kw
FROM stored GROUP BY ALL"""

"""DuckDB reference SQL for the silver and gold queries."""

from meterlake.queries.common_sql import (
    DATE_PARTS,
    IS_VALID,
    WITH_LAYERS,
    lag_features_sql,
    hourly_load_sql,
)

_WITH_MERGED = f"""{WITH_LAYERS},
merged AS (
    SELECT site_id, reading_ts, consumption_kw, ingested_at
    FROM (
        SELECT *, false AS is_update FROM meter_readings
        UNION ALL BY NAME SELECT *, true AS is_update FROM reading_updates)
    WHERE {IS_VALID}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY site_id, reading_ts
        ORDER BY is_update DESC, ingested_at DESC NULLS LAST, consumption_kw))"""

CLEAN_TABLE = f"""{WITH_LAYERS}
SELECT silver.*, {DATE_PARTS}, site_type, region, base_load_kw, install_date::DATE AS install_date
FROM silver LEFT JOIN site_reference USING (site_id)"""

REJECTED_TABLE = f"{WITH_LAYERS} SELECT *, {DATE_PARTS} FROM rejected"

CLEAN_ACROSS_LAYOUTS = f"""
WITH pooled AS (
    SELECT *, 'plain' AS layout FROM meter_readings
    UNION ALL SELECT site_id, reading_ts, consumption_kw, 'indexed' FROM indexed_readings),
lowest AS (
    SELECT * FROM pooled WHERE {IS_VALID}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY site_id, reading_ts ORDER BY consumption_kw, layout = 'indexed'))
SELECT lowest.*, site_type, region, base_load_kw
FROM lowest LEFT JOIN site_reference USING (site_id)"""

CLEAN_AFTER_MERGE = f"""{_WITH_MERGED}
SELECT merged.*, site_type, region FROM merged LEFT JOIN site_reference USING (site_id)"""

CLEAN_AFTER_BACKFILL = f"""
SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw, site_type, region
FROM (
    SELECT * FROM meter_readings
    UNION ALL SELECT site_id, reading_ts, consumption_kw FROM reading_updates
    WHERE reading_ts::DATE IN (DATE '2026-01-04', DATE '2026-01-05'))
LEFT JOIN site_reference USING (site_id)
WHERE {IS_VALID} GROUP BY ALL"""

HOURLY_TABLE = f"{WITH_LAYERS} SELECT * EXCLUDE (hour_of_day, day_of_week) FROM gold"

FEATURE_TABLE = f"{WITH_LAYERS} SELECT * FROM features"

FEATURES_AFTER_MERGE = f"""{_WITH_MERGED},
merged_hours AS ({hourly_load_sql("merged")})
{lag_features_sql("merged_hours")}"""

RULE_OUTCOMES = f"""{WITH_LAYERS},
layers AS (
    SELECT 'bronze' AS layer, *, NULL AS region FROM meter_readings
    UNION ALL SELECT 'silver', silver.*, region FROM silver LEFT JOIN site_reference USING (site_id)
    UNION ALL SELECT 'gold', site_id, reading_hour, avg_consumption_kw, region FROM gold),
verdicts AS (
    UNPIVOT (
        SELECT layer, site_id IS NOT NULL AS site_filled, reading_ts IS NOT NULL AS time_filled,
            {IS_VALID} AS value_in_range,
            count(*) OVER (PARTITION BY layer, site_id, reading_ts) = 1 AS key_unique,
            coalesce(region IN ('ALV', 'BRZ', 'CYM', 'DOV', 'ERL', 'FAUN', 'GIV', 'HOZ'), false)
                AS region_known
        FROM layers)
    ON COLUMNS(* EXCLUDE (layer)) INTO NAME rule_name VALUE holds),
rules AS (
    SELECT layer, unnest(
        ['site_filled', 'time_filled', 'value_in_range', 'key_unique', 'region_known']) AS rule_name
    FROM (VALUES ('bronze'), ('silver'), ('gold')) AS names(layer))
SELECT layer, rule_name, count(holds) AS nb_checked, count(*) FILTER (NOT holds) AS nb_failed,
    count(*) FILTER (NOT holds) = 0 AS passed
FROM rules LEFT JOIN verdicts USING (layer, rule_name)
WHERE NOT (layer = 'bronze' AND rule_name = 'region_known')
GROUP BY ALL"""

TABLE_SUMMARY = f"""{WITH_LAYERS}
SELECT 'bronze_readings' AS table_name, count(*) AS nb_rows, count(DISTINCT site_id) AS nb_sites,
    NULL::DOUBLE AS total_kw FROM meter_readings
UNION ALL SELECT 'bronze_sites', count(*), count(DISTINCT site_id), NULL FROM site_reference
UNION ALL SELECT 'silver_rejected', count(*), count(DISTINCT site_id), NULL FROM rejected
UNION ALL SELECT 'silver_readings', count(*), count(DISTINCT site_id), sum(consumption_kw)
    FROM silver
UNION ALL SELECT 'gold_hourly', count(*), count(DISTINCT site_id), sum(avg_consumption_kw)
    FROM gold
UNION ALL SELECT 'gold_features', count(*), count(DISTINCT site_id), sum(avg_consumption_kw)
    FROM features"""

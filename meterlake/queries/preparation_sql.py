"""DuckDB reference SQL for the preparation queries that involve no randomness."""

from meterlake.queries.common_sql import IS_VALID, WITH_LAYERS

PADDED_MESSAGES = f"""{WITH_LAYERS}
SELECT message_id, site_id, reading_ts, consumption_kw,
    coalesce(site_id IN (SELECT site_id FROM site_reference), false) AS is_listed
FROM padded_feed"""

REBUILT_KEYS = """
SELECT coalesce(site_id, derived_id) AS site_id, coalesce(reading_ts, derived_ts) AS reading_ts,
    consumption_kw, coalesce(site_id <> derived_id, false) AS id_conflict,
    coalesce(reading_ts <> derived_ts, false) AS ts_conflict
FROM (
    SELECT *, CASE WHEN site_idx >= 0 THEN printf('SITE_%08d', site_idx) END AS derived_id,
        CASE WHEN ts_idx BETWEEN 0 AND 1000000
            THEN TIMESTAMP '2026-01-01' + to_minutes(15 * ts_idx) END AS derived_ts
    FROM indexed_readings)"""

BUCKETED_MESSAGES = """
SELECT message_id, 'SITE_' || ((message_id % 500000 + 500000) % 500000) AS site_id,
    arrived_ts AS reading_ts, consumption_kw
FROM meter_feed"""

LATEST_VERSIONS = """
SELECT *, count(*) OVER (PARTITION BY site_id, reading_ts) AS nb_versions
FROM reading_updates
QUALIFY 1 = row_number() OVER (
    PARTITION BY site_id, reading_ts
    ORDER BY ingested_at DESC NULLS LAST, consumption_kw NULLS LAST)"""

ENRICHED_READINGS = """
SELECT meter_readings.*, site_type, region, base_load_kw, install_date::DATE AS install_date
FROM meter_readings LEFT JOIN site_reference USING (site_id)"""

CLIPPED_READINGS = """
SELECT site_id, reading_ts, if(consumption_kw < 0, 0, consumption_kw) AS consumption_kw,
    if(base_load_kw < 0.2, 0.2, base_load_kw) AS base_load_kw,
    coalesce(consumption_kw < 0, false) AS was_clipped
FROM meter_readings LEFT JOIN site_reference USING (site_id)"""

EXPECTED_LOADS = f"""{WITH_LAYERS}
SELECT clean.*,
    CASE WHEN isfinite(base_load_kw) THEN greatest(base_load_kw, 0.2) END * (1
        + 0.4 * sin(2 * pi() * (hour(reading_ts) - 7) / 24)
        + 0.3 * sin(2 * pi() * (hour(reading_ts) - 19) / 24)) AS expected_kw,
    consumption_kw / expected_kw AS load_ratio
FROM clean LEFT JOIN site_reference USING (site_id)"""

REJECTS_WITH_REASONS = f"""{WITH_LAYERS}
SELECT *,
    CASE WHEN consumption_kw IS NULL THEN 'missing' WHEN isnan(consumption_kw) THEN 'not_a_number'
        WHEN consumption_kw < 0 THEN 'negative' ELSE 'too_high' END AS reason,
    EXISTS (
        SELECT 1 FROM silver
        WHERE silver.site_id IS NOT DISTINCT FROM raw.site_id
            AND silver.reading_ts IS NOT DISTINCT FROM raw.reading_ts) AS has_valid_row
FROM meter_readings AS raw WHERE NOT {IS_VALID}"""

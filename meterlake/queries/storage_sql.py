"""DuckDB reference SQL for the storage queries."""

from meterlake.queries.common_sql import DATE_PARTS, WITH_LAYERS

ROWS_PER_RAW_DAY = f"""{WITH_LAYERS}
SELECT {DATE_PARTS}, count(*) AS nb_rows FROM deliveries GROUP BY ALL"""

BRONZE_READINGS = f"SELECT *, {DATE_PARTS} FROM meter_readings"

READINGS_BY_INGEST_RUN = f"""
SELECT *, {DATE_PARTS}, 1 AS run_no FROM meter_readings
UNION ALL SELECT * EXCLUDE (ingested_at), {DATE_PARTS}, 2 FROM reading_updates"""

VALUES_PER_RUN_AND_DAY = """
SELECT run_no, reading_ts::DATE AS reading_date, count(*) AS nb_rows,
    count(consumption_kw) AS nb_values, count(site_idx) AS nb_site_idx,
    count(base_load_kw) AS nb_base_load, count(ts_idx) AS nb_ts_idx
FROM (
    SELECT *, 1 AS run_no FROM meter_readings
    UNION ALL BY NAME SELECT *, 2 AS run_no FROM indexed_readings)
GROUP BY ALL"""

RAW_DAY_SUMMARY = f"""{WITH_LAYERS}
SELECT {DATE_PARTS}, count(*) AS nb_rows, count(DISTINCT site_id) AS nb_sites,
    min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM deliveries GROUP BY ALL"""

BOTH_LAYOUTS = (
    "SELECT * FROM meter_readings UNION ALL BY NAME SELECT * FROM indexed_readings"
)

READINGS_AROUND_NEW_YEAR = f"""{BRONZE_READINGS}
WHERE reading_ts >= TIMESTAMP '2025-12-30 18:00:00' AND reading_ts < TIMESTAMP '2026-01-02 06:00:00'
"""

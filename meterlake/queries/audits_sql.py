"""DuckDB reference SQL for the audit queries."""

from meterlake.queries.common_sql import (
    DATE_PARTS,
    HAS_KEY,
    IS_VALID,
    WITH_LAYERS,
    hourly_load_sql,
)

ROW_RECONCILIATION = f"""
SELECT {DATE_PARTS}, count(*) AS nb_raw, count(*) FILTER (NOT valid) AS nb_invalid,
    count(DISTINCT (site_id, reading_ts, consumption_kw)) FILTER (NOT valid) AS nb_rejected,
    count(*) FILTER (valid) - count(DISTINCT (site_id, reading_ts)) FILTER (valid) AS nb_duplicates,
    count(DISTINCT (site_id, reading_ts)) FILTER (valid) AS nb_clean,
    count(DISTINCT (site_id, reading_ts)) FILTER (valid AND NOT listed) AS nb_unlisted,
    count(DISTINCT (site_id, date_trunc('hour', reading_ts))) FILTER (valid) AS nb_hourly
FROM (
    SELECT *, {IS_VALID} AS valid,
        coalesce(site_id IN (SELECT site_id FROM site_reference), false) AS listed
    FROM meter_readings)
GROUP BY ALL"""

CONFLICTING_DUPLICATES = f"""
SELECT site_id, reading_ts, count(*) AS nb_rows, count(DISTINCT consumption_kw) AS nb_values,
    min(consumption_kw) AS lowest_kw, max(consumption_kw) AS highest_kw,
    first(consumption_kw ORDER BY is_update DESC, ingested_at DESC NULLS LAST, consumption_kw)
        AS latest_kw,
    latest_kw <> lowest_kw AS rules_differ
FROM (
    SELECT *, false AS is_update FROM meter_readings
    UNION ALL BY NAME SELECT *, true AS is_update FROM reading_updates)
WHERE {HAS_KEY} AND {IS_VALID}
GROUP BY site_id, reading_ts HAVING nb_values > 1"""

REGISTER_AUDIT = """
SELECT site_id,
    CASE WHEN listed IS NULL THEN 'unlisted' WHEN sent IS NULL THEN 'silent' ELSE 'active' END
        AS status,
    region, count(sent) AS nb_rows, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
    count(*) FILTER (reading_ts < install_date) AS nb_before_install
FROM (SELECT *, true AS sent FROM meter_readings)
FULL JOIN (SELECT *, true AS listed FROM site_reference) USING (site_id)
GROUP BY ALL"""

LATENESS_PROFILE = """
WITH messages AS (
    SELECT site_id, epoch_us(max(reading_ts) OVER (
        ORDER BY arrived_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP))
        - epoch_us(reading_ts) AS behind_us
    FROM meter_feed WHERE reading_ts IS NOT NULL),
counts AS (
    SELECT if(behind_us > 0, ceil(behind_us / 60000000), 0)::BIGINT AS late_minutes,
        count(*) AS nb_messages, count(DISTINCT site_id) AS nb_sites
    FROM messages GROUP BY ALL)
SELECT *, sum(nb_messages) OVER (ORDER BY late_minutes) / sum(nb_messages) OVER ()
    AS cumulative_share
FROM counts"""

FEED_BATCH_RECONCILIATION = f"""{WITH_LAYERS},
clean_feed AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM padded_feed WHERE {HAS_KEY} AND {IS_VALID} GROUP BY ALL)
SELECT site_id, reading_hour, feed.avg_consumption_kw AS feed_kw, feed.nb_readings AS nb_feed,
    batch.avg_consumption_kw AS batch_kw, coalesce(batch.nb_readings, 0) AS nb_batch,
    feed_kw / nullif(batch_kw, 0) AS feed_ratio
FROM ({hourly_load_sql("clean_feed")}) AS feed
LEFT JOIN site_hours AS batch USING (site_id, reading_hour)"""

"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from meterlake.queries.common_sql import HAS_KEY, IS_VALID, WITH_LAYERS, hourly_load_sql

CLOSED_MINUTES = """
SELECT date_trunc('minute', reading_ts) AS window_start,
    date_trunc('minute', reading_ts) + INTERVAL 1 MINUTE AS window_end,
    site_id, avg(consumption_kw) AS avg_consumption_kw
FROM meter_feed
WHERE window_end <= (SELECT max(reading_ts) - INTERVAL 10 MINUTE FROM meter_feed)
GROUP BY ALL"""

CLOSED_MINUTES_EXCLUDING_LATE = """
WITH messages AS (
    SELECT *, date_trunc('minute', reading_ts) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max(reading_ts) OVER () - INTERVAL 10 MINUTE AS closed_at_end,
        max(reading_ts) OVER (
            ORDER BY date_trunc('hour', arrived_ts)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)
            - INTERVAL 10 MINUTE AS closed_on_arrival
    FROM meter_feed)
SELECT window_start, window_end, site_id, count(*) AS nb_messages,
    avg(consumption_kw) AS avg_consumption_kw
FROM messages
WHERE window_end <= closed_at_end AND coalesce(window_end > closed_on_arrival, true)
GROUP BY ALL"""

CLOSED_SLIDING_WINDOWS = f"""
WITH kept AS (SELECT * FROM meter_feed WHERE {HAS_KEY} AND {IS_VALID}),
windows AS (
    SELECT *, date_trunc('minute', reading_ts) - to_minutes(unnest(range(5))) AS window_start
    FROM kept)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, site_id,
    avg(consumption_kw) AS avg_consumption_kw, max(consumption_kw) AS peak_consumption_kw,
    count(*) AS nb_messages
FROM windows
WHERE window_end <= (SELECT max(reading_ts) - INTERVAL 10 MINUTE FROM kept)
GROUP BY ALL"""

CLOSED_REGIONAL_MINUTES = f"""{WITH_LAYERS},
kept AS (SELECT * FROM padded_feed WHERE {HAS_KEY} AND {IS_VALID}),
site_minutes AS (
    SELECT site_id, date_trunc('minute', reading_ts) AS window_start, avg(consumption_kw) AS kw,
        count(*) AS n
    FROM kept GROUP BY ALL)
SELECT window_start, region, sum(kw) AS total_kw, count(*) AS nb_sites,
    sum(n)::BIGINT AS nb_messages
FROM site_minutes LEFT JOIN site_reference USING (site_id)
WHERE window_start <= (SELECT max(reading_ts) - INTERVAL 11 MINUTE FROM kept)
GROUP BY ALL"""

SILENCE_ALERTS = f"""
WITH times AS (
    SELECT site_id, reading_ts, count(*) AS n FROM meter_feed WHERE {HAS_KEY} GROUP BY ALL),
marked AS (
    SELECT *, reading_ts > INTERVAL 10 MINUTE
        + lag(reading_ts) OVER (PARTITION BY site_id ORDER BY reading_ts) AS is_return
    FROM times),
numbered AS (
    SELECT *, count(*) FILTER (is_return) OVER (PARTITION BY site_id ORDER BY reading_ts) AS stretch
    FROM marked)
SELECT site_id, max(reading_ts) AS last_seen_ts, min(reading_ts) AS online_since,
    sum(n)::BIGINT AS nb_messages
FROM numbered GROUP BY site_id, stretch
HAVING last_seen_ts <= (SELECT max(reading_ts) - INTERVAL 20 MINUTE FROM times)"""

CLEAN_FEED = f"""{WITH_LAYERS}
SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw, site_type, region, base_load_kw
FROM padded_feed LEFT JOIN site_reference USING (site_id)
WHERE {IS_VALID} GROUP BY ALL"""

LATEST_READINGS = f"""{WITH_LAYERS}
SELECT site_id, reading_ts, consumption_kw, count(*) OVER (PARTITION BY site_id) AS nb_messages
FROM padded_feed WHERE {HAS_KEY} AND {IS_VALID}
QUALIFY 1 = row_number() OVER (PARTITION BY site_id ORDER BY reading_ts DESC, consumption_kw)"""

REPLAYED_HOURS = f"{WITH_LAYERS} {hourly_load_sql('clean')}"

"""DuckDB reference SQL for the per-meter time series queries."""

from meterlake.queries.common_sql import IS_VALID, WITH_LAYERS

GRID_COVERAGE = f"""
WITH grid AS (
    SELECT site_id, slot_no::INT AS slot_no, TIMESTAMP '2025-12-25' + to_hours(slot_no) AS slot_ts
    FROM (SELECT site_id, unnest(range(336)) AS slot_no FROM site_reference))
SELECT grid.*, count(reading_ts) AS nb_rows, count(*) FILTER ({IS_VALID}) AS nb_valid
FROM grid LEFT JOIN meter_readings
    ON meter_readings.site_id = grid.site_id AND date_trunc('hour', reading_ts) = slot_ts
GROUP BY ALL"""

TIME_BASED_FEATURES = f"""{WITH_LAYERS}
SELECT site_id, reading_hour, avg_consumption_kw,
    max(avg_consumption_kw) OVER (
        series RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS lag_1h,
    max(avg_consumption_kw) OVER (
        series RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING) AS lag_24h,
    avg(avg_consumption_kw) OVER last_day AS rolling_avg_24h,
    count(*) OVER last_day AS nb_history_hours
FROM site_hours
WINDOW series AS (PARTITION BY site_id ORDER BY reading_hour),
    last_day AS (PARTITION BY site_id ORDER BY reading_hour
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)"""

OUTAGES = f"""{WITH_LAYERS},
steps AS (
    SELECT site_id, lag(reading_ts) OVER (PARTITION BY site_id ORDER BY reading_ts) AS gap_start,
        reading_ts AS gap_end
    FROM clean)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    (SELECT count(*) FROM meter_readings
        WHERE meter_readings.site_id = steps.site_id AND NOT {IS_VALID}
            AND reading_ts > gap_start AND reading_ts < gap_end) AS nb_invalid
FROM steps WHERE gap_end > gap_start + INTERVAL 60 MINUTE"""

FILLED_HOURS = f"""{WITH_LAYERS},
neighbours AS (
    SELECT *, lead(avg_consumption_kw) OVER series AS next_kw,
        date_diff('hour', reading_hour, lead(reading_hour) OVER series) AS distance
    FROM site_hours WINDOW series AS (PARTITION BY site_id ORDER BY reading_hour))
SELECT site_id, reading_hour, avg_consumption_kw AS load_kw, false AS is_filled FROM site_hours
UNION ALL
SELECT site_id, reading_hour + to_hours(step),
    (avg_consumption_kw * (distance - step) + next_kw * step) / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM neighbours WHERE distance <= 25)"""

SPIKES = f"""{WITH_LAYERS},
ranked AS (
    SELECT *, count(*) OVER peers AS nb_peers,
        row_number() OVER (peers ORDER BY consumption_kw) AS place
    FROM clean WINDOW peers AS (PARTITION BY site_id, hour(reading_ts)))
SELECT site_id, reading_ts, consumption_kw,
    max(if(place = ceil(nb_peers / 2), consumption_kw, NULL))
        OVER (PARTITION BY site_id, hour(reading_ts)) AS usual_kw,
    nb_peers, consumption_kw / usual_kw AS spike_ratio
FROM ranked QUALIFY usual_kw > 0 AND consumption_kw >= 4 * usual_kw"""

STUCK_RUNS = f"""{WITH_LAYERS}
SELECT site_id, min(reading_ts) AS run_start, max(reading_ts) AS run_end,
    consumption_kw AS stuck_kw, count(*) AS nb_readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY reading_ts)
        - row_number() OVER (PARTITION BY site_id, consumption_kw ORDER BY reading_ts) AS island
    FROM clean)
GROUP BY site_id, consumption_kw, island HAVING count(*) >= 6"""

TRIMMED_BASE_LOADS = f"""{WITH_LAYERS.replace("WITH", "WITH RECURSIVE", 1)},
kept AS (
    SELECT 0 AS pass, site_id, consumption_kw FROM clean
    UNION ALL
    SELECT pass + 1, site_id, consumption_kw FROM kept WHERE pass < 10
    WINDOW site AS (PARTITION BY site_id)
    QUALIFY abs(consumption_kw - avg(consumption_kw) OVER site)
        <= 3 * stddev_pop(consumption_kw) OVER site + 0.000001),
passes AS (SELECT site_id, pass, count(*) AS n, avg(consumption_kw) AS mean FROM kept GROUP BY ALL)
SELECT site_id, max(n) AS nb_readings, min(n) AS nb_kept, (count(DISTINCT n) - 1)::INT AS nb_rounds,
    arg_max(mean, pass) AS estimated_kw, base_load_kw
FROM passes LEFT JOIN site_reference USING (site_id) GROUP BY ALL"""

DAILY_HARMONIC_FITS = f"""{WITH_LAYERS},
waves AS (
    SELECT site_id, avg_consumption_kw AS y, hour(reading_hour) AS h,
        sin(2 * pi() * h / 24) AS s, cos(2 * pi() * h / 24) AS c
    FROM site_hours),
unmixed AS (
    SELECT *, s - c * regr_slope(s, c) OVER site AS s_alone,
        c - s * regr_slope(c, s) OVER site AS c_alone
    FROM waves WINDOW site AS (PARTITION BY site_id)),
fits AS (
    SELECT site_id, count(*) AS nb_hours, regr_slope(y, s_alone) AS a, regr_slope(y, c_alone) AS b,
        avg(y) - a * avg(s) - b * avg(c) AS base
    FROM unmixed GROUP BY site_id HAVING count(DISTINCT h) = 24)
SELECT site_id, nb_hours, if(abs(base) < 1e-9, 0, base) AS base_kw,
    if(abs(a) < 1e-9, 0, a) AS sin_kw, if(abs(b) < 1e-9, 0, b) AS cos_kw
FROM fits"""

"""DuckDB reference SQL for the exact reporting queries."""

from meterlake.queries.common_sql import WITH_LAYERS

REGIONAL_LOAD_CURVE = f"""{WITH_LAYERS}
SELECT region, site_type, reading_hour, sum(avg_consumption_kw) AS total_kw, count(*) AS nb_sites,
    sum(nb_readings)::BIGINT AS nb_readings, max(avg_consumption_kw) AS max_site_kw
FROM site_hours GROUP BY ALL"""

DAILY_ENERGY = f"""{WITH_LAYERS},
peaks AS (
    SELECT site_id, reading_ts::DATE AS reading_date, consumption_kw AS peak_kw,
        reading_ts AS peak_ts
    FROM clean
    QUALIFY 1 = row_number() OVER (
        PARTITION BY site_id, reading_ts::DATE ORDER BY consumption_kw DESC, reading_ts)),
days AS (
    SELECT site_id, reading_date, sum(avg_consumption_kw) AS energy_kwh, count(*) AS nb_hours
    FROM site_hours GROUP BY ALL)
SELECT *, energy_kwh / nb_hours / nullif(peak_kw, 0) AS load_factor
FROM days JOIN peaks USING (site_id, reading_date)"""

ENERGY_SUBTOTALS = f"""{WITH_LAYERS}
SELECT CASE grouping(region, site_type, reading_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'site_type' WHEN 3 THEN 'region' ELSE 'total' END AS grain,
    region, site_type, reading_date, sum(avg_consumption_kw) AS energy_kwh,
    count(*) AS nb_site_hours, count(DISTINCT site_id) AS nb_sites
FROM site_hours GROUP BY ROLLUP (region, site_type, reading_date) HAVING count(*) > 0"""

TOP_CONSUMERS = f"""{WITH_LAYERS}
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY round(energy_kwh, 6) DESC, site_id))::INT
        AS place,
    site_id, energy_kwh,
    energy_kwh / nullif(sum(energy_kwh) OVER (PARTITION BY region), 0) AS region_share
FROM (SELECT region, site_id, sum(avg_consumption_kw) AS energy_kwh FROM site_hours GROUP BY ALL)
QUALIFY place <= 10"""

REGIONAL_PEAKS = f"""{WITH_LAYERS},
totals AS (
    SELECT region, reading_date, reading_hour AS peak_hour, sum(avg_consumption_kw) AS peak_kw
    FROM site_hours GROUP BY ALL),
site_peaks AS (
    SELECT region, reading_date, site_id, max(avg_consumption_kw) AS kw
    FROM site_hours GROUP BY ALL),
peaks AS (
    SELECT *, (
        SELECT sum(kw) FROM site_peaks
        WHERE site_peaks.region IS NOT DISTINCT FROM totals.region
            AND site_peaks.reading_date = totals.reading_date) AS site_peaks_kw
    FROM totals
    QUALIFY 1 = row_number() OVER (
        PARTITION BY region, reading_date ORDER BY round(peak_kw, 6) DESC, peak_hour))
SELECT *, peak_kw / nullif(site_peaks_kw, 0) AS coincidence FROM peaks"""

WEEKLY_LOAD_PROFILE = f"""{WITH_LAYERS}
SELECT site_type, (dayofweek(reading_hour) + 1)::INT AS day_of_week,
    hour(reading_hour)::INT AS hour_of_day, count(*) AS nb_site_hours,
    avg(avg_consumption_kw) AS mean_kw, median(avg_consumption_kw) AS median_kw
FROM site_hours GROUP BY ALL"""

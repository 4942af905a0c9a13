"""DuckDB reference SQL for the forecasting queries that do not train a model."""

from meterlake.queries.common_sql import WITH_LAYERS, lag_features_sql

TRAINING_MATRIX = f"""{WITH_LAYERS}
SELECT site_id, reading_hour, hour_of_day, day_of_week, lag_1h, lag_24h, rolling_avg_24h,
    avg_consumption_kw AS label,
    if(reading_hour < TIMESTAMP '2026-01-05', 'train', 'test') AS split
FROM features WHERE lag_24h IS NOT NULL"""

NAIVE_FORECAST_ERRORS = f"""{WITH_LAYERS},
errors AS (
    SELECT region, unnest(['lag_1h', 'lag_24h', 'rolling_avg_24h']) AS predictor,
        unnest([lag_1h, lag_24h, rolling_avg_24h]) - avg_consumption_kw AS error
    FROM ({lag_features_sql("site_hours")}) WHERE lag_24h IS NOT NULL)
SELECT predictor, scope, region, count(*) AS nb_rows, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM (
    SELECT predictor, 'region' AS scope, region, error FROM errors
    UNION ALL SELECT predictor, 'all', NULL, error FROM errors)
GROUP BY ALL"""

POPULATION_STABILITY = f"""{WITH_LAYERS},
measures AS (
    SELECT region, coalesce(reading_hour < TIMESTAMP '2026-01-05', false) AS is_train,
        unnest(['lag_1h', 'lag_24h', 'rolling_avg_24h', 'avg_consumption_kw']) AS column_name,
        unnest([lag_1h, lag_24h, rolling_avg_24h, avg_consumption_kw]) AS x
    FROM features WHERE lag_24h IS NOT NULL),
samples AS (
    SELECT region, column_name, list_sort(list(x) FILTER (is_train)) AS train,
        list(x) FILTER (NOT is_train) AS recent
    FROM measures GROUP BY ALL HAVING bool_or(is_train) AND bool_or(NOT is_train)),
edges AS (
    SELECT *, list_select(train, [(i * len(train) + 9) // 10 FOR i IN range(1, 10)]) AS edges
    FROM samples),
bins AS (
    SELECT *, unnest(range(10)) AS bin,
        [len([e FOR e IN edges IF x - e > 1e-9]) FOR x IN train] AS train_bins,
        [len([e FOR e IN edges IF x - e > 1e-9]) FOR x IN recent] AS recent_bins
    FROM edges),
shares AS (
    SELECT region, column_name, len(train) AS nb_train, len(recent) AS nb_recent,
        (len([b FOR b IN train_bins IF b = bin]) + 0.5) / (nb_train + 5) AS t,
        (len([b FOR b IN recent_bins IF b = bin]) + 0.5) / (nb_recent + 5) AS r
    FROM bins)
SELECT region, column_name, nb_train, nb_recent, sum((r - t) * ln(r / t)) AS psi
FROM shares GROUP BY ALL"""

"""DuckDB reference SQL for the queries in ``scoring``."""

from groundstop.queries.shared_sql import (
    IS_FINITE_MODEL,
    PREDICTION,
    WITH_WEATHER,
    scored_rows_sql,
)

_METRICS = """
    avg(pow(prediction - (SELECT avg(delay_weather_min) FROM saved_examples), 2)) AS explained_variance,
    avg(abs(prediction - delay_weather_min)) AS mae, avg(pow(prediction - delay_weather_min, 2)) AS mse,
    sqrt(mse) AS rmse, 1 - mse / nullif(var_pop(delay_weather_min), 0) AS r2"""

SCORE_EXAMPLES = f"""
SELECT example_id, prediction, delay_weather_min AS label, delay_weather_min - prediction AS residual
FROM {scored_rows_sql("saved_examples")}"""

SCORE_DEPARTURES = f"""
WITH {WITH_WEATHER} SELECT departure_id, event_id, prediction AS predicted_delay_min FROM {scored_rows_sql("with_weather")}"""

STORED_MODEL_METRICS = f"""
WITH predicted AS (
    SELECT model_name, NOT {IS_FINITE_MODEL} AS diverged, delay_weather_min, if(diverged, NULL, {PREDICTION}) AS prediction
    FROM stored_models LEFT JOIN saved_examples ON true
)
SELECT model_name, count(delay_weather_min) AS examples, diverged, {_METRICS}
FROM predicted GROUP BY model_name, diverged"""

BASELINE_METRICS = f"""
WITH predicted AS (
    SELECT 'zero' AS baseline, delay_weather_min, 0 AS prediction FROM saved_examples
    UNION ALL SELECT 'mean', delay_weather_min, avg(delay_weather_min) OVER () FROM saved_examples
    UNION ALL SELECT 'class_mean', delay_weather_min, avg(delay_weather_min) OVER (PARTITION BY type, severity)
    FROM saved_examples
)
SELECT baseline, {_METRICS} FROM predicted GROUP BY baseline"""

RESIDUALS_BY_AIRPORT = f"""
WITH errors AS (SELECT *, prediction - delay_weather_min AS error FROM {scored_rows_sql("saved_examples")})
SELECT origin_airport, year(departure_ts)::INT AS year, count(*) AS examples, avg(delay_weather_min) AS mean_label,
    avg(prediction) AS mean_prediction, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    first(example_id ORDER BY abs(error) DESC, example_id) AS worst_example_id
FROM errors GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""
WITH ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY round(prediction, 8), example_id) - 1) // count(*) OVER () AS decile
    FROM {scored_rows_sql("saved_examples")}
)
SELECT decile::INT AS decile, count(*) AS examples, min(prediction) AS min_prediction,
    max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(delay_weather_min) AS mean_label,
    avg((delay_weather_min > 0)::INT) AS delayed_share
FROM ranked GROUP BY ALL"""

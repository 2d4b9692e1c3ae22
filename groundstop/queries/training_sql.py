"""DuckDB reference SQL for ``training``. Model fits are tested against other solvers instead."""

from groundstop.queries.examples_sql import ENCODE_WEATHER_FEATURES

FEATURE_CORRELATIONS = f"""
WITH vectors AS (SELECT list_append(features, label) AS v FROM ({ENCODE_WEATHER_FEATURES})),
slots AS (SELECT a::INT AS slot_a, unnest(range(a + 1, 15))::INT AS slot_b FROM range(14) t(a))
SELECT slot_a, slot_b,
    CASE WHEN count(DISTINCT v[slot_a + 1]) > 1 AND count(DISTINCT v[slot_b + 1]) > 1
        THEN corr(v[slot_a + 1], v[slot_b + 1]) END AS correlation,
    (abs(correlation) > 0.999999) IS TRUE AS collinear
FROM slots LEFT JOIN vectors ON true GROUP BY slot_a, slot_b"""

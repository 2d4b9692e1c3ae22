"""DuckDB reference SQL for the queries in ``examples``. Randomized queries have no SQL equivalent."""

from groundstop.queries.shared_sql import SEVERITY_SLOT, TYPE_SLOT

EXPLORE_SAVED_DATASET = f"""
SELECT 'type' AS field, type AS value, {TYPE_SLOT} AS slot, count(*) AS examples FROM saved_examples GROUP BY type
UNION ALL
SELECT 'severity', severity, {SEVERITY_SLOT}, count(*) FROM saved_examples GROUP BY severity"""

WEATHER_TYPE_HISTOGRAM = f"""
SELECT type, severity, {TYPE_SLOT} AS type_slot, count(*) AS examples, count(*) / sum(count(*)) OVER () AS share,
    count(*) / sum(count(*)) OVER (PARTITION BY type) AS share_of_type
FROM saved_examples GROUP BY type, severity"""

ENCODE_WEATHER_FEATURES = f"""
SELECT example_id, delay_weather_min AS label, list_append(
    list_transform(range(13), lambda slot: ((slot IN ({TYPE_SLOT}, {SEVERITY_SLOT})) IS TRUE)::DOUBLE),
    precip_in) AS features
FROM saved_examples"""

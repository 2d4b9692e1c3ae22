"""Weather types and severities supported by the models, and their feature vector indices."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature order: one-hot type, one-hot severity, then precipitation in inches.
WEATHER_TYPES = ("Cold", "Fog", "Hail", "Precipitation", "Rain", "Snow", "Storm")
SEVERITIES = ("Light", "Moderate", "Heavy", "Severe", "Other", "UNK")

# Placeholder type and severity for a departure with no weather event.
NO_EVENT = "None"
HARSH_SEVERITIES = ("Heavy", "Severe")


def _slot(value: Column, categories: Sequence[str], start_index: int) -> Column:
    position = F.array_position(F.lit(list(categories)), value).cast("int")
    return F.when(position > 0, position + (start_index - 1))


def type_slot(weather_type: Column) -> Column:
    """Return the feature index (0 to 6) of a weather type, or null if there is no exact match."""
    return _slot(weather_type, WEATHER_TYPES, 0)


def severity_feature_index(severity: Column) -> Column:
    """Return the feature index (7 to 12) of a severity, or null if there is no exact match."""
    return _slot(severity, SEVERITIES, len(WEATHER_TYPES))

"""Strict date and time parsing, and arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ)."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from groundstop.functions.numbers import floor_div

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Accepted formats: MM/dd/yyyy, HH:mm and yyyy-MM-dd HH:mm:ss.
_FLIGHT_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d\d\d\d\z"
_CLOCK_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d\z"
_EVENT_TIME_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)

# Maps IANA zone names that the JVM does not list to equivalent supported zones.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def _split_date(date: Column) -> list[Column]:
    return [date.substr(7, 4), date.substr(1, 2), date.substr(4, 2)]


def flight_day(text: Column) -> Column:
    """Parse ``text`` strictly as an MM/dd/yyyy date. Returns null if invalid."""
    return F.when(
        text.rlike(_FLIGHT_DATE_PATTERN),
        F.concat_ws("-", *_split_date(text)).try_cast("date"),
    )


def is_clock_time(text: Column) -> Column:
    """Check whether ``text`` is exactly HH:mm, from 00:00 to 23:59. Never returns null."""
    return text.isNotNull() & text.rlike(_CLOCK_TIME_PATTERN)


def parse_scheduled_time(date: Column, time: Column) -> Column:
    """Parse an MM/dd/yyyy date and an HH:mm time into a timestamp. Returns null if either is invalid."""
    parts = [
        part.try_cast("int")
        for part in (*_split_date(date), time.substr(1, 2), time.substr(4, 2))
    ]
    return F.when(
        date.rlike(_FLIGHT_DATE_PATTERN) & time.rlike(_CLOCK_TIME_PATTERN),
        F.try_make_timestamp_ntz(*parts, F.lit(0)),
    )


def event_time(text: Column) -> Column:
    """Parse ``text`` strictly as a yyyy-MM-dd HH:mm:ss timestamp. Returns null if invalid."""
    return F.when(text.rlike(_EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(ts: Column) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss, truncated to seconds. Avoids ``date_format``, which uses the session time zone."""
    return F.substring_index(ts.cast("string"), ".", 1)


def format_clock_time(ts: Column) -> Column:
    """Format as HH:mm:ss, truncated to seconds."""
    return F.substring_index(format_timestamp(ts), " ", -1)


def _interval_to_units(interval: Column, unit: str) -> Column:
    return F.call_function("div", interval, F.expr(f"INTERVAL 1 {unit}"))


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to epoch microseconds, without time zone conversion."""
    return _interval_to_units(ts - F.expr(_EPOCH), "MICROSECOND")


def epoch_minute(ts: Column) -> Column:
    """Convert a minute-aligned timestamp, such as a scheduled time, to epoch minutes."""
    return _interval_to_units(ts - F.expr(_EPOCH), "MINUTE")


def ceil_epoch_minute(ts: Column) -> Column:
    """Convert a timestamp to epoch minutes, rounding up."""
    return floor_div(epoch_micros(ts) + (MICROS_PER_MINUTE - 1), MICROS_PER_MINUTE)


def minutes_between(start_ts: Column, end_ts: Column) -> Column:
    """Return ``end_ts`` minus ``start_ts`` in fractional minutes."""
    return _interval_to_units(end_ts - start_ts, "MICROSECOND") / MICROS_PER_MINUTE


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    return ts + F.expr("INTERVAL 1 MINUTE") * minutes


def epoch_minute_to_timestamp(minute: Column) -> Column:
    """Return the timestamp at the start of an epoch ``minute``."""
    return add_minutes(F.expr(_EPOCH), minute)


def hour_start(ts: Column) -> Column:
    return add_minutes(
        ts.cast("date").cast("timestamp_ntz"), F.hour(ts) * MINUTES_PER_HOUR
    )


def month_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def year_start_epoch_minute(year: Column) -> Column:
    """Return the start of a calendar year in epoch minutes."""
    return (
        F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long")
        * MINUTES_PER_DAY
    )


def is_zone_name(spark: SparkSession, col_name: str) -> Column:
    """Check whether a column holds an exact IANA zone name. Offsets and abbreviations such as CST are rejected."""
    jvm_zones = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    zones = sorted(
        zone for zone in (*jvm_zones, *_ZONE_ALIASES) if not zone.startswith("SystemV/")
    )
    return F.expr(f"{col_name} IN ({', '.join(map(repr, zones))})")


def local_to_utc(ts: Column, zone: Column) -> Column:
    """Convert ``ts`` from ``zone`` to UTC. Nonexistent or ambiguous local times use the pre-transition offset."""
    aliases = F.create_map(
        *[F.lit(name) for pair in _ZONE_ALIASES.items() for name in pair]
    )
    return F.convert_timezone(
        F.coalesce(F.try_element_at(aliases, zone), zone), F.lit("UTC"), ts
    )


def subminute_offsets_around(ts: Column, zone: Column) -> Column:
    """Return the distinct seconds past a UTC minute at which minutes start in ``zone``, in the days around ``ts``."""
    midnights = [
        F.date_add(ts.cast("date"), days).cast("timestamp_ntz") for days in (-2, 3)
    ]
    return F.array_distinct(
        F.array(*[F.second(local_to_utc(midnight, zone)) for midnight in midnights])
    )

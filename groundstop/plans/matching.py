"""Nearest-time join of departures to weather events.

A departure matches the complete event at its airport whose start is nearest to the scheduled time
and strictly less than an hour away. By default both must be in the same calendar year, and timestamps
are compared without time zone conversion. Ties in distance go to the earlier event. Among events with
the same start, later departures match the greatest end and id, and all other departures the least.

Events are first converted to a timeline (see ``operators.timeline``), which is then joined to
departures by airport and minute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.functions.features import NO_EVENT
from groundstop.functions.times import (
    MINUTES_PER_DAY,
    epoch_minute,
    year_start_epoch_minute,
    local_to_utc,
    epoch_minute_to_timestamp,
    subminute_offsets_around,
    add_minutes,
)
from groundstop.operators.joins import Lookup, in_hot_key_sample, join_lookup
from groundstop.operators.projection import with_computed_once
from groundstop.operators.timeline import (
    BUCKET_TICKS,
    join_timeline,
    nearest_steps,
    neighbour_steps,
)
from groundstop.plans.departures import id_columns, labelled, timed
from groundstop.plans.weather import infer_airport_timezones, complete
from groundstop.session import shuffle_partitions
from groundstop.storage import materialize

WINDOW_MIN = 60

# Event and departure columns included in a training example.
EVENT_FIELDS = ("event_id", "type", "severity", "precip_in")
DEPARTURE_FIELDS = ("delay_weather_min", "origin_airport", "departure_ts")

# Event columns required for matching.
MATCH_INPUT = (*EVENT_FIELDS, "airport_code", "start_utc", "end_utc")

# A step spans up to two windows and is replicated to every bucket it overlaps. At this width most fit in one bucket.
_WIDE_BUCKET_MIN = 6 * WINDOW_MIN


def _build_nearest_timeline(
    events: DataFrame,
    fields: Sequence[str],
    window_min: int,
    same_year: bool,
    shuffle_once: bool = False,
) -> DataFrame:
    if window_min < 1:
        raise InvalidSetting(
            f"The matching window must be at least 1 minute, not {window_min}"
        )
    value = F.struct("start_utc", *fields) if fields else F.col("start_utc")
    if not same_year:
        return nearest_steps(
            complete(events),
            ["airport_code"],
            "start_utc",
            value,
            window_min,
            shuffle_once,
        )
    events_with_year = complete(events).withColumn("year", F.year("start_utc"))
    steps = nearest_steps(
        events_with_year,
        ["airport_code", "year"],
        "start_utc",
        value,
        window_min,
        shuffle_once,
    )
    return steps.select(
        "airport_code",
        F.greatest("since", year_start_epoch_minute(F.col("year"))).alias("since"),
        F.least("until", year_start_epoch_minute(F.col("year") + 1)).alias("until"),
        "value",
    ).where("since < until")


def select_match_columns(events: DataFrame) -> DataFrame:
    """Select the columns of ``events`` used for matching."""
    return events.select(*MATCH_INPUT, *{"line_no"}.intersection(events.columns))


def nearest_events(
    events: DataFrame,
    window_min: int = WINDOW_MIN,
    same_year: bool = True,
    carried: Sequence[str] = (),
    shuffle_once: bool = False,
) -> DataFrame:
    """Build each airport's nearest-event timeline. If present, ``line_no`` breaks ties instead of the event id.

    The ``carried`` columns are added to the event struct. See ``nearest_steps`` for ``shuffle_once``.
    """
    fields = [
        "end_utc",
        *{"line_no"}.intersection(events.columns),
        *EVENT_FIELDS,
        *carried,
    ]
    return _build_nearest_timeline(events, fields, window_min, same_year, shuffle_once)


def _drop_event_times(timeline: DataFrame) -> DataFrame:
    """Drop the fields used only to choose the event. Spark shuffles the whole struct, even if few fields are used."""
    return timeline.withColumn(
        "value", F.col("value").dropFields("start_utc", "end_utc", "line_no")
    )


def _prune_events_and_sample(
    departures: DataFrame,
    events: DataFrame,
    airport_cols: Sequence[str],
    *extra_cols: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate events and a materialized hot-key sample of the departures, scanning departures once.

    Stations not referenced in ``airport_cols`` are filtered out, unless the set of referenced airports is too large
    to broadcast. The sample contains ``airport_cols``, ``extra_cols`` and the columns that ``labelled`` requires.
    """
    ids = id_columns(departures)
    columns = [
        *ids,
        "delay_weather_min",
        "flight_date",
        "scheduled_departure_time",
        *airport_cols,
        *extra_cols,
    ]
    sampled = F.when(in_hot_key_sample(ids), F.struct(*columns)).alias("sampled")
    codes_and_sample = materialize(
        departures.select(
            F.explode(F.array(*airport_cols)).alias("code"), sampled
        ).distinct(),
        "survey",
    )
    airport_lookup = Lookup.store(codes_and_sample.select("code").distinct()).renamed(
        "airport_code"
    )
    return (
        (
            airport_lookup.join(events, ["airport_code"], [], "semi")
            if airport_lookup.is_small
            else events
        ),
        codes_and_sample.where(
            f"sampled IS NOT NULL AND code <=> sampled.{airport_cols[0]}"
        ).select("sampled.*"),
    )


def nearest_starts(events: DataFrame, window_min: int = WINDOW_MIN) -> DataFrame:
    """Build a timeline of nearest start times only, which is cheaper when the event itself is not needed."""
    return _build_nearest_timeline(events, [], window_min, same_year=True)


def attach(
    rows: DataFrame,
    timeline: DataFrame,
    name: str = "event",
    how: str = "left",
    airport: str = "origin_airport",
    at: str = "departure_ts",
    bucket_min: int = BUCKET_TICKS,
    like: DataFrame | None = None,
    is_small: bool = False,
    in_minutes: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join an airport ``timeline`` on each row's ``airport`` and time ``at``, adding its value as column ``name``.

    When chaining calls, pass the input of the first join as ``like``; it is used to detect hot keys.
    Set ``is_small`` to broadcast a timeline measured to be small enough. With ``in_minutes``, ``at`` holds epoch
    minutes. See ``join_timeline`` for ``tasks``.
    """
    join_keys = {"airport_code": F.col(airport)}
    minute = at if in_minutes else epoch_minute(F.col(at))
    return join_timeline(
        rows,
        timeline,
        join_keys,
        minute,
        name,
        how,
        bucket_min,
        id_columns(rows),
        like,
        is_small,
        tasks,
    )


def _attach_by_minute(
    rows: DataFrame,
    timeline: DataFrame,
    name: str,
    how: str,
    airport: str,
    minute_col: str,
    like: DataFrame,
) -> DataFrame:
    """Run ``attach`` with minimal shuffle size: event times are dropped, and rows need no time but ``minute_col``."""
    steps = _drop_event_times(timeline)
    tasks = shuffle_partitions(rows.sparkSession)
    return attach(
        rows,
        steps,
        name,
        how,
        airport,
        minute_col,
        _WIDE_BUCKET_MIN,
        like,
        in_minutes=True,
        tasks=tasks,
    )


def weather_columns(
    event_col: str = "event", prefix: str = "", fill: bool = False
) -> list[str]:
    """Return select expressions that flatten the struct ``event_col``.

    With ``fill``, rows without an event get the type and severity None and a precipitation of 0.
    """
    defaults = (
        {"type": f"'{NO_EVENT}'", "severity": f"'{NO_EVENT}'", "precip_in": "0D"}
        if fill
        else {}
    )
    return [
        f"IF({event_col} IS NULL, {defaults.get(field, 'NULL')}, {event_col}.{field}) AS {prefix}{field}"
        for field in EVENT_FIELDS
    ]


def to_examples(
    matches: DataFrame, ids: Sequence[str] = ("departure_id",)
) -> DataFrame:
    """Project departures and their joined ``event`` to the dataset schema."""
    return matches.selectExpr(*ids, *DEPARTURE_FIELDS, *weather_columns(fill=True))


def matched_examples(
    departures: DataFrame,
    events: DataFrame,
    keep_unmatched: bool = False,
    window_min: int = WINDOW_MIN,
    same_year: bool = True,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Build the training dataset by joining each labelled departure to its matching event.

    With ``keep_unmatched``, unmatched departures are kept with the type and severity None and zero precipitation.
    A materialized ``sample`` of the departures (see ``joins.in_hot_key_sample``) avoids the scan for hot keys.
    """
    timeline = nearest_events(events, window_min, same_year)
    like = None if sample is None else labelled(sample)
    return to_examples(
        attach(
            labelled(departures),
            timeline,
            how="left" if keep_unmatched else "inner",
            like=like,
        )
    )


def matched_records(report_records: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Build the training dataset from new downloads, breaking ties by feed line number."""
    timeline = nearest_events(feed_records)
    return to_examples(
        attach(labelled(report_records), timeline, how="inner"),
        ["file_name", "line_no"],
    )


def with_weather(timed_departures: DataFrame, events: DataFrame) -> DataFrame:
    """Add the matching event's id, type, severity and precipitation, or the no-event defaults if unmatched."""
    matches = attach(timed_departures, nearest_events(events))
    return matches.selectExpr("* EXCEPT (event)", *weather_columns(fill=True))


def match_across_years(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Build the dataset without the same-year constraint; ``crosses_year`` flags the additional pairs."""
    matches = attach(
        labelled(departures), nearest_events(events, same_year=False), how="inner"
    )
    crosses_year = "year(event.start_utc) != year(departure_ts) AS crosses_year"
    return matches.selectExpr(
        "departure_id", *DEPARTURE_FIELDS, *weather_columns(), crosses_year
    )


def with_utc_time(
    timed_departures: DataFrame, events: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the origin's ``timezone``, inferred from its weather events, and the UTC time ``departure_utc``."""
    return _convert_to_utc(
        timed_departures, Lookup.store(infer_airport_timezones(events)), how
    )


def _convert_to_utc(
    timed_departures: DataFrame, timezones: Lookup, how: str
) -> DataFrame:
    origin_timezones = timezones.renamed("origin_airport", "timezone")
    joined = origin_timezones.join(
        timed_departures, ["origin_airport"], ["departure_id"], how
    )
    return with_computed_once(
        joined, departure_utc=local_to_utc(F.col("departure_ts"), F.col("timezone"))
    )


def _with_offset_clock(rows: DataFrame, airport: str, time_col: str) -> DataFrame:
    """Add ``clock``, a join key of offset ``second`` and ``airport``, and ``reading``, ``time_col`` minus the offset."""
    join_key = f"concat(second, ' ', {airport})"
    shifted_time = f"{time_col} - INTERVAL 1 SECOND * second"
    return rows.withColumns(
        {"clock": F.expr(join_key), "reading": F.expr(shifted_time)}
    )


def _to_clock_readings(timed_departures: DataFrame, timezones: Lookup) -> DataFrame:
    """Project departures to the columns that must be shuffled: id, label, ``clock`` key and epoch ``minute``."""
    flights = _convert_to_utc(timed_departures, timezones, "inner").withColumn(
        "second", F.second("departure_utc")
    )
    flights = _with_offset_clock(flights, "origin_airport", "departure_utc")
    return flights.select(
        "departure_id",
        "delay_weather_min",
        "clock",
        epoch_minute(F.col("reading")).alias("minute"),
    )


def _from_clock_readings(rows: DataFrame) -> DataFrame:
    """Reconstruct ``origin_airport`` and ``departure_utc`` from the ``clock`` key and epoch ``minute``."""
    offset_sec = "int(substring_index(clock, ' ', 1))"
    airport = "substring(clock, instr(clock, ' ') + 1)"
    departure_utc = epoch_minute_to_timestamp(F.col("minute")) + F.expr(
        f"INTERVAL 1 SECOND * {offset_sec}"
    )
    return rows.withColumns(
        {"origin_airport": F.expr(airport), "departure_utc": departure_utc}
    )


def matched_in_true_time(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Build the dataset with local departure times converted to UTC, the events' time zone, before matching.

    Until 1972 some UTC offsets included seconds, so departures in those zones do not align with a timeline's minutes.
    Departures and events are therefore both shifted back by those seconds, which preserves all time differences.
    """
    candidate_events, sample = _prune_events_and_sample(
        departures, events, ["origin_airport"]
    )
    timezones = Lookup.store(infer_airport_timezones(candidate_events))
    tz_events = timezones.join(
        select_match_columns(events), ["airport_code"], ["event_id"]
    )
    tz_events = tz_events.withColumn(
        "second",
        F.explode(subminute_offsets_around(F.col("start_utc"), F.col("timezone"))),
    )
    shifted_events = _with_offset_clock(tz_events, "airport_code", "start_utc")
    shifted_events = shifted_events.withColumns(
        {"airport_code": F.col("clock"), "start_utc": F.col("reading")}
    )
    timeline = nearest_events(
        shifted_events, same_year=False, carried=["timezone"], shuffle_once=True
    )

    flights = _to_clock_readings(labelled(departures), timezones)
    like = _to_clock_readings(labelled(sample), timezones)
    matches = _attach_by_minute(
        flights, timeline, "event", "inner", "clock", "minute", like
    )
    return _from_clock_readings(matches).selectExpr(
        "departure_id",
        "delay_weather_min",
        "origin_airport",
        "event.timezone",
        "departure_utc",
        *weather_columns(),
    )


def with_arrival_time(timed_departures: DataFrame) -> DataFrame:
    """Add ``arrival_ts``, which is null unless the scheduled duration is between one minute and one day."""
    elapsed = F.col("scheduled_elapsed_min")
    is_valid_duration = (elapsed >= 1) & (elapsed < MINUTES_PER_DAY + 1)
    arrival = F.when(
        is_valid_duration, add_minutes(F.col("departure_ts"), F.floor(elapsed))
    )
    return timed_departures.withColumn("arrival_ts", arrival)


def with_origin_and_arrival_weather(
    timed_departures: DataFrame, events: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Add ``arrival_ts`` and the structs ``origin`` and ``arrival`` with the ``EVENT_FIELDS`` of each match.

    A materialized ``sample`` of the timed departures (see ``joins.in_hot_key_sample``) avoids the scans for hot keys.
    """
    minute_cols = {
        "leaves": epoch_minute(F.col("departure_ts")),
        "lands": epoch_minute(F.col("arrival_ts")),
    }
    flights = with_arrival_time(timed_departures).withColumns(minute_cols)
    like = (
        flights
        if sample is None
        else with_arrival_time(sample).withColumns(minute_cols)
    )
    timeline = nearest_events(events, shuffle_once=True)
    origin_matches = _attach_by_minute(
        flights, timeline, "origin", "left", "origin_airport", "leaves", like
    )
    matches = _attach_by_minute(
        origin_matches,
        timeline,
        "arrival",
        "left",
        "destination_airport",
        "lands",
        like,
    )
    # Rebuild the timestamp from its epoch minute so that it is pruned from both shuffles.
    return matches.withColumn(
        "arrival_ts", epoch_minute_to_timestamp(F.col("lands"))
    ).drop(*minute_cols)


def matched_at_both_ends(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return the labelled departures that have a match at their origin, their destination or both."""
    candidate_events, sample = _prune_events_and_sample(
        departures,
        events,
        ["origin_airport", "destination_airport"],
        "scheduled_elapsed_min",
    )
    matches = with_origin_and_arrival_weather(
        labelled(departures), candidate_events, labelled(sample)
    )
    return matches.where("origin IS NOT NULL OR arrival IS NOT NULL").selectExpr(
        "departure_id",
        "delay_weather_min",
        "arrival_ts",
        *weather_columns("origin", "origin_"),
        *weather_columns("arrival", "arrival_"),
    )


def neighbours(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return the previous and next event by start time for each timed departure, within the same year."""
    steps = neighbour_steps(
        complete(events).withColumn("year", F.year("start_utc")),
        ["airport_code", "year"],
        "start_utc",
        F.struct("start_utc", "end_utc", "event_id"),
        opens=year_start_epoch_minute(F.col("year")),
        closes=year_start_epoch_minute(F.col("year") + 1),
    )
    return attach(
        timed(departures), steps, "near", bucket_min=MINUTES_PER_DAY
    ).selectExpr(
        "departure_id",
        "departure_ts",
        "near.before.event_id AS before_event_id",
        "near.before.start_utc AS before_start",
        "near.after.event_id AS after_event_id",
        "near.after.start_utc AS after_start",
    )


def unmatched(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return the unmatched labelled departures with a reason: no_station, no_events_in_year or too_far."""
    unmatched_departures = attach(
        labelled(departures), nearest_starts(events), "start"
    ).where("start IS NULL")
    years_by_airport = (
        complete(events)
        .groupBy(F.col("airport_code").alias("origin_airport"))
        .agg(F.collect_set(F.year("start_utc")).alias("years"))
    )
    reason = (
        F.when(F.isnull("years"), "no_station")
        .when(~F.array_contains("years", F.year("departure_ts")), "no_events_in_year")
        .otherwise("too_far")
    )
    return join_lookup(
        unmatched_departures,
        years_by_airport,
        ["origin_airport"],
        ["departure_id"],
        "left",
    ).select(
        "departure_id",
        "origin_airport",
        "departure_ts",
        "delay_weather_min",
        reason.alias("reason"),
    )

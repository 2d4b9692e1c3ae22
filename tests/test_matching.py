"""Tests for matching departures to the nearest weather event."""

import pytest

from groundstop.errors import InvalidSetting
from groundstop.operators import joins
from groundstop.plans import matching
from tests import rows
from tests.rows import at, departure, event
from tests.support import assert_rows_equal

# Each case is an airport with a 10:00 departure, mapped to its (start, end, id) events and the expected event id.
CASES = {
    "equal start": ([("10:00", "11:00", "1")], "1"),
    "exactly an hour on both sides": (
        [("09:00", "09:30", "1"), ("11:00", "11:30", "2")],
        None,
    ),
    "just under an hour before": ([("09:00:00.000001", "09:30", "1")], "1"),
    "just under an hour after": ([("10:59:59.999999", "11:30", "1")], "1"),
    "equal distance": ([("09:30", "09:40", "1"), ("10:30", "10:40", "2")], "1"),
    "nearer by a microsecond": (
        [("09:30", "09:40", "1"), ("10:29:59.999999", "10:40", "2")],
        "2",
    ),
    "same start before": ([("09:30", "09:50", "1"), ("09:30", "09:40", "2")], "1"),
    "same start after": ([("10:30", "10:50", "1"), ("10:30", "10:40", "2")], "2"),
    "same start as the departure": (
        [("10:00", "10:50", "1"), ("10:00", "10:40", "2")],
        "2",
    ),
    "same start and end before": (
        [("09:30", "09:40", "10"), ("09:30", "09:40", "9")],
        "9",
    ),
    "same start and end after": (
        [("10:30", "10:40", "10"), ("10:30", "10:40", "9")],
        "10",
    ),
    "within a minute": (
        [
            ("09:59:10", "10:00", "1"),
            ("09:59:40", "10:00", "2"),
            ("10:00:30", "11:00", "3"),
        ],
        "2",
    ),
    "inside a long event": ([("08:00", "12:00", "1")], None),
    "end before start": ([("10:10", "07:00", "1")], "1"),
    "no events": ([], None),
}


def match(spark, departures, events, **options):
    flights_df = rows.create_df(spark, "departures", departures)
    events_df = rows.create_df(spark, "weather_events", events)
    return matching.matched_examples(flights_df, events_df, **options)


def test_tie_breaking_and_window_bounds(spark):
    flights = [
        departure(departure_id, "2016-05-01 10:00", case)
        for departure_id, case in enumerate(CASES)
    ]
    events = [
        event(
            f"{case} {event_id}",
            f"2016-05-01 {start}",
            f"2016-05-01 {end}",
            airport_code=case,
        )
        for case, (case_events, _) in CASES.items()
        for start, end, event_id in case_events
    ]
    result_df = match(spark, flights, events * 2, keep_unmatched=True).select(
        "origin_airport", "event_id"
    )
    assert_rows_equal(
        result_df,
        [
            (case, event_id and f"{case} {event_id}")
            for case, (_, event_id) in CASES.items()
        ],
    )


def test_matched_and_unmatched_rows(spark):
    times = ["2016-03-01 06:00", "2016-03-01 06:10", "2016-03-02 15:30"]
    flights = [
        departure(i, time, delay_weather_min=float(i)) for i, time in enumerate(times)
    ]
    events = [
        event("W-1", "2016-03-01 05:20", type=None, severity="Hevy", precip_in=0.3),
        event("W-2", "2016-03-01 06:05", precip_in=None),
        event("W-3", "2016-03-02 15:30", airport_code="atl"),
    ]
    matched = [
        (i, float(i), "ATL", at(times[i]), "W-1", None, "Hevy", 0.3) for i in (0, 1)
    ]
    assert_rows_equal(match(spark, flights, events), matched)
    unmatched = (2, 2.0, "ATL", at(times[2]), None, "None", "None", 0.0)
    assert_rows_equal(
        match(spark, flights, events, keep_unmatched=True), [*matched, unmatched]
    )


@pytest.mark.parametrize(
    ("same_year", "winners"), [(True, ["old", "new"]), (False, ["new", "new"])]
)
def test_same_year_controls_matching_across_year_boundary(spark, same_year, winners):
    flights = [departure(0, "2016-12-31 23:55"), departure(1, "2017-01-01 00:00")]
    events = [event("old", "2016-12-31 23:10"), event("new", "2017-01-01 00:05")]
    result_df = match(spark, flights, events, same_year=same_year)
    assert_rows_equal(result_df.select("departure_id", "event_id"), enumerate(winners))


@pytest.mark.parametrize(
    ("window_min", "matches"), [(1, 0), (200, 0), (201, 1), (5000, 1)]
)
def test_window_width(spark, window_min, matches):
    flights = [departure(1, "2016-05-01 10:00")]
    events = [event("W-1", "2016-05-01 13:20")]
    assert match(spark, flights, events, window_min=window_min).count() == matches


def test_rejects_zero_width_window(spark):
    with pytest.raises(InvalidSetting):
        match(spark, [], [], window_min=0)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_origin_and_destination_matching_handles_nulls_ties_and_duplicates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    departure_time = at("1969-12-31 22:10")
    arrival_time = at("1970-01-01 00:10")
    flights = [
        *[departure(1, departure_time, scheduled_elapsed_min=120.9)] * 2,
        departure(1, departure_time, origin=None),
        departure(2, departure_time, destination_airport=None),
        departure(3, departure_time, scheduled_elapsed_min=None),
        departure(0, departure_time, scheduled_elapsed_min=1441.0)
        | {"departure_id": None},
        departure(4, departure_time, delay_weather_min=None),
        departure(5, departure_time, flight_date=None),
        departure(6, departure_time, "JFK", destination_airport="mia"),
    ]
    events = [
        event("longer", "1969-12-31 22:00", "1969-12-31 23:00", type=None),
        event("shorter", "1969-12-31 22:00"),
        *[event("new year", "1970-01-01 01:09:59", airport_code="MIA")] * 2,
        event("old year", "1969-12-31 23:59", airport_code="MIA"),
        event("nowhere", arrival_time, airport_code=None),
    ]
    result_df = matching.matched_at_both_ends(
        rows.create_df(spark, "departures", flights),
        rows.create_df(spark, "weather_events", events),
    )
    origin_event = ("longer", None, "Light", 0.0)
    dest_event = ("new year", "Snow", "Light", 0.0)
    no_event = (None,) * 4
    expected = [
        *[(1, 0.0, arrival_time, *origin_event, *dest_event)] * 2,
        (1, 0.0, arrival_time, *no_event, *dest_event),
        (2, 0.0, arrival_time, *origin_event, *no_event),
        (3, 0.0, None, *origin_event, *no_event),
        (None, 0.0, None, *origin_event, *no_event),
    ]
    assert_rows_equal(result_df, expected)


def test_dst_gaps_and_overlaps_use_pre_transition_offset(spark):
    local_to_utc = {
        "2022-03-13 02:30": "2022-03-13 07:30",
        "2021-11-07 01:30": "2021-11-07 05:30",
    }
    flights = [
        departure(departure_id, time) for departure_id, time in enumerate(local_to_utc)
    ]
    events = [event(utc, utc) for utc in local_to_utc.values()]
    duplicates = [event("a copy", "2020-01-01", timezone="US/Alaska")] * 5
    invalid_tz_events = [
        event(f"no zone {n}", "2020-01-01", timezone="EDT") for n in range(5)
    ]
    result_df = matching.matched_in_true_time(
        rows.create_df(spark, "departures", flights),
        rows.create_df(
            spark, "weather_events", events + duplicates + invalid_tz_events
        ),
    )
    expected = [("US/Eastern", at(utc), utc) for utc in local_to_utc.values()]
    assert_rows_equal(
        result_df.select("timezone", "departure_utc", "event_id"), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_utc_matching_handles_malformed_codes_nulls_and_duplicates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    local = "1965-05-01 10:00"
    utc = at("1965-05-01 10:44:30")
    zone = "Africa/Monrovia"
    codes = ["ATL", "", " ATL ", "30 ATL", "ÅTL"]
    flights = [
        departure(1, local, code) for code in [*codes, None, "no zone", "no events"]
    ] * 2
    flights += [
        departure(2, local, delay_weather_min=None),
        departure(3, local, scheduled_departure_time=None),
    ]
    events = [
        event(f"at {code}", utc, airport_code=code, timezone=zone, type=None)
        for code in [*codes, None]
    ] * 2
    events += [event("zoneless", utc, airport_code="no zone", timezone=None)]
    # Matching uses the airport's time zone, even if the event specifies a different one.
    flights += [departure(0, "2016-05-01 10:00") | {"departure_id": None}]
    events += [event("outvoted", "2016-05-01 10:05", timezone="US/Eastern")]
    result_df = matching.matched_in_true_time(
        rows.create_df(spark, "departures", flights),
        rows.create_df(spark, "weather_events", events),
    )
    expected = [
        (1, 0.0, code, zone, utc, f"at {code}", None, "Light", 0.0) for code in codes
    ] * 2
    assert_rows_equal(
        result_df,
        [
            *expected,
            (
                None,
                0.0,
                "ATL",
                zone,
                at("2016-05-01 10:00"),
                "outvoted",
                "Snow",
                "Light",
                0.0,
            ),
        ],
    )


def test_match_distance_includes_utc_offset_seconds(spark):
    # Monrovia was at UTC-00:44:30 until 7 January 1972. Local departure -> (UTC event starts, expected match).
    cases = {
        "1971-05-01 10:00": (["1971-05-01 11:44:15"], "1971-05-01 11:44:15"),
        "1971-05-02 10:00": (["1971-05-02 09:44:30", "1971-05-02 11:44:30"], None),
        "1965-05-01 10:00": (
            ["1965-05-01 10:44:20", "1965-05-01 10:44:50"],
            "1965-05-01 10:44:20",
        ),
        "1972-01-06 23:59": (["1972-01-07 01:43:20"], "1972-01-07 01:43:20"),
        "1972-01-07 02:43": ([], "1972-01-07 01:43:20"),
    }
    flights = [departure(departure_id, time) for departure_id, time in enumerate(cases)]
    events = [
        event(start, start, timezone="Africa/Monrovia")
        for starts, _ in cases.values()
        for start in starts
    ]
    result_df = matching.matched_in_true_time(
        rows.create_df(spark, "departures", flights),
        rows.create_df(spark, "weather_events", events),
    )
    expected = [
        (departure_id, event_id)
        for departure_id, (_, event_id) in enumerate(cases.values())
        if event_id
    ]
    assert_rows_equal(result_df.select("departure_id", "event_id"), expected)
